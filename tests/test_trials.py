"""Experiment health, adjusted tests and tests within segments, against plain numpy and golden values;
the values of the comparison reports."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulseboard.functions.stats import chi_square_tail, student_t_two_sided
from pulseboard.plans import experiments, trials
from pulseboard.sources.tables import EXPERIMENT_SCHEMA, FEED_SCHEMA, load

START = dt.datetime(2024, 6, 3, tzinfo=dt.timezone.utc)


def event(user: int, arm: int, action: str = "view", day: int = 0, os: str | None = "iOS"):
    return (user, 1, action, START + dt.timedelta(days=day), "1", 20, "X", "Y", os, "ads", arm)


def experiment(exp_id: int, kind: str, arms: list, control: int | None, last: dt.date | None = None):
    return (exp_id, "e", kind, START.date(), last, arms, control)


@pytest.fixture
def run(spark):
    return lambda job, rows, registry: job(spark.createDataFrame(rows, FEED_SCHEMA),
                                           spark.createDataFrame(registry, EXPERIMENT_SCHEMA)).collect()


def test_health_golden_values(run):
    arms = {(1, 0): 60, (1, 1): 40}
    rows = [event(100 * arm + i, arm) for (_, arm), n in arms.items() for i in range(n)] * 2
    rows += [event(5, 7), event(1000, 1, day=-1), event(6, 1, day=-1)]
    found = {(r.exp_id, r.exp_group): r for r in run(trials.experiment_health, rows, [
        experiment(1, "AB", [0, 1, 1, None], 0), experiment(2, "AA", [3, 4], None), experiment(3, "AB", [0], 0)])}
    one = found[1, 0]
    assert (one.users, one.expected, one.users_elsewhere) == (60, 50.0, 1)
    assert one.chi2 == pytest.approx(4) and one.p_value == pytest.approx(0.0455003, abs=1e-7)
    assert found[1, 1].users_elsewhere == 0 and found[1, 1].p_value == one.p_value
    assert (found[2, 3].users, found[2, 3].chi2, found[2, 3].p_value) == (0, None, None)
    assert found[3, 0].users == 60 and found[3, 0].p_value is None and len(found) == 5
    assert chi_square_tail([10.0, 0.0, 7.0, 3.0], [2, 3, 4, 3]) == pytest.approx(
        [0.0067379, 1, 0.1358882, 0.3916252], abs=1e-7)


def welch(a, b) -> tuple:
    sa, sb = np.var(a, ddof=1) / len(a), np.var(b, ddof=1) / len(b)
    dof = (sa + sb) ** 2 / (sa ** 2 / (len(a) - 1) + sb ** 2 / (len(b) - 1))
    t = (np.mean(a) - np.mean(b)) / math.sqrt(sa + sb)
    return t, dof, float(student_t_two_sided(np.array([t]), np.array([dof]))[0])


def test_cuped_takes_off_what_the_past_explains(run):
    rng, rows, rates = random.Random(3), [], {0: [], 1: [], 2: []}
    for user in range(90):
        arm, known, taste = user % 3, user % 5 > 0, rng.randrange(1, 9)
        before = (taste + rng.randrange(2), 10) if known else None
        during = (taste + rng.randrange(3) + arm, 12)
        rates[arm].append((before[0] / 10 if known else math.nan, during[0] / 12))
        for (likes, views), day in ((before or (0, 0), -7), (during, 0)):
            rows += [event(user, arm, "like", day)] * likes + [event(user, arm, "view", day)] * views
    rows += [event(0, 0, "view", -8)]
    found = {r.arm_b: r for r in run(trials.experiment_cuped, rows, [
        experiment(1, "AB", [2, 0, 1, 4], 0), experiment(2, "AA", [0, 1], 0), experiment(3, "AB", [0, 1], None)])}
    assert set(found) == {1, 2, 4} and (found[4].n_a, found[4].n_b, found[4].p_value) == (30, 0, None)
    for arm in (1, 2):
        x, y = np.array(rates[0] + rates[arm]).T
        x = np.where(np.isnan(x), np.nanmean(x), x)
        theta = np.cov(x, y)[0, 1] / np.var(x, ddof=1)
        adjusted = y - theta * (x - x.mean())
        r = found[arm]
        assert (r.theta, r.variance_left) == pytest.approx(
            (theta, np.var(adjusted, ddof=1) / np.var(y, ddof=1)))
        assert (r.t, r.dof, r.p_value) == pytest.approx(welch(adjusted[:30], adjusted[30:]))


def test_cuped_without_a_past_is_the_plain_test(spark, sf_dir):
    tables = load(spark, sf_dir)
    feed = tables.feed.where("time >= '2024-05-20'")
    registry = tables.experiments.where("exp_id in (502, 503)")
    plain = {(r.exp_id, r.arm_b): r for r in experiments.experiment_report(feed, registry).collect()}
    rows = trials.experiment_cuped(feed, registry).collect()
    assert rows and all(r.theta == 0 and r.p_value == pytest.approx(plain[r.exp_id, r.arm_b].p_value)
                        for r in rows)


def test_correction_golden_values(spark):
    tests = spark.createDataFrame([(1, 0.01), (1, 0.04), (1, 0.03), (1, None), (2, 0.5), (2, 0.5)],
                                  "exp_id int, p_value double")
    found = {(r.exp_id, r.p_value): r.p_adjusted for r in trials.benjamini_hochberg(tests, "exp_id").collect()}
    assert found == {(1, 0.01): pytest.approx(0.03), (1, 0.04): pytest.approx(0.04),
                     (1, 0.03): pytest.approx(0.04), (1, None): None, (2, 0.5): 0.5}


def test_segments_of_a_table(spark, sf_dir):
    tables = load(spark, sf_dir)
    rows = trials.run_experiment_segments(spark, sf_dir).collect()
    assert all(r.p_value is None or r.p_value <= r.p_adjusted <= 1 for r in rows)
    assert {(r.exp_id, r.arm_b) for r in rows} == {(502, 2), (503, 3), (504, 1), (504, 2), (504, 3)}
    one = next(r for r in rows if (r.exp_id, r.dimension, r.segment) == (502, "os", "iOS"))
    same = experiments.user_ctr(tables.feed.where("os = 'iOS'"), (1, 2))
    plain = experiments.welch_ctr(same, 1, 2).first()
    assert (one.n_a, one.n_b) == (plain.n_a, plain.n_b)
    assert (one.t, one.p_value) == pytest.approx((plain.t, plain.p_value))


def test_segments_with_rows_in_one_arm(run):
    rows = [event(1, 0), event(2, 0, "like"), event(3, 1, os="Android"), event(4, 2, os=None)]
    found = {(r.dimension, r.segment): (r.n_a, r.n_b) for r in run(
        trials.experiment_segments, rows, [experiment(1, "AB", [0, 1], 0)])}
    assert {s: n for (d, s), n in found.items() if d == "os"} == {"iOS": (1, 0), "Android": (0, 1)}
    assert found["source", "ads"] == (1, 1)


def test_reports_repeat_the_single_tests(spark, sf_dir):
    uc = experiments.run_user_ctr(spark, sf_dir).cache()
    report = {r.method: r for r in experiments.ab_report(uc, 1, 2).collect()}
    buckets = {r.method: r for r in experiments.bucket_tests(uc, 1, 2).collect()}
    t, _, p = welch(*[[r.ctr for r in uc.where(f"exp_group = {arm} and ctr is not null").collect()]
                      for arm in (1, 2)])
    assert (report["welch"].statistic, report["welch"].p_value) == pytest.approx((t, p))
    u = experiments.mann_whitney_ctr(uc, 1, 2).first()
    assert (report["mann_whitney"].statistic, report["mann_whitney"].p_value) == (u.u_a, u.p_value)
    pooled = experiments.ctr_buckets(uc, 50).collect()
    t, _, p = welch(*[[r.bucket_ctr for r in pooled if r.exp_group == arm] for arm in (1, 2)])
    for row in (buckets["welch"], report["bucket_welch"]):
        assert (row.statistic, row.p_value) == pytest.approx((t, p))
    whole = {(r.exp_id, r.arm_b): r for r in experiments.run_experiment_report(spark, sf_dir).collect()}
    assert whole[502, 2].p_value == pytest.approx(report["welch"].p_value)
    uc.unpersist()


def test_share_of_false_finds(spark):
    """Arms drawn from one distribution differ at 5 % in about 5 % of simulated tests."""
    users = spark.range(4000).select((F.col("id") % 2).cast("int").alias("exp_group"),
                                     F.col("id").alias("user_id"), F.rand(4).alias("ctr"))
    result = experiments.aa_test(users, 0, 1, k=200, iterations=2000).first()
    assert (result.users_a, result.users_b, result.iterations) == (2000, 2000, 2000)
    assert 2 <= result.fpr_pct <= 9

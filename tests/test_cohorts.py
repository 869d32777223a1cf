import pytest
from pyspark.sql import functions as F

from pulseboard.plans import cohorts
from pulseboard.sources.tables import load
from tests.compare import assert_same, duck, rows_of_duck


@pytest.fixture(scope="module")
def con(sf_dir):
    return duck(sf_dir)


@pytest.mark.parametrize("run, sql", [
    (cohorts.run_retention, cohorts.RETENTION_SQL),
    (cohorts.run_retention_rate, cohorts.RETENTION_RATE_SQL),
    (cohorts.run_retention_chart, cohorts.RETENTION_CHART_SQL),
    (cohorts.run_weekly_audience, cohorts.WEEKLY_AUDIENCE_SQL),
    (cohorts.run_weekly_audience_chart, cohorts.WEEKLY_AUDIENCE_CHART_SQL),
    (cohorts.run_retention_by_source, cohorts.RETENTION_BY_SOURCE_SQL),
    (cohorts.run_campaign_quality, cohorts.CAMPAIGN_QUALITY_SQL),
    (cohorts.run_drop_contribution, cohorts.DROP_CONTRIBUTION_SQL),
])
def test_cohort_jobs_match_sql(spark, sf_dir, con, run, sql):
    assert_same(run(spark, sf_dir), con, sql)


def test_weekly_audience_laws(spark, sf_dir):
    feed = load(spark, sf_dir).feed
    wa = {(r.this_week, r.status): r.num_users
          for r in cohorts.weekly_audience(feed, "2024-06-10 10:00").collect()}
    wau = {r.w: r.n for r in feed.groupBy(F.to_date(F.date_trunc("week", F.to_date("time"))).alias("w"))
           .agg(F.count_distinct("user_id").alias("n")).collect()}
    import datetime as dt
    for w, n in wau.items():
        assert wa.get((w, "new"), 0) + wa.get((w, "retained"), 0) == n
        nxt = w + dt.timedelta(days=7)
        if (nxt, "gone") in wa or (nxt, "retained") in wa:
            assert wa.get((nxt, "retained"), 0) - wa.get((nxt, "gone"), 0) == n


def test_weekly_audience_approx_within_bounds(spark, sf_dir, con):
    approx = {(r.this_week.isoformat(), r.status): r.num_users
              for r in cohorts.run_weekly_audience_approx(spark, sf_dir).collect()}
    exact = rows_of_duck(con, cohorts.WEEKLY_AUDIENCE_SQL, ["this_week", "status", "num_users"])
    assert exact
    for week, status, n in exact:
        got = approx.get((week, status))
        if got is None:
            assert abs(n) <= 3
            continue
        assert (got < 0) == (n < 0)
        assert abs(got - n) <= max(0.03 * abs(n), 3 if abs(n) < 100 else 0)


def test_retention_rate_bounds(spark, sf_dir):
    r = cohorts.run_retention_rate(spark, sf_dir)
    assert r.filter((F.col("rate") > 1) | (F.col("rate") <= 0)).count() == 0
    assert r.filter((F.col("day_offset") == 0) & (F.col("rate") != 1)).count() == 0

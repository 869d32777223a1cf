import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulseboard.functions.stats import normal_two_sided, student_t_two_sided
from pulseboard.operators import ranks, resample
from pulseboard.operators.quantiles import approx_quantile, exact_quantile
from pulseboard.operators.welch import welch_test
from pulseboard.plans import experiments as ex
from pulseboard.sources.tables import load
from tests.compare import assert_same, duck, rows_of_duck


@pytest.fixture(scope="module")
def con(sf_dir):
    return duck(sf_dir)


@pytest.fixture(scope="module")
def golden(spark):
    rows = [(1, float(v)) for v in (1, 2, 3, 4)] + [(2, float(v)) for v in (2, 4, 6, 8)]
    return spark.createDataFrame(rows, "exp_group int, ctr double")


def test_welch_golden(golden):
    r = welch_test(golden, "ctr", "exp_group", 1, 2).collect()[0]
    assert r.t == pytest.approx(-1.7320508, abs=1e-7)
    assert r.dof == pytest.approx(4.4117647, abs=1e-7)
    assert r.p_value == pytest.approx(0.1515805, abs=1e-7)
    s = welch_test(golden, "ctr", "exp_group", 2, 1).collect()[0]
    assert s.t == pytest.approx(-r.t) and s.p_value == pytest.approx(r.p_value)


def test_mann_whitney_golden(golden):
    r = ranks.mann_whitney(golden, "ctr", "exp_group", 1, 2, ranges=3).collect()[0]
    assert r.u_a == pytest.approx(3.0)
    assert r.z == pytest.approx(1.3147846, abs=1e-7)
    assert r.p_value == pytest.approx(0.1885823, abs=1e-7)
    other = ranks.mann_whitney(golden, "ctr", "exp_group", 2, 1).collect()[0]
    assert r.u_a + other.u_a == pytest.approx(r.n_a * r.n_b)


def test_prob_superiority_golden(golden):
    r = ranks.prob_superiority(golden, "ctr", "exp_group", 1, 2, ranges=2).collect()[0]
    assert (r.pct_a_greater, r.pct_tie, r.pct_b_greater) == pytest.approx((12.5, 12.5, 75.0))


def test_rank_sums_match_brute_force(spark):
    rng = np.random.default_rng(3)
    a = rng.integers(0, 30, 300) / 10.0
    b = rng.integers(0, 30, 250) / 10.0
    rows = [(0, float(x)) for x in a] + [(1, float(x)) for x in b] + [(0, None), (1, None)]
    df = spark.createDataFrame(rows, "exp_group int, ctr double")
    wins = float(sum((x > y) for x in a for y in b))
    ties = float(sum((x == y) for x in a for y in b))
    for r in (1, 4, 64):
        s = ranks.rank_sums(df, "ctr", "exp_group", 0, 1, ranges=r).collect()[0]
        assert (s.n_a, s.n_b, s.wins_a, s.ties) == (300, 250, wins, ties)


def test_empty_arm_gives_null_statistics(spark):
    df = spark.createDataFrame([(1, 0.5), (1, 0.7)], "exp_group int, ctr double")
    w = welch_test(df, "ctr", "exp_group", 1, 2).collect()[0]
    assert w.n_b == 0 and w.t is None and w.p_value is None
    m = ranks.mann_whitney(df, "ctr", "exp_group", 1, 2).collect()[0]
    assert m.z is None and m.p_value is None


def test_tail_functions():
    assert student_t_two_sided(np.array([0.0]), np.array([5.0]))[0] == pytest.approx(1.0)
    assert student_t_two_sided(np.array([2.0]), np.array([1e6]))[0] == pytest.approx(
        math.erfc(2 / math.sqrt(2)), rel=1e-4)
    assert normal_two_sided(np.array([1.959963985]))[0] == pytest.approx(0.05, abs=1e-8)


def test_quantile_rule(spark):
    df = spark.createDataFrame([(0, float(v)) for v in range(1, 11)], "g int, v double")
    assert exact_quantile(df, ["g"], "v", 0.9, "q").collect()[0].q == 10.0
    assert approx_quantile(df, ["g"], "v", 0.9, "q").collect()[0].q in (9.0, 10.0)


def test_poisson_cut_points():
    cuts = resample.poisson1_cut_points()
    assert cuts[:3] == pytest.approx([0.367879441171, 0.735758882343, 0.919698602929], abs=1e-12)


@pytest.mark.parametrize("run, sql", [
    (ex.run_user_ctr, ex.USER_CTR_SQL),
    (ex.run_group_sizes, ex.GROUP_SIZES_SQL),
    (ex.run_ctr_buckets, ex.CTR_BUCKETS_SQL),
    (ex.run_prob_superiority, ex.PROB_SUPERIORITY_SQL),
    (ex.run_ctr_histogram, ex.CTR_HISTOGRAM_SQL),
    (ex.run_linearized_likes, ex.LINEARIZED_LIKES_SQL),
])
def test_experiment_jobs_match_sql(spark, sf_dir, con, run, sql):
    assert_same(run(spark, sf_dir), con, sql)


def test_welch_t_matches_sql(spark, sf_dir, con):
    assert_same(ex.run_welch_ctr(spark, sf_dir).drop("p_value"), con, ex.WELCH_CTR_T_SQL)


def test_linearized_control_sums_to_zero(spark, sf_dir):
    lin = ex.run_linearized_likes(spark, sf_dir)
    s = lin.filter("exp_group = 0").agg(F.sum("linearized_likes")).collect()[0][0]
    assert abs(s) < 1e-6


def test_bucket_approx_within_rank_bound(spark, sf_dir):
    exact = {(r.exp_group, r.bucket): r for r in ex.run_ctr_buckets(spark, sf_dir).collect()}
    approx = {(r.exp_group, r.bucket): r for r in ex.run_ctr_buckets_approx(spark, sf_dir).collect()}
    assert exact.keys() == approx.keys()
    uc = ex.run_user_ctr(spark, sf_dir, arms=(1, 2))
    uc = uc.withColumn("bucket", __import__("pulseboard.functions.hashing", fromlist=["x"]).md5_bucket("user_id", 50))
    vals = {}
    for r in uc.filter("ctr is not null").collect():
        vals.setdefault((r.exp_group, r.bucket), []).append(r.ctr)
    for key, r in approx.items():
        assert (r.users, r.likes, r.views) == (exact[key].users, exact[key].likes, exact[key].views)
        v = sorted(vals.get(key, []))
        if not v:
            assert r.ctr9 is None
            continue
        m = len(v)
        target = math.floor(0.9 * m)
        positions = [i for i, x in enumerate(v) if x == r.ctr9]
        assert positions and min(abs(p - target) for p in positions) <= max(1, 0.01 * m)


def test_resample_users_laws(spark, sf_dir):
    uc = ex.run_user_ctr(spark, sf_dir, arms=(2, 3), days=("2024-05-13", "2024-05-19"))
    pool = {(r.exp_group, r.user_id): r.ctr for r in uc.filter("ctr is not null").collect()}
    drawn = ex.resample_users(uc, 2, 3, k=50, iterations=40, seed=11)
    rows = drawn.collect()
    sizes = {g: sum(1 for (a, _) in pool if a == g) for g in (2, 3)}
    assert len(rows) == 50 * 40 * sum(1 for g in (2, 3) if sizes[g])
    assert all(pool[(r.exp_group, r.user_id)] == r.ctr for r in rows)
    keys = {(r.iteration, r.exp_group, r.draw) for r in rows}
    assert len(keys) == len(rows)
    again = ex.resample_users(uc, 2, 3, k=50, iterations=40, seed=11)
    assert drawn.exceptAll(again).count() == 0


def test_aa_simulation_laws(spark, sf_dir):
    uc = ex.run_user_ctr(spark, sf_dir, arms=(2, 3), days=("2024-05-13", "2024-05-19"))
    sim = ex.aa_simulation(uc, 2, 3, k=500, iterations=400, seed=5)
    rows = sim.collect()
    assert len(rows) == 400 and len({r.iteration for r in rows}) == 400
    assert all(r.p_value is None or 0 <= r.p_value <= 1 for r in rows)
    st = uc.filter("ctr is not null").groupBy("exp_group").agg(
        F.avg("ctr").alias("m"), F.var_samp("ctr").alias("v")).collect()
    m = {r.exp_group: r for r in st}
    expected = (m[2].m - m[3].m) / math.sqrt(m[2].v / 500 + m[3].v / 500)
    assert abs(np.mean([r.t for r in rows]) - expected) < 0.15
    hist = ex.aa_pvalue_histogram(sim).collect()
    assert len(hist) == 20 and sum(r.iterations for r in hist) == sum(1 for r in rows if r.p_value is not None)


def test_bootstrap_laws(spark, sf_dir):
    uc = ex.run_user_ctr(spark, sf_dir, arms=(1, 2))
    boot = ex.poisson_bootstrap(uc, 1, 2, n_boot=400, seed=3)
    tot = {r.exp_group: r for r in uc.groupBy("exp_group").agg(
        F.sum("likes").alias("l"), F.sum("views").alias("v"), F.count("*").alias("n")).collect()}
    for g in (1, 2):
        vals = [r.ctr for r in boot.filter(F.col("exp_group") == g).collect()]
        assert len(vals) == 400
        gl = tot[g].l / tot[g].v
        s = float(np.std(vals))
        assert abs(np.mean(vals) - gl) <= 4 * s / math.sqrt(400) + 0.01 * gl
        u = uc.filter(F.col("exp_group") == g).select(((F.col("likes") - gl * F.col("views")) ** 2).alias("x"))
        se = math.sqrt(u.agg(F.sum("x")).collect()[0][0]) / tot[g].v
        assert abs(s - se) <= 0.15 * se
    d = ex.bootstrap_diff(boot, 1, 2).collect()[0]
    assert d.replicates == 400 and d.lo <= d.mean_diff <= d.hi


def test_prob_superiority_mc_close_to_exact(spark, sf_dir):
    uc = ex.run_user_ctr(spark, sf_dir, arms=(1, 2))
    exact = ex.prob_superiority(uc, 1, 2).collect()[0].pct_a_greater
    mc = ex.prob_superiority_mc(uc, 1, 2, draws=10000, seed=9).collect()[0]
    assert mc.draws == 10000 and abs(mc.pct_a_greater - exact) <= 2.0


def test_pairwise_and_reports_run(spark, sf_dir):
    pw = ex.run_pairwise_tests(spark, sf_dir).collect()
    assert len(pw) == 6
    single = ex.run_welch_ctr(spark, sf_dir).collect()[0]
    p12 = [r for r in pw if (r.arm_a, r.arm_b) == (1, 2)][0]
    assert p12.t == pytest.approx(single.t) and p12.p_value == pytest.approx(single.p_value)
    lw = ex.run_linearized_welch(spark, sf_dir).collect()
    assert len(lw) == 2 and all(abs(r.mean_a) < 1e-9 for r in lw)
    rep = {r.method for r in ex.run_ab_report(spark, sf_dir).collect()}
    assert rep == {"welch", "mann_whitney", "bucket_welch", "bucket_mann_whitney", "linearized_welch",
                   "poisson_bootstrap"}
    er = ex.run_experiment_report(spark, sf_dir).collect()
    assert {(r.exp_id, r.arm_a, r.arm_b) for r in er} == {(501, 2, 3), (502, 1, 2), (503, 0, 3),
                                                          (504, 0, 1), (504, 0, 2), (504, 0, 3)}
    bt = ex.run_bucket_tests(spark, sf_dir).collect()
    assert {r.method for r in bt} == {"welch", "mann_whitney"}


def test_experiment_report_same_with_and_without_running_experiments(spark, sf_dir):
    """Cutting the events to the registered windows changes no experiment's result, whether
    the registry has a running experiment (lower bound only) or only closed ones (both bounds)."""
    t = load(spark, sf_dir)
    cols = ["exp_id", "arm_a", "arm_b", "n_a", "n_b", "mean_a", "mean_b"]
    full = {tuple(r[c] for c in cols) for r in ex.experiment_report(t.feed, t.experiments).collect()}
    closed_reg = t.experiments.filter(F.col("end_date").isNotNull())
    closed = {tuple(r[c] for c in cols) for r in ex.experiment_report(t.feed, closed_reg).collect()}
    closed_ids = {r.exp_id for r in closed_reg.collect()}
    assert closed_ids and closed == {row for row in full if row[0] in closed_ids}

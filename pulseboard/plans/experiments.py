"""Experiment statistics on per-user click-through rates.

``user_ctr`` is the input of every test: one row per (arm, user) with likes, views and ctr
over the experiment's days. Tests are aggregations over it (see ``operators``); only result
rows - one per test, bucket, replicate or simulated iteration - reach the driver.
"""

from __future__ import annotations

import datetime as dt
import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.functions.hashing import md5_bucket
from pulseboard.functions.metrics import likes, ratio, views
from pulseboard.functions.time import in_days, parse_day, ts_lit, utc_date
from pulseboard.operators import ranks, resample
from pulseboard.operators.histogram import bounded_histogram, fixed_width_histogram
from pulseboard.operators.quantiles import approx_quantile, exact_quantile
from pulseboard.operators.welch import arm_moments, welch_test, with_welch
from pulseboard.plans.defaults import AA_ARMS, AA_DAYS, AB_ARMS, AB_DAYS, ALL_ARMS, SEED
from pulseboard.session import materialize, new_run_dir
from pulseboard.sources.tables import load

WELCH_COLUMNS = ["arm_a", "arm_b", "n_a", "n_b", "mean_a", "mean_b", "t", "dof", "p_value"]
TEST_COLUMNS = ["method", "arm_a", "arm_b", "n_a", "n_b", "statistic", "p_value"]


def user_ctr(feed: DataFrame, arms=ALL_ARMS, days=AB_DAYS) -> DataFrame:
    """Per (exp_group, user_id): likes, views and ctr (null without views) over ``days``."""
    first, last = days
    rows = feed.filter(F.col("exp_group").isin(*arms) & in_days("time", first, last))
    return (rows.groupBy("exp_group", "user_id")
                .agg(likes().alias("likes"), views().alias("views"))
                .withColumn("ctr", ratio("likes", "views")))


def group_sizes(uc: DataFrame) -> DataFrame:
    """Users per arm, with a defined ctr, and without views."""
    return uc.groupBy("exp_group").agg(
        F.count("*").alias("users"),
        F.count("ctr").alias("users_with_ctr"),
        F.count_if(F.col("views") == 0).alias("users_without_views"))


def welch_ctr(uc: DataFrame, a, b) -> DataFrame:
    """Welch t-test of user ctr between arms a and b."""
    return welch_test(uc, "ctr", "exp_group", a, b)


def mann_whitney_ctr(uc: DataFrame, a, b) -> DataFrame:
    return ranks.mann_whitney(uc, "ctr", "exp_group", a, b)


def prob_superiority(uc: DataFrame, a, b) -> DataFrame:
    return ranks.prob_superiority(uc, "ctr", "exp_group", a, b)


def ctr_buckets(uc: DataFrame, n: int = 50, approx: bool = False) -> DataFrame:
    """Per (arm, hash bucket of user): users, summed likes and views, pooled bucket ctr and the
    0.9 quantile of user ctr (exact by default)."""
    b = uc.withColumn("bucket", md5_bucket("user_id", n))
    sums = b.groupBy("exp_group", "bucket").agg(
        F.count("*").alias("users"), F.sum("likes").alias("likes"), F.sum("views").alias("views"))
    q = (approx_quantile(b, ["exp_group", "bucket"], "ctr", 0.9, "ctr9") if approx
         else exact_quantile(b, ["exp_group", "bucket"], "ctr", 0.9, "ctr9"))
    return (sums.join(q, ["exp_group", "bucket"], "left")
                .select("exp_group", "bucket", "users", "likes", "views",
                        ratio("likes", "views").alias("bucket_ctr"), "ctr9"))


def tests_on(values: DataFrame, value: str, a, b, prefix: str = "") -> DataFrame:
    """Welch and Mann-Whitney rows (method, arm_a, arm_b, n_a, n_b, statistic, p_value)."""
    w = welch_test(values, value, "exp_group", a, b).select(
        F.lit(f"{prefix}welch").alias("method"), "arm_a", "arm_b", "n_a", "n_b",
        F.col("t").alias("statistic"), "p_value")
    mw = ranks.mann_whitney(values, value, "exp_group", a, b).select(
        F.lit(f"{prefix}mann_whitney").alias("method"), "arm_a", "arm_b", "n_a", "n_b",
        F.col("u_a").alias("statistic"), "p_value")
    return w.unionByName(mw)


def bucket_tests(uc: DataFrame, a, b, n: int = 50) -> DataFrame:
    """Welch and Mann-Whitney tests on the bucket ctr of the two arms."""
    return tests_on(ctr_buckets(uc.filter(F.col("exp_group").isin(a, b)), n), "bucket_ctr", a, b)


def pairwise_tests(uc: DataFrame, arms=ALL_ARMS) -> DataFrame:
    """Welch test of user ctr for every pair a < b of ``arms``; empty arms give null statistics.

    Moments are computed once per arm; pairs are a tiny literal table joined to them.
    """
    spark = uc.sparkSession
    moments = uc.groupBy("exp_group").agg(*arm_moments(F.col("ctr"), F.lit(True), "x"))
    pairs = spark.createDataFrame([(int(a), int(b)) for a, b in itertools.combinations(sorted(arms), 2)],
                                  "arm_a int, arm_b int")
    ma = moments.select(F.col("exp_group").alias("arm_a"), F.col("n_x").alias("n_a"),
                        F.col("mean_x").alias("mean_a"), F.col("var_x").alias("var_a"))
    mb = moments.select(F.col("exp_group").alias("arm_b"), F.col("n_x").alias("n_b"),
                        F.col("mean_x").alias("mean_b"), F.col("var_x").alias("var_b"))
    joined = pairs.join(ma, "arm_a", "left").join(mb, "arm_b", "left").select(
        "arm_a", "arm_b", F.coalesce("n_a", F.lit(0)).alias("n_a"), F.coalesce("n_b", F.lit(0)).alias("n_b"),
        "mean_a", "mean_b", "var_a", "var_b")
    return with_welch(joined).select(*WELCH_COLUMNS)


def linearized_likes(uc: DataFrame, control, treatment) -> DataFrame:
    """likes - g views per user of both arms, g = the control arm's pooled ctr."""
    ctrl = uc.filter(F.col("exp_group") == F.lit(control))
    g = ctrl.select(ratio(F.sum("likes"), F.sum("views"))).scalar()
    rows = uc.filter(F.col("exp_group").isin(control, treatment))
    return rows.select("exp_group", "user_id", "likes", "views",
                       (F.col("likes") - g * F.col("views")).alias("linearized_likes"))


def linearized_welch(uc: DataFrame, pairs=((0, 3), (1, 2))) -> DataFrame:
    """Welch test on linearised likes for each (control, treatment) pair."""
    uc, out = materialize(uc), None  # one scan of the events for all pairs
    for control, treatment in pairs:
        lin = linearized_likes(uc, control, treatment)
        w = welch_test(lin, "linearized_likes", "exp_group", control, treatment).select(*WELCH_COLUMNS)
        out = w if out is None else out.unionByName(w)
    return out


def ctr_histogram(uc: DataFrame, width: float = 0.02) -> DataFrame:
    """Users per arm and ctr bin of ``width`` (null ctr left out)."""
    return fixed_width_histogram(uc, "ctr", width, ["exp_group"], "users")


def poisson_bootstrap(uc: DataFrame, a, b, n_boot: int = 2000, seed: int = SEED) -> DataFrame:
    """Global ctr of each arm in ``n_boot`` Poisson-weighted replicates."""
    rows = uc.filter(F.col("exp_group").isin(a, b))
    return resample.poisson_bootstrap(rows, "likes", "views", "exp_group", "user_id", n_boot, seed)


def bootstrap_diff(boot: DataFrame, a, b) -> DataFrame:
    """Distribution of ctr_b - ctr_a over replicates paired by index."""
    paired = boot.groupBy("replicate").agg(
        F.max(F.when(F.col("exp_group") == F.lit(a), F.col("ctr"))).alias("ca"),
        F.max(F.when(F.col("exp_group") == F.lit(b), F.col("ctr"))).alias("cb"))
    diff = paired.select((F.col("cb") - F.col("ca")).alias("d"))
    q = F.percentile(F.col("d"), F.array(F.lit(0.025), F.lit(0.975)))
    return diff.agg(F.count("*").alias("replicates"), F.avg("d").alias("mean_diff"), q.alias("_q"),
                    F.avg((F.col("d") < 0).cast("double")).alias("share_below_zero")).select(
        F.lit(a).alias("arm_a"), F.lit(b).alias("arm_b"), "replicates", "mean_diff",
        F.col("_q")[0].alias("lo"), F.col("_q")[1].alias("hi"), "share_below_zero")


def ctr_pool(uc: DataFrame) -> DataFrame:
    """Users with a defined ctr: the pool of the resampling jobs."""
    return uc.filter(F.col("ctr").isNotNull()).select("exp_group", "user_id", "ctr")


def resample_users(uc: DataFrame, a, b, k: int = 500, iterations: int = 10000,
                   seed: int = SEED) -> DataFrame:
    """k draws with replacement per iteration from each arm's pool of users with a ctr."""
    drawn, _ = resample.sample_with_replacement(ctr_pool(uc), "exp_group", "user_id", [a, b],
                                                iterations, k, seed)
    return drawn.select("iteration", "exp_group", "draw", "user_id", "ctr")


def aa_simulation_with_sizes(uc: DataFrame, a, b, k: int = 500, iterations: int = 10000,
                             seed: int = SEED) -> tuple[DataFrame, dict]:
    drawn, sizes = resample.sample_with_replacement(ctr_pool(uc), "exp_group", "user_id", [a, b],
                                                    iterations, k, seed)
    w = welch_test(drawn, "ctr", "exp_group", a, b, by=["iteration"])
    every = uc.sparkSession.range(iterations).select(F.col("id").cast("int").alias("iteration"))
    return every.join(w.select(F.col("iteration").cast("int").alias("iteration"), "t", "p_value"),
                      "iteration", "left"), sizes


def aa_simulation(uc: DataFrame, a, b, k: int = 500, iterations: int = 10000, seed: int = SEED) -> DataFrame:
    """One Welch test per iteration between k resampled users of each arm."""
    return aa_simulation_with_sizes(uc, a, b, k, iterations, seed)[0]


def aa_test(uc: DataFrame, a, b, k: int = 500, iterations: int = 10000, seed: int = SEED,
            chart: str | None = None) -> DataFrame:
    """Arm pool sizes and the percent of simulated tests significant at 5 % (null p = not). The
    histogram of the p-values is written to the folder ``chart``, if given."""
    sim, sizes = aa_simulation_with_sizes(uc, a, b, k, iterations, seed)
    if chart:
        sim = materialize(sim)
        aa_pvalue_histogram(sim).write.mode("overwrite").parquet(chart)
    return sim.agg(
        F.count("*").alias("iterations"),
        (F.lit(100.0) * F.avg(F.coalesce(F.col("p_value") <= 0.05, F.lit(False)).cast("double"))).alias("fpr_pct")
    ).select(F.lit(a).alias("arm_a"), F.lit(b).alias("arm_b"),
             F.lit(int(sizes.get(a, 0))).cast("long").alias("users_a"),
             F.lit(int(sizes.get(b, 0))).cast("long").alias("users_b"),
             F.col("iterations").cast("long").alias("iterations"), "fpr_pct")


def aa_pvalue_histogram(sim: DataFrame) -> DataFrame:
    """Counts of simulated p-values in twenty 0.05-wide bins (empty bins included)."""
    return bounded_histogram(sim.sparkSession, sim, "p_value", 0.05, 20, "iterations")


def prob_superiority_mc(uc: DataFrame, a, b, draws: int = 10000, seed: int = SEED) -> DataFrame:
    """Monte-Carlo percent of random (a user, b user) pairs where a's ctr is higher."""
    drawn, _ = resample.sample_with_replacement(ctr_pool(uc), "exp_group", "user_id", [a, b],
                                                draws, 1, seed)
    paired = drawn.groupBy("iteration").agg(
        F.max(F.when(F.col("exp_group") == F.lit(a), F.col("ctr"))).alias("ca"),
        F.max(F.when(F.col("exp_group") == F.lit(b), F.col("ctr"))).alias("cb"))
    return paired.agg(
        F.count("*").alias("draws"),
        (F.lit(100.0) * F.avg((F.col("ca") > F.col("cb")).cast("double"))).alias("pct_a_greater")
    ).select(F.lit(a).alias("arm_a"), F.lit(b).alias("arm_b"),
             F.col("draws").cast("long").alias("draws"), "pct_a_greater")


def ab_report(uc: DataFrame, a, b, seed: int = SEED, n_boot: int = 2000) -> DataFrame:
    """The two arms compared by several methods side by side: one row per method."""
    ab = materialize(uc.filter(F.col("exp_group").isin(a, b)))
    plain = tests_on(ab, "ctr", a, b)
    buckets = tests_on(ctr_buckets(ab), "bucket_ctr", a, b, prefix="bucket_")
    lin = welch_test(linearized_likes(ab, a, b), "linearized_likes", "exp_group", a, b).select(
        F.lit("linearized_welch").alias("method"), "arm_a", "arm_b", F.col("t").alias("statistic"), "p_value")
    boot = bootstrap_diff(poisson_bootstrap(ab, a, b, n_boot, seed), a, b).select(
        F.lit("poisson_bootstrap").alias("method"), "arm_a", "arm_b", F.col("mean_diff").alias("statistic"),
        (F.lit(2.0) * F.least(F.col("share_below_zero"), F.lit(1.0) - F.col("share_below_zero"))).alias("p_value"))
    cols = ["method", "arm_a", "arm_b", "statistic", "p_value"]
    return plain.select(*cols).unionByName(buckets.select(*cols)).unionByName(lin).unionByName(boot)


def registered(feed: DataFrame, experiments: DataFrame, days_before: int = 0) -> tuple[DataFrame, DataFrame]:
    """The events that any experiment covers, and the experiments with their last day filled in.

    The events are cut to the span of all registered windows, and ``days_before`` days more, by a
    literal time range read from the registry (one small row), so the scan skips what no experiment
    covers. A running experiment (null end) ends on the last day with feed rows, which is looked
    up only if there is one.
    """
    span = experiments.agg(F.min("start_date").alias("lo"), F.max("end_date").alias("hi"),
                           F.count(F.when(F.col("end_date").isNull(), 1)).alias("running")).collect()[0]
    if span.lo is not None:
        first = span.lo - dt.timedelta(days=days_before)
        lower = F.col("time") >= ts_lit(first)
        feed = feed.filter(lower & in_days("time", first, span.hi) if not span.running else lower)
    last_day = feed.select(F.max(utc_date("time"))).scalar() if span.running else None
    return feed, experiments.withColumn(
        "end_date", F.coalesce(F.col("end_date"), F.lit(last_day).cast("date")))


def comparisons(registry: DataFrame) -> DataFrame:
    """The pairs of arms each experiment compares: control against every other arm of an A/B
    experiment, the first two arms of an A/A check."""
    control = F.when(F.col("kind") == "AB", F.col("control_group")).otherwise(F.col("exp_groups")[0])
    treat = F.when(F.col("kind") == "AB",
                   F.filter("exp_groups", lambda g: g != F.col("control_group"))).otherwise(
                       F.slice("exp_groups", 2, 1))
    return registry.select("exp_id", "name", "kind", control.alias("arm_a"),
                           F.explode(F.array_distinct(treat)).alias("arm_b"))


def in_experiments(feed: DataFrame, registry: DataFrame) -> DataFrame:
    """Feed rows of each experiment's arms within its dates, with ``exp_id`` and ``arm``. An arm in
    several experiments has its rows in each. The registry is small and is broadcast."""
    arms = registry.select("exp_id", "start_date", "end_date",
                           F.explode(F.array_distinct("exp_groups")).alias("arm"))
    return feed.join(F.broadcast(arms), (feed["exp_group"] == arms["arm"])
                     & (utc_date(feed["time"]) >= arms["start_date"])
                     & (utc_date(feed["time"]) <= arms["end_date"]))


def experiment_report(feed: DataFrame, experiments: DataFrame) -> DataFrame:
    """Welch test of user ctr for every registered experiment over its own dates."""
    feed, reg = registered(feed, experiments)
    uc = (in_experiments(feed, reg).groupBy("exp_id", "arm", "user_id")
          .agg(likes().alias("likes"), views().alias("views"))
          .withColumn("ctr", ratio("likes", "views")))
    moments = uc.groupBy("exp_id", "arm").agg(*arm_moments(F.col("ctr"), F.lit(True), "x"))
    ma = moments.select("exp_id", F.col("arm").alias("arm_a"), F.col("n_x").alias("n_a"),
                        F.col("mean_x").alias("mean_a"), F.col("var_x").alias("var_a"))
    mb = moments.select("exp_id", F.col("arm").alias("arm_b"), F.col("n_x").alias("n_b"),
                        F.col("mean_x").alias("mean_b"), F.col("var_x").alias("var_b"))
    joined = (comparisons(reg).join(ma, ["exp_id", "arm_a"], "left").join(mb, ["exp_id", "arm_b"], "left")
              .withColumn("n_a", F.coalesce("n_a", F.lit(0)))
              .withColumn("n_b", F.coalesce("n_b", F.lit(0))))
    return with_welch(joined).select("exp_id", "name", "kind", *WELCH_COLUMNS)


# ---------------------------------------------------------------- entry points

def _uc(spark, tables_dir, arms, days):
    return user_ctr(load(spark, tables_dir).feed, arms, days)


def run_user_ctr(spark: SparkSession, tables_dir: str, arms=ALL_ARMS, days=AB_DAYS) -> DataFrame:
    return _uc(spark, tables_dir, arms, days)


def run_group_sizes(spark: SparkSession, tables_dir: str, arms=ALL_ARMS, days=AB_DAYS) -> DataFrame:
    return group_sizes(_uc(spark, tables_dir, arms, days))


def run_welch_ctr(spark: SparkSession, tables_dir: str, arms=AB_ARMS, days=AB_DAYS) -> DataFrame:
    return welch_ctr(_uc(spark, tables_dir, arms, days), *arms)


def run_mann_whitney_ctr(spark: SparkSession, tables_dir: str, arms=AB_ARMS, days=AB_DAYS) -> DataFrame:
    return mann_whitney_ctr(_uc(spark, tables_dir, arms, days), *arms)


def run_prob_superiority(spark: SparkSession, tables_dir: str, arms=AB_ARMS, days=AB_DAYS) -> DataFrame:
    return prob_superiority(_uc(spark, tables_dir, arms, days), *arms)


def run_prob_superiority_mc(spark: SparkSession, tables_dir: str, arms=AB_ARMS, days=AB_DAYS,
                            seed: int = SEED) -> DataFrame:
    return prob_superiority_mc(_uc(spark, tables_dir, arms, days), *arms, seed=seed)


def run_ctr_buckets(spark: SparkSession, tables_dir: str, arms=AB_ARMS, days=AB_DAYS) -> DataFrame:
    return ctr_buckets(_uc(spark, tables_dir, arms, days))


def run_ctr_buckets_approx(spark: SparkSession, tables_dir: str, arms=AB_ARMS, days=AB_DAYS) -> DataFrame:
    return ctr_buckets(_uc(spark, tables_dir, arms, days), approx=True)


def run_bucket_tests(spark: SparkSession, tables_dir: str, arms=AB_ARMS, days=AB_DAYS) -> DataFrame:
    return bucket_tests(_uc(spark, tables_dir, arms, days), *arms)


def run_pairwise_tests(spark: SparkSession, tables_dir: str, arms=ALL_ARMS, days=AB_DAYS) -> DataFrame:
    return pairwise_tests(_uc(spark, tables_dir, arms, days), arms)


def run_linearized_likes(spark: SparkSession, tables_dir: str, control: int = 0, treatment: int = 3,
                         days=AB_DAYS) -> DataFrame:
    return linearized_likes(_uc(spark, tables_dir, (control, treatment), days), control, treatment)


def run_linearized_welch(spark: SparkSession, tables_dir: str, pairs=((0, 3), (1, 2)), days=AB_DAYS) -> DataFrame:
    arms = sorted({x for p in pairs for x in p})
    return linearized_welch(_uc(spark, tables_dir, arms, days), pairs)


def run_ctr_histogram(spark: SparkSession, tables_dir: str, arms=ALL_ARMS, days=AB_DAYS) -> DataFrame:
    return ctr_histogram(_uc(spark, tables_dir, arms, days))


def run_poisson_bootstrap(spark: SparkSession, tables_dir: str, arms=AB_ARMS, days=AB_DAYS,
                          n_boot: int = 2000, seed: int = SEED) -> DataFrame:
    return poisson_bootstrap(_uc(spark, tables_dir, arms, days), *arms, n_boot=n_boot, seed=seed)


def run_bootstrap_diff(spark: SparkSession, tables_dir: str, arms=AB_ARMS, days=AB_DAYS,
                       n_boot: int = 2000, seed: int = SEED) -> DataFrame:
    uc = _uc(spark, tables_dir, arms, days)
    return bootstrap_diff(poisson_bootstrap(uc, *arms, n_boot=n_boot, seed=seed), *arms)


def run_resample_users(spark: SparkSession, tables_dir: str, arms=AA_ARMS, days=AA_DAYS,
                       k: int = 500, iterations: int = 10000, seed: int = SEED) -> DataFrame:
    return resample_users(_uc(spark, tables_dir, arms, days), *arms, k=k, iterations=iterations, seed=seed)


def run_aa_simulation(spark: SparkSession, tables_dir: str, arms=AA_ARMS, days=AA_DAYS,
                      k: int = 500, iterations: int = 10000, seed: int = SEED) -> DataFrame:
    return aa_simulation(_uc(spark, tables_dir, arms, days), *arms, k=k, iterations=iterations, seed=seed)


def run_aa_test(spark: SparkSession, tables_dir: str, arms=AA_ARMS, days=AA_DAYS,
                k: int = 500, iterations: int = 10000, seed: int = SEED,
                chart: str | None = None) -> DataFrame:
    return aa_test(_uc(spark, tables_dir, arms, days), *arms, k=k, iterations=iterations, seed=seed,
                   chart=chart or new_run_dir(spark, "aa_test"))


def run_aa_pvalue_histogram(spark: SparkSession, tables_dir: str, arms=AA_ARMS, days=AA_DAYS,
                            k: int = 500, iterations: int = 10000, seed: int = SEED) -> DataFrame:
    sim = aa_simulation(_uc(spark, tables_dir, arms, days), *arms, k=k, iterations=iterations, seed=seed)
    return aa_pvalue_histogram(sim)


def run_ab_report(spark: SparkSession, tables_dir: str, arms=AB_ARMS, days=AB_DAYS, seed: int = SEED) -> DataFrame:
    return ab_report(_uc(spark, tables_dir, arms, days), *arms, seed=seed)


def run_experiment_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load(spark, tables_dir)
    return experiment_report(t.feed, t.experiments)


# ---------------------------------------------------------------- DuckDB statements (default parameters)

def _user_ctr_sql(arms, days) -> str:
    first, last = (parse_day(d) for d in days)
    arm_list = ", ".join(str(int(a)) for a in arms)
    return f"""
SELECT exp_group, user_id,
       count(*) FILTER (WHERE action = 'like') AS likes,
       count(*) FILTER (WHERE action = 'view') AS views,
       CAST(count(*) FILTER (WHERE action = 'like') AS DOUBLE)
         / nullif(count(*) FILTER (WHERE action = 'view'), 0) AS ctr
FROM feed_actions
WHERE exp_group IN ({arm_list}) AND CAST(time AS DATE) BETWEEN DATE '{first}' AND DATE '{last}'
GROUP BY 1, 2
"""


USER_CTR_SQL = _user_ctr_sql(ALL_ARMS, AB_DAYS)

GROUP_SIZES_SQL = """
SELECT exp_group, count(*) AS users, count(ctr) AS users_with_ctr,
       count(*) FILTER (WHERE views = 0) AS users_without_views
FROM (""" + USER_CTR_SQL + """) GROUP BY 1
"""

WELCH_CTR_T_SQL = """
WITH u AS (""" + _user_ctr_sql(AB_ARMS, AB_DAYS) + """),
m AS (SELECT count(ctr) FILTER (WHERE exp_group = 1) AS n_a, count(ctr) FILTER (WHERE exp_group = 2) AS n_b,
             avg(ctr) FILTER (WHERE exp_group = 1) AS mean_a, avg(ctr) FILTER (WHERE exp_group = 2) AS mean_b,
             var_samp(ctr) FILTER (WHERE exp_group = 1) AS var_a, var_samp(ctr) FILTER (WHERE exp_group = 2) AS var_b
      FROM u)
SELECT 1 AS arm_a, 2 AS arm_b, n_a, n_b, mean_a, mean_b, var_a, var_b,
       (mean_a - mean_b) / sqrt(var_a / n_a + var_b / n_b) AS t,
       power(var_a / n_a + var_b / n_b, 2)
         / (power(var_a / n_a, 2) / (n_a - 1) + power(var_b / n_b, 2) / (n_b - 1)) AS dof
FROM m
"""

CTR_BUCKETS_SQL = """
WITH u AS (""" + _user_ctr_sql(AB_ARMS, AB_DAYS) + """),
b AS (SELECT *, CAST(('0x' || substr(md5(CAST(user_id AS VARCHAR)), 1, 8))::BIGINT % 50 AS INTEGER) AS bucket FROM u),
r AS (SELECT exp_group, bucket, ctr,
             row_number() OVER (PARTITION BY exp_group, bucket ORDER BY ctr) - 1 AS pos,
             count(*) OVER (PARTITION BY exp_group, bucket) AS m
      FROM b WHERE ctr IS NOT NULL),
q AS (SELECT exp_group, bucket, ctr AS ctr9 FROM r WHERE pos = floor(0.9 * m))
SELECT b.exp_group, b.bucket, count(*) AS users, sum(likes) AS likes, sum(views) AS views,
       CAST(sum(likes) AS DOUBLE) / nullif(sum(views), 0) AS bucket_ctr, any_value(q.ctr9) AS ctr9
FROM b LEFT JOIN q USING (exp_group, bucket)
GROUP BY 1, 2
"""

PROB_SUPERIORITY_SQL = """
WITH u AS (""" + _user_ctr_sql(AB_ARMS, AB_DAYS) + """),
a AS (SELECT ctr FROM u WHERE exp_group = 1 AND ctr IS NOT NULL),
b AS (SELECT ctr FROM u WHERE exp_group = 2 AND ctr IS NOT NULL),
p AS (SELECT count(*) FILTER (WHERE a.ctr > b.ctr) AS w, count(*) FILTER (WHERE a.ctr = b.ctr) AS t,
             count(*) FILTER (WHERE a.ctr < b.ctr) AS l, count(*) AS n FROM a, b)
SELECT 1 AS arm_a, 2 AS arm_b, 100.0 * w / nullif(n, 0) AS pct_a_greater, 100.0 * t / nullif(n, 0) AS pct_tie,
       100.0 * l / nullif(n, 0) AS pct_b_greater
FROM p
"""

CTR_HISTOGRAM_SQL = """
SELECT exp_group, CAST(floor(ctr / 0.02) AS INTEGER) AS bin, floor(ctr / 0.02) * 0.02 AS bin_start, count(*) AS users
FROM (""" + USER_CTR_SQL + """) WHERE ctr IS NOT NULL GROUP BY 1, 2, 3
"""

LINEARIZED_LIKES_SQL = """
WITH u AS (""" + _user_ctr_sql((0, 3), AB_DAYS) + """),
g AS (SELECT CAST(sum(likes) AS DOUBLE) / sum(views) AS g FROM u WHERE exp_group = 0)
SELECT exp_group, user_id, likes, views, likes - g * views AS linearized_likes FROM u, g
"""

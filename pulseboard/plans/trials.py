"""Closer looks at registered experiments: whether their arms can be trusted, the same test with
less noise (CUPED), and the test within every segment of users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulseboard.functions.labels import age_band, gender_label
from pulseboard.functions.metrics import LIKE, VIEW, count_when, likes, ratio, views
from pulseboard.functions.stats import chi_square_pvalue
from pulseboard.functions.time import utc_date
from pulseboard.operators.welch import arm_moments, with_welch
from pulseboard.plans.experiments import comparisons, in_experiments, registered
from pulseboard.session import materialize
from pulseboard.sources.tables import load

DAYS_BEFORE = 7  # days before an experiment from which a user's own earlier rate is taken


def experiment_days(registry: DataFrame, days_before: int = 0) -> DataFrame:
    """One row for each day of each experiment, ``days_before`` earlier ones included, so that events
    meet them by date. Small by construction: the registry times the days an experiment runs."""
    first = F.date_sub("start_date", days_before)
    return F.broadcast(registry.where("start_date <= end_date").select(
        "exp_id", "start_date", F.explode(F.sequence(first, F.col("end_date"))).alias("date")))


def experiment_health(feed: DataFrame, experiments: DataFrame) -> DataFrame:
    """Users of each arm against an even split, with a chi-square test of the whole experiment, and
    how many of them were also shown another arm. Arms without users have a row."""
    feed, registry = registered(feed, experiments)
    per_user = (feed.select("user_id", "exp_group", utc_date("time").alias("date")).distinct()
                .join(experiment_days(registry), "date")
                .groupBy("exp_id", "user_id").agg(F.collect_set("exp_group").alias("groups")))
    counts = per_user.select("exp_id", F.explode("groups").alias("exp_group"), "groups").groupBy(
        "exp_id", "exp_group").agg(F.count("*").alias("users"),
                                   count_when(F.size("groups") > 1).alias("users_elsewhere"))
    arms = registry.select("exp_id", F.explode(F.array_distinct(F.array_compact("exp_groups")))
                           .alias("exp_group"))
    whole = Window.partitionBy("exp_id")
    sized = (arms.join(counts, ["exp_id", "exp_group"], "left").fillna(0, ["users", "users_elsewhere"])
             .withColumn("k", F.count("*").over(whole))
             .withColumn("expected", F.sum("users").over(whole) / F.col("k")))
    off = F.col("users") - F.col("expected")
    chi2 = F.when((F.col("expected") > 0) & (F.col("k") > 1),
                  F.sum(ratio(off * off, "expected")).over(whole))
    return sized.withColumn("chi2", chi2).select(
        "exp_id", "exp_group", "users", "expected", "users_elsewhere", "chi2",
        chi_square_pvalue(F.col("chi2"), F.col("k") - 1).alias("p_value"))


def controlled(registry: DataFrame) -> DataFrame:
    """Pairs (``exp_id``, ``arm_a``, ``arm_b``) of the A/B experiments that have a control arm."""
    return comparisons(registry.where("kind = 'AB' and control_group is not null")).select(
        "exp_id", "arm_a", "arm_b")


def of_pairs(pairs: DataFrame) -> DataFrame:
    """Each pair once for either arm (``arm``), to meet the rows of both. As small as the registry."""
    return F.broadcast(pairs.withColumn("arm", F.explode(F.array("arm_a", "arm_b"))))


def experiment_cuped(feed: DataFrame, experiments: DataFrame, days_before: int = DAYS_BEFORE) -> DataFrame:
    """Welch test of click-through rates adjusted for each user's own rate before the experiment.

    ``theta`` is the slope of the rate on the earlier one over both arms; what it explains is taken
    off. A user without an earlier rate has the mean one, so nothing is taken off there, and the slope
    depends on the others alone. Both windows come from one scan. ``variance_left`` is the share of
    the variance that remains.
    """
    feed, registry = registered(feed, experiments, days_before)
    during = F.col("date") >= F.col("start_date")
    is_view, is_like = F.col("action") == VIEW, F.col("action") == LIKE
    cells = (feed.withColumn("date", utc_date("time"))
             .join(experiment_days(registry, days_before), "date")
             .groupBy("exp_id", "user_id", F.col("exp_group").alias("arm"))
             .agg(count_when(during & is_view).alias("views"), count_when(during & is_like).alias("likes"),
                  count_when(~during & is_view).alias("views_before"),
                  count_when(~during & is_like).alias("likes_before")))
    user = Window.partitionBy("exp_id", "user_id")
    pairs = controlled(registry)
    rates = materialize(
        cells.withColumn("x", ratio(F.sum("likes_before").over(user), F.sum("views_before").over(user)))
        .withColumn("y", ratio("likes", "views")).where("y is not null")
        .join(of_pairs(pairs), ["exp_id", "arm"]).select("exp_id", "arm", "arm_a", "arm_b", "x", "y"))
    key = ["exp_id", "arm_a", "arm_b"]
    slopes = rates.groupBy(*key).agg(F.coalesce(F.regr_slope("y", "x"), F.lit(0.0)).alias("theta"),
                                     F.avg("x").alias("mean_x"))
    earlier = F.coalesce(F.col("x") - F.col("mean_x"), F.lit(0.0))
    adjusted = rates.join(F.broadcast(slopes), key).withColumn(
        "adjusted", F.col("y") - F.col("theta") * earlier)
    sums = adjusted.groupBy(*key).agg(
        F.first("theta").alias("theta"),
        ratio(F.var_samp("adjusted"), F.var_samp("y")).alias("variance_left"),
        *[m for side in "ab" for m in arm_moments(
            F.col("adjusted"), F.col("arm") == F.col(f"arm_{side}"), side)])
    tested = with_welch(pairs.join(sums, key, "left").fillna(0, ["n_a", "n_b", "theta"]))
    return tested.select(*key, "n_a", "n_b", "theta", "mean_a", "mean_b", "t", "dof", "p_value",
                         "variance_left")


def benjamini_hochberg(tests: DataFrame, by: str, p: str = "p_value") -> DataFrame:
    """Add ``p_adjusted``: the share of false finds if all tests of the group ``by`` with a p-value up
    to this one are taken as finds. Tests without a p-value are not counted."""
    group = Window.partitionBy(by, F.col(p).isNull())
    up_to, from_here = (group.orderBy(p).rangeBetween(*edges) for edges in (
        (Window.unboundedPreceding, Window.currentRow), (Window.currentRow, Window.unboundedFollowing)))
    tests = tests.withColumn("p_adjusted", F.col(p) * (F.count(p).over(group) / F.count(p).over(up_to)))
    return tests.withColumn("p_adjusted", F.min("p_adjusted").over(from_here))


def experiment_segments(feed: DataFrame, experiments: DataFrame) -> DataFrame:
    """Welch test of click-through rates within each os, gender, age band and source that has rows in
    either arm, corrected for all tests of an experiment. A user with several labels is in each."""
    feed, registry = registered(feed, experiments)
    pairs = controlled(registry)
    labels = {"os": F.coalesce("os", F.lit("unknown")), "gender": gender_label(), "age": age_band(),
              "source": F.coalesce("source", F.lit("unknown"))}
    cells = (in_experiments(feed, registry.join(pairs.select("exp_id").distinct(), "exp_id", "left_semi"))
             .groupBy("exp_id", "arm", "user_id", *[label.alias(name) for name, label in labels.items()])
             .agg(likes().alias("likes"), views().alias("views")))
    rates = (cells.select("exp_id", "arm", "user_id", "likes", "views", F.stack(
                F.lit(len(labels)), *[c for name in labels for c in (F.lit(name), F.col(name))])
                .alias("dimension", "segment"))
             .groupBy("exp_id", "arm", "user_id", "dimension", "segment")
             .agg(ratio(F.sum("likes"), F.sum("views")).alias("ctr")))
    moments = rates.groupBy("exp_id", "arm", "dimension", "segment").agg(
        *arm_moments(F.col("ctr"), F.lit(True), "x"))
    key = ["exp_id", "arm_a", "arm_b", "dimension", "segment"]
    sides = [F.max(F.when(F.col("arm") == F.col(f"arm_{side}"), F.col(f"{m}_x"))).alias(f"{m}_{side}")
             for side in "ab" for m in ("n", "mean", "var")]
    both = moments.join(of_pairs(pairs), ["exp_id", "arm"]).groupBy(*key).agg(*sides)
    tests = with_welch(both.fillna(0, ["n_a", "n_b"]))
    return benjamini_hochberg(tests, "exp_id").select(
        *key, "n_a", "n_b", "mean_a", "mean_b", "t", "p_value", "p_adjusted")


def run_experiment_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = load(spark, tables_dir)
    return experiment_health(tables.feed, tables.experiments)


def run_experiment_cuped(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = load(spark, tables_dir)
    return experiment_cuped(tables.feed, tables.experiments)


def run_experiment_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = load(spark, tables_dir)
    return experiment_segments(tables.feed, tables.experiments)

"""Rank statistics between two arms without a global sort in one task.

The Mann-Whitney U statistic and the probability of superiority both need, for every value
of arm a, how many values of arm b lie strictly below it. Values are first collapsed to one
row per distinct value with the count of each arm (partial aggregation, so a value shared by
millions of users is one row). Those rows are cut into ranges at approximate quantiles
(a few dozen split points reach the driver), each range gets the total of all lower ranges
from a tiny table, and a window partitioned by range adds the running count inside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.functions.stats import normal_pvalue
from pulseboard.session import materialize

DEFAULT_RANGES = 64


def value_counts(df: DataFrame, value: str, arm: str, a, b) -> DataFrame:
    """One row per distinct non-null value: (v, a_n, b_n) counts of each arm."""
    rows = df.filter(F.col(value).isNotNull() & F.col(arm).isin(a, b))
    return rows.groupBy(F.col(value).cast("double").alias("v")).agg(
        F.count_if(F.col(arm) == F.lit(a)).alias("a_n"),
        F.count_if(F.col(arm) == F.lit(b)).alias("b_n"))


def with_b_below(counts: DataFrame, ranges: int = DEFAULT_RANGES) -> DataFrame:
    """Add ``b_below``: number of arm-b values strictly below ``v``."""
    probs = [i / ranges for i in range(1, ranges)]
    splits = sorted(set(counts.approxQuantile("v", probs, 1.0 / (4 * ranges)))) if ranges > 1 else []
    if splits:
        split_arr = F.array(*[F.lit(float(s)) for s in splits])
        rng = F.size(F.filter(split_arr, lambda s: s <= F.col("v")))
    else:
        rng = F.lit(0)
    keyed = counts.withColumn("rng", rng.cast("int"))
    totals = keyed.groupBy("rng").agg(F.sum("b_n").alias("rng_b"))
    # at most ``ranges`` rows: the prefix over ranges is a tiny single-partition window
    offsets = totals.select(
        "rng", F.coalesce(F.sum("rng_b").over(Window.orderBy("rng").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("rng_offset"))
    inside = Window.partitionBy("rng").orderBy("v").rowsBetween(Window.unboundedPreceding, -1)
    return (keyed.join(F.broadcast(offsets), "rng")
                 .withColumn("b_below", F.col("rng_offset")
                             + F.coalesce(F.sum("b_n").over(inside), F.lit(0))))


def rank_sums(df: DataFrame, value: str, arm: str, a, b, ranges: int = DEFAULT_RANGES) -> DataFrame:
    """One row: n_a, n_b, pairs won by a (strict), tied pairs, tie term sum(t^3 - t)."""
    c = with_b_below(materialize(value_counts(df, value, arm, a, b)), ranges)
    t = (F.col("a_n") + F.col("b_n")).cast("double")
    return c.agg(
        F.coalesce(F.sum("a_n"), F.lit(0)).alias("n_a"),
        F.coalesce(F.sum("b_n"), F.lit(0)).alias("n_b"),
        F.coalesce(F.sum(F.col("a_n").cast("double") * F.col("b_below")), F.lit(0.0)).alias("wins_a"),
        F.coalesce(F.sum(F.col("a_n").cast("double") * F.col("b_n")), F.lit(0.0)).alias("ties"),
        F.coalesce(F.sum(t * t * t - t), F.lit(0.0)).alias("tie_term"))


def mann_whitney(df: DataFrame, value: str, arm: str, a, b, ranges: int = DEFAULT_RANGES) -> DataFrame:
    """Two-sided Mann-Whitney U test with tie correction and continuity correction.

    u_a counts pairs where a's value is larger plus half the ties; z uses the normal
    approximation; z and p are null when an arm is empty or the variance is 0.
    """
    s = rank_sums(df, value, arm, a, b, ranges)
    na, nb = F.col("n_a").cast("double"), F.col("n_b").cast("double")
    n = na + nb
    u_a = F.col("wins_a") + F.col("ties") / 2.0
    mu = na * nb / 2.0
    sigma2 = na * nb / 12.0 * ((n + 1.0) - F.col("tie_term") / (n * (n - 1.0)))
    ok = (na > 0) & (nb > 0) & (sigma2 > 0)
    z = F.when(ok, (F.abs(u_a - mu) - 0.5) / F.sqrt(sigma2))
    out = s.select(F.lit(a).alias("arm_a"), F.lit(b).alias("arm_b"),
                   F.col("n_a").cast("long").alias("n_a"), F.col("n_b").cast("long").alias("n_b"),
                   u_a.alias("u_a"), z.alias("z"))
    return out.withColumn("p_value", normal_pvalue(F.col("z")))


def prob_superiority(df: DataFrame, value: str, arm: str, a, b, ranges: int = DEFAULT_RANGES) -> DataFrame:
    """Percent of all (a, b) pairs where a's value is larger, equal, or smaller (exact)."""
    s = rank_sums(df, value, arm, a, b, ranges)
    pairs = F.col("n_a").cast("double") * F.col("n_b").cast("double")
    ok = pairs > 0
    win = F.when(ok, F.lit(100.0) * F.col("wins_a") / pairs)
    tie = F.when(ok, F.lit(100.0) * F.col("ties") / pairs)
    return s.select(F.lit(a).alias("arm_a"), F.lit(b).alias("arm_b"),
                    win.alias("pct_a_greater"), tie.alias("pct_tie"),
                    F.when(ok, F.lit(100.0) - win - tie).alias("pct_b_greater"))

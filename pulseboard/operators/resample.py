"""Resampling on Spark: Poisson bootstrap and sampling users with replacement.

Randomness is a hash of stable keys and a seed (see ``functions.hashing``), so a recomputed
task draws the same numbers and the same seed reproduces a result exactly.

* Poisson bootstrap: every user row is exploded into its replicates with a Poisson(1)
  weight; partial aggregation by (arm, replicate) keeps at most arms x B rows per task, so
  the users x replicates matrix is never materialised or shuffled.
* Sampling with replacement: each arm's pool gets a dense 0..n-1 index built from hash
  buckets (per-bucket counts, prefix offsets over the tiny bucket table, row number inside a
  bucket), never one window over a whole arm. Draws are generated with ``spark.range`` and
  meet the pool in an equi-join on (arm, index).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulseboard.functions.hashing import hash_uniform
from pulseboard.session import materialize


def poisson1_cut_points(tail: float = 1e-15) -> list[float]:
    """Cumulative probabilities P(K <= k) of Poisson(1) for k = 0, 1, ... until 1 - tail."""
    cuts, term, total, k = [], math.exp(-1.0), 0.0, 0
    while total < 1.0 - tail:
        total += term
        cuts.append(total)
        k += 1
        term /= k
    return cuts


def poisson1_weight(u: Column) -> Column:
    """A Poisson(1) draw from a uniform ``u`` by inverse CDF: the number of cut points <= u."""
    weight = F.lit(0)
    for c in poisson1_cut_points():
        weight = weight + (u >= F.lit(c)).cast("int")
    return weight


def poisson_bootstrap(df: DataFrame, num: str, den: str, arm: str, key: str,
                      n_boot: int = 2000, seed: int = 0) -> DataFrame:
    """Ratio-of-sums ``sum(w num) / sum(w den)`` per (arm, replicate) with Poisson(1) weights.

    ``key`` identifies a row (e.g. user_id); the weight of a row in replicate r is drawn from
    (arm, key, r, seed), independent across rows and replicates.
    """
    rep = df.select(arm, key, num, den, F.explode(F.sequence(F.lit(0), F.lit(n_boot - 1))).alias("replicate"))
    w = poisson1_weight(hash_uniform(F.col(arm), F.col(key), F.col("replicate"), seed=seed))
    weighted = rep.select(arm, "replicate", (w * F.col(num)).alias("wn"), (w * F.col(den)).alias("wd"))
    agg = weighted.groupBy(arm, "replicate").agg(F.sum("wn").alias("wn"), F.sum("wd").alias("wd"))
    return agg.select(F.col(arm), F.col("replicate").cast("int").alias("replicate"),
                      F.when(F.col("wd") != 0, F.col("wn").cast("double") / F.col("wd")).alias("ctr"))


def dense_index(pool: DataFrame, arm: str, key: str, buckets: int = 256) -> DataFrame:
    """Add ``idx`` = 0..n-1 within each arm, ordered by (hash bucket of key, key)."""
    keyed = pool.withColumn("_hb", F.pmod(F.xxhash64(F.col(key).cast("long")), F.lit(buckets)).cast("int"))
    sizes = keyed.groupBy(arm, "_hb").agg(F.count("*").alias("_n"))
    # one row per (arm, bucket): the running offset is a window over a tiny table
    offsets = sizes.select(arm, "_hb", F.coalesce(F.sum("_n").over(
        Window.partitionBy(arm).orderBy("_hb").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_off"))
    within = Window.partitionBy(arm, "_hb").orderBy(key)
    return (keyed.join(F.broadcast(offsets), [arm, "_hb"])
                 .withColumn("idx", (F.col("_off") + F.row_number().over(within) - 1).cast("long"))
                 .drop("_hb", "_off"))


def pool_sizes(pool: DataFrame, arm: str) -> dict:
    """Size of each arm's pool (one small row per arm reaches the driver)."""
    return {r[arm]: r["n"] for r in pool.groupBy(arm).agg(F.count("*").alias("n")).collect()}


def draws(spark: SparkSession, sizes: dict, arms: list, iterations: int, k: int, seed: int,
          arm: str = "exp_group") -> DataFrame:
    """(iteration, arm, draw, idx): k uniform indices per iteration into each non-empty pool."""
    live = [x for x in arms if sizes.get(x, 0) > 0]
    if not live:
        return spark.range(0).select(F.lit(0).alias("iteration"), F.lit(0).alias(arm),
                                     F.lit(0).alias("draw"), F.lit(0).cast("long").alias("idx"))
    total = iterations * k
    parts = max(spark.sparkContext.defaultParallelism, total // 2_000_000 + 1)
    base = spark.range(0, total, 1, parts).select(
        F.expr(f"id div {int(k)}").cast("int").alias("iteration"),
        (F.col("id") % F.lit(k)).cast("int").alias("draw"))
    rows = base.withColumn(arm, F.explode(F.array(*[F.lit(x) for x in live])))
    n = None
    for x in live:
        n = F.when(F.col(arm) == F.lit(x), F.lit(int(sizes[x]))) if n is None \
            else n.when(F.col(arm) == F.lit(x), F.lit(int(sizes[x])))
    u = hash_uniform(F.col(arm), F.col("iteration"), F.col("draw"), seed=seed)
    idx = F.least(F.floor(u * n), n - 1).cast("long")
    return rows.withColumn("idx", idx)


def sample_with_replacement(pool: DataFrame, arm: str, key: str, arms: list, iterations: int,
                            k: int, seed: int) -> tuple[DataFrame, dict]:
    """Rows (iteration, arm, draw, pool columns) of k draws per iteration from each arm's pool.

    Returns the draws and the pool sizes. Spark chooses how to join the pool, by its size.
    """
    spark = pool.sparkSession
    pool = materialize(pool.filter(F.col(arm).isin(*arms)))
    sizes = pool_sizes(pool, arm)
    indexed = dense_index(pool, arm, key)
    d = draws(spark, sizes, list(arms), iterations, k, seed, arm)
    return d.join(indexed, [arm, "idx"]).drop("idx"), sizes

"""Exact and approximate per-group quantiles that follow the "element at floor(q m)" rule.

The exact form collapses values to (group, value, count) first, so a window partitioned by
group runs over distinct values only: many users sharing a rate (e.g. 0) are one row.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_quantile(df: DataFrame, by: list[str], value: str, q: float, name: str) -> DataFrame:
    """Per group: among non-null values sorted ascending, the one at 0-based position
    floor(q m), m the group's count of non-null values (no interpolation; 1..10 at 0.9 gives 10)."""
    vals = df.filter(F.col(value).isNotNull()).groupBy(*by, F.col(value).alias("_v")).agg(
        F.count("*").alias("_c"))
    g = Window.partitionBy(*by)
    running = Window.partitionBy(*by).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    marked = (vals.withColumn("_m", F.sum("_c").over(g))
                  .withColumn("_cum", F.sum("_c").over(running)))
    target = F.floor(F.col("_m") * F.lit(q))
    # the element at position target lies in the first value whose running count exceeds it
    hit = marked.filter((F.col("_cum") > target) & (F.col("_cum") - F.col("_c") <= target))
    return hit.select(*by, F.col("_v").alias(name))


def approx_quantile(df: DataFrame, by: list[str], value: str, q: float, name: str,
                    rank_error: float = 0.001) -> DataFrame:
    """Per group: a value whose rank is within about ``rank_error`` x m of the q-quantile's."""
    accuracy = max(100, int(math.ceil(1.0 / rank_error)))
    return df.filter(F.col(value).isNotNull()).groupBy(*by).agg(
        F.percentile_approx(value, q, accuracy).alias(name))

"""Presentation helpers: the last step before a dashboard or a report consumes rows.

They work on aggregated results (a few hundred or thousand rows), never on events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseboard.functions import text

DASHBOARD_ROW_LIMIT = 1000


def present(df: DataFrame, order: list[str | Column], limit: int = DASHBOARD_ROW_LIMIT) -> DataFrame:
    """Rows in dashboard order, capped at the chart's row limit (a top-k, not a full sort)."""
    return df.orderBy(*order).limit(limit)


def heatmap(df: DataFrame, x: str, y: str, metric: str, agg: str = "max") -> DataFrame:
    """One cell per (x, y) with the metric rolled up by ``agg`` (max, sum, min or avg)."""
    fn = {"max": F.max, "sum": F.sum, "min": F.min, "avg": F.avg}[agg]
    return df.groupBy(x, y).agg(fn(metric).alias(metric))


def stacked(df: DataFrame, x: str, series: str, values: list[str], metric: str) -> DataFrame:
    """Stacked-bar form: one row per x, one column per series value (0 where absent)."""
    wide = df.groupBy(x).pivot(series, values).agg(F.sum(metric))
    return wide.select(x, *[F.coalesce(F.col(v), F.lit(0)).alias(v) for v in values])


def series(df: DataFrame, x: str, ys: list[str], label_pattern: str | None = None) -> DataFrame:
    """Long plot-ready rows (x, series, value[, label]) from wide columns ``ys``."""
    long = df.select(x, F.stack(F.lit(len(ys)), *[v for y in ys for v in (F.lit(y), F.col(y).cast("double"))])
                     .alias("series", "value"))
    if label_pattern:
        long = long.withColumn("label", text.day_text(x, label_pattern))
    return long


def report_lines(df: DataFrame, spec: list[tuple[str, str, str]]) -> DataFrame:
    """Report lines from one result row: ``spec`` lists (label, column, format) with format
    'int' (plain digits), 'short2' (2 decimals, no trailing zeros) or 'pct2' (x100, 2 decimals, %).
    Returns (position, label, value, line)."""
    fmt = {"int": text.integer_text, "short2": text.short2,
           "pct2": lambda c: F.concat(text.fixed2(F.col(c) * 100), F.lit("%"))}
    rows = None
    for i, (label, col, kind) in enumerate(spec):
        value = F.coalesce(fmt[kind](col), F.lit("-"))
        one = df.select(F.lit(i).alias("position"), F.lit(label).alias("label"), value.alias("value"),
                        F.concat(F.lit(label), F.lit(" "), value).alias("line"))
        rows = one if rows is None else rows.unionByName(one)
    return rows

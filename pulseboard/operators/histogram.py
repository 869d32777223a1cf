"""Fixed-width histograms computed as one aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fixed_width_histogram(df: DataFrame, value: str, width: float, by: list[str] | None = None,
                          count_name: str = "count") -> DataFrame:
    """Rows (by..., bin, bin_start, count) for bins floor(value / width) with at least one value."""
    by = by or []
    rows = df.filter(F.col(value).isNotNull())
    binned = rows.groupBy(*by, F.floor(F.col(value) / F.lit(width)).cast("int").alias("bin")) \
                 .agg(F.count("*").alias(count_name))
    return binned.select(*by, "bin", (F.col("bin") * F.lit(width)).alias("bin_start"), count_name)


def bounded_histogram(spark, df: DataFrame, value: str, width: float, bins: int,
                      count_name: str = "count") -> DataFrame:
    """Counts in ``bins`` bins of ``width`` from 0 (the last bin takes everything above it),
    one row per bin including empty ones."""
    counts = (df.filter(F.col(value).isNotNull())
                .groupBy(F.least(F.floor(F.col(value) / F.lit(width)), F.lit(bins - 1)).cast("int").alias("bin"))
                .agg(F.count("*").alias("_n")))
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (all_bins.join(counts, "bin", "left")
                    .select("bin", (F.col("bin") * F.lit(width)).alias("bin_start"),
                            F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias(count_name)))


def auto_bin_width(df: DataFrame, value: str) -> DataFrame:
    """numpy-style 'auto' bin width from one aggregation: the smaller of the Sturges and
    Freedman-Diaconis widths (Sturges alone when the interquartile range is 0).
    Returns one row (lo, hi, n, width)."""
    v = F.col(value).cast("double")
    q = F.percentile_approx(v, [0.25, 0.75], 10000)
    stats = df.filter(v.isNotNull()).agg(F.min(v).alias("lo"), F.max(v).alias("hi"),
                                         F.count(v).alias("n"), q.alias("q"))
    span = F.col("hi") - F.col("lo")
    sturges = span / (F.log2(F.col("n")) + 1)
    iqr = F.col("q")[1] - F.col("q")[0]
    fd = 2.0 * iqr / F.pow(F.col("n"), 1.0 / 3.0)
    width = F.when(iqr > 0, F.least(sturges, fd)).otherwise(sturges)
    return stats.select("lo", "hi", "n", width.alias("width"))


def auto_histogram(df: DataFrame, value: str, by: list[str] | None = None,
                   count_name: str = "count") -> DataFrame:
    """Histogram with the automatic width of :func:`auto_bin_width`, bins counted from the
    minimum (the maximum falls in the last bin)."""
    by = by or []
    w = auto_bin_width(df, value)
    lo, width, hi = w.select("lo").scalar(), w.select("width").scalar(), w.select("hi").scalar()
    nbins = F.greatest(F.ceil((hi - lo) / width), F.lit(1))
    binned = F.when(width > 0, F.least(F.floor((F.col(value) - lo) / width), nbins - 1)).otherwise(F.lit(0))
    rows = df.filter(F.col(value).isNotNull())
    out = rows.groupBy(*by, binned.cast("int").alias("bin")).agg(F.count("*").alias(count_name))
    return out.select(*by, "bin", (lo + F.col("bin") * width).alias("bin_start"), count_name)

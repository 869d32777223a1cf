"""SQL access: run a statement over named DataFrames, register datasets, resolve catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def run_sql(spark: SparkSession, sql: str = "SELECT 1", args: dict | None = None, **frames: DataFrame) -> DataFrame:
    """Run ``sql`` with ``{name}`` placeholders bound to the given DataFrames and ``:name``
    parameters bound from ``args`` (values are passed as literals, never spliced as text)."""
    return spark.sql(sql, args=args, **frames)


def register_dataset(name: str, df: DataFrame) -> DataFrame:
    """Expose a job's result as a named view for SQL users and dashboards."""
    df.createOrReplaceTempView(name)
    return df


def catalog_table(spark: SparkSession, name: str, database: str | None = None,
                  catalog: str | None = None) -> DataFrame:
    """A table of the session catalog, optionally qualified by database and catalog."""
    parts = [p for p in (catalog, database, name) if p]
    return spark.table(".".join(f"`{p}`" for p in parts))

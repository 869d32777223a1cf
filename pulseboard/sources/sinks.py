"""Idempotent table writes and small progress markers for resumable jobs."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulseboard.session import materialize


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and cast ``df`` to ``schema`` (column order and types), failing on a missing column."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def overwrite_partitions(df: DataFrame, path: str, partition_col: str = "event_date",
                         rebalance: bool = True) -> None:
    """Write ``df`` partitioned by ``partition_col``, replacing only the partitions it contains.

    Dynamic partition overwrite makes a rerun or a retried task replace a day instead of
    appending it twice; partitions not present in ``df`` are left untouched.

    With ``rebalance`` the rows are first rebalanced by ``partition_col``: adaptive execution
    gathers each day into tasks of the advisory partition size, splitting a day too large for
    one task and merging small ones, so a day is written as a few files of useful size rather
    than one small file from every upstream task that held some of its rows.
    """
    if rebalance:
        df = df.hint("rebalance", partition_col)
    (df.write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(partition_col)
       .parquet(path))


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table written by :func:`overwrite_partitions` back under its declared schema."""
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])


def read_if_there(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table under ``path``, or an empty frame of ``schema`` while nothing was written."""
    try:
        return read_partitioned(spark, path, schema)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def merge_partitions(df: DataFrame, path: str, partition_col: str = "event_date") -> None:
    """Add the rows of ``df`` to the partitions they touch, each distinct row once.

    Stored rows of those partitions stay, so rows may arrive in any order and any number of
    times; other partitions are not rewritten. The merged partitions are first written whole to a
    journal in the table's folder and then put in place. Replacing a folder is not atomic, so the
    next merge finishes one that stopped in between.
    """
    spark, schema = df.sparkSession, df.schema
    journal = f"{path}/_merges"  # readers of the table skip names that begin with an underscore
    finish_merges(spark, path, schema, partition_col)
    stored = read_if_there(spark, path, schema)
    df = df.distinct()
    if stored.isEmpty():
        overwrite_partitions(df, path, partition_col)
        return
    df = materialize(df)
    touched = [r[0] for r in df.select(partition_col).distinct().collect()]
    same = F.col(partition_col).isin([d for d in touched if d is not None])
    if None in touched:
        same = same | F.col(partition_col).isNull()
    merge = uuid.uuid4().hex
    stored.filter(same).unionByName(df).distinct().write.parquet(f"{journal}/{merge}")
    mark_done(spark, f"{journal}/written", [merge])
    finish_merges(spark, path, schema, partition_col)


def finish_merges(spark: SparkSession, path: str, schema: T.StructType,
                  partition_col: str = "event_date") -> None:
    """Put merged partitions in place that are complete in the journal but not yet in the table."""
    journal = f"{path}/_merges"
    for merge in done_units(spark, f"{journal}/written") - done_units(spark, f"{journal}/placed"):
        merged = read_if_there(spark, f"{journal}/{merge}", schema)
        overwrite_partitions(merged, path, partition_col)
        mark_done(spark, f"{journal}/placed", [merge])
        merged.limit(0).write.mode("overwrite").parquet(f"{journal}/{merge}")


def clear_partitions(spark: SparkSession, path: str, schema: T.StructType, days: list,
                     partition_col: str = "event_date") -> None:
    """Replace the partitions of ``days`` by empty ones."""
    columns = T.StructType([f for f in schema.fields if f.name != partition_col])
    for day in days:
        spark.createDataFrame([], columns).write.mode("overwrite").parquet(
            f"{path}/{partition_col}={day}")


PROGRESS_SCHEMA = T.StructType([T.StructField("unit", T.StringType())])


def done_units(spark: SparkSession, progress_path: str) -> set[str]:
    """Units of work recorded as finished under ``progress_path`` (empty when none)."""
    try:
        rows = spark.read.schema(PROGRESS_SCHEMA).parquet(progress_path).distinct().collect()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return set()
        raise
    return {r.unit for r in rows}


def mark_done(spark: SparkSession, progress_path: str, units: list[str]) -> None:
    """Record units as finished; written only after their output is committed."""
    spark.createDataFrame([(u,) for u in units], PROGRESS_SCHEMA).coalesce(1) \
         .write.mode("append").parquet(progress_path)

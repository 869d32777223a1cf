"""Kept per-user tables updated by merging batches of events: first appearance per service
and the latest profile. Both merges are idempotent and order-free (minimum / latest over
rows), so re-merging a batch, merging days out of order or merging late rows gives the same
table as one pass over all rows.

Each merge writes a complete new version folder and never touches the previous one; a
reader always takes the newest complete version, so a merge that stops half-way leaves the
table as it was.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FIRST_SEEN_SCHEMA = T.StructType([
    T.StructField("service", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("first_time", T.TimestampType()),
    T.StructField("first_date", T.DateType()),
])

PROFILE_ATTRS = ["gender", "age", "os", "source", "country", "city", "exp_group"]
PROFILE_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("first_seen", T.TimestampType()),
    T.StructField("last_seen", T.TimestampType()),
    T.StructField("gender", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("os", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("exp_group", T.IntegerType()),
])

_VERSIONS = "versions"
_COMMITS = "commits"


def _read_commits(spark: SparkSession, path: str) -> list[str]:
    try:
        rows = spark.read.schema("version string, seq long").parquet(f"{path}/{_COMMITS}").collect()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return []
        raise
    return [r.version for r in sorted(rows, key=lambda r: r.seq)]


def current(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """Newest committed version of a kept table, or None when nothing was committed yet."""
    commits = _read_commits(spark, path)
    if not commits:
        return None
    return spark.read.schema(schema).parquet(f"{path}/{_VERSIONS}/{commits[-1]}")


def commit(spark: SparkSession, path: str, df: DataFrame) -> DataFrame:
    """Write ``df`` as a new version, then record it; returns the committed version."""
    version = uuid.uuid4().hex
    target = f"{path}/{_VERSIONS}/{version}"
    df.write.mode("errorifexists").parquet(target)
    seq = len(_read_commits(spark, path))
    spark.createDataFrame([(version, seq)], "version string, seq long").coalesce(1) \
         .write.mode("append").parquet(f"{path}/{_COMMITS}")
    return spark.read.schema(df.schema).parquet(target)


def first_seen_rows(feed: DataFrame | None, messages: DataFrame | None) -> DataFrame:
    """Per (service, user) earliest time in the given events (receivers do not count)."""
    parts = []
    if feed is not None:
        parts.append(feed.select(F.lit("feed").alias("service"), "user_id", "time"))
    if messages is not None:
        parts.append(messages.select(F.lit("messenger").alias("service"), "user_id", "time"))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return (rows.filter(F.col("user_id").isNotNull() & F.col("time").isNotNull())
                .groupBy("service", "user_id").agg(F.min("time").alias("first_time")))


def merge_first_seen(spark: SparkSession, path: str, feed: DataFrame | None,
                     messages: DataFrame | None) -> DataFrame:
    """Merge a batch of events into the kept first-seen table (earlier time wins)."""
    batch = first_seen_rows(feed, messages)
    old = current(spark, path, FIRST_SEEN_SCHEMA)
    if old is not None:
        batch = batch.unionByName(old.select("service", "user_id", "first_time"))
    merged = (batch.groupBy("service", "user_id").agg(F.min("first_time").alias("first_time"))
                   .withColumn("first_date", F.to_date("first_time")))
    return commit(spark, path, merged.select(*[f.name for f in FIRST_SEEN_SCHEMA.fields]))


def _latest_non_null(col: str) -> Column:
    """Among candidate rows of a user: the smallest non-null value at the latest time."""
    key = F.struct((-F.unix_micros("time")).alias("k"), F.col(col).isNull().alias("n"), F.col(col).alias("v"))
    return F.min(key).getField("v").alias(col)


def profile_candidates(feed: DataFrame | None, messages: DataFrame | None) -> DataFrame:
    """Own events as candidate profile rows (feed rows and sent messages)."""
    cols = ["user_id", "time", *PROFILE_ATTRS]
    parts = [df.select(*cols) for df in (feed, messages) if df is not None]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    rows = rows.filter(F.col("user_id").isNotNull() & F.col("time").isNotNull())
    return rows.withColumn("first_time", F.col("time"))


def merge_profiles(spark: SparkSession, path: str, feed: DataFrame | None,
                   messages: DataFrame | None) -> DataFrame:
    """Merge a batch of own events into the kept profile table.

    Events are first hash-aggregated to one row per user and set of attributes. Each attribute is
    then the minimum of (-time, is null, value) over a user's few sets, i.e. the smallest non-null
    value at the latest time. A kept row is a candidate at its last_seen time, so merging is
    associative and repeat-safe.
    """
    cand = profile_candidates(feed, messages)
    old = current(spark, path, PROFILE_SCHEMA)
    if old is not None:
        cand = cand.unionByName(old.select(
            "user_id", F.col("last_seen").alias("time"), *PROFILE_ATTRS,
            F.col("first_seen").alias("first_time")))
    sets = cand.groupBy("user_id", *PROFILE_ATTRS).agg(
        F.min("first_time").alias("first_time"), F.max("time").alias("time"))
    merged = sets.groupBy("user_id").agg(
        F.min("first_time").alias("first_seen"), F.max("time").alias("last_seen"),
        *[_latest_non_null(c) for c in PROFILE_ATTRS])
    return commit(spark, path, merged.select(*[f.name for f in PROFILE_SCHEMA.fields]))

"""Validated ingest of raw event files into clean tables partitioned by ``event_date``.

A row is rejected (quarantined with a reason) when a required column is null or, for feed
actions, when the action is not exactly 'view' or 'like'. Good rows identical in every
column collapse to one (at-least-once delivery repeats them). Stored values are kept as they
are: no trimming or case folding. New rows are merged into the days they touch, so files can be
ingested one by one, in any order and more than once, with the same result.
"""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulseboard.functions.metrics import LIKE, VIEW
from pulseboard.functions.time import utc_date
from pulseboard.sources.sinks import done_units, mark_done, merge_partitions, read_if_there
from pulseboard.sources.tables import FEED_SCHEMA, MESSAGE_SCHEMA

VALID_ACTIONS = [VIEW, LIKE]


def feed_reject_reason() -> Column:
    """Why a feed row is rejected, or null when it is good."""
    return (F.when(F.col("user_id").isNull(), F.lit("null_user_id"))
             .when(F.col("time").isNull(), F.lit("null_time"))
             .when(F.col("action").isNull() | ~F.col("action").isin(*VALID_ACTIONS), F.lit("unknown_action")))


def message_reject_reason() -> Column:
    """Why a message row is rejected, or null when it is good (messages to oneself are kept)."""
    return (F.when(F.col("user_id").isNull(), F.lit("null_user_id"))
             .when(F.col("reciever_id").isNull(), F.lit("null_reciever_id"))
             .when(F.col("time").isNull(), F.lit("null_time")))


@dataclass(frozen=True)
class IngestSpec:
    name: str
    schema: T.StructType
    reason: callable


FEED_INGEST = IngestSpec("feed_actions", FEED_SCHEMA, feed_reject_reason)
MESSAGE_INGEST = IngestSpec("message_actions", MESSAGE_SCHEMA, message_reject_reason)


def clean_schema(spec: IngestSpec) -> T.StructType:
    return T.StructType(list(spec.schema.fields) + [T.StructField("event_date", T.DateType())])


def quarantine_schema(spec: IngestSpec) -> T.StructType:
    return T.StructType(list(spec.schema.fields) + [T.StructField("reason", T.StringType()),
                                                    T.StructField("event_date", T.DateType())])


def split_rows(raw: DataFrame, spec: IngestSpec) -> tuple[DataFrame, DataFrame]:
    """(good rows, distinct, with event_date; bad rows with a reason)."""
    cols = [f.name for f in spec.schema.fields]
    tagged = raw.select(*cols).withColumn("reason", spec.reason())
    good = (tagged.filter(F.col("reason").isNull()).select(*cols).dropDuplicates(cols)
                  .withColumn("event_date", utc_date("time")))
    bad = tagged.filter(F.col("reason").isNotNull()).withColumn("event_date", utc_date("time"))
    return good, bad


def ingest(raw: DataFrame, spec: IngestSpec, target: str, quarantine: str) -> DataFrame:
    """Validate, collapse repeats and write ``raw`` into ``target`` (good) and ``quarantine``
    (bad, with reason); returns the clean rows read back from ``target``."""
    good, bad = split_rows(raw, spec)
    merge_partitions(good, target)
    merge_partitions(bad, quarantine)
    return read_clean(raw.sparkSession, target, spec)


def ingest_new_files(raw: DataFrame, spec: IngestSpec, target: str, quarantine: str,
                     progress: str) -> DataFrame:
    """Ingest the files behind ``raw`` that ``progress`` does not list yet; returns all clean rows.

    A file is known by its path, time of change and length, so one that was replaced is read again.
    """
    spark = raw.sparkSession
    done, fresh = done_units(spark, progress), {}
    paths = [unquote(path) for path in raw.inputFiles()]  # listed without reading any event
    files = spark.read.format("binaryFile").load(paths).drop("content").collect() if paths else []
    for file in files:
        unit = f"{file.path} {file.modificationTime.timestamp()} {file.length}"
        if unit not in done:
            fresh[unit] = unquote(file.path)
    if fresh:
        ingest(spark.read.schema(spec.schema).parquet(*sorted(fresh.values())), spec, target,
               quarantine)
        mark_done(spark, progress, sorted(fresh))
    return read_clean(spark, target, spec)


def read_clean(spark: SparkSession, target: str, spec: IngestSpec) -> DataFrame:
    """The clean rows ingested so far; none before the first good row."""
    return read_if_there(spark, target, clean_schema(spec))


def read_quarantine(spark: SparkSession, quarantine: str, spec: IngestSpec) -> DataFrame:
    return read_if_there(spark, quarantine, quarantine_schema(spec))

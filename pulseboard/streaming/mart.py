"""Incremental activity mart: new event files are appended to a raw store and only the days
their rows touch are recomputed and rewritten in the mart.

Both event tables are streamed into one union stream; each micro-batch

1. writes its rows into the raw store in one pass, partitioned by (table, event_date, batch id)
   with dynamic partition overwrite - a replayed batch replaces exactly its own partitions;
2. takes the days it touched from the names of the folders it wrote;
3. recomputes those days of the mart from the raw store, listing only the folders of those
   days, and overwrites just those mart partitions.

Late rows land in their own day and trigger its recomputation; untouched days keep their
rows. Progress is the stream checkpoint, so a restart resumes after the last committed batch.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.functions.time import utc_date
from pulseboard.plans.mart import daily_mart_rows, read_mart, write_mart
from pulseboard.sources.tables import FEED_SCHEMA, MESSAGE_SCHEMA

_ALL_COLUMNS = list(dict.fromkeys([f.name for f in FEED_SCHEMA.fields] + [f.name for f in MESSAGE_SCHEMA.fields]))


def _widen(df: DataFrame, table: str) -> DataFrame:
    present = set(df.columns)
    types = {f.name: f.dataType for f in list(FEED_SCHEMA.fields) + list(MESSAGE_SCHEMA.fields)}
    cols = [F.col(c) if c in present else F.lit(None).cast(types[c]).alias(c) for c in _ALL_COLUMNS]
    return df.select(F.lit(table).alias("_table"), *cols)


def union_stream(feed_stream: DataFrame, message_stream: DataFrame) -> DataFrame:
    """Both event streams as one, tagged by table, with the union of their columns."""
    return _widen(feed_stream, "feed_actions").unionByName(_widen(message_stream, "message_actions"))


def mart_batch_sink(store: str, mart_target: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.withColumn("event_date", utc_date("time")).withColumn("batch_id", F.lit(batch_id).cast("long"))
        # rebalanced by table and day: a batch adds a few files per day it touches to the store
        (rows.hint("rebalance", "_table", "event_date")
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("_table", "event_date", "batch_id").parquet(f"{store}/raw"))
        days = _days_written(spark, store, batch_id)
        if not days:
            return
        feed = _read_raw(spark, store, "feed_actions", FEED_SCHEMA, days)
        msgs = _read_raw(spark, store, "message_actions", MESSAGE_SCHEMA, days)
        fresh = daily_mart_rows(feed, msgs, min(days), max(days)).filter(F.col("event_date").isin(*days))
        write_mart(fresh, mart_target, days)
    return handle


def _days_written(spark: SparkSession, store: str, batch_id: int) -> list[dt.date]:
    """Days of which the raw store has rows of batch ``batch_id``; no file is opened."""
    written = _read_files(spark, f"{store}/raw/_table=*/event_date=*/batch_id={batch_id}", FEED_SCHEMA)
    days = {d for path in written.inputFiles() for d in re.findall(r"/event_date=([\d-]+)/batch_id=", path)}
    return sorted(map(dt.date.fromisoformat, days))


def _read_raw(spark: SparkSession, store: str, table: str, schema, days) -> DataFrame:
    """Rows of ``days`` from the raw store; only those day folders are listed, not the whole
    history. Older stores have folders named by the table alone, which are read too."""
    names = ",".join(d.isoformat() for d in days)
    return _read_files(spark, f"{store}/raw/{{_table={table},{table}}}/event_date={{{names}}}/batch_id=*", schema)


def _read_files(spark: SparkSession, folders: str, schema) -> DataFrame:
    """Rows in the folders that fit a pattern; none if there is no such folder."""
    try:
        return spark.read.schema(schema).parquet(folders)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def daily_mart_incremental(feed_stream: DataFrame, message_stream: DataFrame, store: str,
                           mart_target: str, checkpoint: str) -> DataFrame:
    """Process what has landed, updating only touched days, and return the mart table."""
    spark = feed_stream.sparkSession
    q = (union_stream(feed_stream, message_stream).writeStream
         .foreachBatch(mart_batch_sink(store, mart_target))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return read_mart(spark, mart_target)

"""Streaming 15-minute feed metrics of closed slots, and the rows too late to count.

A slot is emitted once, when the event-time watermark (latest time seen minus ``delay``)
passes its end; late rows up to ``delay`` behind the newest time still count in their slot.
Output goes to a parquet file sink whose commit log, with the query checkpoint, makes each
slot appear exactly once across stops and restarts.

Exact distinct users run as two chained stateful aggregations: first per (slot, user), whose
state rows spread over the shuffle partitions by key, then per slot over the finished
(slot, user) rows. No slot's user set is ever gathered into one state row, so a slot holding
a large share of all rows does not grow one row that each batch rewrites. The approximate form
keeps one compact HyperLogLog sketch per slot (sparse while the slot is small), for very busy
slots where even the per-user state is too large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulseboard.functions.metrics import likes, ratio, views

DELAY = "49 hours"
SLOT = "15 minutes"

SLOT_SCHEMA = T.StructType([
    T.StructField("ts", T.TimestampType()),
    T.StructField("users_feed", T.LongType()),
    T.StructField("views", T.LongType()),
    T.StructField("likes", T.LongType()),
    T.StructField("ctr", T.DoubleType()),
])


def closed_slot_metrics(stream: DataFrame, delay: str = DELAY, approx: bool = False,
                        lg_k: int = 14) -> DataFrame:
    """Streaming aggregation of users, views, likes and ctr per closed 15-minute slot.

    ``lg_k`` is the log2 of the sketch's register count in the approximate form; 14 gives a
    relative standard error of about 0.8 %.
    """
    timed = stream.withWatermark("time", delay)
    if approx:
        agg = (timed.groupBy(F.window("time", SLOT).alias("slot"))
                    .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).alias("users_feed"),
                         views().alias("views"), likes().alias("likes")))
    else:
        # The first aggregation emits a (slot, user) row once the watermark closes the slot;
        # the second, keyed by the same slot window, counts those rows and sums their actions.
        per_user = (timed.groupBy(F.window("time", SLOT).alias("slot"), "user_id")
                         .agg(views().alias("user_views"), likes().alias("user_likes")))
        agg = (per_user.groupBy("slot")
                       .agg(F.count("*").alias("users_feed"), F.sum("user_views").alias("views"),
                            F.sum("user_likes").alias("likes")))
    return agg.select(F.col("slot.start").alias("ts"), F.col("users_feed").cast("long"),
                      F.col("views").cast("long"), F.col("likes").cast("long"),
                      ratio("likes", "views").alias("ctr"))


def run_to_table(df: DataFrame, output: str, checkpoint: str, available_now: bool = True,
                 timeout_s: int | None = None):
    """Append a streaming frame to a parquet table; with ``available_now`` process what has
    landed and stop. Returns the finished (or running) query."""
    writer = (df.writeStream.outputMode("append").format("parquet")
                .option("path", output).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination(timeout_s)
    return query


def stream_slot_metrics(stream: DataFrame, output: str, checkpoint: str, delay: str = DELAY,
                        approx: bool = False) -> DataFrame:
    """Run the closed-slot stream over what has landed and return the slot table."""
    spark = stream.sparkSession
    run_to_table(closed_slot_metrics(stream, delay, approx), output, checkpoint)
    return spark.read.schema(SLOT_SCHEMA).parquet(output)


LATE_SCHEMA_EXTRA = [T.StructField("batch_id", T.LongType()),
                     T.StructField("watermark", T.TimestampType())]


def late_row_sink(output: str, delay_seconds: int):
    """A foreachBatch function that keeps aside rows older than the watermark of the batch.

    The watermark of a batch is the latest event time of all earlier batches minus the delay,
    the same rule the slot aggregation uses to drop rows. Each batch writes its late rows, their count and
    its maximum time into folders named by batch id with overwrite, so a replayed batch
    replaces its own output instead of adding to it.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen_path = f"{output}/seen"
        try:
            seen = (spark.read.schema("max_time timestamp, batch_id long").parquet(seen_path)
                    .filter(F.col("batch_id") < batch_id).agg(F.max("max_time")).collect()[0][0])
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
            seen = None
        rows = batch.persist()
        try:
            # the batch id is the folder name (a partition value), not a column of the files
            if seen is not None:
                mark = F.lit(seen) - F.expr(f"INTERVAL {int(delay_seconds)} SECONDS")
                late = rows.filter(F.col("time") < mark).withColumn("watermark", mark)
            else:
                late = rows.limit(0).withColumn("watermark", F.lit(None).cast("timestamp"))
            late.write.mode("overwrite").parquet(f"{output}/late/batch_id={batch_id}")
            counted = late.agg(F.count("*").alias("late_rows"), F.max("watermark").alias("watermark"))
            counted.write.mode("overwrite").parquet(f"{output}/counts/batch_id={batch_id}")
            top = rows.agg(F.max("time").alias("max_time"))
            top.coalesce(1).write.mode("overwrite").parquet(f"{seen_path}/batch_id={batch_id}")
        finally:
            rows.unpersist()
    return handle


def stream_late_rows(stream: DataFrame, output: str, checkpoint: str,
                     delay_seconds: int = 49 * 3600) -> DataFrame:
    """Keep aside and return the rows that arrive more than the delay behind the newest time."""
    spark = stream.sparkSession
    q = (stream.writeStream.foreachBatch(late_row_sink(output, delay_seconds))
               .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    schema = T.StructType([f for f in stream.schema.fields if f.name != "batch_id"] + LATE_SCHEMA_EXTRA)
    return spark.read.schema(schema).option("basePath", f"{output}/late").parquet(f"{output}/late")


def read_late_counts(spark: SparkSession, output: str) -> DataFrame:
    """Late rows of each batch, and the watermark that they were late for."""
    return (spark.read.schema("batch_id long, late_rows long, watermark timestamp")
            .option("basePath", f"{output}/counts").parquet(f"{output}/counts"))


# DuckDB statement of the final closed-slot table: every slot ending at or before the latest
# time minus the 49-hour delay.
STREAM_SLOT_METRICS_SQL = """
SELECT time_bucket(INTERVAL 15 MINUTE, CAST(time AS TIMESTAMP)) AS ts,
       count(DISTINCT user_id) AS users_feed,
       count(*) FILTER (WHERE action = 'view') AS views,
       count(*) FILTER (WHERE action = 'like') AS likes,
       CAST(count(*) FILTER (WHERE action = 'like') AS DOUBLE) / nullif(count(*) FILTER (WHERE action = 'view'), 0) AS ctr
FROM feed_actions
GROUP BY 1
HAVING time_bucket(INTERVAL 15 MINUTE, CAST(time AS TIMESTAMP)) + INTERVAL 15 MINUTE
       <= (SELECT max(CAST(time AS TIMESTAMP)) FROM feed_actions) - INTERVAL 49 HOUR
"""

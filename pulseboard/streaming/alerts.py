"""Streaming alert job: closed slots are upserted into a slot table, and after each batch the
newly closed slots are judged against rolling bounds, writing alerts keyed by (metric, ts).

Each micro-batch writes its slots and its judgements into folders named by batch id with
overwrite, so a batch replayed after a failure replaces its own output. The judgement reads
the slots before the batch that quartiles and smoothing need, however long ago they were,
and uses only slots up to each judged one, as ``alerts_backtest`` does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulseboard.plans.anomaly import PREVIOUS_SLOTS, SMOOTH, judge_trailing
from pulseboard.streaming.slots import DELAY, SLOT_SCHEMA, closed_slot_metrics

TRAILING = PREVIOUS_SLOTS + SMOOTH  # slots before a judged one that its bounds can depend on

ALERT_SCHEMA = T.StructType([
    T.StructField("metric", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("up", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("is_alert", T.BooleanType()),
])


def alert_sink(output: str, trailing: int = TRAILING):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = batch.select(*[f.name for f in SLOT_SCHEMA.fields]).persist()
        try:
            bounds = new.agg(F.min("ts"), F.max("ts")).collect()[0]
            if bounds[0] is None:
                return
            new.write.mode("overwrite").parquet(f"{output}/slots/batch_id={batch_id}")
            slots = spark.read.schema(SLOT_SCHEMA).parquet(f"{output}/slots")
            # the judged range plus the trailing slots its bounds need
            before = slots.filter(F.col("ts") < F.lit(bounds[0])).orderBy(F.desc("ts")).limit(trailing)
            since = before.agg(F.min("ts")).first()[0] or bounds[0]
            context = slots.filter(F.col("ts").between(F.lit(since), F.lit(bounds[1])))
            judged = judge_trailing(context)
            fresh = judged.join(new.select("ts"), "ts", "left_semi")
            fresh.select(*[f.name for f in ALERT_SCHEMA.fields]).write.mode("overwrite") \
                 .parquet(f"{output}/alerts/batch_id={batch_id}")
        finally:
            new.unpersist()
    return handle


def stream_alerts(stream: DataFrame, output: str, checkpoint: str, delay: str = DELAY) -> DataFrame:
    """Run the alert stream over what has landed and return every judged (metric, slot)."""
    spark: SparkSession = stream.sparkSession
    q = (closed_slot_metrics(stream, delay).writeStream.outputMode("append")
         .foreachBatch(alert_sink(output)).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    try:
        return spark.read.schema(ALERT_SCHEMA).parquet(f"{output}/alerts")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], ALERT_SCHEMA)
        raise

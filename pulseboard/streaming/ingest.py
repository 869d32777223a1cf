"""Continuous ingest of feed action files with validation and collapse of repeated rows.

Two queries share the source: good rows go through a watermarked de-duplication (a copy
arriving up to the delay later is still recognised, and state is dropped once the watermark
passes) into a table partitioned by ``event_date``; rejected rows go with their reason to a
quarantine table. Both use parquet file sinks with their own checkpoints, so a stop at any
point followed by a restart neither loses nor repeats a row.

No row waits for the watermark, so neither query runs a further batch without data after each one
with data: the state that a batch has made obsolete is dropped while the next one is worked on.
"""

from __future__ import annotations

from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.functions.time import utc_date
from pulseboard.sources.ingest import FEED_INGEST, IngestSpec, clean_schema, quarantine_schema

DELAY = "49 hours"
EMPTY_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"


@dataclass(frozen=True)
class StreamIngestPaths:
    clean: str
    quarantine: str
    checkpoint: str


@contextmanager
def only_batches_with_data(spark: SparkSession):
    """Streams started inside run no batches without data; others keep the session's setting."""
    before = spark.conf.get(EMPTY_BATCHES)
    spark.conf.set(EMPTY_BATCHES, "false")
    try:
        yield
    finally:
        spark.conf.set(EMPTY_BATCHES, before)


def start_ingest(stream: DataFrame, paths: StreamIngestPaths, spec: IngestSpec = FEED_INGEST,
                 delay: str = DELAY, available_now: bool = True):
    """Start both queries; returns (clean query, quarantine query)."""
    cols = [f.name for f in spec.schema.fields]
    tagged = stream.select(*cols).withColumn("reason", spec.reason())
    good = (tagged.filter(F.col("reason").isNull()).select(*cols)
                  .withWatermark("time", delay)
                  .dropDuplicates(cols)
                  .withColumn("event_date", utc_date("time")))
    bad = tagged.filter(F.col("reason").isNotNull()).withColumn("event_date", utc_date("time"))

    def sink(df, path, name):
        w = (df.writeStream.outputMode("append").format("parquet").partitionBy("event_date")
               .option("path", path).option("checkpointLocation", f"{paths.checkpoint}/{name}"))
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
        return w.start()

    with only_batches_with_data(stream.sparkSession):
        return sink(good, paths.clean, "clean"), sink(bad, paths.quarantine, "quarantine")


def stream_ingest(stream: DataFrame, paths: StreamIngestPaths, spec: IngestSpec = FEED_INGEST,
                  delay: str = DELAY) -> DataFrame:
    """Ingest what has landed, stop, and return the clean table."""
    spark = stream.sparkSession
    for q in start_ingest(stream, paths, spec, delay, available_now=True):
        q.awaitTermination()
    schema = clean_schema(spec)
    return spark.read.schema(schema).parquet(paths.clean).select(*[f.name for f in schema.fields])


def read_stream_quarantine(spark, paths: StreamIngestPaths, spec: IngestSpec = FEED_INGEST) -> DataFrame:
    schema = quarantine_schema(spec)
    return spark.read.schema(schema).parquet(paths.quarantine).select(*[f.name for f in schema.fields])

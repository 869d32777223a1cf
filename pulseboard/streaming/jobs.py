"""Runnable streaming jobs: each processes the files that have landed (``availableNow``)
into tables under a run folder and returns the resulting table. Run again with the same
folder to resume from the saved progress."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulseboard.session import new_run_dir
from pulseboard.streaming import alerts, ingest, mart, slots
from pulseboard.streaming.sources import read_stream


def run_stream_slot_metrics(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    base = run_dir or new_run_dir(spark, "stream_slot_metrics")
    return slots.stream_slot_metrics(read_stream(spark, tables_dir, "feed_actions"),
                                     f"{base}/out", f"{base}/checkpoint")


def run_stream_slot_metrics_approx(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    base = run_dir or new_run_dir(spark, "stream_slot_metrics_approx")
    return slots.stream_slot_metrics(read_stream(spark, tables_dir, "feed_actions"),
                                     f"{base}/out", f"{base}/checkpoint", approx=True)


def run_stream_late_rows(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    base = run_dir or new_run_dir(spark, "stream_late_rows")
    return slots.stream_late_rows(read_stream(spark, tables_dir, "feed_actions"),
                                  f"{base}/out", f"{base}/checkpoint")


def run_stream_alerts(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    base = run_dir or new_run_dir(spark, "stream_alerts")
    return alerts.stream_alerts(read_stream(spark, tables_dir, "feed_actions"),
                                f"{base}/out", f"{base}/checkpoint")


def run_stream_ingest_feed_actions(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    base = run_dir or new_run_dir(spark, "stream_ingest_feed_actions")
    paths = ingest.StreamIngestPaths(f"{base}/clean", f"{base}/quarantine", f"{base}/checkpoint")
    return ingest.stream_ingest(read_stream(spark, tables_dir, "feed_actions"), paths)


def run_daily_mart_incremental(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    base = run_dir or new_run_dir(spark, "daily_mart_incremental")
    return mart.daily_mart_incremental(read_stream(spark, tables_dir, "feed_actions"),
                                       read_stream(spark, tables_dir, "message_actions"),
                                       f"{base}/store", f"{base}/mart", f"{base}/checkpoint")

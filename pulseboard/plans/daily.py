"""The daily run: ingest the event tables, write yesterday's mart and build both reports.

Only files that no earlier run has ingested are read. Reports and the mart are computed from the validated, de-duplicated tables the ingest step
writes (a repeated delivery of an event counts once here, unlike the jobs that read the raw
tables directly). Every write merges into or replaces whole days, so a retried run is harmless.
The rows behind the charts of both reports are written beside the mart, by day of the report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.functions.time import yesterday
from pulseboard.plans import app, feed, mart
from pulseboard.plans.defaults import DAILY_AS_OF
from pulseboard.session import new_run_dir
from pulseboard.sources import ingest as ing
from pulseboard.sources.sinks import overwrite_partitions
from pulseboard.sources.tables import load


def daily_run(spark: SparkSession, tables_dir: str, work_dir: str, as_of=DAILY_AS_OF) -> DataFrame:
    """Run the day and return the delivered messages: (report, day, text)."""
    raw = load(spark, tables_dir)
    clean_feed, clean_msgs = (
        ing.ingest_new_files(table, spec, f"{work_dir}/{spec.name}",
                             f"{work_dir}/quarantine/{spec.name}", f"{work_dir}/progress/{spec.name}")
        for table, spec in ((raw.feed, ing.FEED_INGEST), (raw.messages, ing.MESSAGE_INGEST)))
    f = clean_feed.drop("event_date")
    m = clean_msgs.drop("event_date")
    mart.write_mart(mart.daily_mart(f, m, as_of), f"{work_dir}/mart", [yesterday(as_of)])
    series = app.report_series(f, m, as_of).withColumn("report_day", F.lit(yesterday(as_of)))
    overwrite_partitions(series, f"{work_dir}/report_series", "report_day")
    feed_msg = feed.feed_report(f, as_of).message.select(F.lit("feed").alias("report"), "day", "text")
    app_msg = app.app_report(f, m, as_of).message.select(F.lit("app").alias("report"), "day", "text")
    return feed_msg.unionByName(app_msg)


def run_daily(spark: SparkSession, tables_dir: str, as_of=DAILY_AS_OF, work_dir: str | None = None) -> DataFrame:
    return daily_run(spark, tables_dir, work_dir or new_run_dir(spark, "daily_run"), as_of)


def mart_day(spark: SparkSession, work_dir: str, as_of=DAILY_AS_OF) -> DataFrame:
    """The mart rows the daily run wrote for yesterday."""
    return mart.read_mart(spark, f"{work_dir}/mart").filter(F.col("event_date") == F.lit(yesterday(as_of)))

"""Feed key metrics: yesterday's snapshot, the seven-day trend, full history, the delivered
text report and the intraday 15-minute dashboard.

All of them are one scan of ``feed_actions`` with a literal time range (pushed to parquet)
and a partial + final hash aggregation; distinct users are counted exactly. Only the
aggregated rows (one per day or slot) ever leave the executors.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.functions import text
from pulseboard.functions.metrics import feed_measures, ratio, views
from pulseboard.functions.time import (in_days, in_range, parse_as_of, slot_floor, slot_start,
                                       today, utc_date, yesterday)
from pulseboard.plans.defaults import DAILY_AS_OF, LIVE_AS_OF
from pulseboard.session import new_run_dir
from pulseboard.sources.tables import load


def daily_feed_metrics(feed: DataFrame) -> DataFrame:
    """Per UTC day with rows: dau, likes, views, ctr (null when no views)."""
    return (feed.groupBy(utc_date("time").alias("day"))
                .agg(*feed_measures())
                .withColumn("ctr", ratio("likes", "views")))


def feed_snapshot(feed: DataFrame, as_of) -> DataFrame:
    """One row for yesterday: dau, likes, views, ctr; zeros and a null ctr when the day is empty."""
    d = yesterday(as_of)
    agg = feed.filter(in_days("time", d, d)).agg(*feed_measures())
    return agg.select(F.lit(d).alias("day"), "dau", "likes", "views",
                      ratio("likes", "views").alias("ctr"))


def feed_trend(feed: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Key feed metrics for each of the last ``days`` days ending yesterday (days with rows)."""
    d = yesterday(as_of)
    first = d - dt.timedelta(days=days - 1)
    return (daily_feed_metrics(feed.filter(in_days("time", first, d)))
            .select("day", "dau", "likes", "views", "ctr"))


def feed_history(feed: DataFrame) -> DataFrame:
    """Key feed metrics for every day of data."""
    return daily_feed_metrics(feed).select("day", "dau", "views", "likes", "ctr")


def feed_report_text(snapshot: DataFrame) -> DataFrame:
    """The report message of a snapshot row: header with the day, then one line per metric."""
    ctr_text = F.coalesce(text.short2("ctr"), F.lit("-"))
    body = F.concat(
        F.lit("Main news feed data for "), text.day_text("day"), F.lit(":\n"),
        F.lit("DAU "), text.integer_text("dau"), F.lit("\n"),
        F.lit("views "), text.integer_text("views"), F.lit("\n"),
        F.lit("likes "), text.integer_text("likes"), F.lit("\n"),
        F.lit("CTR "), ctr_text)
    return snapshot.select("day", body.alias("text"))


@dataclass(frozen=True)
class FeedReport:
    """The delivered feed report: the message row and the trend rows behind its charts."""

    message: DataFrame
    trend: DataFrame


def feed_report(feed: DataFrame, as_of) -> FeedReport:
    """Yesterday's feed report text and its seven-day chart series."""
    return FeedReport(feed_report_text(feed_snapshot(feed, as_of)), feed_trend(feed, as_of))


def feed_intraday(feed: DataFrame, as_of) -> DataFrame:
    """15-minute users, views, likes and ctr of the current day up to the current slot, with
    the views of the same slot one day and one week earlier (0 when absent).

    The three days are read in one scan; the comparison columns are equi-joins of the
    per-slot aggregates, which hold at most 96 rows per day whatever the data volume.
    """
    t = today(as_of)
    now = parse_as_of(as_of)
    # The slot that starts at the very instant of the run has not begun to fill.
    end = slot_floor(now - dt.timedelta(microseconds=1)) + dt.timedelta(minutes=15)
    start = dt.datetime(t.year, t.month, t.day, tzinfo=dt.timezone.utc)
    week_ago = start - dt.timedelta(days=7)
    day_ago = start - dt.timedelta(days=1)
    ranges = (in_range("time", week_ago, week_ago + (end - start))
              | in_range("time", day_ago, day_ago + (end - start))
              | in_range("time", start, end))
    slots = (feed.filter(ranges)
                 .groupBy(slot_start("time").alias("ts"))
                 .agg(F.count_distinct("user_id").alias("users"),
                      views().alias("views"),
                      F.count(F.when(F.col("action") == "like", 1)).alias("likes")))
    current = slots.filter(F.col("ts") >= F.lit(start))
    earlier = slots.select(F.col("ts").alias("prev_ts"), F.col("views").alias("prev_views"))
    day_before = earlier.select(F.col("prev_ts").alias("ts_d"), F.col("prev_views").alias("views_day_before"))
    week_before = earlier.select(F.col("prev_ts").alias("ts_w"), F.col("prev_views").alias("views_week_before"))
    joined = (current
              .join(day_before, F.col("ts_d") == F.col("ts") - F.expr("INTERVAL 1 DAY"), "left")
              .join(week_before, F.col("ts_w") == F.col("ts") - F.expr("INTERVAL 7 DAYS"), "left"))
    return joined.select(
        "ts", F.date_format("ts", "HH:mm").alias("hm"), "users", "views", "likes",
        ratio("likes", "views").alias("ctr"),
        F.coalesce("views_day_before", F.lit(0)).cast("long").alias("views_day_before"),
        F.coalesce("views_week_before", F.lit(0)).cast("long").alias("views_week_before"))


# ---------------------------------------------------------------- entry points

def run_feed_snapshot(spark: SparkSession, tables_dir: str, as_of=DAILY_AS_OF) -> DataFrame:
    return feed_snapshot(load(spark, tables_dir).feed, as_of)


def run_feed_trend(spark: SparkSession, tables_dir: str, as_of=DAILY_AS_OF) -> DataFrame:
    return feed_trend(load(spark, tables_dir).feed, as_of)


def run_feed_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_history(load(spark, tables_dir).feed)


def run_feed_report(spark: SparkSession, tables_dir: str, as_of=DAILY_AS_OF,
                    chart: str | None = None) -> DataFrame:
    """The report message; the rows of its charts are written to the folder ``chart``."""
    report = feed_report(load(spark, tables_dir).feed, as_of)
    report.trend.write.mode("overwrite").parquet(chart or new_run_dir(spark, "feed_report"))
    return report.message


def run_feed_intraday(spark: SparkSession, tables_dir: str, as_of=LIVE_AS_OF) -> DataFrame:
    return feed_intraday(load(spark, tables_dir).feed, as_of)


# ---------------------------------------------------------------- DuckDB statements of the same jobs
# (default parameters; views feed_actions / message_actions over the same files; session in UTC)

FEED_SNAPSHOT_SQL = """
SELECT DATE '2024-06-09' AS day,
       count(DISTINCT user_id) AS dau,
       count(*) FILTER (WHERE action = 'like') AS likes,
       count(*) FILTER (WHERE action = 'view') AS views,
       CAST(count(*) FILTER (WHERE action = 'like') AS DOUBLE)
         / nullif(count(*) FILTER (WHERE action = 'view'), 0) AS ctr
FROM feed_actions
WHERE CAST(time AS DATE) = DATE '2024-06-09'
"""

FEED_TREND_SQL = """
SELECT CAST(time AS DATE) AS day,
       count(DISTINCT user_id) AS dau,
       count(*) FILTER (WHERE action = 'like') AS likes,
       count(*) FILTER (WHERE action = 'view') AS views,
       CAST(count(*) FILTER (WHERE action = 'like') AS DOUBLE)
         / nullif(count(*) FILTER (WHERE action = 'view'), 0) AS ctr
FROM feed_actions
WHERE CAST(time AS DATE) BETWEEN DATE '2024-06-03' AND DATE '2024-06-09'
GROUP BY 1
"""

FEED_HISTORY_SQL = """
SELECT CAST(time AS DATE) AS day,
       count(DISTINCT user_id) AS dau,
       count(*) FILTER (WHERE action = 'view') AS views,
       count(*) FILTER (WHERE action = 'like') AS likes,
       CAST(count(*) FILTER (WHERE action = 'like') AS DOUBLE)
         / nullif(count(*) FILTER (WHERE action = 'view'), 0) AS ctr
FROM feed_actions
GROUP BY 1
"""

FEED_REPORT_SQL = """
WITH s AS (
  SELECT count(DISTINCT user_id) AS dau,
         count(*) FILTER (WHERE action = 'like') AS likes,
         count(*) FILTER (WHERE action = 'view') AS views
  FROM feed_actions WHERE CAST(time AS DATE) = DATE '2024-06-09')
SELECT DATE '2024-06-09' AS day,
       'Main news feed data for 09.06.2024:' || chr(10) || 'DAU ' || dau || chr(10) || 'views ' || views
       || chr(10) || 'likes ' || likes || chr(10) || 'CTR '
       || coalesce(regexp_replace(printf('%.2f', CAST(likes AS DOUBLE) / nullif(views, 0)), '\\.?0+$', ''), '-')
       AS text
FROM s
"""

FEED_INTRADAY_SQL = """
WITH slots AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, CAST(time AS TIMESTAMP)) AS ts,
         count(DISTINCT user_id) AS users,
         count(*) FILTER (WHERE action = 'view') AS views,
         count(*) FILTER (WHERE action = 'like') AS likes
  FROM feed_actions
  GROUP BY 1)
SELECT c.ts, strftime(c.ts, '%H:%M') AS hm, c.users, c.views, c.likes,
       CAST(c.likes AS DOUBLE) / nullif(c.views, 0) AS ctr,
       coalesce(d.views, 0) AS views_day_before,
       coalesce(w.views, 0) AS views_week_before
FROM slots c
LEFT JOIN slots d ON d.ts = c.ts - INTERVAL 1 DAY
LEFT JOIN slots w ON w.ts = c.ts - INTERVAL 7 DAY
WHERE c.ts >= TIMESTAMP '2024-06-09 00:00:00' AND c.ts < TIMESTAMP '2024-06-09 23:50:00'
"""

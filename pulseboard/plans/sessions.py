"""Sessions of activity over both services, and their daily report.

A session is a run of one user's events in which each comes at most ``GAP_MINUTES`` after the one
before. Events of one user inside one clock-aligned stretch of that length always share a session,
so events are first reduced to one row per (user, stretch) by hash aggregation. The window that cuts
sessions then sorts at most 48 rows per user and day, however many events a user has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulseboard.functions.metrics import count_when
from pulseboard.functions.time import slot_start, utc_date
from pulseboard.operators.quantiles import exact_quantile
from pulseboard.session import new_run_dir
from pulseboard.sources.tables import load

GAP_MINUTES = 30
SESSION_SCHEMA = ("user_id long, started timestamp, ended timestamp, seconds double, "
                  "feed_events long, messages long, day date")


def cut_sessions(feed: DataFrame, messages: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """One row per user and session: when it started and ended, its length in seconds, its feed
    rows and sent messages, and the UTC ``day`` on which it started. Rows without a user or a time
    are left out; repeated rows count."""
    events = (feed.select("user_id", "time", F.lit(True).alias("of_feed"))
              .unionByName(messages.select("user_id", "time", F.lit(False).alias("of_feed")))
              .where("user_id is not null and time is not null"))
    stretches = events.groupBy("user_id", slot_start("time", gap_minutes * 60).alias("stretch")).agg(
        F.min("time").alias("first"), F.max("time").alias("last"),
        count_when(F.col("of_feed")).alias("feed_events"),
        count_when(~F.col("of_feed")).alias("messages"))
    in_order = Window.partitionBy("user_id").orderBy("stretch")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    starts = F.coalesce(pause > gap_minutes * 60_000_000, F.lit(True))
    cut = (stretches.withColumn("starts", starts.cast("int"))
           .withColumn("session", F.sum("starts").over(in_order)))
    sessions = cut.groupBy("user_id", "session").agg(
        F.min("first").alias("started"), F.max("last").alias("ended"),
        F.sum("feed_events").alias("feed_events"), F.sum("messages").alias("messages"))
    seconds = (F.unix_micros("ended") - F.unix_micros("started")) / 1e6
    return sessions.select("user_id", "started", "ended", seconds.alias("seconds"), "feed_events",
                           "messages", utc_date("started").alias("day"))


def write_sessions(sessions: DataFrame, target: str) -> DataFrame:
    """Replace the session table under ``target``, a folder per day, and return what it holds."""
    (sessions.hint("rebalance", "day").write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy("day").parquet(target))
    return sessions.sparkSession.read.schema(SESSION_SCHEMA).parquet(target)


def session_report(sessions: DataFrame) -> DataFrame:
    """Per day on which sessions start: their number, users, events, how many used both services,
    and the mean and median length."""
    days = sessions.groupBy("day").agg(
        F.count("*").alias("sessions"), F.count_distinct("user_id").alias("users"),
        F.sum(F.col("feed_events") + F.col("messages")).alias("events"),
        count_when((F.col("feed_events") > 0) & (F.col("messages") > 0)).alias("both_services"),
        F.avg("seconds").alias("mean_seconds"))
    return days.join(exact_quantile(sessions, ["day"], "seconds", 0.5, "median_seconds"), "day")


def run_session_report(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Cut sessions, keep them in the table ``target`` and report them by day."""
    tables = load(spark, tables_dir)
    return session_report(write_sessions(cut_sessions(tables.feed, tables.messages),
                                         target or new_run_dir(spark, "sessions")))


SESSION_REPORT_SQL = """
WITH e AS (SELECT user_id, time, 1 AS f FROM feed_actions
           UNION ALL SELECT user_id, time, 0 FROM message_actions),
g AS (SELECT *, coalesce(time - lag(time) OVER w > INTERVAL 30 MINUTE, true)::INT AS starts FROM e
      WINDOW w AS (PARTITION BY user_id ORDER BY time)),
n AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY time) AS session FROM g),
s AS (SELECT user_id, CAST(min(time) AS DATE) AS day, count(*) AS events, sum(f) AS feed,
             epoch_us(max(time)) / 1e6 - epoch_us(min(time)) / 1e6 AS seconds
      FROM n GROUP BY user_id, session),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY seconds) - 1 AS place,
             count(*) OVER (PARTITION BY day) AS m FROM s)
SELECT day, count(*) AS sessions, count(DISTINCT user_id) AS users, sum(events)::BIGINT AS events,
       count(*) FILTER (WHERE feed > 0 AND feed < events) AS both_services, avg(seconds) AS mean_seconds,
       max(seconds) FILTER (WHERE place = floor(0.5 * m)) AS median_seconds
FROM r GROUP BY day
"""

"""Whole-app reports over both services: daily users, first-time users, messages per sender,
the delivered summary message, chart series and feed/messenger overlap.

A messenger user is a sender (``message_actions.user_id``); receiving alone does not count.
First-time users need each user's earliest row over all history, so that aggregation is not
date-filtered (filtering first would turn old users into newcomers); it is one shuffle on
``user_id`` after map-side partial ``min``.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.functions import text
from pulseboard.functions.time import in_days, ts_lit, utc_date, yesterday
from pulseboard.plans.defaults import DAILY_AS_OF
from pulseboard.plans.feed import feed_trend
from pulseboard.session import new_run_dir
from pulseboard.sources.tables import load

FEED = "feed"
MESSENGER = "messenger"


def window_days(as_of, days: int) -> tuple[dt.date, dt.date]:
    """First and last day of the ``days`` days ending yesterday."""
    d = yesterday(as_of)
    return d - dt.timedelta(days=days - 1), d


def first_seen_days(events: DataFrame) -> DataFrame:
    """Per ``user_id``: UTC date of the user's earliest row over everything given."""
    return (events.groupBy("user_id").agg(F.min("time").alias("first_time"))
                  .select("user_id", utc_date("first_time").alias("first_date")))


def dau_by_day(events: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Distinct ``user_id`` per UTC day in ``[first, last]`` (days with rows)."""
    return (events.filter(in_days("time", first, last))
                  .groupBy(utc_date("time").alias("day"))
                  .agg(F.count_distinct("user_id").alias("dau")))


def new_users_by_day(events: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Users whose first row over all history falls on each day of ``[first, last]``."""
    firsts = first_seen_days(events.filter(F.col("time") < ts_lit(last + dt.timedelta(days=1))))
    return (firsts.filter(F.col("first_date").between(F.lit(first), F.lit(last)))
                  .groupBy(F.col("first_date").alias("day"))
                  .agg(F.count("*").alias("new_users")))


def messages_per_sender(messages: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per day: message rows divided by distinct senders (the mean messages of a sender)."""
    return (messages.filter(in_days("time", first, last))
                    .groupBy(utc_date("time").alias("day"))
                    .agg((F.count("*") / F.count_distinct("user_id")).alias("avg_messages")))


def dau_trend(feed: DataFrame, messages: DataFrame, as_of, days: int = 8) -> DataFrame:
    """Daily active users of each service over the last ``days`` days."""
    first, last = window_days(as_of, days)
    return (dau_by_day(feed, first, last).select(F.lit(FEED).alias("service"), "day", "dau")
            .unionByName(dau_by_day(messages, first, last)
                         .select(F.lit(MESSENGER).alias("service"), "day", "dau")))


def new_users_trend(feed: DataFrame, messages: DataFrame, as_of, days: int = 8) -> DataFrame:
    """First-time users of each service per day over the last ``days`` days."""
    first, last = window_days(as_of, days)
    return (new_users_by_day(feed, first, last).select(F.lit(FEED).alias("service"), "day", "new_users")
            .unionByName(new_users_by_day(messages, first, last)
                         .select(F.lit(MESSENGER).alias("service"), "day", "new_users")))


def avg_messages_trend(messages: DataFrame, as_of, days: int = 8) -> DataFrame:
    """Average messages per active sender for each of the last ``days`` days."""
    first, last = window_days(as_of, days)
    return messages_per_sender(messages, first, last)


def app_snapshot(feed: DataFrame, messages: DataFrame, as_of, how: str = "inner") -> DataFrame:
    """Yesterday's whole-app summary.

    Each part is a one-row-per-day aggregate and they meet by a join on ``day``. With the
    default ``how="inner"`` a missing part (no users or no newcomers in a service) removes the
    row, like the per-day join of the original report; ``how="full"`` keeps the day with
    zeros for the missing parts.
    """
    d = yesterday(as_of)
    dau_f = dau_by_day(feed, d, d).withColumnRenamed("dau", "dau_feed")
    msg = (messages.filter(in_days("time", d, d))
                   .groupBy(utc_date("time").alias("day"))
                   .agg(F.count_distinct("user_id").alias("dau_messenger"),
                        F.count("*").alias("messages")))
    new_f = new_users_by_day(feed, d, d).withColumnRenamed("new_users", "new_f_users")
    new_m = new_users_by_day(messages, d, d).withColumnRenamed("new_users", "new_m_users")
    join = "inner" if how == "inner" else "full_outer"
    joined = dau_f.join(msg, "day", join).join(new_f, "day", join).join(new_m, "day", join)
    zero = F.lit(0).cast("long")
    return joined.select(
        "day",
        F.coalesce("dau_feed", zero).alias("dau_feed"),
        F.coalesce("dau_messenger", zero).alias("dau_messenger"),
        (F.col("messages") / F.col("dau_messenger")).alias("avg_number_of_messages"),
        F.coalesce("new_f_users", zero).alias("new_f_users"),
        F.coalesce("new_m_users", zero).alias("new_m_users"))


def app_report_text(snapshot: DataFrame) -> DataFrame:
    """The summary message of an ``app_snapshot`` row."""
    body = F.concat(
        F.lit("Main news feed and messenger data for "), text.day_text("day"), F.lit(":\n"),
        F.lit("DAU_Feed "), text.integer_text("dau_feed"), F.lit("\n"),
        F.lit("DAU_Messenger "), text.integer_text("dau_messenger"), F.lit("\n"),
        F.lit("AVG_Messages "), text.short2("avg_number_of_messages"), F.lit("\n"),
        F.lit("New_Feed_Users "), text.integer_text("new_f_users"), F.lit("\n"),
        F.lit("New_Messenger_Users "), text.integer_text("new_m_users"))
    return snapshot.select("day", body.alias("text"))


def report_series(feed: DataFrame, messages: DataFrame, as_of) -> DataFrame:
    """Every report metric as a long chart series: (series, day, label dd.MM, value)."""
    trend = feed_trend(feed, as_of)
    feed_long = trend.select("day", F.stack(
        F.lit(4),
        F.lit("feed_dau"), F.col("dau").cast("double"),
        F.lit("feed_views"), F.col("views").cast("double"),
        F.lit("feed_likes"), F.col("likes").cast("double"),
        F.lit("feed_ctr"), F.col("ctr")).alias("series", "value"))
    dau = dau_trend(feed, messages, as_of).select(
        F.concat(F.lit("dau_"), F.col("service")).alias("series"), "day",
        F.col("dau").cast("double").alias("value"))
    new = new_users_trend(feed, messages, as_of).select(
        F.concat(F.lit("new_"), F.col("service"), F.lit("_users")).alias("series"), "day",
        F.col("new_users").cast("double").alias("value"))
    avg = avg_messages_trend(messages, as_of).select(
        F.lit("avg_messages").alias("series"), "day", F.col("avg_messages").alias("value"))
    long = feed_long.select("series", "day", "value").unionByName(dau).unionByName(new).unionByName(avg)
    return long.select("series", "day", text.day_text("day", "dd.MM").alias("label"), "value")


@dataclass(frozen=True)
class AppReport:
    """The delivered app report: the message row and the eight-day series of its charts."""

    message: DataFrame
    dau: DataFrame
    new_users: DataFrame
    avg_messages: DataFrame


def app_report(feed: DataFrame, messages: DataFrame, as_of) -> AppReport:
    return AppReport(app_report_text(app_snapshot(feed, messages, as_of)),
                     dau_trend(feed, messages, as_of),
                     new_users_trend(feed, messages, as_of),
                     avg_messages_trend(messages, as_of))


def service_overlap(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Per day: users of both services, of the feed only, of the messenger only.

    Each service contributes a bit per (day, user); one aggregation ORs the bits, so the
    plan is a union and two aggregations instead of a full outer join of user sets.
    """
    f = feed.select(utc_date("time").alias("day"), "user_id", F.lit(1).alias("bit"))
    m = messages.select(utc_date("time").alias("day"), "user_id", F.lit(2).alias("bit"))
    per_user = f.unionByName(m).groupBy("day", "user_id").agg(F.bit_or("bit").alias("bits"))
    return per_user.groupBy("day").agg(
        F.count_if(F.col("bits") == 3).alias("users_both"),
        F.count_if(F.col("bits") == 1).alias("users_feed_only"),
        F.count_if(F.col("bits") == 2).alias("users_messenger_only"))


# ---------------------------------------------------------------- entry points

def run_app_snapshot(spark: SparkSession, tables_dir: str, as_of=DAILY_AS_OF) -> DataFrame:
    t = load(spark, tables_dir)
    return app_snapshot(t.feed, t.messages, as_of)


def run_dau_trend(spark: SparkSession, tables_dir: str, as_of=DAILY_AS_OF) -> DataFrame:
    t = load(spark, tables_dir)
    return dau_trend(t.feed, t.messages, as_of)


def run_new_users_trend(spark: SparkSession, tables_dir: str, as_of=DAILY_AS_OF) -> DataFrame:
    t = load(spark, tables_dir)
    return new_users_trend(t.feed, t.messages, as_of)


def run_avg_messages_trend(spark: SparkSession, tables_dir: str, as_of=DAILY_AS_OF) -> DataFrame:
    return avg_messages_trend(load(spark, tables_dir).messages, as_of)


def run_app_report(spark: SparkSession, tables_dir: str, as_of=DAILY_AS_OF,
                   chart: str | None = None) -> DataFrame:
    """The report message; the series of its charts are written to the folder ``chart``."""
    t = load(spark, tables_dir)
    report_series(t.feed, t.messages, as_of).write.mode("overwrite").parquet(
        chart or new_run_dir(spark, "app_report"))
    return app_report(t.feed, t.messages, as_of).message


def run_report_series(spark: SparkSession, tables_dir: str, as_of=DAILY_AS_OF) -> DataFrame:
    t = load(spark, tables_dir)
    return report_series(t.feed, t.messages, as_of)


def run_service_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load(spark, tables_dir)
    return service_overlap(t.feed, t.messages)


# ---------------------------------------------------------------- DuckDB statements (default parameters)

DAU_TREND_SQL = """
SELECT 'feed' AS service, CAST(time AS DATE) AS day, count(DISTINCT user_id) AS dau
FROM feed_actions WHERE CAST(time AS DATE) BETWEEN DATE '2024-06-02' AND DATE '2024-06-09' GROUP BY 2
UNION ALL
SELECT 'messenger', CAST(time AS DATE), count(DISTINCT user_id)
FROM message_actions WHERE CAST(time AS DATE) BETWEEN DATE '2024-06-02' AND DATE '2024-06-09' GROUP BY 2
"""

NEW_USERS_TREND_SQL = """
WITH f AS (SELECT user_id, CAST(min(time) AS DATE) AS d FROM feed_actions GROUP BY 1),
     m AS (SELECT user_id, CAST(min(time) AS DATE) AS d FROM message_actions GROUP BY 1)
SELECT 'feed' AS service, d AS day, count(*) AS new_users FROM f
WHERE d BETWEEN DATE '2024-06-02' AND DATE '2024-06-09' GROUP BY d
UNION ALL
SELECT 'messenger', d, count(*) FROM m
WHERE d BETWEEN DATE '2024-06-02' AND DATE '2024-06-09' GROUP BY d
"""

AVG_MESSAGES_TREND_SQL = """
SELECT CAST(time AS DATE) AS day, count(*) / count(DISTINCT user_id) AS avg_messages
FROM message_actions WHERE CAST(time AS DATE) BETWEEN DATE '2024-06-02' AND DATE '2024-06-09'
GROUP BY 1
"""

APP_SNAPSHOT_SQL = """
WITH f AS (SELECT CAST(time AS DATE) AS day, count(DISTINCT user_id) AS dau_feed
           FROM feed_actions WHERE CAST(time AS DATE) = DATE '2024-06-09' GROUP BY 1),
     m AS (SELECT CAST(time AS DATE) AS day, count(DISTINCT user_id) AS dau_messenger,
                  count(*) / count(DISTINCT user_id) AS avg_number_of_messages
           FROM message_actions WHERE CAST(time AS DATE) = DATE '2024-06-09' GROUP BY 1),
     nf AS (SELECT d AS day, count(*) AS new_f_users
            FROM (SELECT user_id, CAST(min(time) AS DATE) AS d FROM feed_actions GROUP BY 1)
            WHERE d = DATE '2024-06-09' GROUP BY 1),
     nm AS (SELECT d AS day, count(*) AS new_m_users
            FROM (SELECT user_id, CAST(min(time) AS DATE) AS d FROM message_actions GROUP BY 1)
            WHERE d = DATE '2024-06-09' GROUP BY 1)
SELECT f.day, dau_feed, dau_messenger, avg_number_of_messages, new_f_users, new_m_users
FROM f JOIN m USING (day) JOIN nf USING (day) JOIN nm USING (day)
"""

APP_REPORT_SQL = """
WITH s AS (""" + APP_SNAPSHOT_SQL + """)
SELECT day, 'Main news feed and messenger data for ' || strftime(day, '%d.%m.%Y') || ':' || chr(10)
       || 'DAU_Feed ' || dau_feed || chr(10) || 'DAU_Messenger ' || dau_messenger || chr(10)
       || 'AVG_Messages ' || regexp_replace(printf('%.2f', avg_number_of_messages), '\\.?0+$', '') || chr(10)
       || 'New_Feed_Users ' || new_f_users || chr(10) || 'New_Messenger_Users ' || new_m_users AS text
FROM s
"""

REPORT_SERIES_SQL = """
WITH t AS (
  SELECT CAST(time AS DATE) AS day, count(DISTINCT user_id) AS dau,
         count(*) FILTER (WHERE action = 'like') AS likes,
         count(*) FILTER (WHERE action = 'view') AS views
  FROM feed_actions WHERE CAST(time AS DATE) BETWEEN DATE '2024-06-03' AND DATE '2024-06-09' GROUP BY 1),
long AS (
  SELECT 'feed_dau' AS series, day, CAST(dau AS DOUBLE) AS value FROM t
  UNION ALL SELECT 'feed_views', day, views FROM t
  UNION ALL SELECT 'feed_likes', day, likes FROM t
  UNION ALL SELECT 'feed_ctr', day, CAST(likes AS DOUBLE) / nullif(views, 0) FROM t
  UNION ALL SELECT 'dau_' || service, day, dau FROM (""" + DAU_TREND_SQL + """)
  UNION ALL SELECT 'new_' || service || '_users', day, new_users FROM (""" + NEW_USERS_TREND_SQL + """)
  UNION ALL SELECT 'avg_messages', day, avg_messages FROM (""" + AVG_MESSAGES_TREND_SQL + """))
SELECT series, day, strftime(day, '%d.%m') AS label, value FROM long
"""

SERVICE_OVERLAP_SQL = """
WITH f AS (SELECT DISTINCT CAST(time AS DATE) AS day, user_id FROM feed_actions),
     m AS (SELECT DISTINCT CAST(time AS DATE) AS day, user_id FROM message_actions)
SELECT coalesce(f.day, m.day) AS day,
       count(*) FILTER (WHERE f.user_id IS NOT NULL AND m.user_id IS NOT NULL) AS users_both,
       count(*) FILTER (WHERE m.user_id IS NULL) AS users_feed_only,
       count(*) FILTER (WHERE f.user_id IS NULL) AS users_messenger_only
FROM f FULL OUTER JOIN m ON f.day = m.day AND f.user_id = m.user_id
GROUP BY 1
"""

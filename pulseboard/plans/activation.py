"""How new feed users take up the app in their first week: first visit, first like, then a first
message, by week of joining and acquisition source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.functions.metrics import LIKE, count_when
from pulseboard.functions.time import today, ts_lit, utc_date, week_start
from pulseboard.plans.cohorts import first_source
from pulseboard.plans.defaults import DAILY_AS_OF
from pulseboard.sources.tables import load


def activation_funnel(feed: DataFrame, messages: DataFrame, as_of) -> DataFrame:
    """Users who joined, liked a post and then sent a message within seven days of their first.

    Only users whose first week ended before the day of ``as_of`` count. Events are reduced to one
    row per user and source, and messages to the last one of each user and day, before they meet:
    a message after the first like exists if the last one of some day of the week is.
    """
    past = F.col("time") < ts_lit(today(as_of))
    users = (feed.where(past).groupBy("user_id", "source")
             .agg(F.min("time").alias("first_time"),
                  F.min(F.when(F.col("action") == LIKE, F.col("time"))).alias("first_like"))
             .groupBy("user_id").agg(first_source().alias("first"), F.min("first_like").alias("first_like"))
             .select("user_id", "first.source", utc_date("first.first_time").alias("start_date"), "first_like")
             .where(F.date_add("start_date", 6) < F.lit(today(as_of))))
    in_week = lambda moment: utc_date(moment) <= F.date_add("start_date", 6)
    users = users.withColumn("first_like", F.when(in_week("first_like"), F.col("first_like")))
    last_messages = messages.where(past).groupBy("user_id", utc_date("time").alias("day")).agg(
        F.max("time").alias("last_message"))
    senders = (users.where("first_like is not null").join(last_messages, "user_id")
               .where(in_week("last_message") & (F.col("last_message") >= F.col("first_like")))
               .select("user_id").distinct().withColumn("messaged", F.lit(True)))
    return (users.join(senders, "user_id", "left")
            .groupBy(week_start("start_date").alias("start_week"), "source")
            .agg(F.count("*").alias("visited"), F.count("first_like").alias("liked"),
                 count_when(F.col("messaged")).alias("messaged")))


def run_activation_funnel(spark: SparkSession, tables_dir: str, as_of=DAILY_AS_OF) -> DataFrame:
    tables = load(spark, tables_dir)
    return activation_funnel(tables.feed, tables.messages, as_of)


ACTIVATION_FUNNEL_SQL = """
WITH f AS (SELECT * FROM feed_actions WHERE CAST(time AS DATE) < DATE '2024-06-10'),
s AS (SELECT user_id, min(time) AS t FROM f GROUP BY 1),
u AS (SELECT s.user_id, CAST(t AS DATE) AS start_date, min(source) AS source
      FROM s JOIN f ON f.user_id = s.user_id AND f.time = s.t GROUP BY 1, 2
      HAVING start_date + 6 < DATE '2024-06-10'),
l AS (SELECT u.*, (SELECT min(time) FROM f WHERE f.user_id = u.user_id AND action = 'like'
                   AND CAST(time AS DATE) <= start_date + 6) AS liked FROM u),
m AS (SELECT l.*, EXISTS (SELECT 1 FROM message_actions m WHERE m.user_id = l.user_id AND m.time >= liked
                          AND CAST(m.time AS DATE) <= start_date + 6) AS messaged FROM l)
SELECT CAST(date_trunc('week', start_date) AS DATE) AS start_week, source, count(*) AS visited,
       count(liked) AS liked, count(*) FILTER (WHERE messaged) AS messaged
FROM m GROUP BY 1, 2
"""

"""Feed engagement: stickiness (DAU / WAU and DAU / MAU per day) and the daily top posts.

Stickiness counts, for every day with feed rows, the distinct users of that day, of the seven
days ending that day and of the thirty days ending that day. Rolling distinct counts are not
re-counted per day: each user's sorted set of active days is built once (one aggregation by
user with a map-side partial set, bounded by the days of history, not by event volume), and
each active day adds the stretch of target days it newly covers, from the later of the day
itself and the end of the previous active day's window, up to its own window end. The stretches of one user never overlap, so a day's rolling audience is the number
of stretches covering it: a +1 / -1 count at the stretch ends, summed per day and added up in
day order. Only per-day rows (one per calendar day) are ordered in one task.

The top-posts report ranks each day's posts by views (ties by smaller post id) and keeps the
first ``k``. Views and likes per (day, post) are partially aggregated before the shuffle, so a
hot post costs one row per upstream task; the rank-and-keep step lets Spark cut each day's
candidates to ``k`` per task before gathering the day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulseboard.functions.metrics import likes, ratio, views
from pulseboard.functions.time import utc_date
from pulseboard.plans import cohorts
from pulseboard.sources.tables import load

WEEK_DAYS = 7
MONTH_DAYS = 30
TOP_POSTS = 10


def day_pairs(feed: DataFrame) -> DataFrame:
    """Per user and active day: (day, prev), prev being the user's previous active day."""
    known = feed.filter(F.col("user_id").isNotNull() & F.col("time").isNotNull())
    days = cohorts.active_days(known).select("dates")
    pairs = F.transform("dates", lambda d, i: F.struct(
        d.alias("day"), F.when(i > 0, F.col("dates")[i - 1]).alias("prev")))
    return days.select(F.inline(pairs))


def _window_start(day, prev, width: int):
    """First target day that ``day`` newly covers in a trailing window of ``width`` days."""
    covered_until = F.date_add(prev, width)
    return F.when(prev.isNull() | (covered_until <= day), day).otherwise(covered_until)


def stickiness(feed: DataFrame, week_days: int = WEEK_DAYS, month_days: int = MONTH_DAYS) -> DataFrame:
    """Per day with feed rows: dau, wau (distinct users of the ``week_days`` days ending that
    day), mau (of the ``month_days`` days ending that day) and the ratios dau_wau, dau_mau.

    The first days of the data have shorter trailing windows: users before the data's start are
    not known.
    """
    ordered = day_pairs(feed)
    day, prev = F.col("day"), F.col("prev")

    def mark(at, dau: int, wau: int, mau: int):
        return F.struct(at.alias("at"), F.lit(dau).alias("dau"), F.lit(wau).alias("wau"),
                        F.lit(mau).alias("mau"))

    marks = F.array(
        mark(day, 1, 0, 0),
        mark(_window_start(day, prev, week_days), 0, 1, 0),
        mark(F.date_add(day, week_days), 0, -1, 0),
        mark(_window_start(day, prev, month_days), 0, 0, 1),
        mark(F.date_add(day, month_days), 0, 0, -1))
    per_day = (ordered.select(F.inline(marks))
                      .groupBy(F.col("at").alias("day"))
                      .agg(F.sum("dau").alias("dau"), F.sum("wau").alias("wau_change"),
                           F.sum("mau").alias("mau_change")))
    # one row per calendar day touched: the running sums order a calendar, not the data
    in_order = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = (per_day.withColumn("wau", F.sum("wau_change").over(in_order))
                      .withColumn("mau", F.sum("mau_change").over(in_order))
                      .filter(F.col("dau") > 0))
    return running.select(
        "day", F.col("dau").cast("long").alias("dau"), F.col("wau").cast("long").alias("wau"),
        F.col("mau").cast("long").alias("mau"),
        ratio("dau", "wau").alias("dau_wau"), ratio("dau", "mau").alias("dau_mau"))


def post_engagement(feed: DataFrame, k: int = TOP_POSTS) -> DataFrame:
    """Per day the ``k`` posts with the most views: rank, post_id, views, likes, ctr."""
    per_post = (feed.filter(F.col("post_id").isNotNull() & F.col("time").isNotNull())
                    .groupBy(utc_date("time").alias("day"), "post_id")
                    .agg(views().alias("views"), likes().alias("likes")))
    by_day = Window.partitionBy("day").orderBy(F.col("views").desc(), F.col("post_id").asc())
    ranked = per_post.withColumn("rank", F.row_number().over(by_day)).filter(F.col("rank") <= k)
    return ranked.select("day", "rank", "post_id", "views", "likes",
                         ratio("likes", "views").alias("ctr"))


# ---------------------------------------------------------------- entry points

def run_stickiness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stickiness(load(spark, tables_dir).feed)


def run_post_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return post_engagement(load(spark, tables_dir).feed)


# ---------------------------------------------------------------- DuckDB statements of the same jobs
# (default parameters; the rolling audiences by a range join of each day with its active users)

STICKINESS_SQL = """
WITH a AS (
  SELECT DISTINCT user_id, CAST(time AS DATE) AS day
  FROM feed_actions WHERE user_id IS NOT NULL AND time IS NOT NULL),
d AS (SELECT DISTINCT day FROM a),
c AS (
  SELECT d.day,
         count(DISTINCT a.user_id) FILTER (WHERE a.day = d.day) AS dau,
         count(DISTINCT a.user_id) FILTER (WHERE a.day > d.day - 7) AS wau,
         count(DISTINCT a.user_id) AS mau
  FROM d JOIN a ON a.day <= d.day AND a.day > d.day - 30
  GROUP BY d.day)
SELECT day, dau, wau, mau,
       CAST(dau AS DOUBLE) / nullif(wau, 0) AS dau_wau,
       CAST(dau AS DOUBLE) / nullif(mau, 0) AS dau_mau
FROM c
"""

POST_ENGAGEMENT_SQL = """
WITH p AS (
  SELECT CAST(time AS DATE) AS day, post_id,
         count(*) FILTER (WHERE action = 'view') AS views,
         count(*) FILTER (WHERE action = 'like') AS likes
  FROM feed_actions WHERE post_id IS NOT NULL AND time IS NOT NULL
  GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY views DESC, post_id) AS rank FROM p)
SELECT day, rank, post_id, views, likes, CAST(likes AS DOUBLE) / nullif(views, 0) AS ctr
FROM r WHERE rank <= 10
"""

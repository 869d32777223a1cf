"""What moved a metric when an alert fired: the systems, sources, countries, posts and users whose
part of the metric changed most against the slots before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulseboard.functions.metrics import likes, ratio, views
from pulseboard.functions.time import slot_floor, slot_start
from pulseboard.plans.anomaly import (ALERTS_BACKTEST_SQL, PREVIOUS_SLOTS, judge_trailing,
                                      slot_aggregate)
from pulseboard.plans.defaults import LIVE_AS_OF
from pulseboard.session import materialize
from pulseboard.sources.tables import load

COUNTED = ["users_feed", "views", "likes"]  # metrics that are sums over segments
DIMENSIONS = {"os": "os", "source": "source", "country": "country", "post": "post_id", "user": "user_id"}


def alerts_with_context(feed: DataFrame) -> DataFrame:
    """Each alert on a counted metric, with the slots before it and the change from their mean."""
    before = Window.partitionBy("metric").orderBy("ts").rowsBetween(-PREVIOUS_SLOTS, -1)
    judged = (judge_trailing(slot_aggregate(feed))
              .withColumn("slots_before", F.collect_list("ts").over(before))
              .withColumn("change_of_all", F.col("value") - F.avg("value").over(before)))
    return judged.where(F.col("is_alert") & F.col("metric").isin(COUNTED)).select(
        "metric", "ts", "slots_before", "change_of_all", (F.col("value") > F.col("up")).alias("rose"))


def alert_causes(feed: DataFrame, as_of, most: int = 5) -> DataFrame:
    """For each alert and dimension the ``most`` segments that moved the metric furthest its way.

    All alerts share one scan for their segments: rows of the slots that any alert needs are counted
    by (slot, dimension, segment) and then meet the alerts. ``value`` is the segment's metric in the
    slot, ``baseline`` its mean over the slots before. A segment must have a row in one of them.

    Rows are dealt by slot and user before they are listed under each dimension, so that an event
    moves once and each user's repeats meet in one task. Finished counts are dealt by segment, of
    which even the busiest has one row a slot, and the alerts that share a slot meet them there.
    """
    feed = feed.where(F.col("time") < F.lit(slot_floor(as_of)))
    alerts = materialize(alerts_with_context(feed))
    # At most three alerts for each quarter of an hour of history, so both tables are broadcast.
    needed = F.broadcast(alerts.select("metric", "ts", "rose", "change_of_all", F.explode(
        F.array_append("slots_before", F.col("ts"))).alias("slot")))
    slots = F.broadcast(needed.select("slot").distinct())
    parts = 2 * max(feed.rdd.getNumPartitions(), 1)  # small parts, as each row dealt becomes five
    labels = [part for name, column in DIMENSIONS.items() for part in (
        F.lit(name), F.coalesce(F.col(column).cast("string"), F.lit("unknown")))]
    segments = (feed.withColumn("slot", slot_start("time")).join(slots, "slot", "left_semi")
                .repartition(parts, "slot", "user_id")
                .select("slot", "user_id", "action",
                        F.stack(F.lit(len(DIMENSIONS)), *labels).alias("dimension", "segment"))
                .groupBy("slot", "dimension", "segment")
                .agg(F.count_distinct("user_id").alias("users_feed"), views().alias("views"),
                     likes().alias("likes")))
    counted = F.coalesce(*[F.when(F.col("metric") == name, F.col(name)) for name in COUNTED])
    sums = segments.repartition(parts, "dimension", "segment").join(needed, "slot").groupBy(
        "metric", "ts", "dimension", "segment", "rose", "change_of_all").agg(
            F.sum(F.when(F.col("slot") == F.col("ts"), counted).otherwise(0)).alias("value"),
            F.sum(F.when(F.col("slot") < F.col("ts"), counted).otherwise(0)).alias("total_before"))
    # Changes are compared as whole numbers: ``PREVIOUS_SLOTS`` times their size.
    moved = PREVIOUS_SLOTS * F.col("value") - F.col("total_before")
    order = Window.partitionBy("metric", "ts", "dimension").orderBy(
        F.when(F.col("rose"), -moved).otherwise(moved), "segment")
    change = F.col("value") - F.col("baseline")
    return (sums.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
            .withColumn("baseline", F.col("total_before") / PREVIOUS_SLOTS)
            .select("metric", "ts", "dimension", "segment", "value", "baseline", change.alias("change"),
                    ratio(change, F.col("change_of_all")).alias("share"), "rank"))


def run_alert_causes(spark: SparkSession, tables_dir: str, as_of=LIVE_AS_OF) -> DataFrame:
    return alert_causes(load(spark, tables_dir).feed, as_of)


ALERT_CAUSES_SQL = """
WITH a AS (
  SELECT metric, ts, value > up AS rose, value - avg(value) OVER b AS change_of_all, is_alert,
         list(ts) OVER b AS slots
  FROM (""" + ALERTS_BACKTEST_SQL + """)
  WINDOW b AS (PARTITION BY metric ORDER BY ts ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)),
n AS (SELECT metric, ts, rose, change_of_all, unnest(list_append(slots, ts)) AS slot
      FROM a WHERE is_alert AND metric <> 'ctr'),
e AS (SELECT time_bucket(INTERVAL 15 MINUTE, CAST(time AS TIMESTAMP)) AS slot, user_id, action,
             unnest([{'d': 'os', 's': coalesce(os, 'unknown')}, {'d': 'source', 's': coalesce(source, 'unknown')},
                     {'d': 'country', 's': coalesce(country, 'unknown')},
                     {'d': 'post', 's': CAST(post_id AS VARCHAR)}, {'d': 'user', 's': CAST(user_id AS VARCHAR)}]) AS x
      FROM feed_actions),
c AS (SELECT slot, x.d AS dimension, x.s AS segment, count(DISTINCT user_id) AS users_feed,
             count(*) FILTER (WHERE action = 'view') AS views, count(*) FILTER (WHERE action = 'like') AS likes
      FROM e WHERE slot IN (SELECT slot FROM n) GROUP BY ALL),
v AS (SELECT metric, ts, rose, change_of_all, dimension, segment, slot,
             CASE metric WHEN 'views' THEN views WHEN 'likes' THEN likes ELSE users_feed END AS value
      FROM n JOIN c USING (slot)),
g AS (SELECT metric, ts, rose, change_of_all, dimension, segment,
             coalesce(sum(value) FILTER (WHERE slot = ts), 0)::BIGINT AS value,
             coalesce(sum(value) FILTER (WHERE slot < ts), 0)::BIGINT AS total FROM v GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY metric, ts, dimension
             ORDER BY CASE WHEN rose THEN total - 5 * value ELSE 5 * value - total END, segment) AS rank FROM g)
SELECT metric, ts, dimension, segment, value, total / 5.0 AS baseline, value - total / 5.0 AS change,
       (value - total / 5.0) / nullif(change_of_all, 0) AS share, rank
FROM r WHERE rank <= 5
"""

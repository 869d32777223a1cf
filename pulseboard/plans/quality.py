"""Data-quality report, validated ingest and the kept per-user tables, as runnable jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.functions.metrics import LIKE, VIEW
from pulseboard.functions.time import utc_date
from pulseboard.session import new_run_dir
from pulseboard.sources import ingest as ing
from pulseboard.sources import state
from pulseboard.sources.tables import load

CANONICAL_OS = ["iOS", "Android"]


def _quality_counts(df: DataFrame, table: str, extra: dict) -> DataFrame:
    """Per day, rows failing each check, from one two-level aggregation.

    Rows are first grouped by every column (partial aggregation collapses identical rows
    map-side), so the repeated-row count is sum(copies - 1) per day and every other check is
    a weighted conditional sum over the same groups.
    """
    cols = df.columns
    grouped = df.groupBy(*cols).agg(F.count("*").alias("_copies")).withColumn("day", utc_date("time"))
    w = F.col("_copies")
    checks = {
        "null_gender": F.col("gender").isNull(),
        "null_age": F.col("age").isNull(),
        "null_os": F.col("os").isNull(),
        "os_not_canonical": F.col("os").isNotNull() & ~F.col("os").isin(*CANONICAL_OS),
        **extra,
    }
    per_day = grouped.groupBy("day").agg(
        F.sum(w).alias("_all"),
        F.sum(w - 1).alias("repeated_row"),
        *[F.sum(F.when(cond, w).otherwise(0)).alias(name) for name, cond in checks.items()])
    names = list(checks) + ["repeated_row"]
    long = per_day.select("day", "_all", F.stack(
        F.lit(len(names)), *[v for n in names for v in (F.lit(n), F.col(n))]).alias("check", "rows"))
    return long.select(F.lit(table).alias("table"), "day", "check",
                       F.col("rows").cast("long").alias("rows"),
                       (F.col("rows") / F.col("_all")).alias("share"))


def event_quality_report(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Daily counts of unknown actions, missing demographics, non-canonical os spellings,
    repeated rows and messages to oneself, with their share of the day's rows."""
    f = _quality_counts(feed, "feed_actions", {
        "unknown_action": F.col("action").isNull() | ~F.col("action").isin(VIEW, LIKE)})
    m = _quality_counts(messages, "message_actions", {
        "self_message": F.coalesce(F.col("user_id") == F.col("reciever_id"), F.lit(False))})
    return f.unionByName(m)


# ---------------------------------------------------------------- entry points

def run_event_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load(spark, tables_dir)
    return event_quality_report(t.feed, t.messages)


def run_ingest_feed_actions(spark: SparkSession, tables_dir: str, target: str | None = None,
                            quarantine: str | None = None) -> DataFrame:
    base = new_run_dir(spark, "ingest_feed_actions")
    return ing.ingest(load(spark, tables_dir).feed, ing.FEED_INGEST,
                      target or f"{base}/clean", quarantine or f"{base}/quarantine")


def run_ingest_message_actions(spark: SparkSession, tables_dir: str, target: str | None = None,
                               quarantine: str | None = None) -> DataFrame:
    base = new_run_dir(spark, "ingest_message_actions")
    return ing.ingest(load(spark, tables_dir).messages, ing.MESSAGE_INGEST,
                      target or f"{base}/clean", quarantine or f"{base}/quarantine")


def run_user_first_seen(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    t = load(spark, tables_dir)
    return state.merge_first_seen(spark, path or new_run_dir(spark, "user_first_seen"), t.feed, t.messages)


def run_user_profiles(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    t = load(spark, tables_dir)
    return state.merge_profiles(spark, path or new_run_dir(spark, "user_profiles"), t.feed, t.messages)


# ---------------------------------------------------------------- DuckDB statements

def _quality_sql(table: str, extra: dict) -> str:
    checks = {
        "null_gender": "gender IS NULL",
        "null_age": "age IS NULL",
        "null_os": "os IS NULL",
        "os_not_canonical": "os IS NOT NULL AND os NOT IN ('iOS', 'Android')",
        **extra,
    }
    parts = [f"SELECT '{table}' AS \"table\", day, '{name}' AS \"check\", "
             f"count(*) FILTER (WHERE {cond}) AS rows, "
             f"count(*) FILTER (WHERE {cond}) / count(*) AS share FROM d GROUP BY day"
             for name, cond in checks.items()]
    rep = (f"SELECT '{table}', day, 'repeated_row', sum(c - 1), sum(c - 1) / sum(c) "
           f"FROM (SELECT *, count(*) AS c FROM d GROUP BY ALL) GROUP BY day")
    return (f"(WITH d AS (SELECT *, CAST(time AS DATE) AS day FROM {table}) "
            + " UNION ALL ".join(parts + [rep]) + ")")


EVENT_QUALITY_REPORT_SQL = (
    "SELECT * FROM " + _quality_sql("feed_actions", {"unknown_action": "action IS NULL OR action NOT IN ('view', 'like')"})
    + " UNION ALL SELECT * FROM "
    + _quality_sql("message_actions", {"self_message": "coalesce(user_id = reciever_id, false)"}))

INGEST_FEED_ACTIONS_SQL = """
SELECT DISTINCT *, CAST(time AS DATE) AS event_date FROM feed_actions
WHERE user_id IS NOT NULL AND time IS NOT NULL AND action IN ('view', 'like')
"""

INGEST_MESSAGE_ACTIONS_SQL = """
SELECT DISTINCT *, CAST(time AS DATE) AS event_date FROM message_actions
WHERE user_id IS NOT NULL AND reciever_id IS NOT NULL AND time IS NOT NULL
"""

USER_FIRST_SEEN_SQL = """
SELECT 'feed' AS service, user_id, min(time) AS first_time, CAST(min(time) AS DATE) AS first_date
FROM feed_actions WHERE user_id IS NOT NULL GROUP BY user_id
UNION ALL
SELECT 'messenger', user_id, min(time), CAST(min(time) AS DATE)
FROM message_actions WHERE user_id IS NOT NULL GROUP BY user_id
"""

USER_PROFILES_SQL = """
WITH own AS (SELECT user_id, time, gender, age, os, source, country, city, exp_group FROM feed_actions
             UNION ALL
             SELECT user_id, time, gender, age, os, source, country, city, exp_group FROM message_actions),
last AS (SELECT user_id, min(time) AS first_seen, max(time) AS last_seen FROM own GROUP BY 1)
SELECT l.user_id, l.first_seen, l.last_seen, min(o.gender) AS gender, min(o.age) AS age, min(o.os) AS os,
       min(o.source) AS source, min(o.country) AS country, min(o.city) AS city, min(o.exp_group) AS exp_group
FROM last l JOIN own o ON o.user_id = l.user_id AND o.time = l.last_seen
GROUP BY l.user_id, l.first_seen, l.last_seen
"""

"""The daily activity mart: per-user feed and messenger activity of a day, sliced by gender,
age band and os, written idempotently into a table partitioned by ``event_date``.

Two flavours:

* ``daily_mart`` reproduces the original daily job: the sent and received sides are both
  grouped by the *sender's* demographic cell and joined on the user id only, so a user who
  receives from senders in k cells gets k rows, users who only send or only receive vanish,
  and the feed side is repeated per matched messenger row. ``users_received`` counts distinct
  senders (the intent of the name).
* ``daily_mart_clean`` counts every user once, in one cell, including send-only and
  receive-only users.

Every function works on a range of days at once (``event_date`` is part of every key), so a
backfill is one distributed job rather than a loop of daily jobs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulseboard.functions.labels import age_band, gender_label
from pulseboard.functions.metrics import LIKE, VIEW, count_when
from pulseboard.functions.time import in_days, parse_day, utc_date, yesterday
from pulseboard.operators.slices import slice_metrics
from pulseboard.plans.defaults import DAILY_AS_OF
from pulseboard.session import materialize, new_run_dir
from pulseboard.sources.sinks import (clear_partitions, conform, done_units, mark_done,
                                      overwrite_partitions, read_if_there, read_partitioned)
from pulseboard.sources.tables import load

CELL = ["gender", "age_categories", "os"]
MEASURES = ["likes", "views", "users_sent", "messages_sent", "users_received", "messages_received"]

MART_SCHEMA = T.StructType(
    [T.StructField("event_date", T.DateType()),
     T.StructField("metrics", T.StringType()),
     T.StructField("submetrics", T.StringType())]
    + [T.StructField(m, T.LongType()) for m in MEASURES])

# Slices of the mart: label written in ``metrics`` and the cell column it groups by.
SLICES = [("gender", "gender"), ("age", "age_categories"), ("os", "os")]


def _labelled(df: DataFrame) -> DataFrame:
    return df.withColumn("event_date", utc_date("time")) \
             .withColumn("age_categories", age_band("age")) \
             .withColumn("gender", gender_label("gender"))


def feed_daily(feed: DataFrame, first_day, last_day=None) -> DataFrame:
    """Per day, user and demographic cell: feed views and likes (every row counts)."""
    last_day = last_day or first_day
    rows = _labelled(feed.filter(in_days("time", first_day, last_day)))
    return (rows.groupBy("event_date", "user_id", *CELL)
                .agg(count_when(F.col("action") == VIEW).alias("views"),
                     count_when(F.col("action") == LIKE).alias("likes"))
                .select("event_date", "user_id", *CELL, "views", "likes"))


def message_daily_literal(messages: DataFrame, first_day, last_day=None) -> DataFrame:
    """Sent and received counts per user and *sender* cell, joined on (day, user id) only."""
    last_day = last_day or first_day
    rows = _labelled(messages.filter(in_days("time", first_day, last_day)))
    sent = rows.groupBy("event_date", "user_id", *CELL).agg(
        F.count_distinct("reciever_id").alias("users_sent"),
        F.count("*").alias("messages_sent"))
    received = (rows.groupBy("event_date", "reciever_id", *CELL).agg(
                    F.count_distinct("user_id").alias("users_received"),
                    F.count("*").alias("messages_received"))
                .select("event_date", F.col("reciever_id").alias("user_id"),
                        "users_received", "messages_received"))
    joined = sent.join(received, ["event_date", "user_id"], "inner")
    return joined.select("event_date", "user_id", *CELL, "users_sent", "messages_sent",
                         "users_received", "messages_received")


def message_daily_clean(messages: DataFrame, first_day, last_day=None) -> DataFrame:
    """Per day and user who sent or received: distinct partners and messages on each side.

    Both directions are stacked into one frame and aggregated once by (day, user): no join,
    and the distinct-partner counts are split by (user, partner) before the final merge, so
    a receiver of a large share of all messages does not land in one task with all of them.
    """
    last_day = last_day or first_day
    rows = messages.filter(in_days("time", first_day, last_day)) \
                   .select(utc_date("time").alias("event_date"), "user_id", "reciever_id")
    sides = rows.select(
        "event_date",
        F.explode(F.array(
            F.struct(F.col("user_id").alias("user_id"), F.col("reciever_id").alias("partner"),
                     F.lit(True).alias("sent")),
            F.struct(F.col("reciever_id").alias("user_id"), F.col("user_id").alias("partner"),
                     F.lit(False).alias("sent")))).alias("s")).select("event_date", "s.*")
    return sides.groupBy("event_date", "user_id").agg(
        F.count_distinct(F.when(F.col("sent"), F.col("partner"))).alias("users_sent"),
        count_when(F.col("sent")).alias("messages_sent"),
        F.count_distinct(F.when(~F.col("sent"), F.col("partner"))).alias("users_received"),
        count_when(~F.col("sent")).alias("messages_received"))


def slice_cells(combined: DataFrame) -> DataFrame:
    """Sum the measures by gender, by age band and by os in one grouping-sets aggregation;
    rows with a null os are left out of the os slice."""
    out = slice_metrics(combined, ["event_date"], dict(SLICES), MEASURES, drop_null=["os"])
    return conform(out, MART_SCHEMA)


def combine_literal(f: DataFrame, m: DataFrame) -> DataFrame:
    """Full outer match of feed and messenger rows on (day, user, cell), null os matching null."""
    keys = ["event_date", "user_id", *CELL]
    fa = f.select(*[F.col(k).alias(f"f_{k}") for k in keys], "views", "likes")
    ma = m.select(*[F.col(k).alias(f"m_{k}") for k in keys],
                  "users_sent", "messages_sent", "users_received", "messages_received")
    cond = None
    for k in keys:
        c = F.col(f"f_{k}").eqNullSafe(F.col(f"m_{k}"))
        cond = c if cond is None else cond & c
    joined = fa.join(ma, cond, "full_outer")
    return joined.select(
        *[F.coalesce(F.col(f"f_{k}"), F.col(f"m_{k}")).alias(k) for k in keys],
        *[F.coalesce(F.col(x), F.lit(0)).alias(x) for x in MEASURES])


def daily_mart_rows(feed: DataFrame, messages: DataFrame, first_day, last_day=None) -> DataFrame:
    """Mart rows of every day in the range, as the original daily job combines them."""
    last_day = last_day or first_day
    return slice_cells(combine_literal(feed_daily(feed, first_day, last_day),
                                       message_daily_literal(messages, first_day, last_day)))


def daily_mart(feed: DataFrame, messages: DataFrame, as_of) -> DataFrame:
    """Yesterday's mart rows."""
    d = yesterday(as_of)
    return daily_mart_rows(feed, messages, d, d)


def own_cell_candidate(df: DataFrame) -> F.Column:
    """Ordering struct of a user's own row: earliest time, then smallest os (null last)."""
    return F.struct(F.col("time"), F.col("os").isNull().alias("os_null"), F.col("os"),
                    gender_label("gender").alias("gender"), age_band("age").alias("age_categories"))


def daily_mart_clean_rows(feed: DataFrame, messages: DataFrame, first_day, last_day=None) -> DataFrame:
    """Mart rows in which every user of a day counts once in one demographic cell.

    The cell is taken from the user's earliest own row of the day (a feed row or a sent
    message); a user with only received messages that day takes the earliest own row over
    all data, and one with none at all gets 'female', '60+' and a null os.

    Feed rows and both sides of every message are stacked and aggregated once per (day, user)
    (the distinct-partner counts are split by partner before the final merge); that per-user
    frame is checkpointed, so the history lookup for receive-only users and the final slices
    read it instead of rescanning the day.
    """
    last_day = last_day or first_day
    f = feed.filter(in_days("time", first_day, last_day))
    m = messages.filter(in_days("time", first_day, last_day))
    cand_type = f.select(own_cell_candidate(f).alias("c")).schema["c"].dataType
    no_partner = F.lit(None).cast("long")
    feed_rows = f.select(
        utc_date("time").alias("event_date"), "user_id",
        (F.col("action") == VIEW).cast("long").alias("views"),
        (F.col("action") == LIKE).cast("long").alias("likes"),
        no_partner.alias("partner"), F.lit(None).cast("boolean").alias("sent"),
        own_cell_candidate(f).alias("cand"))
    sides = m.select(utc_date("time").alias("event_date"), F.explode(F.array(
        F.struct(F.col("user_id").alias("user_id"), F.col("reciever_id").alias("partner"),
                 F.lit(True).alias("sent"), own_cell_candidate(m).alias("cand")),
        F.struct(F.col("reciever_id").alias("user_id"), F.col("user_id").alias("partner"),
                 F.lit(False).alias("sent"), F.lit(None).cast(cand_type).alias("cand")))).alias("s"))
    msg_rows = sides.select(
        "event_date", "s.user_id", F.lit(0).cast("long").alias("views"), F.lit(0).cast("long").alias("likes"),
        "s.partner", "s.sent", "s.cand")
    per_user = materialize(
        feed_rows.unionByName(msg_rows).groupBy("event_date", "user_id").agg(
            F.sum("views").alias("views"), F.sum("likes").alias("likes"),
            F.count_distinct(F.when(F.col("sent"), F.col("partner"))).alias("users_sent"),
            count_when(F.col("sent")).alias("messages_sent"),
            F.count_distinct(F.when(~F.col("sent"), F.col("partner"))).alias("users_received"),
            count_when(~F.col("sent")).alias("messages_received"),
            F.min("cand").alias("cand")))
    # users without an own row that day: earliest own row over all data
    missing = per_user.filter(F.col("cand").isNull()).select("user_id").distinct()
    history = (feed.select("user_id", own_cell_candidate(feed).alias("cand"))
               .unionByName(messages.select("user_id", own_cell_candidate(messages).alias("cand")))
               .join(missing, "user_id", "left_semi")
               .groupBy("user_id").agg(F.min("cand").alias("hist_cand")))
    resolved = per_user.join(history, "user_id", "left").withColumn(
        "cell", F.coalesce(F.col("cand"), F.col("hist_cand")))
    combined = resolved.select(
        "event_date", "user_id",
        F.coalesce(F.col("cell.gender"), F.lit("female")).alias("gender"),
        F.coalesce(F.col("cell.age_categories"), F.lit("60+")).alias("age_categories"),
        F.col("cell.os").alias("os"),
        *MEASURES)
    return slice_cells(combined)


def daily_mart_clean(feed: DataFrame, messages: DataFrame, as_of) -> DataFrame:
    d = yesterday(as_of)
    return daily_mart_clean_rows(feed, messages, d, d)


def write_mart(rows: DataFrame, target: str, days: list[dt.date]) -> None:
    """Write the mart rows of ``days`` into ``target``, replacing what it has of those days; a day
    that has no rows any more is emptied."""
    spark = rows.sparkSession
    rows = materialize(conform(rows, MART_SCHEMA))
    stored = read_if_there(spark, target, MART_SCHEMA).filter(
        F.col("event_date").isin(days))
    stale = stored.select("event_date").distinct().join(rows, "event_date", "left_anti")
    emptied = [r.event_date for r in stale.collect()]
    overwrite_partitions(rows, target)
    clear_partitions(spark, target, MART_SCHEMA, emptied)


def read_mart(spark: SparkSession, target: str) -> DataFrame:
    return read_partitioned(spark, target, MART_SCHEMA)


def event_day_bounds(feed: DataFrame, messages: DataFrame) -> tuple[dt.date, dt.date]:
    """First and last UTC date with any feed or message row (two scalars to the driver)."""
    both = feed.select("time").unionByName(messages.select("time"))
    row = both.agg(utc_date(F.min("time")).alias("lo"), utc_date(F.max("time")).alias("hi")).first()
    return row.lo, row.hi


def events_per_day(feed: DataFrame, messages: DataFrame, first: dt.date, last: dt.date) -> dict:
    """Number of feed and message rows of each day that has any."""
    both = feed.select("time").unionByName(messages.select("time"))
    rows = both.filter(in_days("time", first, last)).groupBy(utc_date("time").alias("day")).count()
    return {r["day"]: r["count"] for r in rows.collect()}


def daily_mart_backfill(feed: DataFrame, messages: DataFrame, target: str,
                        first_day=None, last_day=None, days_per_job: int = 7) -> DataFrame:
    """Fill the mart for every day of ``[first_day, last_day]`` and return the mart table.

    Days are processed in chunks of ``days_per_job`` (one distributed job each). A chunk is
    recorded as done only after its partitions are committed, so a restart after a stop skips
    finished chunks and recomputes an interrupted one, whose partitions are then replaced. The
    record names the chunk's number of events, so a chunk that has got more is computed again.
    """
    spark = feed.sparkSession
    if first_day is None or last_day is None:
        lo, hi = event_day_bounds(feed, messages)
        first_day = first_day or lo
        last_day = last_day or hi
    first, last = parse_day(first_day), parse_day(last_day)
    progress = f"{target.rstrip('/')}_progress"
    done = done_units(spark, progress)
    events = events_per_day(feed, messages, first, last)
    start = first
    while start <= last:
        end = min(last, start + dt.timedelta(days=days_per_job - 1))
        days = [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
        n_events = sum(events.get(day, 0) for day in days)
        unit = f"{start.isoformat()}..{end.isoformat()}:{n_events}"
        if unit not in done:
            write_mart(daily_mart_rows(feed, messages, start, end), target, days)
            mark_done(spark, progress, [unit])
        start = end + dt.timedelta(days=1)
    return read_mart(spark, target).filter(
        F.col("event_date").between(F.lit(first), F.lit(last)))


# ---------------------------------------------------------------- entry points

def run_feed_daily(spark: SparkSession, tables_dir: str, as_of=DAILY_AS_OF) -> DataFrame:
    return feed_daily(load(spark, tables_dir).feed, yesterday(as_of))


def run_message_daily_literal(spark: SparkSession, tables_dir: str, as_of=DAILY_AS_OF) -> DataFrame:
    return message_daily_literal(load(spark, tables_dir).messages, yesterday(as_of))


def run_message_daily_clean(spark: SparkSession, tables_dir: str, as_of=DAILY_AS_OF) -> DataFrame:
    rows = message_daily_clean(load(spark, tables_dir).messages, yesterday(as_of))
    return rows.select("event_date", "user_id", "users_sent", "messages_sent",
                       "users_received", "messages_received")


def run_daily_mart(spark: SparkSession, tables_dir: str, as_of=DAILY_AS_OF, target: str | None = None) -> DataFrame:
    """Compute yesterday's mart, write the day into ``target`` and return the written day."""
    t = load(spark, tables_dir)
    target = target or new_run_dir(spark, "daily_mart")
    write_mart(daily_mart(t.feed, t.messages, as_of), target, [yesterday(as_of)])
    d = yesterday(as_of)
    return read_mart(spark, target).filter(F.col("event_date") == F.lit(d))


def run_daily_mart_clean(spark: SparkSession, tables_dir: str, as_of=DAILY_AS_OF,
                         target: str | None = None) -> DataFrame:
    t = load(spark, tables_dir)
    target = target or new_run_dir(spark, "daily_mart_clean")
    write_mart(daily_mart_clean(t.feed, t.messages, as_of), target, [yesterday(as_of)])
    d = yesterday(as_of)
    return read_mart(spark, target).filter(F.col("event_date") == F.lit(d))


def run_daily_mart_backfill(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    t = load(spark, tables_dir)
    target = target or new_run_dir(spark, "daily_mart_backfill")
    return daily_mart_backfill(t.feed, t.messages, target)


# ---------------------------------------------------------------- DuckDB statements (default parameters)

_LABELS = """
  CASE WHEN gender = '1' THEN 'male' ELSE 'female' END AS gender,
  CASE WHEN age < 18 THEN '0 - 17' WHEN age < 30 THEN '18-29' WHEN age < 46 THEN '30-45'
       WHEN age < 60 THEN '46-59' ELSE '60+' END AS age_categories,
  os"""

FEED_DAILY_SQL = """
SELECT CAST(time AS DATE) AS event_date, user_id,""" + _LABELS + """,
       count(*) FILTER (WHERE action = 'view') AS views,
       count(*) FILTER (WHERE action = 'like') AS likes
FROM feed_actions WHERE CAST(time AS DATE) = DATE '2024-06-09'
GROUP BY ALL
"""

MESSAGE_DAILY_LITERAL_SQL = """
WITH r AS (SELECT CAST(time AS DATE) AS event_date, user_id, reciever_id,""" + _LABELS + """
           FROM message_actions WHERE CAST(time AS DATE) = DATE '2024-06-09'),
     s AS (SELECT event_date, user_id, gender, age_categories, os,
                  count(DISTINCT reciever_id) AS users_sent, count(*) AS messages_sent
           FROM r GROUP BY ALL),
     v AS (SELECT event_date, reciever_id AS user_id, gender, age_categories, os,
                  count(DISTINCT user_id) AS users_received, count(*) AS messages_received
           FROM r GROUP BY event_date, reciever_id, gender, age_categories, os)
SELECT s.event_date, s.user_id, s.gender, s.age_categories, s.os, s.users_sent, s.messages_sent,
       v.users_received, v.messages_received
FROM s JOIN v ON s.user_id = v.user_id AND s.event_date = v.event_date
"""

MESSAGE_DAILY_CLEAN_SQL = """
WITH r AS (SELECT CAST(time AS DATE) AS event_date, user_id, reciever_id
           FROM message_actions WHERE CAST(time AS DATE) = DATE '2024-06-09'),
     s AS (SELECT event_date, user_id, count(DISTINCT reciever_id) AS users_sent, count(*) AS messages_sent
           FROM r GROUP BY 1, 2),
     v AS (SELECT event_date, reciever_id AS user_id, count(DISTINCT user_id) AS users_received,
                  count(*) AS messages_received FROM r GROUP BY 1, 2)
SELECT coalesce(s.event_date, v.event_date) AS event_date, coalesce(s.user_id, v.user_id) AS user_id,
       coalesce(users_sent, 0) AS users_sent, coalesce(messages_sent, 0) AS messages_sent,
       coalesce(users_received, 0) AS users_received, coalesce(messages_received, 0) AS messages_received
FROM s FULL OUTER JOIN v ON s.user_id = v.user_id AND s.event_date = v.event_date
"""

DAILY_MART_SQL = """
WITH f AS (""" + FEED_DAILY_SQL + """),
     m AS (""" + MESSAGE_DAILY_LITERAL_SQL + """),
     c AS (
       SELECT coalesce(f.event_date, m.event_date) AS event_date,
              coalesce(f.gender, m.gender) AS gender,
              coalesce(f.age_categories, m.age_categories) AS age_categories,
              CASE WHEN f.user_id IS NOT NULL THEN f.os ELSE m.os END AS os,
              coalesce(f.likes, 0) AS likes, coalesce(f.views, 0) AS views,
              coalesce(m.users_sent, 0) AS users_sent, coalesce(m.messages_sent, 0) AS messages_sent,
              coalesce(m.users_received, 0) AS users_received,
              coalesce(m.messages_received, 0) AS messages_received
       FROM f FULL OUTER JOIN m
         ON f.event_date = m.event_date AND f.user_id = m.user_id AND f.gender = m.gender
        AND f.age_categories = m.age_categories AND f.os IS NOT DISTINCT FROM m.os)
SELECT event_date, 'gender' AS metrics, gender AS submetrics, sum(likes) AS likes, sum(views) AS views,
       sum(users_sent) AS users_sent, sum(messages_sent) AS messages_sent,
       sum(users_received) AS users_received, sum(messages_received) AS messages_received
FROM c GROUP BY event_date, gender
UNION ALL
SELECT event_date, 'age', age_categories, sum(likes), sum(views), sum(users_sent), sum(messages_sent),
       sum(users_received), sum(messages_received)
FROM c GROUP BY event_date, age_categories
UNION ALL
SELECT event_date, 'os', os, sum(likes), sum(views), sum(users_sent), sum(messages_sent),
       sum(users_received), sum(messages_received)
FROM c WHERE os IS NOT NULL GROUP BY event_date, os
"""

DAILY_MART_CLEAN_SQL = """
WITH own AS (
  SELECT user_id, time, os, gender, age FROM feed_actions
  UNION ALL
  SELECT user_id, time, os, gender, age FROM message_actions),
lab AS (SELECT user_id, time, os,""" + _LABELS.replace("os", "", 1).strip().rstrip(",") + """
        FROM own),
firsts AS (
  SELECT user_id,
         arg_min(struct_pack(gender := gender, age_categories := age_categories, os := os),
                 (CAST(time AS DATE) <> DATE '2024-06-09', time, os IS NULL, os, gender, age_categories)) AS cell
  FROM lab GROUP BY 1),
f AS (SELECT user_id, count(*) FILTER (WHERE action = 'view') AS views,
             count(*) FILTER (WHERE action = 'like') AS likes
      FROM feed_actions WHERE CAST(time AS DATE) = DATE '2024-06-09' GROUP BY 1),
m AS (SELECT user_id, users_sent, messages_sent, users_received, messages_received
      FROM (""" + MESSAGE_DAILY_CLEAN_SQL + """)),
u AS (SELECT user_id FROM f UNION SELECT user_id FROM m),
c AS (
  SELECT coalesce(fs.cell.gender, 'female') AS gender,
         coalesce(fs.cell.age_categories, '60+') AS age_categories,
         fs.cell.os AS os,
         coalesce(f.likes, 0) AS likes, coalesce(f.views, 0) AS views,
         coalesce(m.users_sent, 0) AS users_sent, coalesce(m.messages_sent, 0) AS messages_sent,
         coalesce(m.users_received, 0) AS users_received, coalesce(m.messages_received, 0) AS messages_received
  FROM u LEFT JOIN f USING (user_id) LEFT JOIN m USING (user_id) LEFT JOIN firsts fs USING (user_id))
SELECT DATE '2024-06-09' AS event_date, 'gender' AS metrics, gender AS submetrics, sum(likes) AS likes,
       sum(views) AS views, sum(users_sent) AS users_sent, sum(messages_sent) AS messages_sent,
       sum(users_received) AS users_received, sum(messages_received) AS messages_received
FROM c GROUP BY gender
UNION ALL
SELECT DATE '2024-06-09', 'age', age_categories, sum(likes), sum(views), sum(users_sent), sum(messages_sent),
       sum(users_received), sum(messages_received)
FROM c GROUP BY age_categories
UNION ALL
SELECT DATE '2024-06-09', 'os', os, sum(likes), sum(views), sum(users_sent), sum(messages_sent),
       sum(users_received), sum(messages_received)
FROM c WHERE os IS NOT NULL GROUP BY os
"""

# The mart of every day with feed or message rows (backfill over the whole span, and the
# incremental mart once every file has been consumed).
DAILY_MART_BACKFILL_SQL = DAILY_MART_SQL.replace("WHERE CAST(time AS DATE) = DATE '2024-06-09'", "")

"""Cohort jobs: daily retention, weekly new / retained / gone audience, retention by
acquisition source, ad-campaign quality and the contribution of segments to a DAU change.

Retention and the weekly audience need, per user, the set of active days or weeks. It is
built from the distinct days of each ``user_id`` (hash aggregation before the shuffle, so a user holding
a third of all events is reduced in every task before the shuffle); the set is bounded by
the number of days in the history, not by event volume. Statuses and cohort cells are then
generated from the sorted set and counted by a second, tiny aggregation - one shuffle of
per-user data in total, no self-join. Jobs that need per-day measures per user first reduce
to one row per (user, day) and use a window partitioned by ``user_id``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulseboard.functions.labels import age_band, gender_label
from pulseboard.functions.metrics import LIKE, VIEW, count_when, ratio
from pulseboard.functions.time import in_days, today, utc_date, week_start, yesterday
from pulseboard.plans.defaults import DAILY_AS_OF
from pulseboard.plans.present import heatmap, present, stacked
from pulseboard.sources.tables import load

NEW, RETAINED, GONE = "new", "retained", "gone"


def active_days(feed: DataFrame) -> DataFrame:
    """Per user: the sorted set of UTC dates with feed activity and the first of them."""
    days = feed.select("user_id", utc_date("time").alias("date")).distinct()
    per_user = days.groupBy("user_id").agg(F.array_sort(F.collect_list("date")).alias("dates"))
    return per_user.withColumn("start_date", F.element_at("dates", 1))


def retention_matrix(feed: DataFrame, as_of, days: int = 20) -> DataFrame:
    """Active users per (start_date, date) for cohorts starting on or after today - ``days``."""
    first_cohort = today(as_of) - dt.timedelta(days=days)
    users = active_days(feed).filter(F.col("start_date") >= F.lit(first_cohort))
    cells = users.select("start_date", F.explode("dates").alias("date"))
    return cells.groupBy("start_date", "date").agg(F.count("*").alias("active_users"))


def retention(feed: DataFrame, as_of, days: int = 20) -> DataFrame:
    """Retention matrix with both dates as yyyy-MM-dd text, as the dashboard dataset."""
    m = retention_matrix(feed, as_of, days)
    return m.select(F.col("date").cast("string").alias("date"),
                    F.col("start_date").cast("string").alias("start_date"),
                    "active_users")


def with_cohort_rate(matrix: DataFrame, keys: list[str]) -> DataFrame:
    """Add cohort_size (active users at offset 0 of the cohort) and rate = active / size."""
    cohort = Window.partitionBy(*keys)
    return (matrix
            .withColumn("cohort_size",
                        F.max(F.when(F.col("day_offset") == 0, F.col("active_users"))).over(cohort))
            .withColumn("rate", ratio("active_users", "cohort_size")))


def retention_rate(feed: DataFrame, as_of, days: int = 20) -> DataFrame:
    """Retention matrix normalised by cohort size, with the day offset, for the heatmap."""
    m = (retention_matrix(feed, as_of, days)
         .withColumn("day_offset", F.datediff("date", "start_date")))
    return with_cohort_rate(m, ["start_date"]).select(
        "start_date", "date", "day_offset", "active_users", "cohort_size", "rate")


def retention_chart(feed: DataFrame, as_of, limit: int = 1000) -> DataFrame:
    """The heatmap request: max active users per cell, ordered by date and cohort, first ``limit``."""
    cells = heatmap(retention(feed, as_of), "date", "start_date", "active_users", "max")
    return present(cells, ["date", "start_date"], limit)


def weekly_statuses(feed: DataFrame) -> DataFrame:
    """Per (user, active week): the user's status that week ('retained' when also active the
    week before, else 'new'), plus a 'gone' row for the week after an active week in which the
    user is not active. Generated from each user's sorted set of active weeks."""
    weeks = feed.select("user_id", week_start(utc_date("time")).alias("week")).distinct()
    per_user = weeks.groupBy("user_id").agg(F.array_sort(F.collect_list("week")).alias("ws"))
    events = F.expr("""
        flatten(transform(ws, (w, i) -> array_compact(array(
            named_struct('this_week', w,
                         'status', IF(coalesce(IF(i > 0, ws[i - 1], NULL) = date_sub(w, 7), false),
                                      'retained', 'new')),
            IF(coalesce(IF(i < size(ws) - 1, ws[i + 1], NULL) = date_add(w, 7), false),
               NULL, named_struct('this_week', date_add(w, 7), 'status', 'gone'))))))""")
    return per_user.select("user_id", F.explode(events).alias("e")).select(
        "e.this_week", "e.status", "user_id")


def weekly_audience(feed: DataFrame, as_of) -> DataFrame:
    """Weekly new, retained and gone users (gone negative); the week after as_of's week is left out."""
    excluded = week_start(F.lit(today(as_of))) + F.expr("INTERVAL 7 DAYS")
    counts = (weekly_statuses(feed).groupBy("this_week", "status").agg(F.count("*").alias("n"))
              .filter(F.col("this_week") != F.to_date(excluded)))
    return counts.select(
        "this_week", F.date_sub("this_week", 7).alias("previous_week"), "status",
        F.when(F.col("status") == GONE, -F.col("n")).otherwise(F.col("n")).alias("num_users"))


def weekly_audience_chart(audience: DataFrame) -> DataFrame:
    """One row per week with new, retained and gone side by side (0 where absent)."""
    wide = stacked(audience, "this_week", "status", [NEW, RETAINED, GONE], "num_users")
    return wide.select("this_week", *[F.col(s).cast("long").alias(s) for s in (NEW, RETAINED, GONE)])


def weekly_audience_approx(feed: DataFrame, as_of, lg_nominal: int = 20) -> DataFrame:
    """Weekly audience from theta sketches, without a shuffle of per-user rows.

    One sketch of the users of each week is built by partial aggregation; consecutive weeks meet
    in a join of one row per week. Each status is estimated by itself, as an intersection or a
    difference, so its error follows its own size and not that of the whole audience.
    """
    sketches = (feed.groupBy(week_start(utc_date("time")).alias("week"))
                    .agg(F.theta_sketch_agg("user_id", lg_nominal).alias("sk")))
    cur = sketches.select(F.col("week").alias("this_week"), F.col("sk").alias("sk_cur"))
    prev = sketches.select(F.date_add("week", 7).alias("this_week"), F.col("sk").alias("sk_prev"))

    def users(both: Column, cur_only: Column, prev_only: Column) -> Column:
        return F.when(F.col("sk_prev").isNull(), cur_only).when(
            F.col("sk_cur").isNull(), prev_only).otherwise(F.theta_sketch_estimate(both))

    zero = F.lit(0)
    est = cur.join(prev, "this_week", "full_outer").select(
        "this_week",
        users(F.theta_difference("sk_cur", "sk_prev"), F.theta_sketch_estimate("sk_cur"), zero).alias(NEW),
        users(F.theta_intersection("sk_cur", "sk_prev"), zero, zero).alias(RETAINED),
        users(F.theta_difference("sk_prev", "sk_cur"), zero, F.theta_sketch_estimate("sk_prev")).alias(GONE))
    long = est.select("this_week", F.stack(
        F.lit(3),
        F.lit(NEW), F.col(NEW), F.lit(RETAINED), F.col(RETAINED), F.lit(GONE), -F.col(GONE)).alias("status", "num_users"))
    excluded = F.to_date(week_start(F.lit(today(as_of))) + F.expr("INTERVAL 7 DAYS"))
    return (long.filter((F.col("num_users") != 0) & (F.col("this_week") != excluded))
                .select("this_week", F.date_sub("this_week", 7).alias("previous_week"), "status",
                        F.col("num_users").cast("long").alias("num_users")))


def first_source() -> Column:
    """Earliest of rows (``first_time``, ``source``); at equal times the smallest source, null last."""
    return F.min(F.struct("first_time", F.col("source").isNull().alias("no_source"), "source"))


def user_first_rows(feed: DataFrame) -> DataFrame:
    """Per (user, date) rows with the user's start_date and acquisition source, plus the day's
    views and likes. The source is the one on the user's earliest row; among rows sharing that
    time the smallest non-null value wins. Events are hash-aggregated before anything is sorted."""
    cells = feed.groupBy("user_id", utc_date("time").alias("date"), "source").agg(
        F.min("time").alias("first_time"),
        count_when(F.col("action") == VIEW).alias("views"),
        count_when(F.col("action") == LIKE).alias("likes"))
    first = first_source().over(Window.partitionBy("user_id"))
    return (cells.withColumn("first", first)
            .groupBy("user_id", "date", utc_date("first.first_time").alias("start_date"),
                     F.col("first.source").alias("source"))
            .agg(F.sum("views").alias("views"), F.sum("likes").alias("likes")))


def retention_by_source(feed: DataFrame) -> DataFrame:
    """Retention by acquisition source over all cohorts: active users per day offset."""
    rows = user_first_rows(feed).withColumn("day_offset", F.datediff("date", "start_date"))
    m = rows.groupBy("source", "start_date", "day_offset").agg(F.count("*").alias("active_users"))
    return with_cohort_rate(m, ["source", "start_date"]).select(
        "source", "start_date", "day_offset", "active_users", "cohort_size", "rate")


def campaign_quality(feed: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Each campaign judged by the users it brought (source 'ads', first day inside its flight):
    cohort size, day-1 and day-7 return, first-week views, likes and ctr, cost per user.

    Per-user facts come from one window pass partitioned by user; the per-user aggregation
    reuses that partitioning. Flights are expanded to one row per day so users meet their
    campaigns through an equi-join on the start date.
    """
    rows = user_first_rows(feed)
    offset = F.datediff("date", "start_date")
    users = (rows.groupBy("user_id", "start_date", "source").agg(
                F.max((offset == 1).cast("int")).alias("day1"),
                F.max((offset == 7).cast("int")).alias("day7"),
                F.sum(F.when(offset <= 6, F.col("views")).otherwise(0)).alias("views7"),
                F.sum(F.when(offset <= 6, F.col("likes")).otherwise(0)).alias("likes7"))
             .filter(F.col("source") == "ads"))
    flight_days = campaigns.filter("start_date <= end_date").select(
        "campaign_id", F.explode(F.sequence("start_date", "end_date")).alias("cohort_day"))
    # the registry expanded to days is small by construction: it is the broadcast side, and
    # the per-user table streams through the join without a shuffle
    joined = users.join(F.broadcast(flight_days), users["start_date"] == flight_days["cohort_day"])
    agg = joined.groupBy("campaign_id").agg(
        F.count("user_id").alias("cohort_size"),
        F.avg("day1").alias("day1_share"),
        F.avg("day7").alias("day7_share"),
        F.sum("views7").cast("long").alias("views"),
        F.sum("likes7").cast("long").alias("likes"))
    # campaigns whose cohort is empty keep their row (registry-sized left join)
    full = campaigns.select("campaign_id", "channel", "budget").join(agg, "campaign_id", "left")
    return full.select(
        "campaign_id", "channel",
        F.coalesce("cohort_size", F.lit(0)).cast("long").alias("cohort_size"),
        "day1_share", "day7_share",
        F.coalesce("views", F.lit(0)).cast("long").alias("views"),
        F.coalesce("likes", F.lit(0)).cast("long").alias("likes"),
        ratio("likes", "views").alias("ctr"),
        F.when(F.col("cohort_size") > 0, F.col("budget") / F.col("cohort_size")).alias("cost_per_user"))


DIMENSIONS = ("os", "gender", "age", "source")


def drop_contribution(feed: DataFrame, day) -> DataFrame:
    """Per (dimension, segment): DAU on ``day`` against the mean of the previous seven days,
    and the segment's share of the total change; rank 1 = most negative change per dimension.
    """
    x = day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day)[:10])
    first = x - dt.timedelta(days=7)
    rows = feed.filter(in_days("time", first, x))
    cells = rows.select(
        utc_date("time").alias("day"), "user_id",
        F.coalesce(F.col("os"), F.lit("unknown")).alias("os"),
        gender_label("gender").alias("gender"),
        age_band("age").alias("age"),
        F.coalesce(F.col("source"), F.lit("unknown")).alias("source")).distinct()
    seg = cells.select("day", "user_id", F.stack(
        F.lit(4), *[v for d in DIMENSIONS for v in (F.lit(d), F.col(d))]).alias("dimension", "segment"))
    dau = seg.groupBy("dimension", "segment", "day").agg(F.count_distinct("user_id").alias("n"))
    per_seg = dau.groupBy("dimension", "segment").agg(
        F.coalesce(F.sum(F.when(F.col("day") == F.lit(x), F.col("n"))), F.lit(0)).cast("long").alias("dau"),
        (F.coalesce(F.sum(F.when(F.col("day") < F.lit(x), F.col("n"))), F.lit(0)) / 7.0).alias("baseline"))
    totals = rows.groupBy(utc_date("time").alias("day")).agg(F.count_distinct("user_id").alias("n")).agg(
        F.coalesce(F.sum(F.when(F.col("day") == F.lit(x), F.col("n"))), F.lit(0)).alias("total_x"),
        (F.coalesce(F.sum(F.when(F.col("day") < F.lit(x), F.col("n"))), F.lit(0)) / 7.0).alias("total_base"))
    change = F.col("dau") - F.col("baseline")
    # the day totals are one row: read them as scalar subqueries
    total_change = totals.select(F.col("total_x") - F.col("total_base")).scalar()
    out = per_seg.select(
        "dimension", "segment", "dau", "baseline", change.alias("change"),
        F.when(total_change != 0, change / total_change).alias("share"))
    rank = F.row_number().over(Window.partitionBy("dimension").orderBy(F.col("change"), F.col("segment")))
    return out.withColumn("rank", rank.cast("int"))


# ---------------------------------------------------------------- entry points

def run_retention(spark: SparkSession, tables_dir: str, as_of=DAILY_AS_OF) -> DataFrame:
    return retention(load(spark, tables_dir).feed, as_of)


def run_retention_rate(spark: SparkSession, tables_dir: str, as_of=DAILY_AS_OF) -> DataFrame:
    return retention_rate(load(spark, tables_dir).feed, as_of)


def run_retention_chart(spark: SparkSession, tables_dir: str, as_of=DAILY_AS_OF) -> DataFrame:
    return retention_chart(load(spark, tables_dir).feed, as_of)


def run_weekly_audience(spark: SparkSession, tables_dir: str, as_of=DAILY_AS_OF) -> DataFrame:
    return weekly_audience(load(spark, tables_dir).feed, as_of)


def run_weekly_audience_chart(spark: SparkSession, tables_dir: str, as_of=DAILY_AS_OF) -> DataFrame:
    return weekly_audience_chart(weekly_audience(load(spark, tables_dir).feed, as_of))


def run_weekly_audience_approx(spark: SparkSession, tables_dir: str, as_of=DAILY_AS_OF) -> DataFrame:
    return weekly_audience_approx(load(spark, tables_dir).feed, as_of)


def run_retention_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retention_by_source(load(spark, tables_dir).feed)


def run_campaign_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load(spark, tables_dir)
    return campaign_quality(t.feed, t.campaigns)


def run_drop_contribution(spark: SparkSession, tables_dir: str, as_of=DAILY_AS_OF) -> DataFrame:
    return drop_contribution(load(spark, tables_dir).feed, yesterday(as_of))


# ---------------------------------------------------------------- DuckDB statements (default parameters)

RETENTION_SQL = """
WITH ud AS (SELECT DISTINCT user_id, CAST(time AS DATE) AS d FROM feed_actions),
     s AS (SELECT user_id, min(d) AS start_date FROM ud GROUP BY 1)
SELECT CAST(ud.d AS VARCHAR) AS date, CAST(s.start_date AS VARCHAR) AS start_date, count(*) AS active_users
FROM ud JOIN s USING (user_id)
WHERE s.start_date >= DATE '2024-06-10' - 20
GROUP BY 1, 2
"""

RETENTION_RATE_SQL = """
WITH ud AS (SELECT DISTINCT user_id, CAST(time AS DATE) AS d FROM feed_actions),
     s AS (SELECT user_id, min(d) AS start_date FROM ud GROUP BY 1),
     m AS (SELECT s.start_date, ud.d AS date, count(*) AS active_users
           FROM ud JOIN s USING (user_id) WHERE s.start_date >= DATE '2024-06-10' - 20 GROUP BY 1, 2)
SELECT m.start_date, m.date, CAST(m.date - m.start_date AS INTEGER) AS day_offset, m.active_users,
       c.active_users AS cohort_size, m.active_users / c.active_users AS rate
FROM m JOIN m c ON c.start_date = m.start_date AND c.date = c.start_date
"""

RETENTION_CHART_SQL = """
SELECT date, start_date, max(active_users) AS active_users FROM (""" + RETENTION_SQL + """)
GROUP BY 1, 2 ORDER BY date, start_date LIMIT 1000
"""

WEEKLY_AUDIENCE_SQL = """
WITH uw AS (SELECT DISTINCT user_id, CAST(date_trunc('week', CAST(time AS DATE)) AS DATE) AS w FROM feed_actions),
     weeks AS (SELECT DISTINCT w FROM uw UNION SELECT DISTINCT w + 7 FROM uw),
     cur AS (SELECT weeks.w AS this_week, uw.user_id FROM weeks JOIN uw ON uw.w = weeks.w),
     prv AS (SELECT weeks.w AS this_week, uw.user_id FROM weeks JOIN uw ON uw.w = weeks.w - 7),
     st AS (
       SELECT coalesce(c.this_week, p.this_week) AS this_week,
              CASE WHEN c.user_id IS NULL THEN 'gone' WHEN p.user_id IS NULL THEN 'new' ELSE 'retained' END AS status
       FROM cur c FULL OUTER JOIN prv p ON c.this_week = p.this_week AND c.user_id = p.user_id)
SELECT this_week, CAST(this_week - 7 AS DATE) AS previous_week, status,
       CASE WHEN status = 'gone' THEN -count(*) ELSE count(*) END AS num_users
FROM st
WHERE this_week <> CAST(date_trunc('week', DATE '2024-06-10') AS DATE) + 7
GROUP BY this_week, status
"""

WEEKLY_AUDIENCE_CHART_SQL = """
SELECT this_week,
       coalesce(sum(num_users) FILTER (WHERE status = 'new'), 0) AS new,
       coalesce(sum(num_users) FILTER (WHERE status = 'retained'), 0) AS retained,
       coalesce(sum(num_users) FILTER (WHERE status = 'gone'), 0) AS gone
FROM (""" + WEEKLY_AUDIENCE_SQL + """) GROUP BY this_week
"""

RETENTION_BY_SOURCE_SQL = """
WITH firsts AS (SELECT user_id, min(time) AS t0 FROM feed_actions GROUP BY 1),
     src AS (SELECT f.user_id, CAST(f.t0 AS DATE) AS start_date, min(a.source) AS source
             FROM firsts f JOIN feed_actions a ON a.user_id = f.user_id AND a.time = f.t0 GROUP BY 1, 2),
     ud AS (SELECT DISTINCT user_id, CAST(time AS DATE) AS d FROM feed_actions),
     m AS (SELECT src.source, src.start_date, CAST(ud.d - src.start_date AS INTEGER) AS day_offset, count(*) AS active_users
           FROM ud JOIN src USING (user_id) GROUP BY 1, 2, 3)
SELECT m.source, m.start_date, m.day_offset, m.active_users, c.active_users AS cohort_size,
       m.active_users / c.active_users AS rate
FROM m JOIN m c ON c.source IS NOT DISTINCT FROM m.source AND c.start_date = m.start_date AND c.day_offset = 0
"""

CAMPAIGN_QUALITY_SQL = """
WITH firsts AS (SELECT user_id, min(time) AS t0 FROM feed_actions GROUP BY 1),
     src AS (SELECT f.user_id, CAST(f.t0 AS DATE) AS start_date, min(a.source) AS source
             FROM firsts f JOIN feed_actions a ON a.user_id = f.user_id AND a.time = f.t0 GROUP BY 1, 2),
     ads AS (SELECT * FROM src WHERE source = 'ads'),
     per_user AS (
       SELECT ads.user_id, ads.start_date,
              max(CASE WHEN CAST(a.time AS DATE) = ads.start_date + 1 THEN 1 ELSE 0 END) AS day1,
              max(CASE WHEN CAST(a.time AS DATE) = ads.start_date + 7 THEN 1 ELSE 0 END) AS day7,
              count(*) FILTER (WHERE a.action = 'view' AND CAST(a.time AS DATE) <= ads.start_date + 6) AS views,
              count(*) FILTER (WHERE a.action = 'like' AND CAST(a.time AS DATE) <= ads.start_date + 6) AS likes
       FROM ads JOIN feed_actions a ON a.user_id = ads.user_id GROUP BY 1, 2)
SELECT c.campaign_id, c.channel, count(p.user_id) AS cohort_size,
       avg(p.day1) AS day1_share, avg(p.day7) AS day7_share,
       coalesce(sum(p.views), 0) AS views, coalesce(sum(p.likes), 0) AS likes,
       CAST(coalesce(sum(p.likes), 0) AS DOUBLE) / nullif(coalesce(sum(p.views), 0), 0) AS ctr,
       c.budget / nullif(count(p.user_id), 0) AS cost_per_user
FROM ad_campaigns c LEFT JOIN per_user p ON p.start_date BETWEEN c.start_date AND c.end_date
GROUP BY c.campaign_id, c.channel, c.budget
"""

DROP_CONTRIBUTION_SQL = """
WITH r AS (
  SELECT CAST(time AS DATE) AS day, user_id,
         coalesce(os, 'unknown') AS os,
         CASE WHEN gender = '1' THEN 'male' ELSE 'female' END AS gender,
         CASE WHEN age < 18 THEN '0 - 17' WHEN age < 30 THEN '18-29' WHEN age < 46 THEN '30-45'
              WHEN age < 60 THEN '46-59' ELSE '60+' END AS age,
         coalesce(source, 'unknown') AS source
  FROM feed_actions WHERE CAST(time AS DATE) BETWEEN DATE '2024-06-02' AND DATE '2024-06-09'),
seg AS (SELECT day, user_id, 'os' AS dimension, os AS segment FROM r
        UNION ALL SELECT day, user_id, 'gender', gender FROM r
        UNION ALL SELECT day, user_id, 'age', age FROM r
        UNION ALL SELECT day, user_id, 'source', source FROM r),
d AS (SELECT dimension, segment, day, count(DISTINCT user_id) AS n FROM seg GROUP BY 1, 2, 3),
p AS (SELECT dimension, segment,
             coalesce(sum(n) FILTER (WHERE day = DATE '2024-06-09'), 0) AS dau,
             coalesce(sum(n) FILTER (WHERE day < DATE '2024-06-09'), 0) / 7.0 AS baseline
      FROM d GROUP BY 1, 2),
t AS (SELECT coalesce(sum(n) FILTER (WHERE day = DATE '2024-06-09'), 0) AS tx,
             coalesce(sum(n) FILTER (WHERE day < DATE '2024-06-09'), 0) / 7.0 AS tb
      FROM (SELECT day, count(DISTINCT user_id) AS n FROM r GROUP BY 1))
SELECT dimension, segment, dau, baseline, dau - baseline AS change,
       (dau - baseline) / nullif(tx - tb, 0) AS share,
       CAST(row_number() OVER (PARTITION BY dimension ORDER BY dau - baseline, segment) AS INTEGER) AS rank
FROM p, t
"""

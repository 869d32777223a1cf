"""15-minute anomaly alerts on feed metrics.

``slot_metrics`` aggregates finished 15-minute slots; ``iqr_bounds`` turns them into a long
(metric, ts, value) series and derives interquartile-range bounds from the five previous
slots, smoothed by a centred mean; ``alerts_latest`` judges the newest slot of each metric;
``alerts_backtest`` replays the rule over all history using only slots up to each one.

The heavy part is the scan and slot aggregation (partial + final hash aggregate). The
windows afterwards are partitioned by metric and hold one row per slot: their size depends
on the time span covered, never on event volume.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulseboard.functions import text
from pulseboard.functions.metrics import likes, ratio, views
from pulseboard.functions.time import closed_slots, slot_floor, slot_start
from pulseboard.plans.defaults import CHART_AS_OF, LIVE_AS_OF
from pulseboard.session import new_run_dir
from pulseboard.sources.tables import load

METRICS = ["users_feed", "views", "likes", "ctr"]
PREVIOUS_SLOTS = 5
WIDTH = 4.0
SMOOTH = 5


def slot_aggregate(feed: DataFrame) -> DataFrame:
    """Users, views, likes and ctr per 15-minute slot with rows."""
    return (feed.groupBy(slot_start("time").alias("ts"))
                .agg(F.count_distinct("user_id").alias("users_feed"),
                     views().alias("views"), likes().alias("likes"))
                .withColumn("ctr", ratio("likes", "views")))


def slot_metrics(feed: DataFrame, as_of) -> DataFrame:
    """Finished slots from yesterday 00:00 up to (excluding) the slot containing ``as_of``."""
    agg = slot_aggregate(feed.filter(closed_slots("time", as_of)))
    return agg.select("ts", F.to_date("ts").alias("date"), F.date_format("ts", "HH:mm").alias("hm"),
                      "users_feed", "views", "likes", "ctr")


def to_long(slots: DataFrame, metrics: list[str] = METRICS) -> DataFrame:
    """One row per (metric, slot) with the value as a double."""
    pairs = [v for m in metrics for v in (F.lit(m), F.col(m).cast("double"))]
    keep = [c for c in ("ts", "date", "hm") if c in slots.columns]
    return slots.select(*keep, F.stack(F.lit(len(metrics)), *pairs).alias("metric", "value"))


def _quartiles(series: DataFrame, n: int, a: float) -> DataFrame:
    """q25 / q75 of the ``n`` previous rows (null unless all n exist and are non-null), raw bounds."""
    prev = Window.partitionBy("metric").orderBy("ts").rowsBetween(-n, -1)
    window_values = F.sort_array(F.collect_list("value").over(prev))
    full = F.size(window_values) == n
    # with 5 values the linear 0.25 / 0.75 quantiles fall exactly on the 2nd and 4th smallest
    q25 = F.when(full, _linear_quantile(window_values, n, 0.25))
    q75 = F.when(full, _linear_quantile(window_values, n, 0.75))
    return (series.withColumn("q25", q25).withColumn("q75", q75)
                  .withColumn("iqr", F.col("q75") - F.col("q25"))
                  .withColumn("up_raw", F.col("q75") + F.lit(a) * F.col("iqr"))
                  .withColumn("low_raw", F.col("q25") - F.lit(a) * F.col("iqr")))


def _linear_quantile(sorted_values: Column, n: int, q: float) -> Column:
    """Linear-interpolation quantile of a sorted array of known length ``n``."""
    pos = q * (n - 1)
    lo = int(pos)
    frac = pos - lo
    lower = F.element_at(sorted_values, lo + 1)
    if frac == 0:
        return lower
    upper = F.element_at(sorted_values, lo + 2)
    return lower + F.lit(frac) * (upper - lower)


def iqr_bounds(feed: DataFrame, as_of, n: int = PREVIOUS_SLOTS, a: float = WIDTH,
               smooth: int = SMOOTH) -> DataFrame:
    """Bounds per metric and slot: raw quartiles of the previous ``n`` slots, up/low smoothed by
    a centred mean over ``smooth`` rows (rows that exist, nulls skipped)."""
    series = _quartiles(to_long(slot_metrics(feed, as_of)), n, a)
    centred = Window.partitionBy("metric").orderBy("ts").rowsBetween(-(smooth // 2), (smooth - 1) // 2)
    return series.select(
        "ts", "date", "hm", "metric", "value", "q25", "q75", "iqr",
        F.avg("up_raw").over(centred).alias("up"),
        F.avg("low_raw").over(centred).alias("low"))


def is_outside(value: str = "value", low: str = "low", up: str = "up") -> Column:
    """Strictly below ``low`` or above ``up``; false when any of them is null."""
    return F.coalesce((F.col(value) < F.col(low)) | (F.col(value) > F.col(up)), F.lit(False))


def alert_text() -> Column:
    """Alert message of a firing metric."""
    deviation = F.coalesce(text.fixed2(F.col("deviation") * 100), F.lit("n/a"))
    return F.concat(F.lit("Metric "), F.col("metric"), F.lit(":\n current value "),
                    text.fixed2("value"), F.lit("\ndeviation from previous value "), deviation,
                    F.lit("%"))


@dataclass(frozen=True)
class AlertRun:
    """Result of one alert run: a status row per metric and the chart series of firing ones."""

    alerts: DataFrame
    chart_series: DataFrame


def alert_run(feed: DataFrame, as_of) -> AlertRun:
    """Judge the latest finished slot of each metric against its bounds."""
    bounds = iqr_bounds(feed, as_of)
    by_ts = Window.partitionBy("metric").orderBy("ts")
    newest = Window.partitionBy("metric").orderBy(F.col("ts").desc())
    marked = (bounds.withColumn("previous_value", F.lag("value").over(by_ts))
                    .withColumn("_rn", F.row_number().over(newest)))
    last = marked.filter(F.col("_rn") == 1)
    deviation = F.when(F.col("previous_value") != 0,
                       F.abs(F.lit(1.0) - F.col("value") / F.col("previous_value")))
    judged = (last.withColumn("deviation", deviation)
                  .withColumn("is_alert", is_outside()))
    alerts = judged.select(
        "metric", "ts", "value", "previous_value", "deviation", "up", "low", "is_alert",
        F.when(F.col("is_alert"), alert_text()).alias("text"))
    firing = alerts.filter("is_alert").select("metric")
    chart = bounds.join(firing, "metric", "left_semi").select("metric", "ts", "hm", "value", "up", "low")
    return AlertRun(alerts, chart)


def alerts_latest(feed: DataFrame, as_of, only_firing: bool = False) -> DataFrame:
    """Status of the newest slot of every metric (``only_firing`` keeps the alerting ones)."""
    alerts = alert_run(feed, as_of).alerts
    return alerts.filter("is_alert") if only_firing else alerts


def judge_trailing(slots: DataFrame, n: int = PREVIOUS_SLOTS, a: float = WIDTH,
                   smooth: int = SMOOTH) -> DataFrame:
    """Judge every slot of a slot-metrics frame only from slots up to it: quartiles of the
    ``n`` previous slots, bounds smoothed over the current and ``smooth // 2`` earlier rows
    (the centred mean's look-ahead would leak later slots into the decision)."""
    series = _quartiles(to_long(slots), n, a)
    trailing = Window.partitionBy("metric").orderBy("ts").rowsBetween(-(smooth // 2), 0)
    out = series.select("metric", "ts", "value",
                        F.avg("up_raw").over(trailing).alias("up"),
                        F.avg("low_raw").over(trailing).alias("low"))
    return out.withColumn("is_alert", is_outside())


def alerts_backtest(feed: DataFrame, as_of, n: int = PREVIOUS_SLOTS, a: float = WIDTH,
                    smooth: int = SMOOTH) -> DataFrame:
    """Every slot before the one containing ``as_of``, judged as each past run would have."""
    end = slot_floor(as_of)
    return judge_trailing(slot_aggregate(feed.filter(F.col("time") < F.lit(end))), n, a, smooth)


# ---------------------------------------------------------------- entry points

def run_slot_metrics(spark: SparkSession, tables_dir: str, as_of=LIVE_AS_OF) -> DataFrame:
    return slot_metrics(load(spark, tables_dir).feed, as_of)


def run_iqr_bounds(spark: SparkSession, tables_dir: str, as_of=LIVE_AS_OF) -> DataFrame:
    return iqr_bounds(load(spark, tables_dir).feed, as_of)


def run_alerts_latest(spark: SparkSession, tables_dir: str, as_of=LIVE_AS_OF,
                      chart: str | None = None) -> DataFrame:
    """Status of every metric; the series of firing ones are written to the folder ``chart``."""
    run = alert_run(load(spark, tables_dir).feed, as_of)
    run.chart_series.write.mode("overwrite").parquet(chart or new_run_dir(spark, "alerts"))
    return run.alerts


def run_alert_chart(spark: SparkSession, tables_dir: str, as_of=CHART_AS_OF) -> DataFrame:
    """The series of value and bounds behind each metric that fires at ``as_of``."""
    return alert_run(load(spark, tables_dir).feed, as_of).chart_series.select(
        "metric", "ts", "value", "up", "low")


def run_alerts_backtest(spark: SparkSession, tables_dir: str, as_of=LIVE_AS_OF) -> DataFrame:
    return alerts_backtest(load(spark, tables_dir).feed, as_of)


# ---------------------------------------------------------------- DuckDB statements (default parameters)

SLOT_METRICS_SQL = """
SELECT time_bucket(INTERVAL 15 MINUTE, CAST(time AS TIMESTAMP)) AS ts,
       CAST(time_bucket(INTERVAL 15 MINUTE, CAST(time AS TIMESTAMP)) AS DATE) AS date,
       strftime(time_bucket(INTERVAL 15 MINUTE, CAST(time AS TIMESTAMP)), '%H:%M') AS hm,
       count(DISTINCT user_id) AS users_feed,
       count(*) FILTER (WHERE action = 'view') AS views,
       count(*) FILTER (WHERE action = 'like') AS likes,
       CAST(count(*) FILTER (WHERE action = 'like') AS DOUBLE)
         / nullif(count(*) FILTER (WHERE action = 'view'), 0) AS ctr
FROM feed_actions
WHERE CAST(time AS TIMESTAMP) >= TIMESTAMP '2024-06-08 00:00:00'
  AND CAST(time AS TIMESTAMP) < TIMESTAMP '2024-06-09 23:45:00'
GROUP BY 1, 2, 3
"""

_LONG = """
long AS (
  SELECT ts, date, hm, 'users_feed' AS metric, CAST(users_feed AS DOUBLE) AS value FROM s
  UNION ALL SELECT ts, date, hm, 'views', views FROM s
  UNION ALL SELECT ts, date, hm, 'likes', likes FROM s
  UNION ALL SELECT ts, date, hm, 'ctr', ctr FROM s),
q AS (
  SELECT *,
    CASE WHEN count(value) OVER w = 5 THEN quantile_cont(value, 0.25) OVER w END AS q25,
    CASE WHEN count(value) OVER w = 5 THEN quantile_cont(value, 0.75) OVER w END AS q75
  FROM long
  WINDOW w AS (PARTITION BY metric ORDER BY ts ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)),
r AS (SELECT *, q75 - q25 AS iqr, q75 + 4 * (q75 - q25) AS up_raw, q25 - 4 * (q75 - q25) AS low_raw FROM q)
"""

IQR_BOUNDS_SQL = """
WITH s AS (""" + SLOT_METRICS_SQL + """),""" + _LONG + """
SELECT ts, date, hm, metric, value, q25, q75, iqr,
       avg(up_raw) OVER c AS up, avg(low_raw) OVER c AS low
FROM r
WINDOW c AS (PARTITION BY metric ORDER BY ts ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)
"""

ALERTS_LATEST_SQL = """
WITH b AS (""" + IQR_BOUNDS_SQL + """),
l AS (SELECT *, lag(value) OVER (PARTITION BY metric ORDER BY ts) AS previous_value,
             row_number() OVER (PARTITION BY metric ORDER BY ts DESC) AS rn FROM b),
j AS (SELECT metric, ts, value, previous_value,
             CASE WHEN previous_value <> 0 THEN abs(1 - value / previous_value) END AS deviation,
             up, low, coalesce(value < low OR value > up, false) AS is_alert
      FROM l WHERE rn = 1)
SELECT *, CASE WHEN is_alert THEN 'Metric ' || metric || ':' || chr(10) || ' current value '
               || printf('%.2f', value) || chr(10) || 'deviation from previous value '
               || coalesce(printf('%.2f', deviation * 100), 'n/a') || '%' END AS text
FROM j
"""

ALERTS_BACKTEST_SQL = """
WITH s AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, CAST(time AS TIMESTAMP)) AS ts, NULL AS date, NULL AS hm,
         count(DISTINCT user_id) AS users_feed,
         count(*) FILTER (WHERE action = 'view') AS views,
         count(*) FILTER (WHERE action = 'like') AS likes,
         CAST(count(*) FILTER (WHERE action = 'like') AS DOUBLE)
           / nullif(count(*) FILTER (WHERE action = 'view'), 0) AS ctr
  FROM feed_actions WHERE CAST(time AS TIMESTAMP) < TIMESTAMP '2024-06-09 23:45:00' GROUP BY 1),""" + _LONG + """,
t AS (SELECT metric, ts, value, avg(up_raw) OVER c AS up, avg(low_raw) OVER c AS low FROM r
      WINDOW c AS (PARTITION BY metric ORDER BY ts ROWS BETWEEN 2 PRECEDING AND CURRENT ROW))
SELECT *, coalesce(value < low OR value > up, false) AS is_alert FROM t
"""

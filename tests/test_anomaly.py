import datetime as dt
import re

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from pulseboard.plans import anomaly, causes
from pulseboard.sources.tables import FEED_SCHEMA
from tests.compare import assert_same, duck

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def con(sf_dir):
    return duck(sf_dir)


@pytest.mark.parametrize("run, sql", [
    (anomaly.run_slot_metrics, anomaly.SLOT_METRICS_SQL),
    (anomaly.run_iqr_bounds, anomaly.IQR_BOUNDS_SQL),
    (anomaly.run_alerts_latest, anomaly.ALERTS_LATEST_SQL),
    (anomaly.run_alerts_backtest, anomaly.ALERTS_BACKTEST_SQL),
    (causes.run_alert_causes, causes.ALERT_CAUSES_SQL),
])
def test_anomaly_jobs_match_sql(spark, sf_dir, con, run, sql):
    assert_same(run(spark, sf_dir), con, sql)


def _views_feed(spark, counts, start):
    """One slot per count with that many view rows by distinct users."""
    rows = []
    for i, n in enumerate(counts):
        t = start + dt.timedelta(minutes=15 * i)
        for u in range(n):
            rows.append(Row(user_id=u, post_id=1, action="view", time=t, gender=None, age=None,
                            country=None, city=None, os=None, source=None, exp_group=0))
    return spark.createDataFrame(rows, FEED_SCHEMA)


def test_golden_series(spark):
    start = dt.datetime(2024, 6, 9, 0, 0, tzinfo=UTC)
    feed = _views_feed(spark, [10, 11, 9, 10, 12, 10, 11, 30], start)
    as_of = start + dt.timedelta(minutes=15 * 8 + 1)
    rows = sorted((r for r in anomaly.iqr_bounds(feed, as_of).collect() if r.metric == "views"),
                  key=lambda r: r.ts)
    assert [r.q25 for r in rows[5:]] == [10, 10, 10] and [r.q75 for r in rows[5:]] == [11, 11, 11]
    assert rows[-1].up == pytest.approx(15) and rows[-1].low == pytest.approx(6)
    assert [r.up is not None for r in rows] == [False, False, False, True, True, True, True, True]
    latest = {r.metric: r for r in anomaly.alerts_latest(feed, as_of).collect()}
    assert latest["views"].is_alert
    assert latest["views"].text == ("Metric views:\n current value 30.00\n"
                                    "deviation from previous value 172.73%")
    back = sorted((r for r in anomaly.alerts_backtest(feed, as_of).collect() if r.metric == "views"),
                  key=lambda r: r.ts)
    assert back[-1].is_alert == latest["views"].is_alert


def test_unfinished_slot_is_left_out(spark):
    start = dt.datetime(2024, 6, 9, 10, 0, tzinfo=UTC)
    feed = _views_feed(spark, [3, 4], start)
    out = anomaly.slot_metrics(feed, start + dt.timedelta(minutes=20)).collect()
    assert [r.views for r in out] == [3]


def test_causes_name_the_users_who_left(spark):
    start = dt.datetime(2024, 6, 9, 0, 0, tzinfo=UTC)
    feed = _views_feed(spark, [20, 21, 20, 19, 20, 20, 21, 3], start)
    found = causes.alert_causes(feed, start + dt.timedelta(hours=3)).where("metric = 'views'").collect()
    found = [r for r in found if r.ts == max(r.ts for r in found)]
    users = sorted((r for r in found if r.dimension == "user"), key=lambda r: r["rank"])
    assert [(r.segment, r.value, r.baseline, r.change) for r in users] == [
        (str(i), 0, 1.0, -1.0) for i in (10, 11, 12, 13, 14)]
    assert {(r.segment, r.share) for r in found if r.dimension == "os"} == {("unknown", 1.0)}


def test_causes_count_repeats_and_rows_without_a_user(spark):
    start = dt.datetime(2024, 6, 9, 0, 0, tzinfo=UTC)
    feed = _views_feed(spark, [10, 11, 9, 10, 12, 10, 11, 30], start)
    last = feed.where(F.col("time") == F.lit(start + dt.timedelta(minutes=15 * 7)))
    on_ios = last.withColumn("os", F.lit("iOS"))
    nobody = last.limit(5).withColumn("user_id", F.lit(None).cast("long"))
    feed = feed.unionByName(on_ios).unionByName(on_ios).unionByName(nobody)
    found = {(r.metric, r.dimension, r.segment): r.value
             for r in causes.alert_causes(feed, start + dt.timedelta(hours=3)).collect()}
    assert (found["views", "os", "iOS"], found["views", "os", "unknown"]) == (60, 35)
    assert (found["users_feed", "os", "iOS"], found["users_feed", "os", "unknown"]) == (30, 30)
    assert found["views", "user", "unknown"] == 5 and found["users_feed", "post", "1"] == 30
    assert causes.alert_causes(feed.limit(0), start).collect() == []


def test_causes_move_each_event_once(spark, sf_dir):
    plan = causes.run_alert_causes(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    dealt = [re.sub(r"#\d+L?", "", keys) for keys in re.findall(r"hashpartitioning\((.*?), \d+\)", plan)]
    assert "slot, user_id" in dealt and "dimension, segment" in dealt
    assert not [keys for keys in dealt if "segment" in keys and ("user_id" in keys or "metric" in keys)]


def test_chart_ends_outside_its_bounds(spark, sf_dir):
    rows = anomaly.run_alert_chart(spark, sf_dir).collect()
    newest = {}
    for r in sorted(rows, key=lambda r: r.ts):
        newest[r.metric] = r
    assert newest and all(r.value < r.low or r.value > r.up for r in newest.values())

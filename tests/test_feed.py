import datetime as dt

import pytest
from pyspark.sql import Row

from pulseboard.plans import feed
from tests.compare import assert_same, duck


@pytest.fixture(scope="module")
def con(sf_dir):
    return duck(sf_dir)


@pytest.mark.parametrize("run, sql", [
    (feed.run_feed_snapshot, feed.FEED_SNAPSHOT_SQL),
    (feed.run_feed_trend, feed.FEED_TREND_SQL),
    (feed.run_feed_history, feed.FEED_HISTORY_SQL),
    (feed.run_feed_report, feed.FEED_REPORT_SQL),
    (feed.run_feed_intraday, feed.FEED_INTRADAY_SQL),
])
def test_feed_jobs_match_sql(spark, sf_dir, con, run, sql):
    assert_same(run(spark, sf_dir), con, sql)


def _feed(spark, rows):
    from pulseboard.sources.tables import FEED_SCHEMA
    full = []
    for r in rows:
        base = dict(user_id=None, post_id=1, action="view", time=None, gender=None, age=None,
                    country=None, city=None, os=None, source=None, exp_group=0)
        base.update(r)
        full.append(Row(**base))
    return spark.createDataFrame(full, FEED_SCHEMA)


def test_snapshot_of_empty_day_has_zeros_and_null_ctr(spark):
    t = dt.datetime(2024, 6, 1, 12, tzinfo=dt.timezone.utc)
    df = _feed(spark, [dict(user_id=1, time=t)])
    row = feed.feed_snapshot(df, "2024-06-10 10:00:00").collect()[0]
    assert (row.day, row.dau, row.likes, row.views, row.ctr) == (dt.date(2024, 6, 9), 0, 0, 0, None)


def test_snapshot_counts_repeats_and_only_exact_actions(spark):
    t = dt.datetime(2024, 6, 9, 23, 59, 59, tzinfo=dt.timezone.utc)
    rows = [dict(user_id=1, time=t, action="view"), dict(user_id=1, time=t, action="view"),
            dict(user_id=2, time=t, action="like"), dict(user_id=3, time=t, action="View"),
            dict(user_id=4, time=t, action="share"),
            dict(user_id=5, time=dt.datetime(2024, 6, 10, tzinfo=dt.timezone.utc), action="like")]
    row = feed.feed_snapshot(_feed(spark, rows), "2024-06-10 10:00:00").collect()[0]
    assert (row.dau, row.likes, row.views) == (4, 1, 2)
    assert row.ctr == pytest.approx(0.5)


def test_report_text_format(spark):
    t = dt.datetime(2024, 6, 8, 9, tzinfo=dt.timezone.utc)
    rows = [dict(user_id=i, time=t, action="view") for i in range(5)] + [dict(user_id=9, time=t, action="like")]
    msg = feed.feed_report(_feed(spark, rows), "2024-06-09 10:00").message.collect()[0].text
    assert msg == "Main news feed data for 08.06.2024:\nDAU 6\nviews 5\nlikes 1\nCTR 0.2"


def test_report_text_without_views(spark):
    t = dt.datetime(2024, 6, 8, 9, tzinfo=dt.timezone.utc)
    msg = feed.feed_report(_feed(spark, [dict(user_id=1, time=t, action="like")]),
                           "2024-06-09 10:00").message.collect()[0].text
    assert msg.endswith("CTR -")

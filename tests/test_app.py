import pytest

from pulseboard.plans import app
from tests.compare import assert_same, duck


@pytest.fixture(scope="module")
def con(sf_dir):
    return duck(sf_dir)


@pytest.mark.parametrize("run, sql", [
    (app.run_dau_trend, app.DAU_TREND_SQL),
    (app.run_new_users_trend, app.NEW_USERS_TREND_SQL),
    (app.run_avg_messages_trend, app.AVG_MESSAGES_TREND_SQL),
    (app.run_app_snapshot, app.APP_SNAPSHOT_SQL),
    (app.run_app_report, app.APP_REPORT_SQL),
    (app.run_report_series, app.REPORT_SERIES_SQL),
    (app.run_service_overlap, app.SERVICE_OVERLAP_SQL),
])
def test_app_jobs_match_sql(spark, sf_dir, con, run, sql):
    assert_same(run(spark, sf_dir), con, sql)


def test_overlap_law(spark, sf_dir):
    from pyspark.sql import functions as F
    from pulseboard.sources.tables import load
    t = load(spark, sf_dir)
    ov = app.service_overlap(t.feed, t.messages)
    feed_dau = t.feed.groupBy(F.to_date("time").alias("day")).agg(F.count_distinct("user_id").alias("n"))
    bad = ov.join(feed_dau, "day").filter(F.col("users_both") + F.col("users_feed_only") != F.col("n"))
    assert bad.count() == 0


def test_app_snapshot_absent_without_newcomers(spark):
    import datetime as dt
    from pyspark.sql import Row
    from pulseboard.sources.tables import FEED_SCHEMA, MESSAGE_SCHEMA
    t0 = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)
    t1 = dt.datetime(2024, 6, 9, 5, tzinfo=dt.timezone.utc)
    feed = spark.createDataFrame([Row(user_id=1, post_id=1, action="view", time=t, gender=None, age=None,
                                      country=None, city=None, os=None, source=None, exp_group=0)
                                  for t in (t0, t1)], FEED_SCHEMA)
    msgs = spark.createDataFrame([Row(user_id=1, reciever_id=2, time=t1, gender=None, age=None, country=None,
                                      city=None, os=None, source=None, exp_group=0)], MESSAGE_SCHEMA)
    assert app.app_snapshot(feed, msgs, "2024-06-10 10:00").count() == 0


def test_app_snapshot_full_keeps_the_day(spark):
    import datetime as dt
    from pyspark.sql import Row
    from pulseboard.sources.tables import FEED_SCHEMA, MESSAGE_SCHEMA
    t1 = dt.datetime(2024, 6, 9, 5, tzinfo=dt.timezone.utc)
    feed = spark.createDataFrame([Row(user_id=1, post_id=1, action="view", time=t1, gender=None, age=None,
                                      country=None, city=None, os=None, source=None, exp_group=0)], FEED_SCHEMA)
    msgs = spark.createDataFrame([], MESSAGE_SCHEMA)
    row = app.app_snapshot(feed, msgs, "2024-06-10 10:00", how="full").collect()[0]
    assert (row.dau_feed, row.dau_messenger, row.new_f_users, row.new_m_users) == (1, 0, 1, 0)
    assert row.avg_number_of_messages is None

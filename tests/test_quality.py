import datetime as dt
import os

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from pulseboard.plans import quality
from pulseboard.sources import ingest as ing
from pulseboard.sources import state
from pulseboard.sources.tables import FEED_SCHEMA, load
from tests.compare import assert_same, duck

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def con(sf_dir):
    return duck(sf_dir)


def test_quality_report_matches_sql(spark, sf_dir, con):
    assert_same(quality.run_event_quality_report(spark, sf_dir), con, quality.EVENT_QUALITY_REPORT_SQL)


def test_ingest_matches_sql_and_is_idempotent(spark, sf_dir, con, tmp_path):
    target, quar = str(tmp_path / "clean"), str(tmp_path / "quarantine")
    out = quality.run_ingest_feed_actions(spark, sf_dir, target, quar)
    assert_same(out, con, quality.INGEST_FEED_ACTIONS_SQL)
    first_count = out.count()
    again = quality.run_ingest_feed_actions(spark, sf_dir, target, quar)
    assert again.count() == first_count
    bad = ing.read_quarantine(spark, quar, ing.FEED_INGEST)
    raw = load(spark, sf_dir).feed
    assert bad.count() == raw.filter(~F.col("action").isin("view", "like")).distinct().count()
    assert set(r.reason for r in bad.select("reason").distinct().collect()) <= {"unknown_action", "null_time", "null_user_id"}
    msgs = quality.run_ingest_message_actions(spark, sf_dir, str(tmp_path / "m"), str(tmp_path / "mq"))
    assert_same(msgs, con, quality.INGEST_MESSAGE_ACTIONS_SQL)


def test_ingest_keeps_values_and_rejects_odd_rows(spark, tmp_path):
    t = dt.datetime(2024, 6, 9, 1, tzinfo=UTC)
    base = dict(user_id=1, post_id=2, action="view", time=t, gender=None, age=None, country="Ísland",
                city=None, os=" Android", source=None, exp_group=0)
    rows = [base, base, dict(base, action="View"), dict(base, user_id=None), dict(base, time=None)]
    raw = spark.createDataFrame([Row(**r) for r in rows], FEED_SCHEMA)
    out = ing.ingest(raw, ing.FEED_INGEST, str(tmp_path / "c"), str(tmp_path / "q")).collect()
    assert len(out) == 1 and out[0].os == " Android" and out[0].country == "Ísland"
    reasons = sorted(r.reason for r in ing.read_quarantine(spark, str(tmp_path / "q"), ing.FEED_INGEST).collect())
    assert reasons == ["null_time", "null_user_id", "unknown_action"]


def test_first_seen_merge_is_order_free(spark, sf_dir, con, tmp_path):
    t = load(spark, sf_dir)
    full = quality.run_user_first_seen(spark, sf_dir, str(tmp_path / "full"))
    assert_same(full, con, quality.USER_FIRST_SEEN_SQL)
    path = str(tmp_path / "daily")
    days = ["2024-06-09", "2024-05-06", "2024-05-20", "2024-06-09"]
    for d in days:
        day = dt.date.fromisoformat(d)
        f = t.feed.filter(F.to_date("time") <= F.lit(day))
        m = t.messages.filter(F.to_date("time") <= F.lit(day))
        state.merge_first_seen(spark, path, f, m)
    last = state.merge_first_seen(spark, path, t.feed, t.messages)
    assert last.exceptAll(full).count() == 0 and full.exceptAll(last).count() == 0


def test_profiles_merge(spark, sf_dir, con, tmp_path):
    t = load(spark, sf_dir)
    full = quality.run_user_profiles(spark, sf_dir, str(tmp_path / "p"))
    assert_same(full, con, quality.USER_PROFILES_SQL)
    path = str(tmp_path / "inc")
    cut = dt.datetime(2024, 5, 25, tzinfo=UTC)
    state.merge_profiles(spark, path, t.feed.filter(F.col("time") >= F.lit(cut)), None)
    state.merge_profiles(spark, path, t.feed.filter(F.col("time") < F.lit(cut)), t.messages)
    last = state.merge_profiles(spark, path, None, t.messages)
    assert last.exceptAll(full).count() == 0 and full.exceptAll(last).count() == 0


def test_ingest_writes_each_day_as_few_files(spark, tmp_path):
    """Rows of three days spread over eight input partitions land as one file per day, not
    one small file per input partition and day."""
    base = dt.datetime(2022, 5, 1, 12, tzinfo=UTC)
    rows = [Row(user_id=i, post_id=i % 7, action="view" if i % 3 else "like",
                time=base + dt.timedelta(days=i % 3, seconds=i), gender="1", age=20 + i % 30,
                country="c", city="x", os="iOS", source="ads", exp_group=i % 4)
            for i in range(600)]
    raw = spark.createDataFrame(rows, FEED_SCHEMA).repartition(8)
    target = str(tmp_path / "clean")
    # without merging of small shuffle partitions, every de-duplication task holds all days
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        out = ing.ingest(raw, ing.FEED_INGEST, target, str(tmp_path / "quarantine"))
    finally:
        spark.conf.set(key, before)
    assert out.count() == 600
    day_dirs = sorted(p for p in os.listdir(target) if p.startswith("event_date="))
    assert len(day_dirs) == 3
    for day in day_dirs:
        files = [f for f in os.listdir(os.path.join(target, day)) if f.endswith(".parquet")]
        assert len(files) == 1

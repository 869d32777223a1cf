import datetime as dt

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from pulseboard.plans import mart
from pulseboard.sources.tables import FEED_SCHEMA, MESSAGE_SCHEMA, load
from tests.compare import assert_same, duck

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def con(sf_dir):
    return duck(sf_dir)


@pytest.mark.parametrize("run, sql", [
    (mart.run_feed_daily, mart.FEED_DAILY_SQL),
    (mart.run_message_daily_literal, mart.MESSAGE_DAILY_LITERAL_SQL),
    (mart.run_message_daily_clean, mart.MESSAGE_DAILY_CLEAN_SQL),
    (mart.run_daily_mart, mart.DAILY_MART_SQL),
    (mart.run_daily_mart_clean, mart.DAILY_MART_CLEAN_SQL),
])
def test_mart_jobs_match_sql(spark, sf_dir, con, run, sql):
    assert_same(run(spark, sf_dir), con, sql)


def _sums(df, metrics):
    return df.filter(F.col("metrics") == metrics).agg(*[F.sum(m) for m in mart.MEASURES]).collect()[0]


def test_gender_and_age_slices_sum_alike(spark, sf_dir):
    for run in (mart.run_daily_mart, mart.run_daily_mart_clean):
        df = run(spark, sf_dir)
        assert _sums(df, "gender") == _sums(df, "age")


def test_rerun_replaces_the_day(spark, sf_dir, tmp_path):
    target = str(tmp_path / "mart")
    first = mart.run_daily_mart(spark, sf_dir, target=target).count()
    again = mart.run_daily_mart(spark, sf_dir, target=target).count()
    other = mart.run_daily_mart(spark, sf_dir, as_of="2024-06-09 10:00", target=target)
    assert first == again
    assert mart.read_mart(spark, target).count() == first + other.count()


def test_backfill_resumes_without_doubling(spark, sf_dir, tmp_path):
    t = load(spark, sf_dir)
    target = str(tmp_path / "backfill")
    part = mart.daily_mart_backfill(t.feed, t.messages, target, "2024-06-01", "2024-06-04", days_per_job=2)
    n_part = part.count()
    full = mart.daily_mart_backfill(t.feed, t.messages, target, "2024-06-01", "2024-06-09", days_per_job=2)
    direct = mart.daily_mart_rows(t.feed, t.messages, "2024-06-01", "2024-06-09")
    assert full.count() == direct.count()
    assert full.exceptAll(direct).count() == 0 and direct.exceptAll(full).count() == 0
    assert n_part == direct.filter(F.col("event_date") <= dt.date(2024, 6, 4)).count()


def _msg(spark, rows):
    full = []
    for r in rows:
        base = dict(user_id=None, reciever_id=None, time=None, gender=None, age=None, country=None,
                    city=None, os=None, source=None, exp_group=0)
        base.update(r)
        full.append(Row(**base))
    return spark.createDataFrame(full, MESSAGE_SCHEMA)


def _feed(spark, rows):
    full = []
    for r in rows:
        base = dict(user_id=None, post_id=1, action="view", time=None, gender=None, age=None,
                    country=None, city=None, os=None, source=None, exp_group=0)
        base.update(r)
        full.append(Row(**base))
    return spark.createDataFrame(full, FEED_SCHEMA)


def test_literal_join_fans_out_per_sender_cell(spark):
    t = dt.datetime(2024, 6, 9, 12, tzinfo=UTC)
    msgs = _msg(spark, [
        dict(user_id=1, reciever_id=2, time=t, gender="1", age=20, os="iOS"),
        dict(user_id=3, reciever_id=1, time=t, gender="0", age=40, os="Android"),
        dict(user_id=4, reciever_id=1, time=t, gender="1", age=70, os=None),
    ])
    rows = mart.message_daily_literal(msgs, dt.date(2024, 6, 9)).collect()
    # user 1 sent in one cell and received from senders in two cells: two rows
    assert sorted((r.user_id, r.users_received, r.messages_received) for r in rows) == [(1, 1, 1), (1, 1, 1)]
    clean = {r.user_id: r for r in mart.message_daily_clean(msgs, dt.date(2024, 6, 9)).collect()}
    assert set(clean) == {1, 2, 3, 4}
    assert (clean[1].users_sent, clean[1].users_received, clean[1].messages_received) == (1, 2, 2)
    assert (clean[2].users_sent, clean[2].messages_received) == (0, 1)


def test_clean_mart_cells(spark):
    d = dt.date(2024, 6, 9)
    t = dt.datetime(2024, 6, 9, 12, tzinfo=UTC)
    feed = _feed(spark, [
        dict(user_id=1, time=t, gender=None, age=None, os=None),
        dict(user_id=1, time=t, gender="1", age=25, os="iOS", action="like"),
        dict(user_id=5, time=dt.datetime(2024, 5, 9, tzinfo=UTC), gender="1", age=50, os="ios"),
    ])
    msgs = _msg(spark, [dict(user_id=1, reciever_id=5, time=t), dict(user_id=1, reciever_id=6, time=t)])
    out = {(r.metrics, r.submetrics): r for r in mart.daily_mart_clean_rows(feed, msgs, d, d).collect()}
    # user 1: tie at the same time goes to the smallest os ('iOS' before null) -> male, 18-29
    assert out[("gender", "male")].likes == 1 and out[("gender", "male")].users_sent == 2
    # user 5 only received that day -> cell of the earliest own row over all data (male, 46-59, 'ios')
    assert out[("os", "ios")].messages_received == 1
    # user 6 never acted -> female, 60+, null os (left out of the os slice)
    assert out[("gender", "female")].messages_received == 1
    assert out[("age", "60+")].messages_received == 1
    assert sum(r.messages_received for k, r in out.items() if k[0] == "os") == 2 - 1 + 0

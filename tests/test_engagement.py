import datetime as dt
import os

import pytest
from pyspark.sql import Row

from pulseboard.plans import engagement
from pulseboard.sources.tables import FEED_SCHEMA
from tests.compare import assert_same, duck

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def con(sf_dir):
    return duck(sf_dir)


@pytest.mark.parametrize("run, sql", [
    (engagement.run_stickiness, engagement.STICKINESS_SQL),
    (engagement.run_post_engagement, engagement.POST_ENGAGEMENT_SQL),
])
def test_engagement_jobs_match_sql(spark, sf_dir, con, run, sql):
    assert_same(run(spark, sf_dir), con, sql)


@pytest.mark.parametrize("run, sql", [
    (engagement.run_stickiness, engagement.STICKINESS_SQL),
    (engagement.run_post_engagement, engagement.POST_ENGAGEMENT_SQL),
])
def test_engagement_jobs_match_sql_on_odd_tables(spark, data_root, run, sql):
    odd = os.path.join(data_root, "odd")
    assert_same(run(spark, odd), duck(odd), sql)


def _feed(spark, rows):
    full = []
    for r in rows:
        base = dict(user_id=None, post_id=1, action="view", time=None, gender=None, age=None,
                    country=None, city=None, os=None, source=None, exp_group=0)
        base.update(r)
        full.append(Row(**base))
    return spark.createDataFrame(full, FEED_SCHEMA)


def _at(day: int, hour: int = 12):
    return dt.datetime(2024, 5, day, hour, tzinfo=UTC)


def test_stickiness_equals_brute_force_counts(spark):
    # users with gaps shorter and longer than a week, repeats on one day, a null user
    active = {1: [1, 2, 3, 9, 20], 2: [1, 8, 15], 3: [5, 5, 6], 4: [12], 5: [1, 30, 31]}
    rows = [dict(user_id=u, time=_at(d, 8 + i % 10), post_id=u, action="view" if i % 2 else "like")
            for u, days in active.items() for i, d in enumerate(days)]
    rows.append(dict(user_id=None, time=_at(4)))
    got = {r.day.day: r for r in engagement.stickiness(_feed(spark, rows)).collect()}
    days_with_rows = {d for days in active.values() for d in days}
    assert set(got) == days_with_rows

    def audience(t, width):
        return sum(1 for days in active.values() if any(t - width < d <= t for d in days))

    for t, r in got.items():
        assert (r.dau, r.wau, r.mau) == (audience(t, 1), audience(t, 7), audience(t, 30))
        assert r.dau_wau == pytest.approx(r.dau / r.wau)
        assert r.dau_mau == pytest.approx(r.dau / r.mau)


def test_top_posts_rank_by_views_then_post_id(spark):
    rows = ([dict(user_id=i, post_id=7, time=_at(2)) for i in range(3)]
            + [dict(user_id=i, post_id=3, time=_at(2)) for i in range(3)]
            + [dict(user_id=9, post_id=3, time=_at(2), action="like")]
            + [dict(user_id=i, post_id=5, time=_at(2)) for i in range(2)]
            + [dict(user_id=1, post_id=8, time=_at(2), action="like")]
            + [dict(user_id=1, post_id=None, time=_at(2))]
            + [dict(user_id=1, post_id=4, time=_at(3))])
    got = [(r.day.day, r.rank, r.post_id, r.views, r.likes, r.ctr)
           for r in engagement.post_engagement(_feed(spark, rows), k=3).orderBy("day", "rank").collect()]
    assert got == [(2, 1, 3, 3, 1, pytest.approx(1 / 3)), (2, 2, 7, 3, 0, 0.0), (2, 3, 5, 2, 0, 0.0),
                   (3, 1, 4, 1, 0, 0.0)]

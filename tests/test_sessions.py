"""Sessions, the first-week funnel, recommendations and churn: against SQL, laws and quality bounds."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pulseboard.plans import activation, churn, recommend, sessions
from pulseboard.sources.tables import FEED_SCHEMA, MESSAGE_SCHEMA, load
from tests.compare import assert_same, duck

START = dt.datetime(2024, 6, 3, 23, 50, tzinfo=dt.timezone.utc)


def event(user: int, seconds: float, post: int = 7, action: str = "view", source: str | None = "ads"):
    return (user, post, action, START + dt.timedelta(seconds=seconds), "1", 20, "X", "Y", "iOS", source, 0)


def message(user: int, seconds: float, to: int = 99):
    return (user, to, START + dt.timedelta(seconds=seconds), "1", 20, "X", "Y", "iOS", "ads", 0)


@pytest.mark.parametrize("run, sql", [
    (sessions.run_session_report, sessions.SESSION_REPORT_SQL),
    (activation.run_activation_funnel, activation.ACTIVATION_FUNNEL_SQL),
])
def test_jobs_match_sql(spark, sf_dir, run, sql):
    assert_same(run(spark, sf_dir), duck(sf_dir), sql)


def test_sessions_end_after_more_than_half_an_hour(spark, tmp_path):
    feed = spark.createDataFrame([event(1, 0), event(1, 0), event(1, 1800), event(1, 5401), event(2, 0)],
                                 FEED_SCHEMA)
    messages = spark.createDataFrame([message(1, 3600), message(3, 60, to=1)], MESSAGE_SCHEMA)
    table = sessions.write_sessions(sessions.cut_sessions(feed, messages), str(tmp_path / "sessions"))
    found = {(r.user_id, r.seconds, r.feed_events, r.messages, r.day.day) for r in table.collect()}
    assert found == {(1, 3600.0, 3, 1, 3), (1, 0.0, 1, 0, 4), (2, 0.0, 1, 0, 3), (3, 0.0, 0, 1, 3)}
    report = {r.day.day: r for r in sessions.session_report(table).collect()}
    assert report[3].asDict() == dict(day=dt.date(2024, 6, 3), sessions=3, users=3, events=6,
                                      both_services=1, mean_seconds=1200.0, median_seconds=0.0)
    # A later run over fewer events leaves nothing of the earlier one behind.
    rest = sessions.write_sessions(sessions.cut_sessions(feed.where("user_id = 2"), messages.limit(0)),
                                   str(tmp_path / "sessions"))
    assert rest.count() == 1


def test_funnel_counts_messages_after_the_first_like_only(spark):
    day = 86400
    feed = spark.createDataFrame([
        event(1, 0), event(1, 100, action="like"), event(2, 0, action="like"), event(3, 0),
        event(3, 7 * day, action="like"), event(4, 0, source=None), event(4, 0, source="organic"),
        event(5, 20 * day)], FEED_SCHEMA)
    messages = spark.createDataFrame([message(1, 50), message(1, 6 * day + 60), message(2, 7 * day),
                                      message(2, 0, to=2), message(9, 0, to=1)], MESSAGE_SCHEMA)
    found = {(r.source, r.visited, r.liked, r.messaged)
             for r in activation.activation_funnel(feed, messages, "2024-06-25").collect()}
    assert found == {("ads", 3, 2, 2), ("organic", 1, 0, 0)}
    early = activation.activation_funnel(feed, messages, "2024-06-09")
    assert early.count() == 0


@pytest.fixture(scope="module")
def feed(spark, data_root):
    return load(spark, f"{data_root}/sf0.1").feed


def same_without_later_rows(job, feed, as_of, key):
    whole = job(feed, as_of)
    cut = {tuple(r[k] for k in key): r for r in job(feed.where("time < '2024-06-03'"), as_of).collect()}
    rows = whole.collect()
    assert len(rows) == len(cut)
    assert all(cut[tuple(r[k] for k in key)] == r for r in rows)
    return rows


def test_recommendations(feed):
    rows = same_without_later_rows(recommend.post_recommendations, feed, recommend.RECOMMENDATIONS_AS_OF,
                                   ["user_id", "rank"])
    past = feed.where("time < '2024-06-03'").select("user_id", "post_id", "action").distinct().toPandas()
    later = feed.where("time >= '2024-06-03' and action = 'like'").select("user_id", "post_id").distinct()
    later, seen = set(map(tuple, later.collect())), set(zip(past.user_id, past.post_id))
    likes = past[past.action == "like"]
    pairs = {(r.user_id, r.post_id) for r in rows}
    assert len(pairs) == len(rows) == 10 * likes.user_id.nunique() and not pairs & seen
    by_rank = sorted(rows, key=lambda r: (r.user_id, r.rank))
    assert all(a.user_id != b.user_id or (b.rank == a.rank + 1 and (-a.score, a.post_id) < (-b.score, b.post_id))
               for a, b in zip(by_rank, by_rank[1:]))
    order = likes.groupby("post_id").user_id.nunique().reset_index().sort_values(
        ["user_id", "post_id"], ascending=[False, True]).post_id.tolist()
    popular = 0
    for user in likes.user_id.unique():
        unseen = (post for post in order if (user, post) not in seen)
        popular += sum((user, next(unseen)) in later for _ in range(10))
    assert len(pairs & later) >= 0.9 * popular > 0


def test_recommendations_run_out(spark):
    rows = [event(1, 0, 1, "like"), event(1, 0, 2), event(2, 0, 2, "like"), event(2, 0, 3, "like"),
            event(3, 0, 4)]
    found = recommend.post_recommendations(spark.createDataFrame(rows, FEED_SCHEMA), "2024-06-05")
    assert {(r.user_id, r.rank, r.post_id) for r in found.collect()} == {(1, 1, 3), (2, 1, 1)}
    assert recommend.post_recommendations(spark.createDataFrame([], FEED_SCHEMA), "2024-06-05").count() == 0


def test_churn_scores(feed):
    rows = same_without_later_rows(churn.churn_scores, feed, churn.CHURN_AS_OF, ["user_id"])
    back = {r.user_id for r in feed.where(F.col("time") >= "2024-06-03").select("user_id").distinct().collect()}
    assert {r.week for r in rows} == {dt.date(2024, 5, 27)}
    stayed = sorted(r.churn_probability for r in rows if r.user_id in back)
    gone = sorted(r.churn_probability for r in rows if r.user_id not in back)
    pairs = sum((g > s) + 0.5 * (g == s) for g in gone[::5] for s in stayed[::5])
    assert pairs / len(gone[::5]) / len(stayed[::5]) >= 0.68
    assert abs(sum(r.churn_probability for r in rows) / len(rows) - len(gone) / len(rows)) <= 0.05


def test_churn_without_history(spark):
    rows = [event(1, -86400 * 3), event(2, 0)]
    found = churn.churn_scores(spark.createDataFrame(rows, FEED_SCHEMA), "2024-06-04").collect()
    assert [(r.user_id, r.churn_probability) for r in found] == [(1, 0.5)]

"""Late, repeated and vanished rows: jobs that write tables give the same as one run over all."""

from __future__ import annotations

import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F

from pulseboard.plans import anomaly, app, cohorts, daily, experiments, feed, mart
from pulseboard.sources import ingest as ing, sinks
from pulseboard.sources.tables import FEED_SCHEMA, MESSAGE_SCHEMA
from pulseboard.streaming import mart as incremental
from pulseboard.streaming.alerts import TRAILING

UTC = dt.timezone.utc


def event(day: int, user: int | None = 1, hour: int = 1, action: str = "view", minute: int = 0):
    return (user, 7, action, dt.datetime(2024, 6, day, hour, minute, tzinfo=UTC), "1", 20, "X", "Y",
            "iOS", "ads", 0)


@pytest.fixture
def events(spark):
    return lambda *rows: spark.createDataFrame(list(rows), FEED_SCHEMA)


@pytest.fixture
def no_messages(spark):
    return spark.createDataFrame([], MESSAGE_SCHEMA)


def rows(frame):
    return sorted(map(repr, frame.collect()))


def test_files_can_be_ingested_in_any_order(spark, events, tmp_path):
    files = [events(event(1), event(2), event(2, None)), events(event(1, 2), event(3, 1, 1, "View")),
             events(event(1), event(2, None), event(3))]
    def tables(name, parts):
        for part in parts:
            ing.ingest(part, ing.FEED_INGEST, str(tmp_path / name), str(tmp_path / f"{name}-bad"))
        return (rows(ing.read_clean(spark, str(tmp_path / name), ing.FEED_INGEST)),
                rows(ing.read_quarantine(spark, str(tmp_path / f"{name}-bad"), ing.FEED_INGEST)))
    once = tables("once", [files[0].union(files[1]).union(files[2])])
    assert once == tables("forth", files) == tables("back", files[::-1] + files)
    assert [len(t) for t in once] == [4, 2]


def test_merge_that_stopped_is_finished(spark, events, tmp_path, monkeypatch):
    clean, bad = str(tmp_path / "clean"), str(tmp_path / "bad")
    ing.ingest(events(event(1), event(2)), ing.FEED_INGEST, clean, bad)

    def stops(*_):
        shutil.rmtree(tmp_path / "clean/event_date=2024-06-02")
        raise RuntimeError("stopped between removing a day and writing it")
    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(sinks, "overwrite_partitions", stops)
        ing.ingest(events(event(2, 5)), ing.FEED_INGEST, clean, bad)
    ing.ingest(events(event(3)), ing.FEED_INGEST, clean, bad)
    found = ing.read_clean(spark, clean, ing.FEED_INGEST)
    assert sorted((r.event_date.day, r.user_id) for r in found.collect()) == [
        (1, 1), (2, 1), (2, 5), (3, 1)]


def test_backfill_follows_its_input(spark, events, no_messages, tmp_path):
    def backfill(*frame):
        table = mart.daily_mart_backfill(events(*frame), no_messages, str(tmp_path / "mart"),
                                         "2024-06-01", "2024-06-03")
        views = table.filter("metrics = 'os'").groupBy("event_date").agg(F.sum("views").alias("views"))
        return {r.event_date.day: r.views for r in views.collect()}
    assert backfill(event(1), event(2)) == {1: 1, 2: 1}
    assert backfill(event(1), event(2), event(2, hour=5), event(3)) == {1: 1, 2: 2, 3: 1}
    assert backfill(event(3)) == {3: 1}


def test_daily_run_reads_new_files_only(spark, events, no_messages, tmp_path):
    folder, work = tmp_path / "tables", str(tmp_path / "work")
    no_messages.write.parquet(str(folder / "message_actions.parquet"))
    events(event(8), event(9)).coalesce(1).write.parquet(str(folder / "feed_actions.parquet"))
    daily.daily_run(spark, str(folder), work, "2024-06-10 10:00:00").collect()
    old = sorted((tmp_path / "work/feed_actions/event_date=2024-06-08").glob("*.parquet"))
    events(event(9, 2)).coalesce(1).write.mode("append").parquet(str(folder / "feed_actions.parquet"))
    text = daily.daily_run(spark, str(folder), work, "2024-06-10 10:00:00").filter("report = 'feed'")
    assert "DAU 2" in text.first().text
    assert sorted((tmp_path / "work/feed_actions/event_date=2024-06-08").glob("*.parquet")) == old
    series = spark.read.parquet(f"{work}/report_series").filter("series = 'feed_dau'")
    assert {(r.day.day, r.value) for r in series.collect()} >= {(8, 1.0), (9, 2.0)}


def test_slot_of_the_run_itself_is_left_out(events):
    frame = events(event(9, hour=19, minute=50), event(9, hour=20))
    at = lambda as_of: [r.ts.minute for r in feed.feed_intraday(frame, as_of).collect()]
    assert at("2024-06-09 20:00:00") == [45] and sorted(at("2024-06-09 20:00:01")) == [0, 45]


def test_weekly_audience_sketches_stay_close(spark):
    users = spark.range(2_020_000)
    monday = dt.datetime(2024, 6, 3, tzinfo=UTC)
    week = lambda frame, n: frame.select(F.col("id").alias("user_id"),
                                         F.lit(monday + dt.timedelta(days=7 * n)).alias("time"))
    both = week(users.filter("id < 2000000"), 0).union(week(users.filter("id >= 20000"), 1))
    found = {r.status: r.num_users for r in cohorts.weekly_audience_approx(both, "2024-07-30").filter(
        "this_week = '2024-06-10'").collect()}
    for status, exact in (("new", 20_000), ("retained", 1_980_000), ("gone", -20_000)):
        assert abs(found[status] / exact - 1) < 0.03


def test_charts_are_written_beside_results(spark, sf_dir, tmp_path):
    chart = lambda name: str(tmp_path / name)
    feed.run_feed_report(spark, sf_dir, chart=chart("feed"))
    assert spark.read.parquet(chart("feed")).count() == 7
    app.run_app_report(spark, sf_dir, chart=chart("app"))
    assert rows(spark.read.parquet(chart("app"))) == rows(app.run_report_series(spark, sf_dir))
    firing = anomaly.run_alerts_latest(spark, sf_dir, chart=chart("alerts")).filter("is_alert")
    assert (spark.read.parquet(chart("alerts")).select("metric").distinct().count()
            == firing.count())
    result = experiments.run_aa_test(spark, sf_dir, iterations=200, chart=chart("aa")).first()
    bins = spark.read.parquet(chart("aa"))
    assert bins.agg(F.sum("iterations")).first()[0] == result.iterations == 200


def test_control_arm_without_views(spark):
    uc = spark.createDataFrame([(0, 1, 0, 0), (3, 2, 1, 4)],
                               "exp_group int, user_id long, likes long, views long")
    assert {r.linearized_likes for r in experiments.linearized_likes(uc, 0, 3).collect()} == {None}


def test_alert_context_reaches_back_by_rows():
    assert TRAILING >= anomaly.PREVIOUS_SLOTS + anomaly.SMOOTH // 2


def test_replaced_file_is_ingested_again(spark, events, tmp_path):
    source = tmp_path / "raw files" / "feed_actions.parquet"
    source.parent.mkdir()

    def run_over(name, *parts):
        events(*parts).coalesce(1).write.mode("overwrite").parquet(str(tmp_path / name))
        shutil.copy(next((tmp_path / name).glob("part-*")), source)
        return [ing.ingest_new_files(
            spark.read.schema(FEED_SCHEMA).parquet(str(source)), ing.FEED_INGEST,
            *[str(tmp_path / table) for table in ("clean", "bad", "progress")]).count()
            for _ in range(2)]

    assert run_over("old", event(1), event(2)) == [2, 2]
    assert run_over("new", event(2), event(3), event(4)) == [4, 4]


def test_incremental_mart_reads_each_batch_once(spark, events, tmp_path, monkeypatch):
    monkeypatch.delattr(type(spark.range(1)), "persist")  # nor does it hold a batch in memory
    store, target, reads = str(tmp_path / "store"), str(tmp_path / "mart"), spark.sparkContext.accumulator(0)
    message = lambda day, to: (1, to, dt.datetime(2024, 6, day, 5, tzinfo=UTC), "1", 20, "X", "Y", None, "ads", 0)
    feeds = [events(event(1), event(1), event(2, None)), events(event(1, 2), event(3)), events()]
    messages = [spark.createDataFrame(m, MESSAGE_SCHEMA) for m in ([message(1, 1), message(4, None)], [message(1, 2)], [])]
    no_time = events(event(1)).withColumn("time", F.lit(None).cast("timestamp"))

    def counted(row):
        reads.add(1)
        return row

    def arrive(n):
        both = incremental.union_stream(feeds[n].union(no_time) if n == 0 else feeds[n], messages[n])
        batch = spark.createDataFrame(both.rdd.map(counted), both.schema, verifySchema=False)
        incremental.mart_batch_sink(store, target)(batch, n)

    arrive(0)
    assert reads.value == 6
    # as a store was laid out that had a folder for each table
    for table, schema in (("feed_actions", FEED_SCHEMA), ("message_actions", MESSAGE_SCHEMA)):
        shutil.move(str(tmp_path / f"store/raw/_table={table}"), str(tmp_path / f"store/raw/{table}"))
    for n in (1, 1, 2):  # the second batch stops before it is recorded and comes again
        arrive(n)
    expected = mart.daily_mart_rows(feeds[0].union(feeds[1]), messages[0].union(messages[1]),
                                    "2024-06-01", "2024-06-04")
    assert rows(mart.read_mart(spark, target)) == rows(expected) != []

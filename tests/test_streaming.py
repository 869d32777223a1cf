import datetime as dt

import pytest
from pyspark.sql import functions as F

from pulseboard.plans import anomaly, mart, quality
from pulseboard.streaming import ingest, jobs, slots
from pulseboard.streaming.sources import read_stream
from tests.compare import assert_same, duck, rows_of_duck

LAST_SLOT_SQL = slots.STREAM_SLOT_METRICS_SQL


@pytest.fixture(scope="module")
def con(sf_dir):
    return duck(sf_dir)


def test_stream_slots_equal_batch_rule(spark, sf_dir, con, tmp_path):
    out = jobs.run_stream_slot_metrics(spark, sf_dir, str(tmp_path / "s"))
    assert_same(out, con, LAST_SLOT_SQL)
    # a restart over the same folders adds nothing
    again = jobs.run_stream_slot_metrics(spark, sf_dir, str(tmp_path / "s"))
    assert again.count() == out.count()


def test_stream_slots_approx_within_bounds(spark, sf_dir, con, tmp_path):
    exact = {r[0]: r for r in rows_of_duck(con, LAST_SLOT_SQL, ["ts", "users_feed", "views", "likes", "ctr"])}
    approx = jobs.run_stream_slot_metrics_approx(spark, sf_dir, str(tmp_path / "a")).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[r.ts.isoformat(sep=" ")]
        assert (r.views, r.likes) == (e[2], e[3])
        assert abs(r.users_feed - e[1]) <= (2 if e[1] < 40 else 0.05 * e[1])


def test_late_rows_are_kept_and_counted(spark, sf_dir, tmp_path):
    feed = spark.read.parquet(f"{sf_dir}/feed_actions.parquet")
    newest = feed.agg(F.max("time")).first()[0]
    landed = str(tmp_path / "tables/feed_actions.parquet")
    run = lambda: jobs.run_stream_late_rows(spark, str(tmp_path / "tables"), str(tmp_path / "late"))
    feed.limit(50).union(feed.where(F.col("time") == newest).limit(1)).coalesce(1).write.parquet(landed)
    assert run().count() == 0  # nothing is late in the first batch
    hours = lambda n: F.lit(newest) - F.expr(f"INTERVAL {n} HOURS")
    moved = [feed.limit(k).withColumn("time", hours(n)) for k, n in ((3, 50), (4, 48))]
    moved[0].union(moved[1]).coalesce(1).write.mode("append").parquet(landed)
    late = run()
    assert late.count() == 3 and late.where(F.col("time") < F.col("watermark")).count() == 3
    counts = slots.read_late_counts(spark, str(tmp_path / "late/out"))
    assert [r.late_rows for r in counts.orderBy("batch_id").collect()] == [0, 3]


def test_one_file_table_by_address(spark, sf_dir, tmp_path):
    plain = jobs.run_stream_slot_metrics(spark, sf_dir, str(tmp_path / "plain"))
    named = jobs.run_stream_slot_metrics(spark, f"file://{sf_dir}", str(tmp_path / "named"))
    assert plain.count() == named.count() > 0 and plain.exceptAll(named).isEmpty()


def test_stream_alerts_agree_with_backtest(spark, sf_dir, tmp_path):
    out = {(r.metric, r.ts): (r.value, r.is_alert)
           for r in jobs.run_stream_alerts(spark, sf_dir, str(tmp_path / "al")).collect()}
    last = max(ts for _, ts in out)
    back = {(r.metric, r.ts): (r.value, r.is_alert) for r in anomaly.alerts_backtest(
        spark.read.parquet(f"{sf_dir}/feed_actions.parquet"),
        (last + dt.timedelta(minutes=15)).isoformat() + "+00:00").collect()}
    assert out == back and {alert for _, alert in out.values()} == {True, False}


def test_stream_ingest_equals_batch_ingest(spark, sf_dir, con, tmp_path):
    out = jobs.run_stream_ingest_feed_actions(spark, sf_dir, str(tmp_path / "i"))
    assert_same(out, con, quality.INGEST_FEED_ACTIONS_SQL)


def test_stream_ingest_drops_old_state_with_the_next_batch(spark, tmp_path):
    """One batch for each arrival; the later one finds a recent copy and forgets old rows."""
    paths = ingest.StreamIngestPaths(*(str(tmp_path / x) for x in ("clean", "bad", "checkpoint")))
    setting = spark.conf.get(ingest.EMPTY_BATCHES)

    def arrive(*rows):
        events = spark.createDataFrame([(u, "view", t) for u, t in rows], "user_id long, action string, time string")
        events.withColumn("post_id", F.lit(1).cast("long")).withColumn("time", F.to_timestamp("time")) \
              .coalesce(1).write.mode("append").parquet(str(tmp_path / "feed_actions.parquet"))
        clean, bad = ingest.start_ingest(read_stream(spark, str(tmp_path), "feed_actions"), paths)
        assert clean.awaitTermination(120) and bad.awaitTermination(120)
        return clean.lastProgress

    assert arrive((1, "2024-05-01 10:00:00"), (2, "2024-05-01 11:00:00"), (3, "2024-05-09 10:00:00")).batchId == 0
    later = arrive((3, "2024-05-09 10:00:00"), (4, "2024-05-09 12:00:00"))
    assert later.batchId == 1 and later.stateOperators[0].numRowsRemoved == 2
    assert sorted(r.user_id for r in spark.read.parquet(paths.clean).collect()) == [1, 2, 3, 4]
    assert spark.conf.get(ingest.EMPTY_BATCHES) == setting


def test_incremental_mart_equals_backfill(spark, sf_dir, tmp_path):
    inc = jobs.run_daily_mart_incremental(spark, sf_dir, str(tmp_path / "m"))
    back = mart.run_daily_mart_backfill(spark, sf_dir, str(tmp_path / "b"))
    assert inc.count() == back.count()
    assert inc.exceptAll(back).count() == 0
    assert_same(back, duck(sf_dir), mart.DAILY_MART_BACKFILL_SQL)


def test_daily_run(spark, sf_dir, tmp_path):
    from pulseboard.plans import daily
    work = str(tmp_path / "d")
    msgs = {r.report: r.text for r in daily.run_daily(spark, sf_dir, work_dir=work).collect()}
    assert msgs["feed"].startswith("Main news feed data for 09.06.2024:")
    assert msgs["app"].startswith("Main news feed and messenger data for 09.06.2024:")
    n = daily.mart_day(spark, work).count()
    daily.run_daily(spark, sf_dir, work_dir=work).collect()
    assert daily.mart_day(spark, work).count() == n > 0

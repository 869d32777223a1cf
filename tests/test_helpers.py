import datetime as dt

import numpy as np
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from pulseboard.functions import time as tm
from pulseboard.functions.sql_functions import register_sql_functions
from pulseboard.operators.histogram import auto_bin_width, auto_histogram, bounded_histogram
from pulseboard.operators.slices import slice_metrics
from pulseboard.plans import present
from pulseboard.session import SHUFFLE_PARTS
from pulseboard.sources.sql import register_dataset, run_sql
from pulseboard.sources.tables import load

UTC = dt.timezone.utc


def test_sql_functions(spark):
    register_sql_functions(spark)
    r = spark.sql("SELECT age_band(17) a, age_band(18) b, age_band(45) c, age_band(59) d, age_band(NULL) e, "
                  "gender_label('1') g, gender_label(NULL) h, ratio(1, 0) z, ratio(1, 4) q, "
                  "t_pvalue(-1.7320508075688772D, 4.411764705882353D) p").collect()[0]
    assert (r.a, r.b, r.c, r.d, r.e) == ("0 - 17", "18-29", "30-45", "46-59", "60+")
    assert (r.g, r.h, r.z, r.q) == ("male", "female", None, 0.25)
    assert r.p == pytest.approx(0.1515805, abs=1e-7)


def test_run_sql_binds_frames_and_args(spark):
    df = spark.createDataFrame([(1,), (2,), (3,)], "x int")
    out = run_sql(spark, "SELECT sum(x) s FROM {t} WHERE x >= :lo", args={"lo": 2}, t=df).collect()[0].s
    assert out == 5
    register_dataset("tiny_dataset", df)
    assert spark.sql("SELECT count(*) c FROM tiny_dataset").collect()[0].c == 3
    assert run_sql(spark).collect()[0][0] == 1


def test_time_predicates(spark):
    ts = [dt.datetime(2024, 6, 8, 23, 59, 59, tzinfo=UTC), dt.datetime(2024, 6, 9, 0, 0, tzinfo=UTC),
          dt.datetime(2024, 6, 9, 23, 44, 59, tzinfo=UTC), dt.datetime(2024, 6, 9, 23, 45, tzinfo=UTC)]
    df = spark.createDataFrame([(t,) for t in ts], "time timestamp")
    as_of = "2024-06-09 23:50:00"
    assert df.filter(tm.on_day("time", as_of, 0)).count() == 3
    assert df.filter(tm.closed_slots("time", as_of)).count() == 3
    assert df.filter(tm.closed_slots("time", as_of, days_back=0)).count() == 2
    assert df.filter(tm.last_days("time", "2024-06-10 10:00", 2)).count() == 4
    assert df.filter(tm.between_days("time", "2024-06-09", "2024-06-09")).count() == 3


def test_slice_metrics_keeps_null_as_a_value(spark):
    df = spark.createDataFrame([("a", None, 1), ("a", "x", 2), ("b", None, 4)], "g string, o string, m long")
    out = {(r.metrics, r.submetrics): r.m for r in slice_metrics(df, [], {"g": "g", "o": "o"}, ["m"]).collect()}
    assert out == {("g", "a"): 3, ("g", "b"): 4, ("o", None): 5, ("o", "x"): 2}
    dropped = slice_metrics(df, [], {"g": "g", "o": "o"}, ["m"], drop_null=["o"]).count()
    assert dropped == 3


def test_present_helpers(spark):
    df = spark.createDataFrame([("w1", "new", 3), ("w1", "gone", -1), ("w2", "new", 2), ("w2", "new", 2)],
                               "w string, s string, n long")
    wide = {r.w: r for r in present.stacked(df, "w", "s", ["new", "retained", "gone"], "n").collect()}
    assert (wide["w1"].new, wide["w1"].retained, wide["w1"].gone) == (3, 0, -1)
    assert wide["w2"].new == 4
    top = present.present(df, ["w", "s"], 2).collect()
    assert [(r.w, r.s) for r in top] == [("w1", "gone"), ("w1", "new")]
    cells = present.heatmap(df, "w", "s", "n").collect()
    assert len(cells) == 3
    line = present.report_lines(spark.createDataFrame([(512, 0.2101)], "dau long, ctr double"),
                                [("DAU", "dau", "int"), ("CTR", "ctr", "short2")]).orderBy("position").collect()
    assert [r.line for r in line] == ["DAU 512", "CTR 0.21"]
    long = present.series(spark.createDataFrame([(dt.date(2024, 6, 8), 1, 2)], "d date, a long, b long"),
                          "d", ["a", "b"], "dd.MM").collect()
    assert {(r.series, r.value, r.label) for r in long} == {("a", 1.0, "08.06"), ("b", 2.0, "08.06")}


def test_histograms(spark):
    vals = np.random.default_rng(1).normal(size=1000)
    df = spark.createDataFrame([(float(v),) for v in vals] + [(None,)], "v double")
    w = auto_bin_width(df, "v").collect()[0]
    np_edges = np.histogram_bin_edges(vals, bins="auto")
    assert w.width == pytest.approx(np_edges[1] - np_edges[0], rel=0.05)
    h = auto_histogram(df, "v").collect()
    assert sum(r["count"] for r in h) == 1000
    p = spark.createDataFrame([(0.0,), (0.049,), (0.05,), (1.0,), (None,)], "p double")
    b = {r.bin: r.iterations for r in bounded_histogram(spark, p, "p", 0.05, 20, "iterations").collect()}
    assert len(b) == 20 and b[0] == 2 and b[1] == 1 and b[19] == 1


def test_parts_of_a_shuffle_follow_the_size_of_the_tables(spark, tmp_path):
    """More files mean more tasks and more parts of a shuffle, not larger ones."""
    rows = spark.range(80).selectExpr("id AS user_id", "id AS post_id", "'view' AS action")
    rows.repartition(80).write.parquet(f"{tmp_path}/feed_actions.parquet")
    before = spark.conf.get(SHUFFLE_PARTS, None)
    try:
        feed = load(spark, str(tmp_path)).feed
        tasks = feed.rdd.getNumPartitions()
        assert tasks >= len(feed.inputFiles()) / 4  # opening a file counts as 4 MB
        assert int(spark.conf.get(SHUFFLE_PARTS)) >= 2 * tasks
    finally:
        spark.conf.unset(SHUFFLE_PARTS) if before is None else spark.conf.set(SHUFFLE_PARTS, before)

"""Shared helpers of the corpus operators: tables kept in the shared folder, bounded samples,
and column expressions over words."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from pulseboard.session import new_run_dir

# A word is a run of characters other than ASCII white space.
WORD = r"[^ \t-\r]+"
SPACE = r"[ \t-\r]"
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
MAPS, MAP_BITS = 2048, 32768  # 8 MB of bitmaps in all; Spark's bitmap functions fix the bits of each


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def kept(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` once into the shared checkpoint folder and return a frame that reads it.

    The lineage is cut, so a lost executor costs a re-read, not a recomputation. Spark knows the
    size of the written files, so a later join broadcasts the table only while it is small and
    shuffles otherwise. What was shuffled on the way leaves the disks once the table is written.
    """
    return _written(frame, f"{new_run_dir(frame.sparkSession, name)}/table")


@contextmanager
def kept_briefly(frame: DataFrame, name: str) -> Iterator[DataFrame]:
    """``kept`` for a ``with`` block, after which the table is emptied."""
    path = f"{new_run_dir(frame.sparkSession, name)}/table"
    try:
        yield _written(frame, path)
    finally:
        frame.sparkSession.createDataFrame([], frame.schema).write.mode("overwrite").parquet(path)


def _written(frame: DataFrame, path: str) -> DataFrame:
    spark = frame.sparkSession
    before = spark.conf.get(DROP_SHUFFLES, "false")
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        frame.write.parquet(path)
    finally:
        spark.conf.set(DROP_SHUFFLES, before)
    return spark.read.schema(frame.schema).parquet(path)


def in_few(frame: DataFrame, source: DataFrame) -> DataFrame:
    """``frame`` in as many parts as tasks read ``source``, a kept table of its size or more, or as there are
    cores. A small table is then not written as one file for each part of a shuffle."""
    cores = frame.sparkSession.sparkContext.defaultParallelism
    return frame.coalesce(max(source.rdd.getNumPartitions(), cores))


def parted(frame: DataFrame, mark: str, marks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of ``frame`` whose hash ``mark`` may be one of ``marks``, and those whose hash is none of them.

    All rows with one of ``marks`` are in the first part, and few others. The hashes go to the tasks as
    bitmaps, whose size is fixed, so that a join with few rows of a large table need not shuffle it whole.
    """
    slot = F.pmod(F.col(mark), F.lit(MAPS * MAP_BITS))
    slots = marks.select(F.floor(slot / MAP_BITS).alias("__map"), (slot % MAP_BITS).alias("place"))
    maps = slots.repartition("__map").groupBy("__map").agg(F.bitmap_construct_agg("place").alias("__bits"))
    place = (slot % MAP_BITS).cast("int")
    eight = F.conv(F.hex(F.substring("__bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(F.getbit(eight, place % 8) == 1, F.lit(False))
    marked = frame.withColumn("__map", F.floor(slot / MAP_BITS)).join(F.broadcast(maps), "__map", "left")
    return tuple(marked.where(part).select(frame.columns) for part in (found, ~found))


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for a null or empty text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"{SPACE}+"), "")


def n_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also where ``body`` uses it for each element
    of an array."""
    return F.transform(F.array(value), body)[0]


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def sampled(frame: DataFrame, key: str, most: int) -> DataFrame:
    """At most ``most`` rows, the same ones on every run: those with the smallest hashed keys."""
    return frame.orderBy(F.xxhash64(F.lit("sample"), F.col(key)), F.col(key)).limit(most)

"""Groups of near copies: an exact join of shingle sets in the metric space of Jaccard distance.

Most texts are equally far from any pivot, so pivots alone would not part them. The first regions
come from slices: shingle space is cut into more slices than two similar texts can differ in, so
they agree on the whole of one slice at least, while others hardly ever do. In each region a pivot,
the member that meets most others anywhere, measures all members: the text that a group of copies
was made from comes first. Members near it are linked through it. Others become pivots in turn, and by
the triangle inequality meet only members whose distance from the first pivot differs from theirs
by no more than the wanted distance. Texts that are already connected are not compared again, and
a parity sketch, a lower bound of how much two sets differ, spares most other comparisons. Large sets
have a second one that grows with them, as a small one is full and tells them apart no longer.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from pulseboard.llm.components import components
from pulseboard.llm.shingles import (PACKED, meeting, mixed, n_buckets, pack, pieces, windows,
                                     word_hashes)
from pulseboard.llm.tables import in_few, kept, kept_briefly, parted, read_table

LONGS = 16  # of a parity sketch
SKETCH_FIELDS = ["size", *[f"s{i}" for i in range(LONGS)]]
SKETCH = f"struct<{', '.join(f'{name}: long' for name in SKETCH_FIELDS)}>"


def shingle_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed shingles of ``n`` words, without regard to the case of A-Z, in the order of
    texts and hashes, and the text of each. Shorter texts have one shingle, empty texts none."""
    words, docs = word_hashes(texts, fold=True)
    sizes = np.bincount(docs, minlength=len(texts))
    found = [windows(words, docs, k) for k in range(1, n + 1)]
    owners = [docs[places] for _, places in found]
    fits = [sizes[o] == k if k < n else slice(None) for k, o in enumerate(owners, 1)]
    hashes = np.concatenate([h[fit] for (h, _), fit in zip(found, fits)])
    owners = np.concatenate([o[fit] for o, fit in zip(owners, fits)])
    order = np.lexsort((hashes, owners))
    hashes, owners = hashes[order], owners[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    return hashes[new], owners[new]


def set_keys(hashes: np.ndarray, owners: np.ndarray, n: int) -> np.ndarray:
    """One key for each of ``n`` sets; equal sets have equal keys."""
    sums = np.zeros(n, np.uint64)
    np.add.at(sums, owners, mixed(hashes))
    return mixed(sums).view(np.int64)


def slice_signatures(hashes: np.ndarray, owners: np.ndarray, n: int,
                     least: float) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of what each set has in each slice, and their sets.

    Sets of a similarity of ``least`` or more share a signature. Slices are fit to classes of
    sizes, and sets take part in their own class and the next. Two of them differ in at most
    (1 - least) / (1 + least) of their joint size. A set with so many empty slices that only
    these might agree adds its smallest shingles, of which similar sets then share one.
    """
    sizes = np.bincount(owners, minlength=n)
    ratio = -math.log(least) * 1.0001
    own_class = np.floor(np.log(np.maximum(sizes, 1)) / ratio).astype(np.int64)
    signatures, sets = [], []
    for level in (own_class, own_class + 1):
        most = np.floor(np.exp((level + 1) * ratio) + 1e-6)
        needed = np.floor(2 * most * (1 - least) / (1 + least) + 1e-6).astype(np.int64) + 1
        spare = np.ceil(1.5 * needed * np.exp(-least * least * most / needed)).astype(np.int64)
        spare[needed == 1] = 0
        slices = np.where(sizes > 0, needed + spare, 0)
        first = np.concatenate([[0], np.cumsum(slices)])
        tags = mixed(level.astype(np.uint64) + np.uint64(1))
        cells = first[owners] + (mixed(hashes ^ tags[owners])
                                 % np.maximum(slices, 1).astype(np.uint64)[owners]).astype(np.int64)
        sums, filled = np.zeros(first[-1], np.uint64), np.zeros(first[-1], bool)
        np.add.at(sums, cells, hashes)
        filled[cells] = True
        of_cell = np.repeat(np.arange(n), slices)
        place = (np.arange(first[-1]) - first[of_cell]).astype(np.uint64)
        signatures.append(mixed(sums ^ mixed(place + tags[of_cell]))[filled])
        sets.append(of_cell[filled])
        empty = slices - np.bincount(of_cell[filled], minlength=n)
        start = np.searchsorted(owners, np.arange(n))
        for i in np.flatnonzero(empty > spare):
            some = hashes[start[i]:start[i] + sizes[i] - math.ceil(least * sizes[i] - 1e-6) + 1]
            signatures.append(mixed(some + tags[i]))
            sets.append(np.full(len(some), i))
    signatures, sets = np.concatenate(signatures), np.concatenate(sets)
    order = np.argsort(sets, kind="stable")
    return signatures[order], sets[order]


def _shared(keys: np.ndarray, hashes: np.ndarray, _: np.ndarray) -> pa.RecordBatch:
    """(region, key) for signatures of two sets or more."""
    order = np.lexsort((keys, hashes))
    keys, hashes = keys[order], hashes[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (hashes[1:] != hashes[:-1])
    keys, hashes = keys[new], hashes[new]
    same = hashes[1:] == hashes[:-1]
    shared = np.concatenate([same, [False]]) | np.concatenate([[False], same])
    return pa.record_batch([pa.array(hashes[shared].view(np.int64)), pa.array(keys[shared])],
                           names=["region", "key"])


def _may_link(a: str, b: str, percent: int) -> Column:
    """False only for sets that differ too much to be linked. The names of the columns or fields of their
    sketches start with ``a`` and ``b``."""
    bits = [F.bit_count(F.col(f"{a}s{i}").bitwiseXOR(F.col(f"{b}s{i}"))) for i in range(LONGS)]
    return _close(sum(bits), F.col(f"{a}size"), F.col(f"{b}size"), percent)


def _close(apart: Column, size_a: Column, size_b: Column, percent: int) -> Column:
    """Whether sets that differ in ``apart`` shingles or more may have a similarity of ``percent``."""
    return (100 + percent) * apart <= (100 - percent) * (size_a + size_b)


def _flat(frame: DataFrame, sketch: str, start: str) -> DataFrame:
    """``frame`` with a column for each field of ``sketch``: a join that compares many pairs reads columns
    far faster than fields."""
    return frame.select(*[c for c in frame.columns if c != sketch],
                        *[F.col(f"{sketch}.{name}").alias(start + name) for name in SKETCH_FIELDS])


def parity_sketches(hashes: np.ndarray, owners: np.ndarray, n: int) -> pa.Array:
    """For each of ``n`` sets its size and whether each of ``64 * LONGS`` cells holds an odd number of
    shingles. Two sketches differ in no more bits than their sets do in shingles."""
    cells = 64 * LONGS
    places = owners * cells + (hashes % np.uint64(cells)).astype(np.int64)
    odd = (np.bincount(places, minlength=n * cells) & 1).astype(bool)
    longs = np.packbits(odd.reshape(n, cells), axis=1).view(np.int64)
    columns = [np.bincount(owners, minlength=n).astype(np.int64), *longs.T]
    return pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], names=SKETCH_FIELDS)


def wide_sketches(hashes: np.ndarray, owners: np.ndarray, n: int) -> pa.Array:
    """Parity sketches of those of ``n`` sets that have more shingles than ``parity_sketches`` has cells, with
    a power of two of cells, as many as shingles at least. Null for the others."""
    sizes = np.bincount(owners, minlength=n)
    ends, found = np.cumsum(sizes), [None] * n
    for i in np.flatnonzero(sizes > 64 * LONGS):
        cells = 1 << int(sizes[i] - 1).bit_length()
        places = (hashes[ends[i] - sizes[i]:ends[i]] % np.uint64(cells)).astype(np.int64)
        found[i] = np.packbits((np.bincount(places, minlength=cells) & 1).astype(bool)).tobytes()
    return pa.array(found, pa.binary())


def least_apart(a: bytes, b: bytes) -> int:
    """A lower bound of the shingles that are in one of two sets only, from their ``wide_sketches``."""
    small, large = sorted((np.frombuffer(sketch, np.uint8) for sketch in (a, b)), key=len)
    while len(large) > len(small):  # half of the cells, each for two
        large = large[:len(large) // 2] ^ large[len(large) // 2:]
    return int(np.unpackbits(small ^ large).sum())


def without_distant(pairs: DataFrame, wide: DataFrame, percent: int) -> DataFrame:
    """``pairs`` (``a``, ``b``) without those of large sets that differ too much to be linked. ``wide`` has
    (``key``, ``size``, ``wide``) for large sets."""
    @F.arrow_udf("long")
    def apart(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([least_apart(x, y) if x and y else 0 for x, y in zip(a.to_pylist(), b.to_pylist())], pa.int64())

    for c in "ab":
        pairs = pairs.join(wide.select(F.col("key").alias(c), F.col("size").alias(f"size_{c}"),
                                       F.col("wide").alias(f"wide_{c}")), c, "left")
    near = _close(apart("wide_a", "wide_b"), F.col("size_a"), F.col("size_b"), percent)
    return pairs.where(F.coalesce(near, F.lit(True))).select("a", "b")


def measured(pairs: DataFrame, texts_of: Callable[[DataFrame], DataFrame], n: int, percent: int) -> DataFrame:
    """Pairs (``a``, ``b``) with their exact distance ``away`` and whether they are ``linked``. ``texts_of``
    takes keys and returns a text of each; other texts are not moved. Texts are hashed where a pair meets,
    as their full sets take several times their room."""
    @F.arrow_udf("struct<common: long, total: long>")
    def compared(a: pa.Array, b: pa.Array) -> pa.Array:
        common, total = np.zeros(len(a), np.int64), np.zeros(len(a), np.int64)
        for piece in pieces(a, b):
            count = piece.stop - piece.start
            sets = [shingle_sets(texts.slice(piece.start, count), n) for texts in (a, b)]
            hashes, owners = (np.concatenate(both) for both in zip(*sets))
            order = np.lexsort((hashes, owners))
            hashes, owners = hashes[order], owners[order]
            twice = (hashes[1:] == hashes[:-1]) & (owners[1:] == owners[:-1])
            common[piece] = np.bincount(owners[1:][twice], minlength=count)
            total[piece] = np.bincount(owners, minlength=count)
        return pa.StructArray.from_arrays([pa.array(common), pa.array(total)], names=["common", "total"])

    pairs = kept(pairs, "similar")
    with kept_briefly(texts_of(pairs.select(F.explode(F.array("a", "b")).alias("key"))), "similar") as texts:
        side = {c: texts.select(F.col("key").alias(c), F.col("text").alias(f"text_{c}")) for c in "ab"}
        spread = pairs.repartition(pairs.sparkSession.sparkContext.defaultParallelism)  # few texts are broadcast
        sized = kept(in_few(spread.join(side["a"], "a").join(side["b"], "b"), texts)
                     .select("a", "b", compared("text_a", "text_b").alias("sizes")), "similar")
    common, union = F.col("sizes.common"), F.col("sizes.total") - F.col("sizes.common")
    return sized.select("a", "b", (1 - common / union).alias("away"),
                        (100 * common >= percent * union).alias("linked"))


def telling_regions(regions: DataFrame) -> DataFrame:
    """``regions`` of two members or more, one of each that have the same members. Copies of a text
    share dozens of regions that no other text is in."""
    members = regions.groupBy("region").agg(F.count("*").alias("size"), F.sum(
        F.xxhash64("key").cast("decimal(38,0)")).alias("of_members")).where("size > 1")
    one = members.groupBy("size", "of_members").agg(F.min("region").alias("region"))
    return regions.join(one.select("region", "size"), "region")


def linked_sets(regions: DataFrame, sets: DataFrame, percent: int,
                measure: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Components (``key``, ``component``) of the sets that share regions.

    ``regions`` has (``region``, ``key``), so that similar sets share one. ``sets`` has ``key`` and
    ``sketch``, and ``measure`` takes pairs (``a``, ``b``) and returns ``measured`` ones.
    """
    meets = kept(telling_regions(regions), "similar")
    rank = meets.groupBy("key").agg(F.struct(F.sum("size"), "key").alias("rank"))
    ranked = kept(meets.drop("size").join(rank, "key"), "similar")
    centres = ranked.groupBy("region").agg(F.max("rank").alias("top")).select("region", F.col("top.key").alias("centre"))
    members = kept(ranked.join(centres, "region").where("key <> centre"), "similar")
    # Sketches take far more room than keys: they join pairs, and later the few regions that are left.
    sets = sets.select("key", "sketch")
    sketches = {c: _flat(sets.select(F.col("key").alias(c), "sketch"), "sketch", f"{c}_") for c in "ab"}
    near_centre = measure(in_few(members.select(F.col("centre").alias("a"), F.col("key").alias("b")).distinct()
                                 .join(sketches["a"], "a").join(sketches["b"], "b")
                                 .where(_may_link("a_", "b_", percent)).select("a", "b"), members))
    groups = kept(in_few(components(near_centre.where("linked").select("a", "b")), members), "similar")
    members = members.join(near_centre.select(F.col("a").alias("centre"), F.col("b").alias("key"), "away"),
                           ["centre", "key"], "left")  # those too far for a link are not measured
    reach, pivots_at_once = 1 - percent / 100 + 1e-9, 4
    while True:
        members = kept(unconnected(members, groups), "similar")
        if members.isEmpty():
            return groups
        is_pivot = F.col("outside") & (F.col("place") <= pivots_at_once)
        own = _flat(members.select("region", "key", "component", "away").join(sets, "key"), "sketch", "own_")
        pivots = _flat(members.where(is_pivot).select(
            "region", "key", F.col("component").alias("pivot_component"), F.col("away").alias("pivot_away"))
            .join(sets, "key").withColumnRenamed("key", "pivot"), "sketch", "pivot_")
        near = F.coalesce(F.abs(F.col("away") - F.col("pivot_away")) <= reach, F.lit(True))
        pairs = (pivots.join(own, "region")
                 .where((F.col("component") != F.col("pivot_component")) & near
                        & _may_link("pivot_", "own_", percent))
                 .select(F.least("pivot", "key").alias("a"), F.greatest("pivot", "key").alias("b"))
                 .distinct())
        links = measure(in_few(pairs, members)).where("linked").select("a", "b")
        if not links.isEmpty():
            groups = kept(in_few(joined_groups(groups, links), members), "similar")
        members = members.where(~is_pivot).drop("component", "outside", "place")
        pivots_at_once *= 64


def joined_groups(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` (``key``, ``component``) after ``links`` (``a``, ``b``) between their members or other keys. Only
    the groups that links meet are gone through."""
    for c in "ab":
        links = (links.join(groups.select(F.col("key").alias(c), F.col("component").alias(f"of_{c}")), c, "left")
                 .withColumn(c, F.coalesce(f"of_{c}", c)))
    moved = kept(in_few(components(links.select("a", "b")), groups), "similar").withColumnRenamed("component", "joined")
    old = groups.join(moved.withColumnRenamed("key", "component"), "component", "left").select(
        "key", F.coalesce("joined", "component").alias("component"))
    new = moved.join(groups, "key", "left_anti").select("key", F.col("joined").alias("component"))
    return old.union(new)


def unconnected(members: DataFrame, groups: DataFrame) -> DataFrame:
    """``members`` of the regions in which some are not connected with the centre, with the ``component`` of
    each, whether it is ``outside`` that of the centre, and its ``place``: those outside come first."""
    of_centre = groups.select(F.col("key").alias("centre"), F.col("component").alias("main"))
    by_rank = Window.partitionBy("region").orderBy(F.desc("outside"), F.desc("rank"))
    return (members.join(groups, "key", "left").join(of_centre, "centre", "left")
            .withColumn("component", F.coalesce("component", "key"))
            .withColumn("outside", F.col("component") != F.coalesce("main", "centre")).drop("main")
            .withColumn("some", F.first("outside").over(by_rank))
            .withColumn("place", F.row_number().over(by_rank)).where("some").drop("some"))


def row_mark(key: str, text: str) -> Column:
    """Tells rows apart, save repeated ones, without Python."""
    return F.xxhash64(key, text)


def texts_of_sets(docs: DataFrame, sets: DataFrame, keys: DataFrame, key: str, text: str) -> DataFrame:
    """(``key``, ``text``): one text for each of the shingle sets ``keys`` (``key``).

    ``sets`` has the ``row_mark`` of one row of ``docs`` for each set as ``__row``, so that copies are not
    moved, nor are the texts of other sets.
    """
    chosen = kept(sets.select("key", "__row").join(keys, "key", "left_semi"), "similar")
    texts, _ = parted(docs.select(row_mark(key, text).alias("__row"), F.col(text).alias("__text")), "__row",
                      chosen.select("__row"))
    return (texts.join(chosen, "__row")
            .groupBy("__row", "key").agg(F.first("__text").alias("text")).select("key", "text"))


def region_sketches(keyed: DataFrame, regions: DataFrame) -> DataFrame:
    """(``key``, ``sketch``, ``__row``) of each set in a region. ``keyed`` has them for each document."""
    return kept(keyed.select(F.col("__key").alias("key"), F.col("__sketch").alias("sketch"), "__row")
                .join(regions.select("key").distinct(), "key", "left_semi")
                .groupBy("key").agg(F.first("sketch").alias("sketch"), F.min("__row").alias("__row")), "similar")


def first_of_groups(keyed: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """(``__key``, ``component_id``): for each shingle set of a group of two documents or more the smallest
    document key of the group. ``keyed`` has a row for each document, with the key of its set as ``__key``."""
    ids = kept(keyed.where("n_shingles > 0").groupBy(F.col("__key").alias("key"))
               .agg(F.min(key).alias("first"), F.count("*").alias("rows")).join(groups, "key", "left")
               .where("rows > 1 or component is not null")
               .withColumn("component", F.coalesce("component", "key")), "similar")
    return ids.join(ids.groupBy("component").agg(F.min("first").alias("component_id")),
                    "component").select(F.col("key").alias("__key"), "component_id")


def component_of(key: str) -> Column:
    """The ``component_id`` of a document after a left join with ``first_of_groups``: its own ``key`` if it
    is in no group."""
    return F.when(F.col("n_shingles") > 0, F.coalesce("component_id", key)).otherwise(F.col(key))


def group_similar(docs: DataFrame, n: int = 5, percent: int = 80, key: str = "doc_id",
                  text: str = "text", with_text: bool = True) -> DataFrame:
    """``docs`` with ``n_shingles`` and ``component_id``, the smallest key of the group.

    Texts are linked if their sets of ``n``-word shingles have a Jaccard similarity of
    ``percent`` or more; groups are what links connect. Null and empty texts have no shingles and
    stay alone, under their own key. Null keys count only if a group has no other. Columns named
    like a result are replaced. Without ``with_text`` the texts are left out, which spares reading
    them once more.
    """
    buckets, least = n_buckets(docs), percent / 100

    @F.arrow_udf(f"struct<key: long, sketch: {SKETCH}, wide: binary>")
    def identity(texts: pa.Array) -> pa.Array:
        parts = []
        for piece in [*pieces(texts)] or [slice(0, 0)]:
            count = piece.stop - piece.start
            found = shingle_sets(texts.slice(piece.start, count), n)
            parts.append(pa.StructArray.from_arrays(
                [pa.array(set_keys(*found, count)), parity_sketches(*found, count), wide_sketches(*found, count)],
                names=["key", "sketch", "wide"]))
        return pa.concat_arrays(parts)

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch.column(0)):
                count = piece.stop - piece.start
                found = shingle_sets(batch.column(0).slice(piece.start, count), n)
                signatures, sets = slice_signatures(*found, count, least)
                yield pack(set_keys(*found, count), sets, signatures, buckets, exact=False)

    regions = kept(meeting(docs.select(text).mapInArrow(signed, PACKED), buckets, _shared,
                           "region long, key long", exact=False), "similar")

    def described(rows: DataFrame) -> DataFrame:
        return (rows.withColumn("__set", identity(F.col(text)))
                .withColumn("n_shingles", F.col("__set.sketch.size")).withColumn("__key", F.col("__set.key")))

    marked = docs.drop("n_shingles", "component_id").withColumn("__row", row_mark(key, text))
    known = described(marked)
    light = kept(known.select(*[c for c in known.columns if c not in (text, "__set")],
                              F.col("__set.sketch").alias("__sketch"), F.col("__set.wide").alias("__wide")), "similar")
    sets = region_sketches(light, regions)
    wide = kept(light.where("__wide is not null").select(F.col("__key").alias("key"), "n_shingles", "__wide")
                .join(sets.select("key"), "key", "left_semi").groupBy("key")
                .agg(F.first("n_shingles").alias("size"), F.first("__wide").alias("wide")), "similar")
    groups = linked_sets(regions, sets, percent, lambda pairs: measured(
        without_distant(pairs, wide, percent),
        lambda keys: texts_of_sets(docs, sets, keys, key, text), n, percent))
    named = first_of_groups(light, groups, key)
    if with_text:  # texts that are in no group stay where they are
        named = kept(named, "similar")
        grouped, alone = parted(marked, "__row", light.join(named, "__key", "left_semi").select("__row"))
        found = described(grouped).join(named, "__key", "left").unionByName(
            described(alone).withColumn("component_id", F.lit(None).cast(docs.schema[key].dataType)))
    else:
        found = light.join(named, "__key", "left")
    return found.withColumn("component_id", component_of(key)).drop("__key", "__row", "__set", "__sketch", "__wide")


def run_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return group_similar(docs, n=4, percent=85, with_text=False).select("doc_id", "n_shingles", "component_id")

"""Near duplicates by bottom-k sketches: the ``KEPT`` smallest hashes of a text's shingles.

One hash function is enough. The smallest hashes of the union of two texts are a random sample of it, so the
share of them that both texts have estimates their similarity. Texts that are similar enough have at least
``LEAST_SHARED`` of them in common. That is why each text only needs to be looked for under its rarest
retained values: passages that many texts share are left aside, unless they make up most of a text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from pulseboard.llm.shingles import pieces
from pulseboard.llm.similarity import (SKETCH, component_of, first_of_groups, linked_sets, measured,
                                       parity_sketches, region_sketches, row_mark, set_keys, shingle_sets,
                                       texts_of_sets)
from pulseboard.llm.tables import in_few, kept, read_table

KEPT = 48
# Of 48 sampled shingles of two texts with a similarity of 0.85, fewer than 22 are in both once in 10^10 pairs.
LEAST_SHARED = 22 / 48


def with_sketches(docs: DataFrame, n: int, text: str = "text") -> DataFrame:
    """``docs`` with the ``key`` of each text's set of ``n``-word shingles, its parity ``sketch``, and its
    smallest hashes in ``low``, in one struct column ``__set``."""
    @F.arrow_udf(f"struct<key: long, sketch: {SKETCH}, low: array<long>>")
    def sketched(texts: pa.Array) -> pa.Array:
        parts = []
        for piece in [*pieces(texts)] or [slice(0, 0)]:
            count = piece.stop - piece.start
            hashes, owners = shingle_sets(texts.slice(piece.start, count), n)
            place = np.arange(len(owners)) - np.searchsorted(owners, owners)  # hashes ascend in each text
            sizes = np.minimum(np.bincount(owners, minlength=count), KEPT)
            low = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)),
                                           pa.array(hashes[place < KEPT].view(np.int64)))
            parts.append(pa.StructArray.from_arrays(
                [pa.array(set_keys(hashes, owners, count)), parity_sketches(hashes, owners, count), low],
                names=["key", "sketch", "low"]))
        return pa.concat_arrays(parts)

    return docs.withColumn("__set", sketched(F.col(text)))


def inverted_lists(sketches: DataFrame) -> DataFrame:
    """(``region``, ``key``): sets listed under those of their retained values that similar sets must share.

    Values are ordered from rare to frequent. Two sets that share ``LEAST_SHARED`` of their values share one
    before the last ones of that number in either. Values of a single set take up places but need no list.
    """
    values = sketches.select("key", F.size("low").alias("size"), F.explode("low").alias("value"))
    users = values.groupBy("value").agg(F.count("*").alias("users")).where("users > 1")
    shared = values.join(users, "value").groupBy("key", "size").agg(
        F.array_sort(F.collect_list(F.struct("users", "value"))).alias("shared"))  # KEPT at most
    needed = F.ceil(F.col("size") * LEAST_SHARED).cast("int")
    listed = F.greatest(F.size("shared") + 1 - needed, F.lit(0))
    return shared.select("key", F.explode(F.slice("shared", F.lit(1), listed)).alias("v")).select(
        F.col("v.value").alias("region"), "key")


def may_be_similar(a: str, b: str) -> Column:
    """Whether enough of the smallest hashes of the union of two sets are in both."""
    sample = F.slice(F.sort_array(F.array_union(_ordered(a), _ordered(b))), 1, KEPT)
    both = F.size(F.array_intersect(sample, F.array_intersect(_ordered(a), _ordered(b))))
    return both >= F.floor(F.size(sample) * LEAST_SHARED)


def alike(pairs: DataFrame, low: DataFrame) -> DataFrame:
    """Those of the distinct ``pairs`` (``a``, ``b``) whose smallest hashes ``may_be_similar``. ``low`` has them by
    ``key``. The hashes of both sides are looked up in one join, and meet in one shuffle."""
    ends = pairs.select("a", "b", F.explode(F.array("a", "b")).alias("key"))
    of = {c: F.first(F.when(F.col("key") == F.col(c), F.col("low")), ignorenulls=True).alias(f"low_{c}") for c in "ab"}
    return (low.join(ends, "key").groupBy("a", "b").agg(of["a"], of["b"])
            .where(may_be_similar("low_a", "low_b")).select("a", "b"))


def _ordered(low: str) -> Column:
    """Hashes are unsigned; shifted, they sort as longs."""
    return F.transform(low, lambda h: h.bitwiseXOR(F.lit(-2 ** 63)))


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 85, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """All columns of ``docs`` but the text, with ``n_shingles``, ``component_id`` and ``kept``.

    Texts are linked if their sets of ``n``-word shingles have a Jaccard similarity of ``percent`` or more,
    which is confirmed on the full sets; ``percent`` is 85 at least. ``component_id`` is the smallest key that
    links reach, and the document of that key is ``kept``. A text with fewer words is one shingle. Null and
    empty texts have none, are linked with nothing and are kept. Rows that repeat a kept key are kept too; a
    null key counts only if its group has no other. Columns named like a result are replaced.
    """
    if percent < 85:
        raise ValueError("sketches of this size find all pairs from a similarity of 85 percent on")
    keyed = with_sketches(docs.drop("n_shingles", "component_id", "kept"), n, text)
    known = kept(keyed.withColumn("__row", row_mark(key, text)).drop(text), "duplicates")
    rows = (known.withColumn("n_shingles", F.col("__set.sketch.size")).withColumn("__key", F.col("__set.key"))
            .withColumn("__sketch", F.col("__set.sketch")).drop("__set"))
    low = kept(known.where("__set.sketch.size > 0").groupBy("__set.key").agg(F.first("__set.low").alias("low")),
               "duplicates")
    lists = kept(inverted_lists(low), "duplicates")
    sets = region_sketches(rows, lists)

    def measure(pairs: DataFrame) -> DataFrame:
        pairs = kept(pairs, "duplicates")
        return measured(in_few(alike(pairs, low), pairs),
                        lambda keys: texts_of_sets(docs, sets, keys, key, text), n, percent)

    named = first_of_groups(rows, linked_sets(lists, sets, percent, measure), key)
    return (rows.join(named, "__key", "left").withColumn("component_id", component_of(key))
            .withColumn("kept", F.col(key).eqNullSafe(F.col("component_id"))).drop("__key", "__row", "__sketch"))


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their five-word shingles, and the one to keep of each."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return near_duplicates(docs).select("doc_id", "n_shingles", "component_id", "kept")

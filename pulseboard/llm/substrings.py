"""Removal of long exact repeats, found from fixed blocks.

Every text is cut into blocks of 17 words with a word between them; these, and their twins one
word later, are the anchors. A window of 35 words contains such a pair wherever it stands. If the
window repeats, the words of one of the pair also stand at an even place of the other occurrence,
so every second rolling window is enough to hit all anchors that matter. Around hits, and only
there, the repeat is extended: windows of 35 words are compared, and the words of those found twice
go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from pulseboard.llm.shingles import (PACKED, distinct_pairs, meeting, n_buckets, pack, pieces,
                                     windows, word_hashes)
from pulseboard.llm.tables import read_table

WINDOW = 35
BLOCK = WINDOW // 2
STEP = BLOCK + 1  # from one block to the next; even


def _anchor_name(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes as ``meeting`` names them if half of their bits were sent."""
    low = (hashes & np.uint64(0xFFFFFFFF)) % np.uint64(n)
    return low << np.uint64(32) | hashes >> np.uint64(32)


def _repeated(keys: np.ndarray, hashes: np.ndarray, anchors: np.ndarray) -> pa.RecordBatch:
    """Keys with those of their hashes that occur twice or more and are anchors."""
    values, times = np.unique(hashes, return_counts=True)
    values = np.intersect1d(values[times > 1], anchors)
    hit = np.isin(hashes, values)
    return distinct_pairs(keys[hit], hashes[hit])


def _of_text(hits: pa.ListScalar) -> np.ndarray:
    return hits.values.to_numpy().view(np.uint64)


def _collected(found: DataFrame, name: str) -> DataFrame:
    return found.groupBy("key").agg(F.collect_list("hash").alias(name)).withColumnRenamed(
        "key", "__key")


def remove_repeats(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the words of ``text`` that lie in a repeated window of 35 words.

    A window is repeated if the same words start anywhere else, in this text or another; all
    occurrences go. The words that stay are joined by single spaces. ``n_words`` and ``n_removed``
    are added, replacing columns so named. Null texts become empty.
    """
    n = n_buckets(docs)
    keyed = docs.withColumn("__key", F.xxhash64(text))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch.column(1)):
                span = (piece.start, piece.stop - piece.start)
                words, owners = word_hashes(batch.column(1).slice(*span))
                hashes, places = windows(words, owners, BLOCK)
                place = places - np.searchsorted(owners, owners[places])  # in its own text
                anchor = place % STEP <= 1
                sent = anchor | (place % 2 == 0)
                yield pack(batch.column(0).slice(*span).to_numpy(), owners[places][sent],
                           hashes[sent], n, anchor[sent], exact=False)

    hits = _collected(meeting(keyed.select("__key", text).mapInArrow(blocks, PACKED), n, _repeated,
                              "key long, hash long", exact=False), "__hits")

    def extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, near, owners = batch.column("__key").to_numpy(), [], []
            texts, hits_ = batch.column(text), batch.column("__hits")
            for i in range(len(batch)):
                words, docs_ = word_hashes(texts.slice(i, 1))
                hit = np.isin(_anchor_name(windows(words, docs_, BLOCK)[0], n),
                              _of_text(hits_[i]))
                # Windows of 35 words in which the text's own anchor, or its twin, is a hit.
                hashes, places = windows(words, docs_, WINDOW)
                own = -(-places // STEP) * STEP
                hashes = hashes[hit[own] | hit[own + 1]]
                near.append(hashes)
                owners.append(np.full(len(hashes), i))
            if near:
                hashes = np.concatenate(near)
                yield pack(keys, np.concatenate(owners), hashes, n, np.ones(len(hashes), bool))

    # With all columns, so that the join at the end can use the same shuffle of the texts.
    candidates = keyed.join(hits, "__key").mapInArrow(extended, PACKED)
    repeats = _collected(meeting(candidates, n, _repeated, "key long, hash long"), "__repeats")

    @F.arrow_udf("struct<text: string, n_words: long, n_removed: long>")
    def without(texts: pa.Array, repeats: pa.Array) -> pa.Array:
        rows = []
        for i in range(len(texts)):
            words = (texts[i].as_py() or "").encode().split()
            total = len(words)
            if repeats[i].is_valid:
                hashes, places = windows(*word_hashes(texts.slice(i, 1)), WINDOW)
                marks = np.zeros(total + WINDOW, np.int64)
                starts = places[np.isin(hashes, _of_text(repeats[i]))]
                marks[starts] += 1
                marks[starts + WINDOW] -= 1
                words = [words[k] for k in np.flatnonzero(np.cumsum(marks)[:total] == 0)]
            rows.append((b" ".join(words).decode(), total, total - len(words)))
        columns = list(zip(*rows)) or [(), (), ()]
        return pa.StructArray.from_arrays(
            [pa.array(columns[0], pa.string()), pa.array(columns[1], pa.int64()),
             pa.array(columns[2], pa.int64())], names=["text", "n_words", "n_removed"])

    return (keyed.join(repeats, "__key", "left")
            .withColumn("__new", without(F.col(text), F.col("__repeats")))
            .withColumn(text, F.col("__new.text")).withColumn("n_words", F.col("__new.n_words"))
            .withColumn("n_removed", F.col("__new.n_removed"))
            .drop("__key", "__repeats", "__new"))


def run_substrings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and removed words of every document, with a digest of what stays."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed",
                                       F.sha2("text", 256).alias("kept_sha256"))

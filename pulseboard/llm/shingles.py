"""Hashed words and word windows of whole Arrow batches, and their exchange between tasks.

Windows are too many to be rows. An exchange therefore deals them out as packed arrays: one row
for each batch of texts and bucket of hashes, so that equal hashes meet in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

PIECE = 1 << 20  # characters that are hashed at a time; a longer text makes a piece of its own
BLANK = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
PACKED = "bucket int, keys binary, sizes binary, hashes binary, anchors binary"


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def pieces(texts: pa.Array, *others: pa.Array) -> Iterator[slice]:
    """Slices of ``texts`` with about ``PIECE`` characters each, with those of ``others`` in the same rows."""
    ends = np.cumsum(sum(pc.fill_null(pc.binary_length(t), 0).to_numpy(zero_copy_only=False).astype(np.int64)
                         for t in (texts, *others)))
    start = 0
    while start < len(texts):
        done = ends[start - 1] if start else 0
        stop = max(int(np.searchsorted(ends, done + PIECE, "right")), start + 1)
        yield slice(start, stop)
        start = stop


def word_hashes(texts: pa.Array, fold: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word and the index of its text. Words end at ASCII white space; ``fold``
    takes A-Z as a-z. Null texts have no words."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    size = int(offsets[-1] - offsets[0])
    padded = np.zeros(size + 8, np.uint8)
    if size:
        padded[:size] = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]]
    if fold:
        padded = LOWER[padded]
    bounds = offsets - offsets[0]
    inside = ~BLANK[padded[:size]]
    new_text = np.zeros(size + 1, bool)
    new_text[bounds] = True
    before = np.concatenate([[False], inside[:-1]]) if size else inside
    after = np.concatenate([inside[1:], [False]]) if size else inside
    starts = np.flatnonzero(inside & (~before | new_text[:-1]))
    left = np.flatnonzero(inside & (~after | new_text[1:])) + 1 - starts
    docs = np.searchsorted(bounds, starts, "right") - 1
    # Eight bytes of every word at a time.
    eight = np.ndarray(size + 1, np.uint64, padded, strides=(1,))
    hashes, at, live = left.astype(np.uint64), starts.copy(), np.arange(len(starts))
    while len(live):
        n = left[live]
        hashes[live] = mixed(hashes[live] * np.uint64(0x9E3779B97F4A7C15)
                             ^ (eight[at[live]] & FIRST_BYTES[np.minimum(n, 8)]))
        live = live[n > 8]
        at[live] += 8
        left[live] -= 8
    return hashes, docs


def windows(words: np.ndarray, docs: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and place of every window of ``n`` consecutive words of one text."""
    if len(words) < n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    hashes = np.zeros(len(words) - n + 1, np.uint64)
    factor, span, done = np.uint64(0x9E3779B97F4A7C15), 1, 0
    block = words  # hashes of windows of ``span`` words; those of 1, 2, 4 ... make up ``n``
    while True:
        if n & span:
            hashes = mixed(hashes + block[done:done + len(hashes)] * factor)
            done += span
        if done == n:
            break
        block = mixed(block[:-span] * factor + block[span:])
        span *= 2
    places = np.flatnonzero(docs[:len(hashes)] == docs[n - 1:])
    return hashes[places], places


def pack(keys: np.ndarray, docs: np.ndarray, hashes: np.ndarray, n: int,
         anchors: np.ndarray | None = None, exact: bool = True) -> pa.RecordBatch:
    """Rows of ``PACKED`` for the ``hashes`` of texts ``docs``, whose keys are ``keys[docs]``.

    ``docs`` ascends. ``anchors`` marks some hashes. If not ``exact``, half of the bits are sent.
    """
    buckets = (hashes & np.uint64(0xFFFFFFFF)) % np.uint64(n)
    buckets = buckets.astype(np.uint16 if n < 1 << 16 else np.uint32)
    order = np.argsort(buckets, kind="stable")
    buckets, docs = buckets[order], docs[order]
    sent = hashes[order] if exact else (hashes[order] >> np.uint64(32)).astype(np.uint32)
    marked = anchors[order] if anchors is not None else np.zeros(len(order), bool)
    rows = []
    cuts = np.flatnonzero(np.diff(buckets)) + 1
    for start, stop in zip([0, *cuts], [*cuts, len(order)]):
        if start < stop:
            own = docs[start:stop]
            runs = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
            rows.append((int(buckets[start]), keys[own[runs]].tobytes(),
                         np.diff(runs, append=stop - start).astype(np.uint32).tobytes(),
                         sent[start:stop].tobytes(), sent[start:stop][marked[start:stop]].tobytes()))
    columns = list(zip(*rows)) or [()] * 5
    return pa.record_batch([pa.array(columns[0], pa.int32()),
                            *[pa.array(c, pa.binary()) for c in columns[1:]]],
                           names=["bucket", "keys", "sizes", "hashes", "anchors"])


def distinct_pairs(keys: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
    """Distinct rows (key, hash)."""
    order = np.lexsort((hashes, keys))
    keys, hashes = keys[order], hashes[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (hashes[1:] != hashes[:-1])
    return pa.record_batch([pa.array(keys[new]), pa.array(hashes[new].view(np.int64))],
                           names=["key", "hash"])


def meeting(packed: DataFrame, n: int, found: Callable[..., pa.RecordBatch], schema: str,
            exact: bool = True) -> DataFrame:
    """Deal ``packed`` rows out by bucket and apply ``found(keys, hashes, anchors)`` to each of
    the ``n`` buckets as a whole. Hashes that were not sent in full have the bucket added."""
    kind = np.uint64 if exact else np.uint32

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, hashes, anchors, bucket = [], [], [], 0
        for batch in batches:
            for i in range(len(batch)):
                row = [np.frombuffer(c[i].as_buffer(), t) for c, t in zip(
                    batch.columns[1:], (np.int64, np.uint32, kind, kind))]
                keys.append(np.repeat(row[0], row[1]))
                hashes.append(row[2])
                anchors.append(row[3])
                bucket = batch.columns[0][i].as_py()
        if keys:
            high = np.uint64(0 if exact else bucket << 32)
            yield found(np.concatenate(keys), np.concatenate(hashes).astype(np.uint64) | high,
                        np.concatenate(anchors).astype(np.uint64) | high)

    return packed.repartitionById(n, F.col("bucket")).mapInArrow(task, schema)


def n_buckets(frame: DataFrame) -> int:
    return int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))

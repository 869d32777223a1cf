"""Benchmark items inside documents: an index of telling shingles, then exact similarity.

A shingle is five words in a row, and weighs as much as it is long. A passage as similar as asked
for holds so much of an item that it can't miss all of any shingles that weigh more than the rest.
So a few shingles of each item are enough to find every place in question. There, all runs of
words that could be the item are compared with it. Items that are too short for that are looked for
word by word.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from pulseboard.llm.tables import kept, let, read_table, words

LEAST_WORDS = 6  # of an item that is compared by its shingles; shorter ones must be repeated exactly
SHINGLE = 5
SIMILAR = 0.8
BLOCKS, BITS = 4, 16  # of a shingle's hash


def _block(value: Column, i: int) -> Column:
    return (F.shiftrightunsigned(value, BITS * i).bitwiseAND(F.lit((1 << BITS) - 1))).cast("int")


def _shingles(tokens: Column) -> Column:
    """All shingles of a text of five words or more, in order."""
    return F.transform(F.sequence(F.lit(1), F.size(tokens) - SHINGLE + 1),
                       lambda i: F.array_join(F.slice(tokens, i, SHINGLE), " "))


def _weight(shingles: Column) -> Column:
    return F.aggregate(shingles, F.lit(0), lambda total, s: total + F.length(s))


def _telling(shingles: Column, weight: Column) -> Column:
    """The longest shingles of an item, as many as no similar passage can be without."""
    by_length = F.transform(F.reverse(F.array_sort(F.transform(
        shingles, lambda s: F.struct(F.length(s).alias("length"), s.alias("shingle"))))),
        lambda s: s["shingle"])
    return F.aggregate(
        by_length, F.struct(F.lit(0).alias("weight"),
                            F.array().cast("array<string>").alias("shingles")),
        lambda done, s: F.when(done["weight"] <= (1 - SIMILAR) * weight + 1e-6, F.struct(
            (done["weight"] + F.length(s)).alias("weight"),
            F.array_append(done["shingles"], s).alias("shingles"))).otherwise(done))["shingles"]


def _best(near: Column, lead: Column) -> Column:
    """The highest similarity of an item with as many words of ``near``, over all runs of words
    that have their first telling shingle at ``lead``."""
    n_shingles = F.size("item_words") - SHINGLE + 1

    def similarity(theirs: Column) -> Column:
        return let(_weight(F.array_intersect("own", theirs)),
                   lambda common: common / (F.col("weight") + _weight(theirs) - common))

    def over_starts(shingles: Column) -> Column:
        earlier = F.filter(F.sequence(F.lit(0), lead), lambda i: (i < lead) & F.array_contains(
            F.col("telling"), F.get(shingles, i)))
        first = F.greatest(lead - n_shingles + 1, F.coalesce(F.array_max(earlier) + 1, F.lit(0)))
        return F.array_max(F.transform(F.sequence(first, lead), lambda start: let(
            F.array_distinct(F.slice(shingles, start + 1, n_shingles)), similarity)))

    return let(_shingles(near), over_starts)


def _known(hashes: DataFrame) -> Callable[[Column], Column]:
    """Whether a value can be one of the ``hash`` column: flags of the values that each block of a hash can
    have, whatever the number of items."""
    flags = [bytearray(1 << BITS) for _ in range(BLOCKS)]
    for row in (hashes.select(F.posexplode(F.array(*[_block(F.col("hash"), i) for i in range(BLOCKS)])))
                .distinct().collect()):
        flags[row.pos][row.col] = 1
    tables = [F.lit(bytes(f)) for f in flags]
    return lambda value: reduce(Column.__and__, [
        F.substring(t, _block(value, i) + 1, F.lit(1)) == F.lit(b"\x01") for i, t in enumerate(tables)])


def _exact(docs: DataFrame, items: DataFrame) -> DataFrame | None:
    """(``doc``, ``item``, ``similarity``) for the short ones of ``items`` (``item``, ``item_words``), whose
    words are in a document one after the other; None if there are no short ones."""
    short = kept(items.where(F.size("item_words").between(1, LEAST_WORDS - 1)), "decontamination")
    lengths = sorted(row[0] for row in short.select(F.size("item_words")).distinct().collect())
    if not lengths:
        return None
    known = _known(short.select(F.xxhash64("item_words").alias("hash")))

    def of_length(tokens: Column, n: int) -> Column:
        runs = F.transform(F.sequence(F.lit(1), F.size(tokens) - n + 1), lambda i: F.slice(tokens, i, n))
        return F.when(F.size(tokens) >= n, F.filter(runs, lambda run: let(F.xxhash64(run), known))).otherwise(
            F.array().cast("array<array<string>>"))

    def phrases(tokens: Column) -> Column:
        return F.array_distinct(F.concat(*[of_length(tokens, n) for n in lengths]))

    return (docs.select("doc", F.explode(let(words(F.lower("doc_text")), phrases)).alias("item_words"))
            .join(short, "item_words").select("doc", "item", F.lit(1.0).alias("similarity")))


def find_items(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
               item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """(``key``, ``item_key``, ``similarity``) for each item that a document contains.

    Case is ignored. An item is contained if as many words in a row have a weighted Jaccard
    similarity of 0.8 or more with it; all such items are found, wherever their words were changed.
    An item of fewer than six words is contained if they all are, one after the other. Null and empty
    texts contain nothing, null and empty items are in no text, and repeated keys give one row with the
    highest similarity.
    """
    docs = docs.select(F.col(key).alias("doc"), F.col(text).alias("doc_text"))
    items = items.select(F.col(item_key).alias("item"), words(F.lower(item_text)).alias("item_words"))
    listed = kept(
        items.where(F.size("item_words") >= LEAST_WORDS)
        .withColumn("own", F.array_distinct(_shingles(F.col("item_words"))))
        .withColumn("weight", _weight(F.col("own")))
        .withColumn("telling", _telling(F.col("own"), F.col("weight"))), "decontamination")
    longest = listed.agg(F.max(F.size("item_words"))).first()[0] or LEAST_WORDS
    index = kept(listed.select("*", F.explode("telling").alias("shingle")).withColumn(
        "hash", F.xxhash64(F.split("shingle", " "))).drop("shingle"), "decontamination")
    known = _known(index)

    def hits(tokens: Column) -> Column:
        """Places of shingles that can be in the index, with the words around them."""
        hashes = F.transform(F.sequence(F.lit(1), F.size(tokens) - SHINGLE + 1),
                             lambda i: F.xxhash64(F.slice(tokens, i, SHINGLE)))
        found = F.filter(F.transform(hashes, lambda h, i: F.when(known(h), F.struct(
            h.alias("hash"), F.least(i, F.lit(longest)).alias("lead"),
            F.slice(tokens, F.greatest(i - longest, F.lit(0)) + 1, 2 * longest).alias("near")))),
            lambda hit: hit.isNotNull())
        return F.when(F.size(tokens) >= SHINGLE, found)

    seen = (docs.select("doc", F.explode(let(words(F.lower("doc_text")), hits)).alias("hit"))
            .select("doc", "hit.*"))
    found = (seen.join(index, "hash")
             .select("doc", "item", _best(F.col("near"), F.col("lead")).alias("similarity"))
             .where(F.col("similarity") >= SIMILAR))
    exact = _exact(docs, items)
    return ((found if exact is None else found.union(exact))
            .groupBy(F.col("doc").alias(key), F.col("item").alias(item_key))
            .agg(F.max("similarity").alias("similarity")))


def run_decontamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return find_items(read_table(spark, tables_dir, "documents"),
                      read_table(spark, tables_dir, "benchmark"))

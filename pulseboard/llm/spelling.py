"""Variants of a word's spelling, one letter apart, grouped under the most frequent one.

Two words that differ by one inserted, deleted or replaced letter share one of any two bigrams that do
not overlap in either. So each word looks for others by two rare bigrams of its own, its pivots, among
the few rarest ones of theirs. One letter moves a bigram by one place at most, which the index uses too.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from pulseboard.llm.tables import kept

LETTERS = r"[A-Za-zÀ-ÿ]+"
LEAST_LENGTH = 5  # shorter words have too few bigrams, and too many neighbours that mean something else
LEAST_COUNT = 3
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

SIGNATURE = ("last int, pivots array<struct<gram: int, place: int>>, "
             "prefix array<struct<gram: int, place: int>>")


def letter_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(``key``, ``word``): every maximal run of Latin letters of every text, with A-Z in lower case.
    Null and empty texts have none; a long text is read whole."""
    folded = F.translate(F.col(text), UPPER, LOWER)
    return docs.select(key, F.explode(F.regexp_extract_all(folded, F.lit(LETTERS), F.lit(0))).alias("word"))


def count_words(words: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """Distinct words of ``least_length`` letters or more with their number ``n`` of rows, if that is
    ``least_count`` or more. Null words are left out."""
    return (words.where(F.char_length("word") >= least_length).groupBy("word")
            .agg(F.count("*").alias("n")).where(F.col("n") >= least_count))


def signature_of(ranks: dict[str, tuple[int, int]]) -> Callable[[str], tuple]:
    """A function from a word to its ``SIGNATURE``. ``ranks`` has the place of every bigram in the order
    from rare to frequent, and the number of words with it."""
    def signature(word: str) -> tuple:
        found = sorted((*ranks[word[i:i + 2]], i) for i in range(len(word) - 1))
        last = found[2][0]  # of three bigrams two never overlap
        prefix = [g for g in found if g[0] <= last]
        # The two pivots that the fewest words have: for each bigram, the best one that ends before it.
        single: list[tuple] = []  # best first pivot up to each place
        best: tuple = ()
        for rank, users, place in sorted(prefix, key=lambda g: g[2]):
            earlier = [s for s in single if s[2] <= place - 2]
            if earlier and (not best or users + earlier[-1][0] < best[0]):
                best = (users + earlier[-1][0], earlier[-1][1:], (rank, place))
            if not single or users < single[-1][0]:
                single.append((users, rank, place))
        return last, list(best[1:]), [(rank, place) for rank, _, place in prefix]
    return signature


def near_words(words: DataFrame) -> DataFrame:
    """Pairs (``a``, ``n_a``, ``b``, ``n_b``) of ``words`` (``word``, ``n``) that are one letter apart,
    each pair once. Words have three bigrams, so four letters, or more."""
    places = F.sequence(F.lit(1), F.char_length("word") - 1)
    grams = (words.select(F.explode(F.transform(places, lambda i: F.col("word").substr(i, F.lit(2)))).alias("gram"))
             .groupBy("gram").count().orderBy("count", "gram").collect())  # at most 90 x 90 bigrams
    signature = signature_of({r.gram: (i, r["count"]) for i, r in enumerate(grams)})

    @F.pandas_udf(SIGNATURE)
    def signed(column: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([signature(word) for word in column], columns=["last", "pivots", "prefix"])

    known = kept(words.withColumn("s", signed("word")).select(
        "word", "n", F.char_length("word").alias("size"), "s.*"), "spelling")
    wanted = known.select(F.col("word").alias("a"), F.col("n").alias("n_a"), F.col("last").alias("last_a"),
                          "size", F.inline("pivots"))
    # Where a bigram stands in a word of ``more`` letters more that is one letter apart.
    moves = F.array(*[F.struct(F.lit(more).alias("more"), F.lit(move).alias("move"))
                      for more, move in ((0, 0), (-1, 0), (-1, -1), (1, 0), (1, 1))])
    offered = (known.select("word", "n", "last", "size", F.inline("prefix"))
               .withColumn("m", F.explode(moves))
               .select(F.col("word").alias("b"), F.col("n").alias("n_b"), F.col("last").alias("last_b"), "gram",
                       (F.col("place") + F.col("m.move")).alias("place"), (F.col("size") + F.col("m.more")).alias("size")))
    # The word whose rarest bigrams end first finds its pivot among those of the other.
    met = wanted.join(offered, ["gram", "place", "size"]).where(
        (F.col("last_a") <= F.col("last_b")) & (F.levenshtein("a", "b", 1) == 1))
    lesser = F.col("a") < F.col("b")
    first, second = F.struct("a", "n_a"), F.struct(F.col("b").alias("a"), F.col("n_b").alias("n_a"))
    return (met.select(F.when(lesser, first).otherwise(second).alias("x"),
                       F.when(lesser, second).otherwise(first).alias("y"))
            .select("x.a", "x.n_a", F.col("y.a").alias("b"), F.col("y.n_a").alias("n_b")).distinct())


def group_spellings(words: DataFrame, times: int = 2) -> DataFrame:
    """``words`` (distinct ``word``, ``n``) with ``n_near``, the words one letter apart; ``form``, the most
    frequent of them (at equal ``n`` the smallest) if it has ``times`` the ``n`` of the word or more, and its
    ``form_n``; and ``root``, where following forms ends: the word itself if it has none."""
    words = kept(words.select("word", "n"), "spelling")
    pairs = kept(near_words(words), "spelling")
    sides = pairs.select(F.col("a").alias("word"), F.col("b").alias("near"), F.col("n_b").alias("near_n")).union(
        pairs.select("b", "a", "n_a"))
    best = sides.groupBy("word").agg(F.count("*").alias("n_near"),
                                     F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    larger = -F.col("best.order") >= times * F.col("n")
    formed = kept(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(larger, F.col("best.near")).alias("form"), F.when(larger, -F.col("best.order")).alias("form_n")),
        "spelling")
    # A form is at least ``times`` as frequent, so chains are short; each round doubles the steps taken.
    roots, moved = kept(formed.where("form is not null").select("word", F.col("form").alias("root")), "spelling"), True
    while moved:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        jumped = kept(roots.join(ahead, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling")
        roots, moved = jumped.select("word", "root"), not jumped.where("moved").isEmpty()
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

"""Quality rules: repetition rules, then a log-likelihood ratio of hashed n-grams between
trusted texts and the raw corpus.

Texts are described by n-grams of word endings (the last two characters), which tell prose from
tables, symbol noise and shouting in any language with few parameters. Two multinomials over the
hashed n-grams are counted, one over trusted documents and one over the whole corpus. A document
is kept if its mean log ratio per n-gram reaches a fixed threshold.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from pulseboard.llm.tables import SPACE, WORD, let, read_table, sampled, words

BUCKETS = 4096
SINGLES = 1024  # of the buckets, for 1-grams
TRUSTED_MOST = 20_000  # trusted documents that the target distribution is counted over
THRESHOLD = -0.25
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5


def _ngrams(tokens: Column) -> Column:
    """Hashed 1-grams and 2-grams of the endings of ``tokens``, as bucket numbers."""
    endings = F.transform(tokens, lambda w: F.hash(F.substring(w, -2, 2)))
    return let(endings, lambda e: F.concat(
        F.transform(e, lambda x: F.pmod(x, F.lit(SINGLES))),
        F.transform(e, lambda x, i: SINGLES + F.pmod(F.hash(x, F.get(e, i + 1)),
                                                     F.lit(BUCKETS - SINGLES)))))


def log_ratios(docs: DataFrame, trusted: DataFrame, key: str = "doc_id",
               text: str = "text") -> list[float]:
    """log P(bucket | trusted) - log P(bucket | corpus) for each of the ``BUCKETS`` buckets.

    ``trusted`` holds keys of ``docs``, ``TRUSTED_MOST`` at most, and is broadcast. All documents
    count for the corpus. Only the sums per bucket reach the driver.
    """
    known = sampled(trusted.select(key).distinct(), key, TRUSTED_MOST).withColumn("known", F.lit(1))
    counts = (docs.select(key, text).join(F.broadcast(known), key, "left")
              .select("known", F.explode(_ngrams(words(F.col(text)))).alias("bucket"))
              .groupBy("bucket").agg(F.count("*").alias("corpus"), F.count("known").alias("trusted"))
              .collect())
    corpus, target = [1.0] * BUCKETS, [1.0] * BUCKETS
    for row in counts:
        corpus[row.bucket] += row.corpus
        target[row.bucket] += row.trusted
    ratio = math.log(sum(corpus) / sum(target))
    return [math.log(t / c) + ratio for t, c in zip(target, corpus)]


def repeated_words(tokens: Column) -> Column:
    """How many of ``tokens`` lie in a five-word window that occurs twice or more among them."""
    windows = let(F.transform(tokens, lambda w: F.xxhash64(w)), lambda hashes: F.transform(
        F.slice(hashes, 1, F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(0))),
        lambda h, i: F.xxhash64(h, *[F.get(hashes, i + k) for k in range(1, WINDOW)])))

    def covered(places: Column) -> Column:
        """Words in windows that start at ``places``; overlaps count once."""
        reach = F.transform(places, lambda p, i: F.least(
            F.lit(WINDOW), F.coalesce(F.get(places, i + 1) - p, F.lit(WINDOW))))
        return F.aggregate(reach, F.lit(0), lambda total, n: total + n)

    def places(ordered: Column) -> Column:
        """Where windows start that have an equal neighbour in the order of hashes."""
        def same(x: Column, i: Column) -> Column:
            return F.coalesce(F.get(ordered, i)["h"] == x["h"], F.lit(False))
        twice = F.filter(ordered, lambda x, i: same(x, i + 1) | ((i > 0) & same(x, F.greatest(
            i - 1, F.lit(0)))))
        return F.sort_array(F.transform(twice, lambda x: x["i"]))

    # Only texts in which some window repeats are sorted.
    return let(windows, lambda hashes: F.when(
        F.size(F.array_distinct(hashes)) < F.size(hashes),
        let(F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
            lambda ordered: let(places(ordered), covered))).otherwise(0))


def judge_quality(docs: DataFrame, ratios: list[float], threshold: float = THRESHOLD,
                  text: str = "text") -> DataFrame:
    """``docs`` with counts, ``base_failed``, the mean log ratio ``llr`` and ``kept``.

    Texts of fewer than ten words, or with more than a fifth of their words in repeated five-word
    windows, fail outright (null and empty texts among them). The rest is kept if ``llr`` is at
    least ``threshold``. Columns of ``docs`` named like a result are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    table = F.split(F.lit(",".join(f"{r:.6f}" for r in ratios)), ",").cast("array<double>")
    mean_ratio = let(_ngrams(F.col("__words")), lambda ngrams: F.aggregate(
        ngrams, F.lit(0.0), lambda total, b: total + F.element_at(table, b + 1))
        / F.greatest(F.size(ngrams), F.lit(1)))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(WORD))
    return (docs.withColumn("__words", words(F.col(text)))
            .withColumn("n_words", F.size("__words").cast("long"))
            .withColumn("word_chars", (F.length(body) - F.regexp_count(body, F.lit(SPACE)))
                        .cast("long"))
            .withColumn("n_symbols", F.regexp_count(body, F.lit(r"[#*$%&|<>]")).cast("long"))
            .withColumn("n_dup_lines", let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))
                        .cast("long"))
            .withColumn("n_repeat_words", repeated_words(F.col("__words")).cast("long"))
            .withColumn("llr", mean_ratio)
            .withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                        | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
            .withColumn("kept", ~F.col("base_failed") & (F.col("llr") >= threshold))
            .drop("__words"))


def run_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict for every document, trusting those labelled as good."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    good = read_table(spark, tables_dir, "labels").where("quality = 1")
    return judge_quality(docs, log_ratios(docs, good)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "llr")

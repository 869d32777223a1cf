"""Quality rules, language, toxicity and URL verdicts on small made-up tables."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from pulseboard.llm import language, quality, toxicity, urls
from pulseboard.llm.tables import read_table

ODD = [None, "", " \n", "one two three four five six seven eight nine ten", "a b c d e " * 4,
       "a a a a a a a", "x# $ |\nsame line\nsame line\n\nsame line ", "a\u00a0b c\x0bd\u2003e f",
       "w" * 5000 + " é 😀 " + "k l m n o p q r s t " * 500]


def counts(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered), failed)


def test_quality_counts(spark):
    docs = spark.createDataFrame(list(enumerate(ODD * 2)), "doc_id long, text string").withColumn(
        "kept", F.lit("x"))
    ratios = quality.log_ratios(docs, docs.where("doc_id = 3"))
    for row in quality.judge_quality(docs, ratios).collect():
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words,
                row.base_failed) == counts(ODD[row.doc_id % len(ODD)])
        assert not (row.kept and row.base_failed)


def test_quality_keeps_good_documents(spark, sf_dir):
    labels = read_table(spark, sf_dir, "labels")
    judged = quality.run_quality(spark, sf_dir).join(labels, "doc_id")
    share = {r.quality: r.kept for r in judged.groupBy("quality").agg(
        F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert share[1] > 0.97 and share[0] < 0.2


def test_language_held_out(spark, sf_dir):
    docs = read_table(spark, sf_dir, "documents")
    found = language.run_language(spark, sf_dir).join(docs.select("doc_id", "lang"), "doc_id")
    right = found.where("held_out and lang is not null").agg(
        F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0]
    assert right > 0.97


def test_language_of_odd_texts(spark):
    rows = [(i, t, lang) for i, (t, lang) in enumerate(
        [("the cat and the dog", "en"), ("der hund und die katze", "de")] * 5
        + [(None, "en"), ("", "de"), ("12 34!", "en"), ("the dog", None)])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn(
        "score", F.lit("x"))
    model = language.fit_languages(docs)
    found = {r.doc_id: r.lang_pred for r in language.identify_language(docs, model).collect()}
    assert [found[i] for i in (0, 1, 10, 11, 12, 13)] == ["en", "de", "und", "und", "und", "en"]
    nothing = language.fit_languages(docs.where("false"))
    assert {r.lang_pred for r in language.identify_language(docs, nothing).collect()} == {"und"}


def test_codewords_differ():
    for n in (1, 2, 3, 5, 12, 60):
        codes = language.codewords(n)
        assert len({tuple(c) for c in codes}) == n


def test_toxicity_held_out(spark, data_root):
    sf_dir = f"{data_root}/sf0.1"
    found = toxicity.run_toxicity(spark, sf_dir).join(read_table(spark, sf_dir, "labels"), "doc_id")
    r = found.where("held_out").agg(
        F.avg(F.when(F.col("toxic") == 1, F.col("predicted"))).alias("caught"),
        F.avg(F.when(F.col("toxic") == 0, F.col("predicted"))).alias("wrong")).first()
    assert r.caught > 0.9 and r.wrong < 0.01


def test_toxicity_without_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (2, "x")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (None, 1), (2, None)], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))
    assert [(r.score, r.predicted) for r in scored.collect()] == [(0.0, 0)] * 3


def test_url_rules(spark):
    cases = {
        None: ("", "", None, "allow"), "no scheme.com/en/": ("", "", None, "allow"),
        "http://A.Example.com/en/x?y#z": ("a.example.com", "/en/x", "example.com/en/", "block"),
        "http://m.www.example.com/en/": ("m.www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://example.com/de": ("example.com", "/de", "com/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "x://a.net/es/1://b.com/": ("a.net", "/es/1://b.com/", "net/es/", "block"),
        "http://com?q": ("com", "", None, "allow"), "http://a.net/fr": ("a.net", "/fr", None, "allow"),
    }
    pages = spark.createDataFrame([(i % 3, u) for i, u in enumerate(cases)],
                                  "page_id long, url string").withColumn("host", F.lit(7))
    for r in urls.judge_urls(pages).collect():
        assert (r.host, r.path, r.rule) == cases[r.url][:3]
        assert r.rule is None or r.verdict == cases[r.url][3]
    assert urls.judge_urls(pages.where("false")).count() == 0


def test_mined_url_rules(spark):
    rows = [(["host:ads", "host:x"], "block")] * 30 + [(["host:x"], "allow")] * 300
    mined = urls.mine_rules(spark.createDataFrame(rows, "tokens array<string>, verdict string"))
    assert ("block", ["host:ads"]) in [(r.verdict, r.tokens) for r in mined.collect()]


def test_undecided_and_long_urls_when_mining(spark):
    rare = [f"path:a{i}" for i in range(19)]
    rows = ([(["host:net", "path:es"], "block")] * 50 + [(["host:net"], None)] * 200
            + [([*(f"{t}-{n}" for t in rare), "path:zz"], "block") for n in range(50)])
    mined = urls.mine_rules(spark.createDataFrame(rows, "tokens array<string>, verdict string")).collect()
    found = [(r.verdict, r.tokens) for r in mined]
    assert ("block", ["path:es"]) in found and ("block", ["path:zz"]) in found
    assert ("block", ["host:net"]) not in found

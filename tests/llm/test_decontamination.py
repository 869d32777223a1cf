"""Benchmark items in documents, against a comparison of every place with every item."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from pulseboard.llm import decontamination
from pulseboard.llm.tables import read_table


def shingles(words: list[str]) -> set[str]:
    return {" ".join(words[i:i + 5]) for i in range(max(len(words) - 4, 1))}


def similarity(a: list[str], b: list[str]) -> float:
    a, b = shingles(a), shingles(b)
    return sum(map(len, a & b)) / sum(map(len, a | b))


def test_items_are_found(spark):
    rng = random.Random(3)
    vocabulary = [f"{a}{b}{c}" for a in "bcdfg" for b in "aeiou" for c in "lmnrst"] + ["é"]
    items = [rng.choices(vocabulary, k=n) for n in (14, 15, 20, 33, 40, 59, 59)]
    texts: list[str | None] = [None, "", "a b"]
    for item in items:
        for edit in (None, 0, 30, len(item) - 1):
            copy = list(item)
            if edit is not None and edit < len(copy):
                copy[edit] = "other"
            texts.append(" ".join(rng.choices(vocabulary, k=rng.randrange(40)) + copy).upper())
    whole, similar = {(2, 91)}, {(2, 91)}
    for d, text in enumerate(texts):
        words = (text or "").lower().split()
        for i, item in enumerate(items):
            best = max((similarity(words[s:s + len(item)], item) for s in range(len(words))),
                       default=0)
            if best >= 0.8:
                similar.add((d, i))
            if best == 1 or best >= 0.8 and len(item) > 15:
                whole.add((d, i))
    docs = spark.createDataFrame(list(enumerate(texts)) * 2, "doc_id long, text string").withColumn(
        "item", F.lit(1))
    table = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)]
                                  + [(90, None), (91, "a b")], "item_id long, text string")
    found = [(r.doc_id, r.item_id) for r in decontamination.find_items(docs, table).collect()]
    assert whole <= set(found) <= similar and len(found) == len(set(found)) >= 20
    assert decontamination.find_items(docs, table.where("false")).count() == 0
    assert decontamination.find_items(docs.where("false"), table).count() == 0


def test_short_items_are_found_exactly(spark):
    texts = [None, "", "one", "One  two\nthree four five", "one two four", "x one two three four five six", "two one"]
    items = ["one", "one two", "TWO three", "one two three four five", "one two three four five six", "", None, "one"]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, body string")
    table = spark.createDataFrame(list(enumerate(items)), "item long, words string")
    found = decontamination.find_items(docs, table, "id", "body", "item", "words").collect()

    def holds(text, item):
        text, item = (text or "").lower().split(), (item or "").lower().split()
        return item and any(text[s:s + len(item)] == item for s in range(len(text)))

    assert sorted((r.id, r.item) for r in found) == [
        (d, i) for d, text in enumerate(texts) for i, item in enumerate(items) if holds(text, item)]


def test_copies_with_several_changes_are_found(spark):
    """Made-up items and copies with up to four changed, added or missing words at any place."""
    rng = random.Random(5)
    vocabulary = [a + b * n for a in "bcdfglmnrst" for b in "aeiou" for n in (1, 2, 5)]
    items = [rng.choices(vocabulary, k=n) for n in (6, 12, 15, 16, 24, 24, 40, 59, 100, 200)]
    texts = []
    for item in items:
        for changes in (1, 2, 2, 2, 3, 4) * 3:
            copy = list(item)
            for _ in range(changes):
                at = rng.choice([0, len(copy) - 1, rng.randrange(len(copy))])
                copy[at:at + 1] = rng.choice([["x"], ["x"], [copy[at], "x"], []])
            texts.append(rng.choices(vocabulary, k=rng.randrange(30)) + copy
                         + rng.choices(vocabulary, k=rng.randrange(30)))
    expected = {}
    for d, text in enumerate(texts):
        for i, item in enumerate(items):
            best = max(similarity(text[s:s + len(item)], item) for s in range(len(text)))
            if best >= 0.8:
                expected[d, i] = round(best, 9)
    docs = spark.createDataFrame([(d, " ".join(t)) for d, t in enumerate(texts)],
                                 "doc_id long, text string")
    table = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)],
                                  "item_id long, text string")
    found = {(r.doc_id, r.item_id): round(r.similarity, 9)
             for r in decontamination.find_items(docs, table).collect()}
    assert found == expected and len(expected) > 50


def test_whole_items_in_documents(spark, sf_dir):
    docs, items = (read_table(spark, sf_dir, t) for t in ("documents", "benchmark"))
    texts = items.collect()
    whole = {(d.doc_id, i.item_id) for d in docs.collect() for i in texts
             if " ".join(i.text.lower().split()) in " ".join((d.text or "").lower().split())}
    found = {(r.doc_id, r.item_id)
             for r in decontamination.run_decontamination(spark, sf_dir).collect()}
    assert whole and whole <= found

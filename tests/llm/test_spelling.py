"""Spelling groups against a comparison of all pairs of made-up words."""

from __future__ import annotations

import random

from pulseboard.llm import spelling


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_groups(counts: dict[str, int]) -> set[tuple]:
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 2 * counts[word] else None
    root = {}
    for word in counts:
        root[word] = word
        while form[root[word]]:
            root[word] = form[root[word]]
    return {(w, form[w], root[w], n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def test_groups_of_made_up_words(spark):
    rng = random.Random(2)
    words = {"".join(rng.choices("abcé", k=rng.randrange(5, 9))) for _ in range(150)}
    words |= {"aaaaa", "aaaaaa", "aaaaaaa", "ababab", "bababa", "abababa", "ÿÿÿÿÿ", "ÿÿÿÿÿÿ"}
    for word in sorted(words):  # chains of copies with one letter changed, lost or added
        for _ in range(3):
            i = rng.randrange(len(word))
            word = word[:i] + rng.choice(["", "b", "zz", "a" + word[i]]) + word[i + 1:]
            words |= {word} if len(word) >= 5 else set()
    counts = {w: 3 * 2 ** rng.randrange(7) + rng.randrange(2) for w in words}
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    expected = plain_groups(counts)
    assert {tuple(r) for r in spelling.group_spellings(table).collect()} == expected
    assert sum(form not in (None, root) for _, form, root, *_ in expected) > 5


def test_words_of_odd_texts(spark):
    texts = [None, "", "12 _!", "Straße STRASSE-straße", "Été×été", "don't", "x" * 50_000 + "1" + "Word " * 9_000]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(3, texts[3]), (None, "words")],
                                 "doc_id long, text string").withColumnRenamed("text", "word")
    found = {r.word: r.n for r in spelling.count_words(
        spelling.letter_runs(docs, text="word"), least_length=4, least_count=1).collect()}
    assert found == {"straße": 4, "strasse": 2, "Été×été": 1, "x" * 50_000: 1, "word": 9_000, "words": 1}
    assert spelling.group_spellings(spelling.count_words(spelling.letter_runs(docs.limit(0), text="word"))).count() == 0

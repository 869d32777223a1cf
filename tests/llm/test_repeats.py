"""Removal of repeats and similarity joins against brute force on small made-up texts."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from urllib.parse import urlparse
from urllib.request import url2pathname

import numpy as np
import pyarrow as pa
import pytest

from pulseboard.llm import near_duplicates, similarity, substrings, tables
from pulseboard.llm.components import components


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(5)
    vocabulary = [f"{a}{b}é" for a in "bcdfgA" for b in "aeiou"] + ["x" * 30, "internationally"]

    def prose(n: int) -> list[str]:
        return rng.choices(vocabulary, k=n)

    passage, base = prose(60), prose(300)
    made = [None, "", " \n\t", "a", "a b c", "a b c", "A B c", "same " * 80, "\x0b".join(prose(34))]
    made += [" ".join(prose(rng.randrange(5, 90)) + passage[:rng.randrange(30, 60)] + prose(20))
             for _ in range(12)]
    made += [" ".join(base), "\n".join(base), " ".join(base)]
    for edits in (1, 3, 5, 8, 11, 14, 30):
        for _ in range(4):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            made.append(" ".join(copy[rng.randrange(3):]))
    made += [" ".join(prose(20)) for _ in range(20)]
    return made


def test_repeats_are_removed(spark, texts):
    docs = spark.createDataFrame([(i % 7, i, t, "x") for i, t in enumerate(texts)],
                                 "doc_id long, row long, text string, n_words string")
    places = Counter(tuple(w[i:i + 35]) for w in map(words_of, texts) for i in range(len(w) - 34))
    for row in substrings.remove_repeats(docs).collect():
        words = words_of(texts[row.row])
        gone = {i + k for i in range(len(words) - 34) if places[tuple(words[i:i + 35])] > 1
                for k in range(35)}
        assert (row.n_words, row.n_removed) == (len(words), len(gone)), row.row
        assert row.text == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert substrings.remove_repeats(docs.where("false")).count() == 0


def shingles(text: str | None, n: int) -> set[tuple[str, ...]]:
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words_of(text)]
    return {tuple(words[i:i + n]) for i in range(max(len(words) - n + 1, min(len(words), 1)))}


def plain_groups(sets: dict[int, set], percent: int) -> dict[int, int]:
    """The smallest key that links reach from each set, by comparing all pairs."""
    group = {i: i for i in sets}
    linked = [(a, b) for a in sets for b in sets
              if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in linked:
            group[a] = group[b] = min(group[a], group[b])
    return group


@pytest.mark.parametrize("n, percent", [(4, 85), (5, 80), (2, 50)])
def test_groups_of_similar_texts(spark, texts, n, percent):
    docs = spark.createDataFrame([(100 - i, t, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, component_id string")
    sets = {100 - i: shingles(t, n) for i, t in enumerate(texts)}
    group = plain_groups(sets, percent)
    for with_text in (True, False):
        found = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity.group_similar(
            docs, n, percent, with_text=with_text).collect()}
        assert found == {i: (len(s), group[i]) for i, s in sets.items()}
    assert len(set(group.values())) < len(group) - 5


def test_near_duplicates(spark, texts):
    rng = random.Random(7)
    long = [f"w{rng.randrange(3000)}" for _ in range(900)]
    texts = texts + [" ".join(long[:600] + rng.choices(long, k=300)) for _ in range(8)]  # a shared passage
    for edits in (4, 8, 12, 14, 15, 16, 17, 18, 20, 40):
        copy = list(long)
        for i in rng.sample(range(900), edits):
            copy[i] = "changed"
        texts += [" ".join(copy)] * 2
    docs = spark.createDataFrame([(200 - i, t, "mine") for i, t in enumerate(texts)],
                                 "doc_id long, text string, kept string")
    sets = {200 - i: shingles(t, 5) for i, t in enumerate(texts)}
    group = plain_groups(sets, 85)
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept)
             for r in near_duplicates.near_duplicates(docs).collect()}
    assert found == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}


def test_near_duplicates_without_rows_or_keys(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), (3, None), (4, ""), (4, "x"), (5, "X")],
                                 "doc_id long, text string")
    found = sorted(map(tuple, near_duplicates.near_duplicates(docs).collect()), key=repr)
    assert found == [(3, 0, 3, True), (4, 0, 4, True), (4, 1, 4, True), (5, 1, 4, False),
                     (None, 1, None, True), (None, 1, None, True)]
    assert near_duplicates.near_duplicates(docs.where("false")).count() == 0


def test_groups_without_rows_or_keys(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), (3, None)],
                                 "doc_id long, text string")
    rows = {tuple(r) for r in similarity.group_similar(docs).collect()}
    assert rows == {(None, "a b", 1, None), (3, None, 0, 3)}
    assert similarity.group_similar(docs.where("false")).count() == 0


def test_components_of_a_chain(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 90), (100, 100), (90, 100)]
    found = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**dict.fromkeys(range(41), 0), 90: 90, 100: 90}


def test_tables_of_a_step_leave_the_disks(spark, tmp_path):
    """A table kept for a ``with`` block is emptied after it, and the session's own setting stays."""
    docs = spark.createDataFrame([(i % 7, f"text {i}") for i in range(100)], "k long, text string")
    before = spark.conf.get(tables.DROP_SHUFFLES)
    with tables.kept_briefly(docs.repartition(4, "k"), "test") as table:
        assert table.count() == 100
        files = [url2pathname(urlparse(name).path) for name in table.inputFiles()]
    assert files and not any(os.path.exists(name) for name in files)
    assert spark.conf.get(tables.DROP_SHUFFLES) == before


def test_pairs_are_measured_by_their_full_sets(spark):
    pairs = spark.createDataFrame([(1, 2), (1, 3)], "a long, b long")
    texts = spark.createDataFrame([(1, "a b c d e"), (2, "A b c d e f"), (3, "x y")], "key long, text string")
    found = similarity.measured(pairs, lambda keys: texts.join(keys.distinct(), "key"), 2, 80).collect()
    assert {(r.a, r.b, round(r.away, 6), r.linked) for r in found} == {(1, 2, 0.2, True), (1, 3, 1.0, False)}


def test_large_sets_that_differ_are_not_compared(spark):
    """Pairs of large sets are told apart without their texts; all pairs that may be linked are left."""
    rng = random.Random(3)
    base = [f"w{rng.randrange(10 ** 6)}" for _ in range(4100)]
    texts = [" ".join(words) for words in (base, base[:3900], base[:3500], base[2000:] + base[:500], base[::-1], base[:900])]
    hashes, owners = similarity.shingle_sets(pa.array(texts), 2)
    sizes, sketches = np.bincount(owners).tolist(), similarity.wide_sketches(hashes, owners, len(texts)).to_pylist()
    assert [len(s) if s else s for s in sketches] == [1024, 512, 512, 512, 1024, None]
    wide = spark.createDataFrame([row for row in zip(range(6), sizes, sketches) if row[2]],
                                 "key long, size long, wide binary")
    pairs = spark.createDataFrame([(0, i) for i in range(1, 6)], "a long, b long")
    left = similarity.without_distant(pairs, wide, 80).collect()
    assert sorted(map(tuple, left)) == [(0, 1), (0, 2), (0, 5)]


def test_few_rows_are_parted_from_a_large_table(spark):
    table = spark.range(20000).selectExpr("id", "xxhash64(id) as mark")
    some, others = tables.parted(table, "mark", table.where("id % 100 = 7").select("mark"))
    some, others = ({r.id for r in part.collect()} for part in (some, others))
    assert some >= set(range(7, 20000, 100)) and len(some) < 220
    assert not some & others and len(some | others) == 20000
    assert tables.parted(table, "mark", table.where("false").select("mark"))[1].count() == 20000


def test_connected_regions_are_done(spark):
    """Only regions with members that are not connected with the centre are looked at again."""
    members = spark.createDataFrame([(1, 2, 1), (1, 3, 1), (2, 2, 1), (2, 4, 1), (2, 5, 1)],
                                    "region long, key long, centre long").selectExpr("*", "key as rank")
    groups = spark.createDataFrame([(1, 1), (2, 1), (3, 1)], "key long, component long")
    found = similarity.unconnected(members, groups).select("region", "key", "component", "outside", "place")
    assert sorted(map(tuple, found.collect())) == [(2, 2, 1, False, 3), (2, 4, 4, True, 2), (2, 5, 5, True, 1)]


def test_sets_alone_are_in_no_group(spark):
    keyed = spark.createDataFrame([(1, 10, 3), (2, 10, 3), (3, 11, 3), (4, 12, 3), (5, 13, 3), (6, 0, 0)],
                                  "doc_id long, __key long, n_shingles long")
    groups = spark.createDataFrame([(12, 12), (13, 12)], "key long, component long")
    found = similarity.first_of_groups(keyed, groups, "doc_id").collect()
    assert sorted(map(tuple, found)) == [(10, 1), (12, 4), (13, 4)]


def test_links_join_groups(spark):
    """Links between groups, their members and new keys, of which other groups are not changed."""
    groups = spark.createDataFrame([(1, 1), (2, 1), (5, 5), (6, 5), (8, 8), (9, 8)], "key long, component long")
    links = spark.createDataFrame([(6, 2), (7, 6), (3, 4), (2, 1)], "a long, b long")
    found = similarity.joined_groups(groups, links).collect()
    assert sorted(map(tuple, found)) == [(1, 1), (2, 1), (3, 3), (4, 3), (5, 1), (6, 1), (7, 1), (8, 8), (9, 8)]


def test_small_tables_take_few_files(spark):
    """Not one for each part of a shuffle, which cost more than the rows in them."""
    source = tables.kept(spark.range(100), "test")
    dealt = source.repartition(500, "id")
    few = tables.in_few(dealt, source)
    assert few.count() == 100 and few.rdd.getNumPartitions() <= 2 * spark.sparkContext.defaultParallelism

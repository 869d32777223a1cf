"""Mixing of sources, against targets that are shared out step by step."""

from __future__ import annotations

import pytest

from pulseboard.llm.mixing import mix_sources


def plain_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    order = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(order)}
    rest, targets = 1.5 * sum(sizes.values()), {}
    while weights:
        level = rest / sum(weights.values())
        full = [s for s in weights if weights[s] * level > 2 * sizes[s]]
        for source in full or list(weights):
            targets[source] = 2 * sizes[source] if full else weights[source] * level
            rest -= targets[source]
            del weights[source]
    return targets


def test_mix_meets_plain_targets(spark):
    sources = ["web"] * 6 + ["books", "code", "Zines", None]
    rows = [(i, sources[i * 7 % 10], i * 13 % 23) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    sizes: dict[str | None, int] = {}
    for _, source, size in rows:
        sizes[source] = sizes.get(source, 0) + size
    mixed = mix_sources(docs).collect()
    assert sorted((r.doc_id, r.source, r.size) for r in mixed) == rows
    taken = dict.fromkeys(sizes, 0)
    for row in mixed:
        assert row.source_size == sizes[row.source] and row.taken in (0, row.size, 2 * row.size)
        taken[row.source] += row.taken
    targets = plain_targets(sizes)
    assert {r.source: r.target for r in mixed} == pytest.approx(targets)
    assert all(abs(taken[s] - targets[s]) <= 23 for s in sizes)
    assert mix_sources(docs.where("false")).count() == 0

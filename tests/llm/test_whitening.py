"""Whitening against numpy's own eigenvectors and exact whole-number sums."""

from __future__ import annotations

import math

import numpy as np
import pytest

from pulseboard.llm import whitening
from pulseboard.llm.tables import read_table


def expected(vectors: list[list[float]], most: int):
    x = np.array([[math.floor(64 * c) + 1_000_000 for c in v] for v in vectors], np.int64)
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = distinct - sums / n
    v = centred.T @ centred / n
    values, axes = np.linalg.eigh(v)
    values, axes = values[::-1][:most], axes[:, ::-1][:, :most]
    deviation = [sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, sums)) for row in x]
    return n, deviation, (x - sums / n) @ axes / np.sqrt(values), values / np.trace(v)


def test_whole_table(spark, sf_dir):
    table = read_table(spark, sf_dir, "embeddings").where("embedding is not null").toPandas()
    table = table[table.embedding.map(lambda v: all(c is not None and math.isfinite(c) for c in v))]
    n, deviation, whitened, explained = expected(table.embedding.tolist(), 16)
    found = whitening.run_whitening(spark, sf_dir).toPandas()
    assert len(found) == 16 * len(table) and set(found.n) == {n} and found.identity_error.nunique() == 1
    assert found.identity_error[0] < 1e-9
    found = found.pivot_table(index="vec_id", columns="component", values=["whitened", "deviation", "explained"])
    table = table.assign(place=range(len(table))).drop_duplicates("vec_id").sort_values("vec_id")
    own = whitened[table.place]
    for k in range(16):
        column = found["whitened"][k + 1].to_numpy()
        assert min(np.abs(column - own[:, k]).max(), np.abs(column + own[:, k]).max()) < 1e-8
        assert found["explained"][k + 1].to_numpy() == pytest.approx(explained[k])
    assert found["deviation"][1].tolist() == [deviation[i] for i in table.place]


def test_odd_vectors(spark):
    rows = [(1, [0.5, 0.1, -3.0]), (1, [0.5, 0.1, -3.0]), (2, [0.501, 0.101, -3.0]), (3, [1.0, 2.0, 4.0]), (4, None),
            (5, [1.0, None, 0.0]), (6, [math.nan, 0.0, 0.0]), (7, [math.inf, 0.0, 0.0]), (8, [1.0]), (9, []),
            (None, [-1.0, 0.0, 1e9])]
    frame = spark.createDataFrame([(*r, "mine") for r in rows],
                                  "vec_id long, embedding array<double>, deviation string")
    model = whitening.fit_whitening(frame)
    usable = [rows[i] for i in (0, 1, 2, 3, 10)]
    # Beside an entry this large the second component is lost in rounding, and is left out.
    n, deviation, whitened, _ = expected([v for _, v in usable], 1)
    found = sorted(whitening.whiten(frame, model).collect(), key=lambda r: (r.vec_id is None, r.vec_id))
    assert [r.vec_id for r in found] == [1, 1, 2, 3, None] and model.n == n == 3
    assert [r.deviation for r in found] == [d if d < 2 ** 63 else None for d in deviation]
    assert found[0].whitened == found[1].whitened == found[2].whitened
    assert np.abs(np.array([r.whitened for r in found])) == pytest.approx(np.abs(whitened), abs=1e-6)


def test_vectors_without_variance(spark):
    frame = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert [r.whitened for r in whitening.whiten(frame, whitening.fit_whitening(frame)).collect()] == [[], []]
    nothing = frame.where("false")
    assert whitening.whiten(nothing, whitening.fit_whitening(nothing)).count() == 0


@pytest.mark.parametrize("values", [
    np.arange(1, 41.0), np.r_[np.full(12, 5.0), np.full(8, 1.0)], np.r_[1e6, 1.0, 1e-3, np.zeros(5)],
    np.r_[np.full(3, 7.0), 7.0 + 1e-7, np.linspace(1, 2, 60)]])
def test_components_of_known_spectra(values):
    rng = np.random.default_rng(0)
    axes = np.linalg.qr(rng.standard_normal((len(values), len(values))))[0]
    v = (axes * values) @ axes.T
    v = (v + v.T) / 2
    for level in (0.5, 5.5, 6.99999):
        assert whitening.count_above(v, level) == (values > level).sum()
    most = min(16, (values > 1e-5).sum())
    found, vectors = whitening.leading_components(v, most)
    assert found == pytest.approx(np.sort(values)[::-1][:most], rel=1e-9, abs=1e-9)
    assert np.abs(vectors.T @ vectors - np.eye(most)).max() < 1e-10
    assert np.abs(v @ vectors - vectors * found).max() < 1e-9 * values.max()

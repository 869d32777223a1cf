"""Whitening of embeddings: leading principal components, scaled to equal variance.

Spark sums up the covariance of all distinct vectors; its size depends on their length alone. The
components come from a contour integral: solves with the covariance shifted by complex points on a
circle around an interval of eigenvalues leave what belongs to that interval, and a small Rayleigh-Ritz
problem takes it apart. The signs of the pivots of a shifted covariance (its inertia) say how many
eigenvalues lie above a point. They lay out the intervals, and prove that no component is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from pulseboard.llm.tables import kept, read_table

STEPS, OFFSET = 64, 1_000_000  # an entry c becomes the whole number floor(64 c) + 1,000,000
COMPONENTS = 16
TOGETHER = 8  # eigenvalues in one interval, unless more of them are equal
NODES = 16  # points of the half circle at which the covariance is shifted
LEAST_SHARE = 1e-12  # of the variance; components below it hold rounding errors only


def usable(vector: Column, length: int | None = None) -> Column:
    """Whether a vector has finite entries only, and ``length`` of them if given. Entries from 2^40 on
    count as infinite."""
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < 2.0 ** 40, F.lit(False)))
    return F.coalesce(finite & (F.size(vector) == length if length else F.size(vector) > 0), F.lit(False))


def whole(vector: Column) -> Column:
    return F.transform(vector, lambda c: F.floor(STEPS * c.cast("double")).cast("long") + OFFSET)


def matrix(column: pa.Array) -> np.ndarray:
    """The equally long lists of a column as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def summed(vectors: DataFrame, of_rows: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum over all ``vectors`` (one column, ``x``) of what ``of_rows`` gives for the rows of a batch.
    Every task sends one sum, and only the sum of these reaches the driver."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                part = of_rows(matrix(batch.column(0))).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pa.record_batch([pa.array(np.arange(len(total))), pa.array(total)], names=["cell", "part"])

    cells = vectors.mapInArrow(task, f"cell long, part {kind}").groupBy("cell").agg(F.sum("part"))
    return np.array([r[1] for r in sorted(cells.collect())])


def count_above(v: np.ndarray, level: float) -> int:
    """Eigenvalues of the symmetric ``v`` above ``level``: positive pivots of ``v - level``.

    Pivots are single diagonal entries, or blocks of two rows where an entry beside the diagonal is much
    larger; such a block has one eigenvalue of either sign.
    """
    a, above = v - level * np.eye(len(v)), 0
    while len(a):
        i = int(np.abs(np.diag(a)).argmax())
        p, q = np.unravel_index(np.abs(a - np.diag(np.diag(a))).argmax(), a.shape)
        pivot = [i] if abs(a[i, i]) >= 0.64 * abs(a[p, q]) else [int(p), int(q)]
        if len(pivot) == 2 or a[i, i] > 0:
            above += 1
        elif a[i, i] == 0:
            break  # nothing but zeros is left
        rest = np.setdiff1d(np.arange(len(a)), pivot)
        a = a[np.ix_(rest, rest)] - a[np.ix_(rest, pivot)] @ np.linalg.solve(
            a[np.ix_(pivot, pivot)], a[np.ix_(pivot, rest)])
    return above


def intervals(v: np.ndarray, wanted: int) -> Iterator[tuple[float, float, int]]:
    """Intervals (low, high, eigenvalues in it) from the top down, until they hold ``wanted`` ones."""
    top = float(np.trace(v)) * (1 + 1e-9)  # no eigenvalue of a covariance exceeds its trace
    low = LEAST_SHARE * top
    pending = [(low, top, count_above(v, low), 0)]
    while pending:
        low, high, above_low, above_high = pending.pop()
        if above_high >= wanted or above_low == above_high:
            continue
        if above_low - above_high <= TOGETHER or high - low <= 1e-10 * top:
            yield low, high, above_low - above_high
            continue
        middle = (low + high) / 2
        above = count_above(v, middle)
        pending += [(low, middle, above_low, above), (middle, high, above, above_high)]


def eigenpairs_within(v: np.ndarray, low: float, high: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues of ``v`` between ``low`` and ``high`` and their unit vectors.

    Each round filters a few vectors by the contour integral and solves the small problem among them.
    They are doubled if rounds do not settle; as many as ``v`` has rows always do.
    """
    centre, radius, scale = (low + high) / 2, (high - low) / 2, np.abs(v).sum(axis=1).max()
    places, weights = np.polynomial.legendre.leggauss(NODES)
    turns = radius * np.exp(1j * np.pi / 2 * (1 - places))
    inverses = [np.linalg.inv((centre + turn) * np.eye(len(v)) - v) for turn in turns]
    projector = sum(w / 2 * (turn * inverse).real for w, turn, inverse in zip(weights, turns, inverses))
    size = min(2 * count + 4, len(v))
    while True:
        basis = np.random.default_rng(1).standard_normal((len(v), size))
        for _ in range(40):
            basis = np.linalg.qr(projector @ basis if size < len(v) else basis)[0]
            values, turned = np.linalg.eigh(basis.T @ v @ basis)
            basis = basis @ turned
            inside = (values > low) & (values <= high)
            off = np.linalg.norm(v @ basis[:, inside] - basis[:, inside] * values[inside], axis=0)
            if inside.sum() == count and off.max() <= 1e-13 * scale:
                return values[inside], basis[:, inside]
            if size == len(v):  # the whole space: rounding at an edge of the interval is all that is left
                nearest = np.sort(np.argsort(np.abs(values - centre))[:count])
                return values[nearest], basis[:, nearest]
        size = min(2 * size, len(v))


def leading_components(v: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues, falling, and their vectors as columns. Each vector's largest
    entry is positive, so that reruns agree."""
    found = [eigenpairs_within(v, *interval) for interval in intervals(v, most)]
    if not found:
        return np.zeros(0), np.zeros((len(v), 0))
    values, vectors = np.concatenate([e for e, _ in found]), np.column_stack([u for _, u in found])
    order = np.argsort(-values)[:most]
    values, vectors = values[order], vectors[:, order]
    return values, vectors * np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(values))])


@dataclass
class Whitening:
    length: int  # of the vectors
    n: int  # distinct vectors
    sums: np.ndarray  # of their whole-number entries
    values: np.ndarray  # variance of each component
    scaled: np.ndarray  # a column for each component, over its standard deviation
    variance: float  # of all dimensions together
    identity_error: float  # largest entry of the covariance of whitened vectors minus the identity


def fit_whitening(frame: DataFrame, vector: str = "embedding", most: int = COMPONENTS) -> Whitening:
    """Fit on each distinct vector once, so that copies carry no weight.

    Vectors are those of the most common length whose entries are all finite. Components without any
    variance are left out: there are none for fewer than two distinct vectors.
    """
    valid = frame.where(usable(F.col(vector))).select(vector)
    common = (valid.groupBy(F.size(vector).alias("length")).count()
              .orderBy(F.desc("count"), F.desc("length")).first())
    if common is None:
        return Whitening(0, 0, np.zeros(0, np.int64), np.zeros(0), np.zeros((0, 0)), 0.0, 0.0)
    fit = kept(valid.where(F.size(vector) == common.length).select(whole(F.col(vector)).alias("x"))
               .distinct(), "whitening")
    n, sums = fit.count(), summed(fit, lambda x: x.sum(axis=0), "long")
    # Centred at the nearest whole numbers, products are exact, and so is their sum in any order.
    near = (2 * sums + n) // (2 * n)
    off = (sums - n * near) / n

    def products(x: np.ndarray) -> np.ndarray:
        centred = (x - near).astype(float)
        return centred.T @ centred

    v = summed(fit, products, "double").reshape(common.length, -1) / n - np.outer(off, off)
    values, vectors = leading_components(v, most)
    scaled = vectors / np.sqrt(values)

    def whitened_products(x: np.ndarray) -> np.ndarray:
        y = np.column_stack([np.ones(len(x)), (x - near - off) @ scaled])
        return y.T @ y

    moments = summed(fit, whitened_products, "double").reshape(len(values) + 1, -1) / n
    left = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:]) - np.eye(len(values))
    return Whitening(common.length, n, sums, values, scaled, float(np.trace(v)),
                     float(np.abs(left).max(initial=0.0)))


def whiten(frame: DataFrame, model: Whitening, vector: str = "embedding") -> DataFrame:
    """The rows of ``frame`` with a usable vector, with ``whitened`` (a value for each component) and
    ``deviation``: n^2 times the squared distance from the mean, exact, or null beyond a long.

    Rows with a null vector, one with null or infinite entries, or one of another length are left out;
    repeated rows and keys stay. Columns named like the results are replaced.
    """
    near = (2 * model.sums + model.n) // max(2 * model.n, 1)
    off = (model.sums - model.n * near) / max(model.n, 1)

    @F.arrow_udf("struct<whitened: array<double>, deviation: long>")
    def placed(vectors: pa.Array) -> pa.Array:
        x = matrix(vectors) if len(vectors) else np.zeros((0, model.length), np.int64)
        whitened = (x - near - off) @ model.scaled
        far = model.n * (x - near) - (model.sums - model.n * near)
        too_far = (far.astype(float) ** 2).sum(axis=1) >= 2.0 ** 63
        ends = np.arange(len(x) + 1, dtype=np.int32) * whitened.shape[1]
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(pa.array(ends), pa.array(whitened.ravel())),
             pa.array((far * far).sum(axis=1), mask=too_far)], names=["whitened", "deviation"])

    rows = frame.where(usable(F.col(vector), model.length or None)).withColumn(
        "__placed", placed(whole(F.col(vector))))
    return (rows.withColumn("whitened", F.col("__placed.whitened"))
            .withColumn("deviation", F.col("__placed.deviation")).drop("__placed"))


def run_whitening(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the first 16 components, one row for each."""
    frame = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    model = fit_whitening(frame)
    shares = F.array(*[F.lit(float(e / model.variance)) for e in model.values]).cast("array<double>")
    return (whiten(frame, model)
            .select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
                    "deviation", "whitened", F.get(shares, F.col("place")).alias("explained"),
                    F.lit(model.identity_error).alias("identity_error")))

"""Tail probabilities for test statistics, as Arrow-batched pandas UDFs.

Test statistics themselves (means, variances, U, z, t, dof) are plain Spark aggregates and
Column arithmetic; only the special functions below run in Python, once per result row
(one row per test, or one per simulated test), never per event.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TINY = 1e-300
_EPS = 3e-16
_lgamma = np.vectorize(math.lgamma, otypes=[float])
_erfc = np.vectorize(math.erfc, otypes=[float])


def _beta_continued_fraction(a: np.ndarray, b: np.ndarray, x: np.ndarray, max_terms: int = 400):
    """Continued fraction of the incomplete beta function (modified Lentz evaluation)."""
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c = np.ones_like(x)
    d = 1.0 - qab * x / qap
    d = np.where(np.abs(d) < _TINY, _TINY, d)
    d = 1.0 / d
    h = d.copy()
    for m in range(1, max_terms + 1):
        m2 = 2.0 * m
        num = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + num * d
        d = np.where(np.abs(d) < _TINY, _TINY, d)
        c = 1.0 + num / c
        c = np.where(np.abs(c) < _TINY, _TINY, c)
        d = 1.0 / d
        h = h * d * c
        num = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + num * d
        d = np.where(np.abs(d) < _TINY, _TINY, d)
        c = 1.0 + num / c
        c = np.where(np.abs(c) < _TINY, _TINY, c)
        d = 1.0 / d
        step = d * c
        h = h * step
        if np.all(np.abs(step - 1.0) < _EPS):
            break
    return h


def regularized_beta(a, b, x) -> np.ndarray:
    """Regularized incomplete beta I_x(a, b) for arrays; NaN where an input is NaN."""
    a = np.asarray(a, dtype=float)
    b = np.asarray(b, dtype=float)
    x = np.asarray(x, dtype=float)
    out = np.full(np.broadcast(a, b, x).shape, np.nan)
    a, b, x = np.broadcast_arrays(a, b, x)
    ok = np.isfinite(a) & np.isfinite(b) & np.isfinite(x) & (a > 0) & (b > 0)
    out[ok & (x <= 0)] = 0.0
    out[ok & (x >= 1)] = 1.0
    mid = ok & (x > 0) & (x < 1)
    if mid.any():
        am, bm, xm = a[mid], b[mid], x[mid]
        log_front = (_lgamma(am + bm) - _lgamma(am) - _lgamma(bm)
                     + am * np.log(xm) + bm * np.log1p(-xm))
        front = np.exp(log_front)
        direct = xm < (am + 1.0) / (am + bm + 2.0)
        res = np.empty_like(xm)
        if direct.any():
            res[direct] = (front[direct]
                           * _beta_continued_fraction(am[direct], bm[direct], xm[direct])
                           / am[direct])
        flip = ~direct
        if flip.any():
            res[flip] = 1.0 - (front[flip]
                               * _beta_continued_fraction(bm[flip], am[flip], 1.0 - xm[flip])
                               / bm[flip])
        out[mid] = res
    return out


def student_t_two_sided(t, dof) -> np.ndarray:
    """Two-sided tail probability P(|T| >= |t|) of Student's t with ``dof`` degrees of freedom."""
    t = np.asarray(t, dtype=float)
    dof = np.asarray(dof, dtype=float)
    with np.errstate(invalid="ignore", divide="ignore"):
        x = dof / (dof + t * t)
    p = regularized_beta(dof / 2.0, np.full_like(dof, 0.5), x)
    return np.clip(p, 0.0, 1.0)


def normal_two_sided(z) -> np.ndarray:
    """Two-sided normal tail 2 (1 - Phi(z)) for z >= 0, capped at 1."""
    z = np.asarray(z, dtype=float)
    out = np.full(z.shape, np.nan)
    ok = np.isfinite(z)
    out[ok] = np.minimum(1.0, _erfc(z[ok] / math.sqrt(2.0)))
    return out


def chi_square_tail(x, dof) -> np.ndarray:
    """Probability that a chi-square variable with ``dof`` (whole, 1 or more) exceeds ``x``.

    For whole degrees of freedom the tail is a finite sum of terms exp(-x/2) (x/2)^s / gamma(s+1),
    over s = dof/2 - 1, dof/2 - 2, ... down to 0 or 1/2; odd ones add that of one degree.
    """
    half, dof = np.asarray(x, dtype=float) / 2.0, np.asarray(dof, dtype=float)
    out = np.where(np.mod(dof, 2) == 1, _erfc(np.sqrt(half)), 0.0)
    s = dof / 2.0 - 1.0
    while (s >= 0).any():
        with np.errstate(divide="ignore", invalid="ignore"):
            term = np.exp(np.where(s == 0, 0.0, s * np.log(half)) - half - _lgamma(np.maximum(s, 0) + 1.0))
        out = out + np.where(s >= 0, term, 0.0)
        s = s - 1.0
    return np.clip(out, 0.0, 1.0)


@F.pandas_udf(T.DoubleType())
def _chi_square_udf(x: pd.Series, dof: pd.Series) -> pd.Series:
    known = x.notna() & dof.notna()
    out = pd.Series(np.nan, index=x.index)
    out[known] = chi_square_tail(x[known], dof[known])
    return out


@F.pandas_udf(T.DoubleType())
def _t_pvalue_udf(t: pd.Series, dof: pd.Series) -> pd.Series:
    return pd.Series(student_t_two_sided(t.to_numpy(dtype=float, na_value=np.nan),
                                         dof.to_numpy(dtype=float, na_value=np.nan)))


@F.pandas_udf(T.DoubleType())
def _normal_pvalue_udf(z: pd.Series) -> pd.Series:
    return pd.Series(normal_two_sided(z.to_numpy(dtype=float, na_value=np.nan)))


def t_pvalue(t: Column, dof: Column) -> Column:
    """Two-sided Student-t p-value column; null where t or dof is null."""
    return F.when(t.isNotNull() & dof.isNotNull(), _t_pvalue_udf(t, dof))


def normal_pvalue(z: Column) -> Column:
    """Two-sided normal p-value column of a non-negative z; null where z is null."""
    return F.when(z.isNotNull(), _normal_pvalue_udf(z))


def chi_square_pvalue(x: Column, dof: Column) -> Column:
    """Upper tail of the chi-square distribution; null where x is null."""
    return F.when(x.isNotNull(), _chi_square_udf(x, dof))

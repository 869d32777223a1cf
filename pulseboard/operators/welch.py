"""Welch's two-sample t-test as a Spark aggregation.

Counts, means and sample variances of both arms come from one pass of conditional
aggregates (partial aggregation map-side, so no value is ever shuffled); the t statistic and
Welch-Satterthwaite degrees of freedom are Column arithmetic; only the p-value's special
function runs in a pandas UDF, once per result row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseboard.functions.stats import t_pvalue


def arm_moments(value: Column, in_arm: Column, suffix: str) -> list[Column]:
    """n, mean and sample variance of ``value`` over rows where ``in_arm`` holds (nulls skipped)."""
    v = F.when(in_arm, value)
    return [F.count(v).alias(f"n_{suffix}"),
            F.avg(v).alias(f"mean_{suffix}"),
            F.var_samp(v).alias(f"var_{suffix}")]


def welch_columns(prefix_a: str = "a", prefix_b: str = "b") -> dict[str, Column]:
    """t, dof and p from columns n_*, mean_*, var_* of both arms.

    Null when either arm has fewer than two values or both variances are 0.
    """
    na, nb = F.col(f"n_{prefix_a}").cast("double"), F.col(f"n_{prefix_b}").cast("double")
    va, vb = F.col(f"var_{prefix_a}"), F.col(f"var_{prefix_b}")
    ma, mb = F.col(f"mean_{prefix_a}"), F.col(f"mean_{prefix_b}")
    defined = (na >= 2) & (nb >= 2) & ~((va == 0) & (vb == 0))
    sa, sb = va / na, vb / nb
    t = F.when(defined, (ma - mb) / F.sqrt(sa + sb))
    dof = F.when(defined, (sa + sb) * (sa + sb)
                 / (sa * sa / (na - 1) + sb * sb / (nb - 1)))
    return {"t": t, "dof": dof}


def with_welch(moments: DataFrame) -> DataFrame:
    """Add t, dof and p_value to a frame holding n_a, mean_a, var_a, n_b, mean_b, var_b."""
    cols = welch_columns()
    out = moments.withColumn("t", cols["t"]).withColumn("dof", cols["dof"])
    return out.withColumn("p_value", t_pvalue(F.col("t"), F.col("dof")))


def welch_test(df: DataFrame, value: str, arm: str, a, b, by: list[str] | None = None) -> DataFrame:
    """Welch test of ``value`` between rows with ``arm == a`` and ``arm == b``.

    One row per ``by`` group (one row overall when ``by`` is empty, even without data),
    with n, mean and variance of both arms, t, dof and the two-sided p-value.
    """
    by = by or []
    v = F.col(value).cast("double")
    aggs = arm_moments(v, F.col(arm) == F.lit(a), "a") + arm_moments(v, F.col(arm) == F.lit(b), "b")
    moments = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    out = with_welch(moments)
    return out.select(*by, F.lit(a).alias("arm_a"), F.lit(b).alias("arm_b"),
                      "n_a", "n_b", "mean_a", "mean_b", "var_a", "var_b", "t", "dof", "p_value")

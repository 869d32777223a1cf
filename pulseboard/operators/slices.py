"""One measure set grouped by several dimensions separately, stacked in one aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def slice_metrics(df: DataFrame, keys: list[str], dims: dict[str, str], measures: list[str],
                  label_col: str = "metrics", value_col: str = "submetrics",
                  drop_null: list[str] | None = None) -> DataFrame:
    """Sum ``measures`` by ``keys`` plus each dimension separately.

    ``dims`` maps the label written in ``label_col`` to the column grouped by. One
    ``GROUPING SETS`` aggregation (a single Expand after map-side partial aggregation) replaces
    one pass per dimension. Each row's slice is read from ``grouping_id``, never from which
    column is null, since null can be a real dimension value; rows whose value is null are
    dropped for the labels listed in ``drop_null``.
    """
    columns = list(dims.values())
    sums = [F.coalesce(F.sum(m), F.lit(0)).cast("long").alias(m) for m in measures]
    g = df.groupingSets([[*keys, c] for c in columns], *keys, *columns) \
          .agg(F.grouping_id().alias("_gid"), *sums)
    n = len(columns)
    label = F.lit(None).cast("string")
    value = F.lit(None).cast("string")
    for name, col in dims.items():
        # grouping_id bit of a column is set when it is aggregated away (last = lowest bit);
        # the keys are never aggregated away, so their bits are 0
        gid = sum(1 << (n - 1 - j) for j, c in enumerate(columns) if c != col)
        label = F.when(F.col("_gid") == gid, F.lit(name)).otherwise(label)
        value = F.when(F.col("_gid") == gid, F.col(col).cast("string")).otherwise(value)
    out = g.select(*keys, label.alias(label_col), value.alias(value_col), *measures)
    for name in drop_null or []:
        out = out.filter(~((F.col(label_col) == name) & F.col(value_col).isNull()))
    return out

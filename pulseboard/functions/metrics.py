"""Aggregate building blocks shared by the feed, app and experiment jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

VIEW = "view"
LIKE = "like"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a double; null when ``den`` is 0 or null (an undefined rate)."""
    n, d = _col(num), _col(den)
    return F.when(d != 0, n.cast("double") / d.cast("double"))


def count_when(cond: Column) -> Column:
    """Rows where ``cond`` holds (null counts as false)."""
    return F.count(F.when(cond, F.lit(1)))


def views(action: Column | str = "action") -> Column:
    """Rows whose action is exactly 'view'."""
    return count_when(_col(action) == F.lit(VIEW))


def likes(action: Column | str = "action") -> Column:
    """Rows whose action is exactly 'like'."""
    return count_when(_col(action) == F.lit(LIKE))


def feed_measures(user_col: str = "user_id", distinct_name: str = "dau") -> list[Column]:
    """Distinct users, likes and views of a group of feed rows."""
    return [F.count_distinct(F.col(user_col)).alias(distinct_name),
            likes().alias("likes"),
            views().alias("views")]

"""Text formatting of report values, done JVM-side on the result rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fixed2(value: Column | str) -> Column:
    """A number with exactly two decimals ('0.20'); null stays null."""
    v = _col(value).cast("double")
    return F.when(v.isNotNull(), F.format_string("%.2f", v))


def short2(value: Column | str) -> Column:
    """A number rounded to two decimals without trailing zeros ('0.2', '0.21', '3')."""
    return F.regexp_replace(fixed2(value), r"\.?0+$", "")


def day_text(date_col: Column | str, pattern: str = "dd.MM.yyyy") -> Column:
    """A date written with a Java date pattern (dd.MM.yyyy for reports, dd.MM for chart labels)."""
    return F.date_format(_col(date_col), pattern)


def integer_text(value: Column | str) -> Column:
    """An integer in plain digits."""
    return _col(value).cast("long").cast("string")

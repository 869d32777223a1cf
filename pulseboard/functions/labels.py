"""Demographic labels used by the daily mart and the segment reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age band labels of the activity mart, youngest first; the first one is written with spaces.
AGE_BANDS = ["0 - 17", "18-29", "30-45", "46-59", "60+"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def gender_label(gender: Column | str = "gender") -> Column:
    """'male' when the client sent exactly '1', otherwise 'female' (null included)."""
    return F.when(_col(gender) == F.lit("1"), F.lit("male")).otherwise(F.lit("female"))


def age_band(age: Column | str = "age") -> Column:
    """Age band label: <18, 18-29, 30-45, 46-59, else '60+' (null age included)."""
    a = _col(age)
    return (F.when(a < 18, F.lit(AGE_BANDS[0]))
            .when(a < 30, F.lit(AGE_BANDS[1]))
            .when(a < 46, F.lit(AGE_BANDS[2]))
            .when(a < 60, F.lit(AGE_BANDS[3]))
            .otherwise(F.lit(AGE_BANDS[4])))


def with_labels(df, gender: str = "gender", age: str = "age"):
    """Replace raw gender/age by their labels: ``gender`` and ``age_categories``."""
    return (df.withColumn("age_categories", age_band(age))
              .withColumn("gender", gender_label(gender)))

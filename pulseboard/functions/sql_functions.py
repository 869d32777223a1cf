"""SQL functions for analysts who query the event tables with ``spark.sql``.

The label functions are SQL functions (their bodies are SQL expressions evaluated by the
JVM, inside whole-stage code generation); the p-value functions are the Arrow-batched
pandas UDFs of ``functions.stats``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from pulseboard.functions.labels import AGE_BANDS
from pulseboard.functions.stats import _normal_pvalue_udf, _t_pvalue_udf


def _age_band_body() -> str:
    young, a18, a30, a46, old = AGE_BANDS
    return (f"CASE WHEN age < 18 THEN '{young}' WHEN age < 30 THEN '{a18}' WHEN age < 46 THEN '{a30}' "
            f"WHEN age < 60 THEN '{a46}' ELSE '{old}' END")


def register_sql_functions(spark: SparkSession) -> list[str]:
    """Register ``age_band``, ``gender_label``, ``ratio``, ``t_pvalue`` and ``normal_pvalue``
    as temporary functions of the session; returns their names."""
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION age_band(age INT) RETURNS STRING RETURN "
              + _age_band_body())
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION gender_label(gender STRING) RETURNS STRING "
              "RETURN CASE WHEN gender = '1' THEN 'male' ELSE 'female' END")
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION ratio(num DOUBLE, den DOUBLE) RETURNS DOUBLE "
              "RETURN CASE WHEN den <> 0 THEN num / den END")
    spark.udf.register("t_pvalue", _t_pvalue_udf)
    spark.udf.register("normal_pvalue", _normal_pvalue_udf)
    return ["age_band", "gender_label", "ratio", "t_pvalue", "normal_pvalue"]

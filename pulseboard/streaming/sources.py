"""Streaming readers of the event tables.

Files are read as they land in the table's location under the declared schema. The location is
given as a pattern that only it fits: Spark takes a plain path for a folder, but a pattern for
either, so the same reader serves a landing folder of many files and a one-file table, on any
storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulseboard.session import apply_job_conf
from pulseboard.sources.tables import SCHEMAS, table_path


def read_stream(spark: SparkSession, tables_dir: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the rows of table ``name`` from ``tables_dir`` in file arrival order."""
    apply_job_conf(spark)
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")

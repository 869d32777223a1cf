"""Declared schemas of the input tables and their readers.

Every reader applies the declared schema (no inference) so a column that changes type in
the files fails loudly instead of silently becoming a string. Readers return lazy
DataFrames; filters and projections written downstream reach the parquet scan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pulseboard.session import apply_job_conf, deal_finely

FEED_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("post_id", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("gender", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("os", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("exp_group", T.IntegerType()),
])

MESSAGE_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("reciever_id", T.LongType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("gender", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("os", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("exp_group", T.IntegerType()),
])

CAMPAIGN_SCHEMA = T.StructType([
    T.StructField("campaign_id", T.LongType()),
    T.StructField("channel", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("budget", T.DoubleType()),
    T.StructField("label", T.StringType()),
])

EXPERIMENT_SCHEMA = T.StructType([
    T.StructField("exp_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("exp_groups", T.ArrayType(T.IntegerType())),
    T.StructField("control_group", T.IntegerType()),
])

SCHEMAS = {
    "feed_actions": FEED_SCHEMA,
    "message_actions": MESSAGE_SCHEMA,
    "ad_campaigns": CAMPAIGN_SCHEMA,
    "experiments": EXPERIMENT_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder: ``<name>.parquet`` (file or folder) or ``<name>``."""
    base = tables_dir.rstrip("/")
    candidate, folder = f"{base}/{name}.parquet", f"{base}/{name}"
    return folder if os.path.isdir(folder) and not os.path.exists(candidate) else candidate


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the known tables from ``tables_dir`` under its declared schema."""
    apply_job_conf(spark)
    table = spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
    deal_finely(spark, table.rdd.getNumPartitions())
    return table


@dataclass(frozen=True)
class EventTables:
    """The four tables of one data folder, read lazily."""

    spark: SparkSession
    tables_dir: str

    @property
    def feed(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "feed_actions")

    @property
    def messages(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "message_actions")

    @property
    def campaigns(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "ad_campaigns")

    @property
    def experiments(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "experiments")


def load(spark: SparkSession, tables_dir: str) -> EventTables:
    """Tables of ``tables_dir``; also pins the session to UTC calendar days."""
    apply_job_conf(spark)
    return EventTables(spark, tables_dir)

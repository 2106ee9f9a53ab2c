"""Readers for the raw tables the forecasting jobs receive.

Each table is one Parquet dataset named ``<name>.parquet`` inside a folder.
Readers drop repeated deliveries of a row (same source key) so every later
operator sees each source line once. Repeated deliveries are identical rows,
so the de-duplication is ``distinct()``: a hash aggregate on the row itself
with map-side pre-aggregation (one shuffle). A key-based ``dropDuplicates``
would keep ``first()`` of every text column, whose buffers force a
sort-based aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table as stored, repeated rows included."""
    return spark.read.parquet(table_path(folder, name))


def read_distinct(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table with one row per source key (its repeated keys are exact copies)."""
    return read_table(spark, folder, name).distinct()


def funnel_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_distinct(spark, folder, "pipeline_rows")


def client_history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "client_history")


def upload_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "upload_files")

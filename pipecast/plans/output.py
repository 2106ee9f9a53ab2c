"""Writing result tables of a job run.

Each run writes under its own folder (by default a new folder below the
session's checkpoint root, see ``pipecast.session``); tables are Parquet and
are read back from storage, which also cuts the lineage of later steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pipecast.session import new_work_dir


def run_dir(spark: SparkSession, job: str, out_dir: str | None) -> str:
    return out_dir.rstrip("/") if out_dir else new_work_dir(spark, job)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a table (replacing an earlier write of this run) and return it as read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """CSV with a header row, one file per partition; no index column."""
    df.write.mode("overwrite").option("header", True).csv(path)

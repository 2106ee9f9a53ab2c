"""Incremental loading of uploaded funnel export files with a durable ledger."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipecast.operators import admission as adm
from pipecast.operators import history as hist
from pipecast.operators import standardize as std
from pipecast.operators import validity as val
from pipecast.plans.output import run_dir
from pipecast.rules import DEFAULT_AS_OF, DEFAULT_RULES
from pipecast.session import is_folder, materialize
from pipecast.sources import tables as src


def _ledger(spark: SparkSession, path: str) -> DataFrame | None:
    return spark.read.parquet(path) if is_folder(spark, path) else None


def load_new_files(spark: SparkSession, folder: str, state_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                   max_files: int | None = None, snapshot: DataFrame | None = None) -> int:
    """One run: process admitted export files not yet in the ledger.

    Output is written per file (dynamic partition overwrite on file_id), so a
    run stopped after writing but before updating the ledger rewrites the
    same partitions on restart instead of adding them twice; the ledger is
    appended last. A run takes all new files, or the first ``max_files`` of them
    (the rest wait for the next run). Returns the number of files processed.
    """
    ledger_path, out_path = f"{state_dir}/ledger", f"{state_dir}/valid"
    files = adm.upload_admission(src.upload_files(spark, folder)).where(
        F.col("admitted") & (F.col("kind") == "pipeline_export")
    ).select("file_id")
    done = _ledger(spark, ledger_path)
    if done is not None:
        files = files.join(done.select("file_id"), "file_id", "left_anti")
    todo = materialize(files.orderBy("file_id").limit(max_files) if max_files else files)
    n_files = todo.count()
    if not n_files:
        return 0
    lines = src.funnel_lines(spark, folder).join(todo, "file_id", "left_semi")
    if snapshot is None:
        snapshot = hist.history_snapshot(src.client_history(spark, folder))
    standardized = materialize(std.standardize_lines(lines, as_of, DEFAULT_RULES))
    valid = val.valid_opportunities(hist.complete_lines(standardized, snapshot))
    # A file's lines are brought together: few tasks write to each partition.
    (valid.hint("rebalance", "file_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("file_id").parquet(out_path))
    todo.write.mode("append").parquet(ledger_path)
    return n_files


def funnel_incremental_load(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF,
                            files_per_run: int | None = None, out_dir: str | None = None) -> DataFrame:
    """Run the loader until no new file is left and return the accumulated output.

    Runs have a fixed cost, so one takes all new files unless ``files_per_run`` bounds it.
    """
    state_dir = run_dir(spark, "funnel_incremental_load", out_dir)
    # every run completes from the same history snapshot: compute it once
    snapshot = materialize(hist.history_snapshot(src.client_history(spark, folder)))
    while load_new_files(spark, folder, state_dir, as_of, files_per_run, snapshot):
        pass
    if not is_folder(spark, f"{state_dir}/valid"):
        return spark.createDataFrame([], val.VALID_SCHEMA)
    return spark.read.parquet(f"{state_dir}/valid").select(*val.VALID_COLUMNS)

"""Client history snapshot maintained from the upsert log read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pipecast.operators.history import HISTORY_COLUMNS, HISTORY_KEY, HISTORY_VALUES, latest_per_key
from pipecast.plans.output import run_dir
from pipecast.streaming.sources import batch_writer, read_stream, run_available


def history_upsert_stream(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Keep, per (client, project, close-date text), the row with the greatest
    (load_seq, load_row) whatever the arrival order.

    The stream keeps one state row per key (a max over (load_seq, load_row,
    values)); each micro-batch emits only the keys it changed (update mode)
    and appends them under the run folder. A late row loses the max; a replay
    changes nothing. The result is the latest version per key over all
    emitted updates. Progress is checkpointed under the run folder.
    """
    out = run_dir(spark, "history_upsert_stream", out_dir)
    log = read_stream(spark, folder, "client_history")
    latest = latest_per_key(log, HISTORY_KEY, ("load_seq", "load_row"), HISTORY_VALUES)
    writer = (
        latest.writeStream.outputMode("update")
        .option("checkpointLocation", f"{out}/checkpoint")
        .foreachBatch(batch_writer(f"{out}/updates"))
    )
    run_available(writer)
    return current_snapshot(spark, f"{out}/updates")


def current_snapshot(spark: SparkSession, updates_path: str) -> DataFrame:
    updates = spark.read.parquet(updates_path).drop("batch_id")
    return latest_per_key(updates, HISTORY_KEY, ("load_seq", "load_row"), HISTORY_VALUES).select(*HISTORY_COLUMNS)

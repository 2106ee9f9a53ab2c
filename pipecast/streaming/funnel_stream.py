"""Valid opportunities kept current while funnel export lines arrive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pipecast.operators import history as hist
from pipecast.operators import standardize as std
from pipecast.operators import validity as val
from pipecast.plans.output import run_dir
from pipecast.rules import DEFAULT_AS_OF, DEFAULT_RULES
from pipecast.session import materialize
from pipecast.sources import tables as src
from pipecast.streaming.sources import read_stream, run_available


def funnel_rows_stream(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF,
                       out_dir: str | None = None) -> DataFrame:
    """Stream funnel lines, drop repeated deliveries, and append each
    micro-batch's valid opportunities to an output table.

    The history snapshot and its client figures are computed once for the run. The
    completion needs joins and windows, which run per micro-batch inside
    foreachBatch; a batch re-run after a failure overwrites its own folder.
    """
    out = run_dir(spark, "funnel_rows_stream", out_dir)
    snapshot = materialize(hist.history_snapshot(src.client_history(spark, folder)))
    figures = hist.client_figures(snapshot)
    lines = read_stream(spark, folder, "pipeline_rows").dropDuplicates(["file_id", "row_idx"])
    valid_path = f"{out}/valid"

    def write(batch: DataFrame, batch_id: int) -> None:
        # The cleaned lines are read twice.
        lines = materialize(std.standardize_lines(batch, as_of, DEFAULT_RULES))
        done = hist.complete_lines(lines, snapshot, DEFAULT_RULES, figures=figures)
        val.valid_opportunities(done).write.mode("overwrite").parquet(f"{valid_path}/batch_id={batch_id}")

    writer = lines.writeStream.option("checkpointLocation", f"{out}/checkpoint").foreachBatch(write)
    run_available(writer)
    return spark.read.parquet(valid_path).select(*val.VALID_COLUMNS)

"""Monthly backlog billing per company kept current from streaming backlog rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipecast.operators import backlog as bl
from pipecast.plans.output import run_dir
from pipecast.streaming.sources import read_stream, run_available


def backlog_billing_stream(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Accrual billing per (company, month) over both backlog feeds read as streams.

    Repeated deliveries of a (file_id, row_idx) are dropped with streaming
    de-duplication state; cleaning is row-local; the aggregate keeps one state
    row per (company, month). Each micro-batch rewrites the small complete
    result table; progress is checkpointed under the run folder.
    """
    out = run_dir(spark, "backlog_billing_stream", out_dir)
    # Cleaned first: rows that bill nothing, such as closed projects, never enter the state.
    sapi = bl.sapi_clean(read_stream(spark, folder, "sapi_backlog"), dedup=False).dropDuplicates(["file_id", "row_idx"])
    llc = bl.llc_clean(read_stream(spark, folder, "llc_backlog"), dedup=False).dropDuplicates(["file_id", "row_idx"])
    rows = sapi.where(F.col("project_name").isNotNull()).select(
        F.lit("SAPI").alias("company"), "month_start", F.col("billing_amount").alias("amount")
    ).unionByName(
        llc.where(F.col("project").isNotNull()).select(
            F.lit("LLC").alias("company"), "month_start", F.col("invoice_amount").alias("amount")
        )
    )
    totals = rows.groupBy("company", "month_start").agg(F.sum("amount").alias("amount"))
    result_path = f"{out}/billing"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result_path)

    writer = totals.writeStream.outputMode("complete").option("checkpointLocation", f"{out}/checkpoint").foreachBatch(write)
    run_available(writer)
    return spark.read.parquet(result_path).select("company", "month_start", "amount")

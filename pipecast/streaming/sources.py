"""Streaming reads of the raw tables and exactly-once writing of micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pipecast.session import is_folder
from pipecast.sources.tables import table_path


def read_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A raw table read as a stream of its files (schema taken from the table).

    The stream watches the folder and picks up the files named like the table,
    whether the table is one file or a folder of part files."""
    path = table_path(folder, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_folder(spark, path):
        return reader.load(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").load(folder.rstrip("/"))


def batch_writer(path: str):
    """foreachBatch function writing each micro-batch to its own folder,
    replacing an earlier attempt of the same batch: a batch re-run after a
    failure overwrites instead of appending twice."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def run_available(writer) -> None:
    """Start a stream that processes everything available, then stops."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()

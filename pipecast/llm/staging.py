"""Tables that a job writes once and reads several times."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pipecast.session import new_work_dir


def staged(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` below the session's shared checkpoint folder and read it back.

    Later steps then read a stored table: lineage ends here, lost executors
    cost no recomputation, and joins see the table's measured size.
    """
    path = new_work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""Client profiles for any range of history loads, from figures stored once per load.

Counts and sums add up. Different projects and the median lead time come from sketches,
small summaries that can be merged, so a range of loads needs none of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipecast.plans.output import run_dir
from pipecast.session import is_folder
from pipecast.sources import tables as src

#: Sizes of the sketches: about 1 % error in the number of projects, and in the median's rank.
PROJECT_SKETCH, LEAD_TIME_SKETCH = 14, 400


def load_figures(history: DataFrame) -> DataFrame:
    """Per load and client its counts, sums and sketches."""
    return history.distinct().groupBy("load_seq", "client_name").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("amount").alias("amount"), F.count("amount").alias("n_amounts"),
        # The sketch leaves out empty texts; this way none is empty.
        F.hll_sketch_agg(F.concat(F.lit("p"), "project_name"), PROJECT_SKETCH).alias("projects"),
        F.count("lead_time").alias("n_lead_times"), F.kll_sketch_agg_double("lead_time", LEAD_TIME_SKETCH).alias("lead_times"),
    )


def merged_figures(figures: DataFrame) -> DataFrame:
    """One profile per client from the figures of several loads."""
    merged = figures.groupBy("client_name").agg(
        F.sum("n_rows").alias("n_rows"), F.hll_sketch_estimate(F.hll_union_agg("projects")).alias("n_projects"),
        F.try_divide(F.sum("amount"), F.sum("n_amounts")).alias("avg_amount"), F.sum("n_lead_times").alias("n_lead_times"),
        F.kll_merge_agg_double("lead_times").alias("lead_times"),
    )
    median = F.when(F.col("n_lead_times") > 0, F.kll_sketch_get_quantile_double("lead_times", F.lit(0.5)))
    return merged.select("client_name", "n_rows", "n_projects", "avg_amount", median.alias("median_lead_time"))


def client_profiles_by_loads(
    spark: SparkSession, folder: str, first_load: int | None = None, last_load: int | None = None, out_dir: str | None = None
) -> DataFrame:
    """Client profiles over the loads ``first_load`` to ``last_load``, by default all.

    Loads whose figures are not yet stored below ``out_dir`` are added first; those that
    are stored are neither read nor changed.
    """
    path = f"{run_dir(spark, 'client_profiles_by_loads', out_dir)}/figures"
    history = src.client_history(spark, folder)
    if is_folder(spark, path):
        # One number per load.
        stored = [r.load for r in spark.read.parquet(path).select("load").distinct().collect()]
        history = history.where(~F.col("load_seq").isin(stored))
    load_figures(history).withColumn("load", F.col("load_seq")).write.mode("append").partitionBy("load").parquet(path)
    figures = spark.read.parquet(path)
    if first_load is not None:
        figures = figures.where(F.col("load_seq") >= first_load)
    if last_load is not None:
        figures = figures.where(F.col("load_seq") <= last_load)
    return merged_figures(figures)

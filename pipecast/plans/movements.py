"""How the funnel changes from export to export, and the forecast with it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pipecast.functions.dates import roll_past_month
from pipecast.operators import admission as adm
from pipecast.operators import events as ev
from pipecast.operators.history import latest_per_key
from pipecast.plans import forecast as pf
from pipecast.plans.sweep import DEFAULT_SCENARIOS, scenario_array, scenario_params
from pipecast.sources import tables as src


def funnel_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Change of each opportunity's amount, probability and close date since the
    last earlier export that has it.

    An opportunity is its name and BU. The window runs over one row per
    opportunity and file, so its partitions grow with the files alone.
    """
    files = src.upload_files(spark, folder).where(F.col("kind") == "pipeline_export").select("file_id", "uploaded_at")
    lines = pf.standardized(spark, folder, as_of=None).where(F.col("opportunity_name").isNotNull())
    values = ("amount", "probability", "close_date")
    standing = latest_per_key(lines, ("opportunity_name", "bu", "file_id"), ("row_idx",), values).join(files, "file_id")
    earlier = Window.partitionBy("opportunity_name", "bu").orderBy("uploaded_at", "file_id")
    before = {c: F.lag(c).over(earlier).alias(f"previous_{c}") for c in ("file_id", *values)}
    return standing.select("*", *before.values()).where(F.col("previous_file_id").isNotNull()).select(
        "opportunity_name", "bu", "file_id", "previous_file_id",
        (F.col("amount") - F.col("previous_amount")).alias("amount_change"),
        (F.col("probability") - F.col("previous_probability")).alias("probability_change"),
        F.datediff(F.to_date("close_date"), F.to_date("previous_close_date")).cast("long").alias("days_slipped"),
    )


def forecast_vintages(spark: SparkSession, folder: str, rules: tuple = DEFAULT_SCENARIOS[0]) -> DataFrame:
    """The monthly forecast as it stood at the end of each month since the first upload.

    ``rules`` is a scenario as the rules sweep takes it. Only close dates depend on
    the report date, so lines are cleaned and completed once and then repeated for
    the report dates from their upload on.
    """
    admitted = adm.admitted_file_ids(src.upload_files(spark, folder), "pipeline_export")
    files = src.upload_files(spark, folder).join(admitted, "file_id", "left_semi").select(
        "file_id", F.trunc(F.to_date("uploaded_at"), "month").alias("uploaded_month")
    )
    last = files.agg(F.max("uploaded_month")).first()[0]
    lines = src.funnel_lines(spark, folder).join(admitted, "file_id", "left_semi")
    months = F.expr("sequence(uploaded_month, last_month, interval 1 month)")
    dates = files.withColumn("last_month", F.lit(last).cast("date")).select("file_id", F.explode(months).alias("month"))
    dated = pf.valid(spark, folder, as_of=None, lines=lines).join(
        dates.select("file_id", F.last_day("month").alias("report_date")), "file_id"
    )
    close = roll_past_month("close_date", F.col("report_date").cast("timestamp_ntz"))
    scenario = scenario_array([rules])[0]
    events = ev.explode_events(
        dated.withColumns({"close_date": close, "scenario": scenario}), params=scenario_params(F.col("scenario")), keep=("report_date",), first_in_month=True
    )
    return events.groupBy("report_date", "month_start").agg(
        F.sum("amount_adjusted").alias("total_adjusted"), F.count(F.when(F.col("first_in_month"), 1)).alias("n_lines")
    )

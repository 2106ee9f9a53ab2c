"""How long opportunities take to be won.

Many opportunities are still open, and leaving them out would make deals look faster and
surer than they are. Each counts as at risk for as long as it was seen: per business unit
and day, the share won among those still at risk gives the chance of closing by then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pipecast.functions.dates import parse_lenient
from pipecast.operators.history import latest_per_key
from pipecast.plans.current_forecast import EXPORT, OPPORTUNITY, last_lines
from pipecast.sources import tables as src


def chances_by_day(spans: DataFrame) -> DataFrame:
    """The chance to have won by each day on which something was won.

    ``spans`` has ``bu``, ``days`` and ``won``, one row per opportunity: won after so many
    days, or still open then. The windows run over days, not over opportunities.
    """
    per_day = spans.groupBy("bu", "days").agg(F.count(F.lit(1)).alias("n"), F.count_if("won").alias("n_won"))
    from_day = Window.partitionBy("bu").orderBy(F.desc("days"))
    up_to_day = Window.partitionBy("bu").orderBy("days")
    at_risk = per_day.withColumn("n_at_risk", F.sum("n").over(from_day)).where("n_won > 0")
    left = F.product(1 - F.col("n_won") / F.col("n_at_risk")).over(up_to_day)
    return at_risk.select("bu", "days", "n_at_risk", "n_won", (1 - left).alias("chance_won"))


def closing_chances(spark: SparkSession, folder: str) -> DataFrame:
    """Chance that an opportunity is won within a number of days of its creation, per BU.

    An opportunity counts once, by its line in the latest export. Lines with another
    probability than 0 to 1, without a date or with an end before their creation are left out.
    """
    exports = src.upload_files(spark, folder).where("kind = 'pipeline_export'").select(*EXPORT)
    lines = last_lines(src.funnel_lines(spark, folder), exports)
    lines = latest_per_key(lines, OPPORTUNITY, EXPORT, ["line"]).select("unit", "uploaded_at", "line.*")
    won = F.col("probability") == 1
    end = F.when(won, parse_lenient("close_date")).when((F.col("probability") >= 0) & (F.col("probability") < 1), F.col("uploaded_at"))
    days = F.datediff(end, parse_lenient("created_date")).cast("long")
    return chances_by_day(lines.select(F.col("unit").alias("bu"), days.alias("days"), won.alias("won")).where("days >= 0"))

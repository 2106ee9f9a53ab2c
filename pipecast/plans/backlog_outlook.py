"""What the backlog is expected to bill in the next twelve months, beside what is planned.

Each company and business unit is a series of months. Its level is an exponentially
smoothed mean: newer months count more, months without billing count as zero. How good
such an outlook is shows on the last twelve months, set against an outlook made without
them and against the same months a year earlier.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pipecast.functions.dates import date_literal
from pipecast.plans.backlog import combined
from pipecast.rules import DEFAULT_AS_OF
from pipecast.session import materialize

SERIES = ["company", "bu"]
HORIZON = 12
#: Weight of the newest month in the smoothed mean.
NEWEST = 0.1


def _level(before: int, newest: float) -> Column:
    """The smoothed mean of a series' months that lie more than ``before`` months back.

    ``age`` is 1 for the newest month. Months without rows add nothing above the
    fraction line, but their weight below it.
    """
    keep = 1.0 - newest
    seen = F.col("age") > before
    weighted = F.sum(F.when(seen, F.col("amount") * F.pow(F.lit(keep), F.col("age") - before - 1)))
    # Weights from the oldest month with rows to the newest one.
    months = F.max(F.when(seen, F.col("age"))) - before
    return F.coalesce(weighted * newest / (1 - F.pow(F.lit(keep), months)), F.lit(0.0))


def outlook(series: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, newest: float = NEWEST) -> DataFrame:
    """Expected and planned amounts of the twelve months from ``as_of``'s month on.

    ``series`` has ``company``, ``bu``, ``month_start`` and ``amount``, one row per month
    with billing. Only series with months before ``as_of``'s are returned. Both errors are
    mean differences over the twelve months before it.
    """
    month = date_literal(dt.date(as_of.year, as_of.month, 1))
    aged = materialize(series.withColumn("age", F.months_between(month, "month_start").cast("int")))
    past = aged.where("age > 0")
    levels = past.groupBy(*SERIES).agg(_level(0, newest).alias("expected"), _level(HORIZON, newest).alias("earlier"))

    def amounts(name: str, later: int) -> DataFrame:
        """Amounts by the age of the month so many months later."""
        return aged.select(*SERIES, (F.col("age") - later).alias("age"), F.col("amount").alias(name))

    tried = levels.select(*SERIES, "earlier", F.explode(F.sequence(F.lit(1), F.lit(HORIZON))).alias("age"))
    tried = tried.join(amounts("real", 0), [*SERIES, "age"], "left").join(amounts("year_before", HORIZON), [*SERIES, "age"], "left").fillna(0.0)
    errors = tried.groupBy(*SERIES).agg(
        F.avg(F.abs(F.col("real") - F.col("earlier"))).alias("model_error"), F.avg(F.abs(F.col("real") - F.col("year_before"))).alias("last_year_error")
    )
    ahead = levels.select(*SERIES, "expected", F.explode(F.sequence(F.lit(1 - HORIZON), F.lit(0))).alias("age"))
    return ahead.join(amounts("planned", 0), [*SERIES, "age"], "left").join(errors, SERIES).select(
        *SERIES, F.add_months(month, -F.col("age")).alias("month_start"), "expected", F.coalesce("planned", F.lit(0.0)).alias("planned"), "model_error", "last_year_error"
    )


def backlog_outlook(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF, newest: float = NEWEST) -> DataFrame:
    """Expected backlog billing of the next twelve months per company and BU."""
    series = combined(spark, folder).groupBy(*SERIES, "month_start").agg(F.sum("amount").alias("amount"))
    return outlook(series, as_of, newest)

"""What-if forecasts: monthly totals under several rule sets in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipecast.operators import events as ev
from pipecast.plans import forecast as pf

# (scenario_id, inicio_pct, dr_pct, fat_pct, sat_pct, factor_default, factor_60, dr_days, sat_days)
DEFAULT_SCENARIOS = (
    ("base", 0.30, 0.30, 0.30, 0.10, 0.40, 0.60, 30, 30),
    ("front_loaded", 0.40, 0.30, 0.20, 0.10, 0.40, 0.60, 30, 30),
    ("slow_acceptance", 0.30, 0.30, 0.30, 0.10, 0.40, 0.60, 45, 60),
    ("optimistic", 0.30, 0.30, 0.30, 0.10, 0.50, 0.70, 30, 30),
)
_FIELDS = ("scenario_id", "inicio_pct", "dr_pct", "fat_pct", "sat_pct", "factor_default", "factor_60", "dr_days", "sat_days")


def scenario_array(scenarios) -> F.Column:
    return F.array(*[
        F.struct(
            F.lit(s[0]).alias("scenario_id"),
            *[F.lit(float(v)).alias(f) for f, v in zip(_FIELDS[1:7], s[1:7])],
            F.lit(int(s[7])).alias("dr_days"),
            F.lit(int(s[8])).alias("sat_days"),
        )
        for s in scenarios
    ])


def scenario_params(s: F.Column) -> ev.EventParams:
    """Event parameters from a struct column of ``scenario_array``."""
    return ev.EventParams(
        inicio_pct=s.getField("inicio_pct"), dr_pct=s.getField("dr_pct"), fat_pct=s.getField("fat_pct"),
        sat_pct=s.getField("sat_pct"), pia_sat_base=F.lit(0.70), factor_default=s.getField("factor_default"),
        factor_60=s.getField("factor_60"), dr_days=s.getField("dr_days"), sat_days=s.getField("sat_days"),
    )


def rules_sweep(spark: SparkSession, folder: str, scenarios=DEFAULT_SCENARIOS) -> DataFrame:
    """Monthly weighted totals per scenario.

    The scenarios are a parameter-sized literal array exploded per opportunity
    (a generator: no join, no shuffle), so the events of all scenarios come
    from one scan of the opportunities and one aggregate.
    """
    opps = pf.valid(spark, folder).select("*", F.explode(scenario_array(scenarios)).alias("sc"))
    events = ev.explode_events(opps, params=scenario_params(F.col("sc")), keep=("sc",))
    return events.groupBy(F.col("sc.scenario_id").alias("scenario_id"), "month_start").agg(
        F.sum("amount_adjusted").alias("total_adjusted"), F.count(F.lit(1)).cast("long").alias("n_events")
    )

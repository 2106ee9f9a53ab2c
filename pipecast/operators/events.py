"""Expansion of opportunities into dated, probability-weighted billing events.

One opportunity becomes 1-4 events. The candidate events are built as an
array of structs (null where a stage does not apply) and exploded: a narrow,
code-generated transformation with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipecast.functions.dates import add_days, add_weeks, month_start
from pipecast.rules import CONTABLE, DEFAULT_RULES, FINANCIERA, SINGLE_INVOICE_UNITS, STAGE_ORDER, Rules

EVENT_COLUMNS = (
    "file_id", "row_idx", "opportunity_name", "bu", "company", "stage", "event_date", "month_start",
    "amount", "amount_adjusted", "probability", "lead_time", "lead_time_original", "gross_margin",
)


@dataclass(frozen=True)
class EventParams:
    """Rule values as columns: literals for one rule set, or fields of a
    scenario struct when several rule sets are evaluated at once."""

    inicio_pct: Column
    dr_pct: Column
    fat_pct: Column
    sat_pct: Column
    pia_sat_base: Column
    factor_default: Column
    factor_60: Column
    dr_days: Column
    sat_days: Column
    factor_tolerance: float = 0.01

    @staticmethod
    def of(rules: Rules) -> "EventParams":
        return EventParams(
            inicio_pct=F.lit(rules.inicio_pct),
            dr_pct=F.lit(rules.dr_pct),
            fat_pct=F.lit(rules.fat_pct),
            sat_pct=F.lit(rules.sat_pct),
            pia_sat_base=F.lit(rules.pia_sat_base),
            factor_default=F.lit(rules.factor_default),
            factor_60=F.lit(rules.factor_60),
            dr_days=F.lit(rules.dr_days),
            sat_days=F.lit(rules.sat_days),
            factor_tolerance=rules.factor_tolerance,
        )


def factor(p: Column, params: EventParams) -> Column:
    """Penalty factor by probability: factor_60 at 0.60, factor_default elsewhere."""
    return F.when(F.abs(p - F.lit(0.6)) < F.lit(params.factor_tolerance), params.factor_60).otherwise(params.factor_default)


def _event(stage: str, date: Column, amount: Column) -> Column:
    return F.struct(
        F.lit(stage).alias("stage"),
        F.lit(STAGE_ORDER[stage]).alias("stage_ord"),
        date.alias("event_date"),
        amount.alias("amount"),
    )


def _candidates(billing_type: str, params: EventParams) -> list[tuple[Column, Column]]:
    """(condition, event) pairs; an event exists when its condition holds."""
    c = F.col("close_date")
    amount = F.col("amount")
    pia = F.col("paid_in_advance")
    has_pia = pia.isNotNull()
    single = F.col("_single")
    after_lead = F.col("_after_lead")

    if billing_type == FINANCIERA:
        date = F.when(single, F.coalesce(F.col("sat_date"), after_lead)).otherwise(F.col("_sat"))
        return [(F.lit(True), _event("SAT", date, amount))]
    if billing_type != CONTABLE:
        raise ValueError(f"unknown billing type {billing_type!r}")

    rest = amount - pia
    dr, fat, sat = F.col("_dr"), F.col("_fat"), F.col("_sat")
    sat_with_pia = rest * params.sat_pct / params.pia_sat_base
    dr_fat_with_pia = (rest - sat_with_pia) / F.lit(2.0)
    staged = ~single
    return [
        # ICT / REP
        (single & has_pia, _event("INICIO", c, pia)),
        (single & has_pia & (rest > 0), _event("SAT", F.coalesce(F.col("sat_date"), after_lead), rest)),
        (single & ~has_pia, _event("Final", F.coalesce(F.col("invoice_date"), after_lead), amount)),
        # FCT / IAT / SWD without advance
        (staged & ~has_pia, _event("INICIO", c, amount * params.inicio_pct)),
        (staged & ~has_pia, _event("DR", dr, amount * params.dr_pct)),
        (staged & ~has_pia, _event("FAT", fat, amount * params.fat_pct)),
        (staged & ~has_pia, _event("SAT", sat, amount * params.sat_pct)),
        # FCT / IAT / SWD with advance
        (staged & has_pia, _event("INICIO", c, pia)),
        (staged & has_pia & (rest > 0), _event("DR", dr, dr_fat_with_pia)),
        (staged & has_pia & (rest > 0), _event("FAT", fat, dr_fat_with_pia)),
        (staged & has_pia & (rest > 0), _event("SAT", sat, sat_with_pia)),
    ]


def _months(candidates: list[tuple[Column, Column]]) -> Column:
    """The month of each event as a number; null where there is no event."""
    month = lambda event: F.coalesce(F.unix_date(month_start(event.getField("event_date"))), F.lit(-(2**31)))
    return F.array(*[F.when(cond, month(event)) for cond, event in candidates])


def explode_events(opps: DataFrame, billing_type: str = CONTABLE, params: EventParams | None = None,
                   keep: tuple = (), first_in_month: bool = False) -> DataFrame:
    """Billing events of valid opportunities.

    An opportunity any of whose events would have a non-positive amount or a
    negative adjusted amount yields no events at all (this only happens with
    unusual rule values). ``keep`` names extra opportunity columns to carry.
    ``first_in_month`` adds a column of that name: whether the event is its opportunity's
    first one in that month. Such events count opportunities without a shuffle of them.
    """
    params = params or EventParams.of(DEFAULT_RULES)
    # Milestone dates, computed once per opportunity before the events refer to them.
    c, lead = F.col("close_date"), F.col("lead_time")
    dr = add_days(c, params.dr_days)
    opps = opps.select(
        "*",
        F.col("bu").isin(*SINGLE_INVOICE_UNITS).alias("_single"),
        add_weeks(c, lead).alias("_after_lead"),
        dr.alias("_dr"),
    ).select("*", add_weeks(F.col("_dr"), lead).alias("_fat"))
    opps = opps.select("*", add_days(F.col("_fat"), params.sat_days).alias("_sat"))
    cands = _candidates(billing_type, params)
    p = F.col("probability")
    f = factor(p, params)
    # Closed form of "every event is positive": the least amount among events that exist.
    amounts = [F.when(cond, ev.getField("amount")) for cond, ev in cands]
    least_amount = F.least(*amounts) if len(amounts) > 1 else amounts[0]
    sound = least_amount.isNull() | ((least_amount > 0) & (p * f >= 0))
    events = F.array(*[F.when(cond, ev) for cond, ev in cands])
    base_cols = [
        "file_id", "row_idx", "opportunity_name", "bu", "company", "probability", "lead_time",
        "lead_time_original", "gross_margin",
    ]
    keep = tuple(k for k in keep if k in opps.columns)
    carried = [c for c in keep if c not in base_cols]
    exploded = (
        opps.where(sound)
        .select(*base_cols, *carried, f.alias("_factor"), *([_months(cands).alias("_months")] if first_in_month else []), F.posexplode(events).alias("_place", "_e"))
        .where(F.col("_e").isNotNull())
    )
    amount = F.col("_e.amount")
    first = F.array_position("_months", F.element_at("_months", F.col("_place") + 1)) == F.col("_place") + 1
    return exploded.select(
        "file_id",
        "row_idx",
        "opportunity_name",
        "bu",
        "company",
        F.col("_e.stage").alias("stage"),
        F.col("_e.event_date").alias("event_date"),
        month_start("_e.event_date").alias("month_start"),
        amount.alias("amount"),
        (amount * F.col("probability") * F.col("_factor")).alias("amount_adjusted"),
        "probability",
        "lead_time",
        "lead_time_original",
        "gross_margin",
        F.col("_e.stage_ord").alias("stage_ord"),
        *carried,
        *([first.alias("first_in_month")] if first_in_month else []),
    )


def public_events(events: DataFrame) -> DataFrame:
    return events.select(*EVENT_COLUMNS)

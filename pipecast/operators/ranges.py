"""Likely ranges of monthly billing, by drawing outcomes of all opportunities.

Each opportunity is won whole or lost. In every draw each is decided by its
probability, and the months' billing is summed over the won ones. Tasks keep one
sum per month and draw, however many opportunities they see.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipecast.session import materialize

#: At 10,000 draws the chance of staying below a value is known to half a percent
#: (one standard deviation).
DRAWS = 10_000


def _drawn_totals(draws: int):
    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        months: dict = {}
        for batch in batches:
            for bills, probability, seed in zip(*(c.to_pylist() for c in batch.columns)):
                won = (np.random.Generator(np.random.SFC64(seed % (1 << 64))).random(draws) < probability).astype(float)
                for bill in bills:
                    total = months.setdefault(bill["month_start"], np.zeros(draws))
                    total += bill["amount"] * won
        for month, total in months.items():
            columns = [pa.array([month] * draws, pa.date32()), pa.array(np.arange(draws, dtype=np.int32)), pa.array(total)]
            yield pa.record_batch(columns, ["month_start", "draw", "total"])

    return totals


def billing_ranges(events: DataFrame, draws: int = DRAWS) -> DataFrame:
    """Expected billing of each month and its 10th, 50th and 90th percentile.

    ``events`` are billing events. An opportunity's draws depend on its key alone,
    so a task that runs again draws the same, and all its events share one outcome.
    """
    # One row per opportunity: its outcomes are drawn once for all its months.
    billed = materialize(events.groupBy("file_id", "row_idx").agg(
        F.collect_list(F.struct("month_start", "amount")).alias("bills"), F.max("probability").alias("probability")
    ))
    expected = billed.select("probability", F.inline("bills")).groupBy("month_start").agg(F.sum(F.col("amount") * F.col("probability")).alias("expected"))
    drawn = billed.select("bills", "probability", F.xxhash64("file_id", "row_idx").alias("seed")).mapInArrow(
        _drawn_totals(draws), "month_start date, draw int, total double"
    )
    percentile = lambda q: F.expr(f"percentile_disc({q / 100}) within group (order by total)").alias(f"p{q}")
    ranges = drawn.groupBy("month_start", "draw").agg(F.sum("total").alias("total")).groupBy("month_start").agg(*map(percentile, (10, 50, 90)))
    return expected.join(ranges, "month_start").select("month_start", "expected", "p10", "p50", "p90")

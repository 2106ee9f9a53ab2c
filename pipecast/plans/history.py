"""Client-history queries: the snapshot of the upsert log and per-client figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipecast.operators import history as hist
from pipecast.operators import spellings as sp
from pipecast.rules import DEFAULT_RULES, Rules
from pipecast.sources import tables as src


def history_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Latest upsert per (client, project, close-date text)."""
    return hist.history_snapshot(src.client_history(spark, folder))


def history_stats(spark: SparkSession, folder: str) -> DataFrame:
    return hist.history_stats(history_snapshot(spark, folder))


def client_modal_terms(spark: SparkSession, folder: str) -> DataFrame:
    return hist.client_modal_terms(history_snapshot(spark, folder))


def client_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return hist.client_profiles(history_snapshot(spark, folder))


def client_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Clients that stand in the history under several spellings, each with its group."""
    names = history_snapshot(spark, folder).groupBy("client_name").agg(F.count(F.lit(1)).alias("n"))
    return sp.spelling_groups(names)


def amount_band_label(rules: Rules = DEFAULT_RULES):
    """Label of the amount band a history amount falls in; null outside the bands."""
    a = F.col("amount")
    out = None
    for lo, hi, _ in rules.amount_bands:
        label = f"{_k(lo)}+" if hi == float("inf") else f"{_k(lo)}-{_k(hi)}"
        cond = a >= lo if hi == float("inf") else (a >= lo) & (a < hi)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def _k(x: float) -> str:
    return "0" if x == 0 else f"{int(x // 1000)}k"


def lead_time_quantiles_approx(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate lead-time quartiles per (bu, amount band) of the history.

    ``percentile_approx`` keeps a bounded quantile sketch per group and merges
    sketches map-side, so a hot BU costs no more than a small one; with
    accuracy 10,000 the rank error is at most n / 10,000 and small groups are
    exact.
    """
    snap = history_snapshot(spark, folder).where(F.col("lead_time").isNotNull() & F.col("amount").isNotNull())
    banded = snap.select("bu", amount_band_label().alias("band"), "lead_time").where(F.col("band").isNotNull())
    q = F.percentile_approx("lead_time", [0.25, 0.5, 0.75], accuracy)
    agg = banded.groupBy("bu", "band").agg(F.count(F.lit(1)).alias("n_rows"), q.alias("_q"))
    return agg.select(
        "bu", "band", F.col("n_rows").cast("long"),
        F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"),
    )

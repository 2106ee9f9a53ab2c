"""Queries without reference SQL, checked against other queries they must agree
with, or by held-out accuracy."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pipecast.plans import backlog, forecast, reports, sweep
from pipecast.sources import tables as src


def test_sweep_base_scenario_equals_monthly_distribution(spark, small_dir):
    base = {r["month_start"]: (r["total_adjusted"], r["n_events"])
            for r in sweep.rules_sweep(spark, small_dir).where("scenario_id = 'base'").collect()}
    monthly = {r["month_start"]: (r["total_adjusted"], r["n_events"])
               for r in forecast.monthly_distribution(spark, small_dir).collect()}
    assert base.keys() == monthly.keys()
    for m, (t, n) in monthly.items():
        assert base[m][1] == n and base[m][0] == pytest.approx(t)


def test_consolidated_report_totals_match_sources(spark, small_dir):
    rep = reports.consolidated_report(spark, small_dir)
    todas = {(r["measure"], r["company"]): r["v"] for r in
             rep.where("scope = 'TODAS'").groupBy("measure", "company").agg(F.sum("value").alias("v")).collect()}
    table = forecast.forecast_table(spark, small_dir)
    for company in ("SAPI", "LLC"):
        want = table.where(F.col("company") == company).agg(F.sum("amount")).first()[0] or 0.0
        assert todas[("forecast_main", company)] == pytest.approx(want)
    kpi = backlog.combined(spark, small_dir).where("company = 'SAPI'").agg(F.sum("amount")).first()[0]
    assert todas[("kpi_billing", "SAPI")] == pytest.approx(kpi)
    # every cell of the skeleton is present: 84 rows per month
    n_months = rep.select("month_start").distinct().count()
    assert rep.count() == 84 * n_months


def test_period_comparison_current_total(spark, small_dir):
    row = forecast.period_comparison(spark, small_dir).first()
    export_files = src.upload_files(spark, small_dir).where("kind = 'pipeline_export'").select("file_id")
    evs = forecast.billing_events(spark, small_dir).join(export_files, "file_id", "left_semi")
    assert row["current_total"] == pytest.approx(evs.agg(F.sum("amount_adjusted")).first()[0])
    assert row["difference"] == pytest.approx(row["current_total"] - row["previous_total"])


def test_forecast_for_another_date_and_other_rules(spark):
    """One made-up line whose close date lies in a past month of either date."""
    import dataclasses
    import datetime as dt
    import tempfile

    from pipecast.plans import forecast
    from pipecast.rules import DEFAULT_RULES
    from tests.conftest import data_root

    folder = tempfile.mkdtemp(prefix="dates-")
    source = spark.read.parquet(f"{data_root()}/sf0.001/pipeline_rows.parquet")
    values = {"file_id": 1, "row_idx": 1, "account_name": "Plover Works", "opportunity_name": "Plover Works - Rig", "bu": "ICT", "amount": 1000.0,
              "gross_margin": 100.0, "probability": 0.5, "close_date": "5/01/2025", "lead_time": 4.0, "payment_terms": "NET 30", "region": "MX"}
    spark.createDataFrame([tuple(values.get(c) for c in source.columns)], source.schema).write.parquet(f"{folder}/pipeline_rows.parquet")
    spark.read.parquet(f"{data_root()}/sf0.001/client_history.parquet").limit(0).write.parquet(f"{folder}/client_history.parquet")
    first = forecast.forecast_table(spark, folder, as_of=dt.datetime(2025, 3, 10)).collect()
    second = forecast.forecast_table(spark, folder, as_of=dt.datetime(2025, 6, 10)).collect()
    # Closed on 31 March or 30 June, billed once four weeks later, at 0.5 x the default factor 0.4.
    assert [(r["month_start"], round(r["amount"], 6)) for r in first] == [(dt.date(2025, 4, 1), 200.0)]
    assert [(r["month_start"], round(r["amount"], 6)) for r in second] == [(dt.date(2025, 7, 1), 200.0)]
    rules = dataclasses.replace(DEFAULT_RULES, factor_default=0.8)
    other = forecast.forecast_table(spark, folder, as_of=dt.datetime(2025, 3, 10), rules=rules).collect()
    assert [round(r["amount"], 6) for r in other] == [400.0]

"""Each query with reference SQL returns the same rows as DuckDB running it."""

from __future__ import annotations

import pytest

from pipecast.plans import backlog, forecast, history, oracles
from tests.compare import assert_same_rows, duck_frame, rows_of

QUERIES = {
    "history_snapshot": history.history_snapshot,
    "client_modal_terms": history.client_modal_terms,
    "history_stats": history.history_stats,
    "upload_admission": backlog.upload_admission,
    "probability_mix": forecast.probability_mix,
    "funnel_rows_standardized": forecast.funnel_rows_standardized,
    "funnel_rows_completed": forecast.funnel_rows_completed,
    "valid_opportunities": forecast.valid_opportunities,
    "billing_events": forecast.billing_events,
    "monthly_distribution": forecast.monthly_distribution,
    "llc_backlog_clean": backlog.llc_backlog_clean,
    "sapi_backlog_clean": backlog.sapi_backlog_clean,
    "sapi_backlog_billing": backlog.sapi_backlog_billing,
    "llc_backlog_billing": backlog.llc_backlog_billing,
    "backlog_summary": backlog.backlog_summary,
    "forecast_table": forecast.forecast_table,
    "cost_of_sale_table": forecast.cost_of_sale_table,
    "forecast_summary": forecast.forecast_summary,
    "client_profiles": history.client_profiles,
    "exclusion_reasons": forecast.exclusion_reasons,
    "status_bands": forecast.status_bands,
    "top_projects": forecast.top_projects,
    "bu_distribution": forecast.bu_distribution,
    "company_distribution": forecast.company_distribution,
    "risk_bands": forecast.risk_bands,
    "table_kpis": forecast.table_kpis,
    "pia_over_amount": forecast.pia_over_amount,
    "merged_opportunity_groups": forecast.merged_opportunity_groups,
    "cumulative_timeline": forecast.cumulative_timeline,
    "top_months": forecast.top_months,
    "client_name_derivation": forecast.client_name_derivation,
    "processing_summary": forecast.processing_summary,
}


@pytest.mark.parametrize("name", sorted(QUERIES))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, request, name, which):
    folder = request.getfixturevalue(f"{which}_dir")
    got = QUERIES[name](spark, folder).toPandas()
    want = duck_frame(folder, oracles.ORACLE_SQL[name])
    cols = list(got.columns)
    assert sorted(cols) == sorted(want.columns)
    assert_same_rows(rows_of(got, cols), rows_of(want, cols))

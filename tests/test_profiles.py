"""Approximate column profile against exact counts, and the required-column profile."""

from __future__ import annotations

import duckdb

from pipecast.plans import forecast
from pipecast.plans.forecast import PROFILED_TABLES


def test_approx_profile_within_bounds(spark, small_dir):
    got = {(r["table_name"], r["column_name"]): r for r in forecast.quality_profile_approx(spark, small_dir).collect()}
    con = duckdb.connect()
    for table in PROFILED_TABLES:
        rel = f"read_parquet('{small_dir}/{table}.parquet')"
        cols = [c[0] for c in con.execute(f"DESCRIBE SELECT * FROM {rel}").fetchall()]
        n = con.execute(f"SELECT count(*) FROM {rel}").fetchone()[0]
        for c in cols:
            nulls, distinct = con.execute(f'SELECT count(*) - count("{c}"), count(DISTINCT "{c}") FROM {rel}').fetchone()
            row = got[(table, c)]
            assert row["n_rows"] == n and row["n_null"] == nulls
            if distinct <= 1000:
                assert row["n_distinct_approx"] == distinct, (table, c)
            else:
                assert abs(row["n_distinct_approx"] - distinct) <= 0.05 * distinct, (table, c)


def test_required_column_profile(spark, odd_dir):
    rows = {r["column_name"]: r for r in forecast.data_quality_profile(spark, odd_dir).collect()}
    con = duckdb.connect()
    lines = f"(SELECT DISTINCT ON (file_id, row_idx) * FROM read_parquet('{odd_dir}/pipeline_rows.parquet'))"
    n = con.execute(f"SELECT count(*) FROM {lines}").fetchone()[0]
    for c, r in rows.items():
        nulls, distinct = con.execute(f"SELECT count(*) - count({c}), count(DISTINCT {c}) FROM {lines}").fetchone()
        assert (r["n_null"], r["n_distinct"]) == (nulls, distinct)
        assert abs(r["null_pct"] - 100.0 * nulls / n) < 1e-9
    assert rows["amount"]["data_type"] == "double" and rows["bu"]["data_type"] == "string"

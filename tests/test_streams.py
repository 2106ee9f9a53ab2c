"""Streaming and incremental jobs end in the same state as their batch queries."""

from __future__ import annotations

import tempfile

from pipecast.plans import backlog, forecast, history
from pipecast.streaming import incremental
from pipecast.streaming.backlog_stream import backlog_billing_stream
from pipecast.streaming.funnel_stream import funnel_rows_stream
from pipecast.streaming.history_stream import history_upsert_stream
from pipecast.streaming.incremental import funnel_incremental_load
from pipecast.sources import tables as src
from tests.compare import assert_same_rows, rows_of


def _same(a, b):
    cols = list(b.columns)
    assert_same_rows(rows_of(a.toPandas(), cols), rows_of(b.toPandas(), cols))


def test_history_stream_equals_snapshot(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="hist-stream-")
    _same(history_upsert_stream(spark, odd_dir, out_dir=out), history.history_snapshot(spark, odd_dir))


def test_backlog_stream_equals_accrual_totals(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="backlog-stream-")
    streamed = backlog_billing_stream(spark, odd_dir, out_dir=out)
    batch = backlog.combined(spark, odd_dir).groupBy("company", "month_start").sum("amount").withColumnRenamed(
        "sum(amount)", "amount"
    )
    _same(streamed, batch)


def test_funnel_stream_equals_valid_opportunities(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="funnel-stream-")
    _same(funnel_rows_stream(spark, odd_dir, out_dir=out), forecast.valid_opportunities(spark, odd_dir))


def test_all_new_files_are_loaded_in_one_run(spark, small_dir, tmp_path, monkeypatch):
    one = spark.read.parquet(f"{small_dir}/upload_files.parquet").where("kind = 'pipeline_export' and size_bytes < 50000000").limit(1)
    many = one.selectExpr("explode(sequence(1L, 12L)) as file_id", "'a.xlsx' as file_name", "kind", "size_bytes", "uploaded_at")
    many.write.parquet(f"{tmp_path}/upload_files.parquet")
    spark.read.parquet(f"{small_dir}/client_history.parquet").write.parquet(f"{tmp_path}/client_history.parquet")
    lines = spark.read.parquet(f"{small_dir}/pipeline_rows.parquet").distinct()
    lines.selectExpr("row_idx % 12 + 1 as file_id", "xxhash64(file_id, row_idx) as row_idx", *lines.columns[2:]).write.parquet(f"{tmp_path}/pipeline_rows.parquet")
    taken = []
    load = incremental.load_new_files
    monkeypatch.setattr(incremental, "load_new_files", lambda *args: taken.append(load(*args)) or taken[-1])
    _same(incremental.funnel_incremental_load(spark, str(tmp_path)), forecast.valid_opportunities(spark, str(tmp_path)))
    assert taken == [12, 0]


def test_stream_reads_part_files_by_uri(spark, odd_dir):
    folder = tempfile.mkdtemp(prefix="parts-")
    src.client_history(spark, odd_dir).repartition(3).write.parquet(f"{folder}/client_history.parquet")
    uri, out = f"file://{folder}", tempfile.mkdtemp(prefix="hist-stream-")
    rows = history_upsert_stream(spark, uri, out_dir=out)
    assert rows.count() > 0
    _same(rows, history.history_snapshot(spark, uri))

"""Completion from the history at a moment, against a loop over all history rows
(clients and figures are made up)."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from pipecast.plans import forecast

HISTORY = ("client_name string, project_name string, bu string, amount double, close_date string, lead_time double, payment_terms string, "
           "probability double, paid_in_advance double, created_at timestamp_ntz, load_seq long, load_row long")
LINES = ("file_id long, row_idx long, client_name string, amount double, lead_time double, lead_time_original double, payment_terms string, "
         "known_at timestamp_ntz")


def day(n):
    return dt.datetime(2025, 1, 1) + dt.timedelta(days=n)


def test_late_uploads_know_the_whole_history(spark, small_dir, tmp_path):
    for table in ("pipeline_rows", "client_history"):
        spark.read.parquet(f"{small_dir}/{table}.parquet").write.parquet(f"{tmp_path}/{table}.parquet")
    files = spark.read.parquet(f"{small_dir}/upload_files.parquet")
    files.withColumn("uploaded_at", F.lit(dt.datetime(2040, 1, 1)).cast("timestamp_ntz")).write.parquet(f"{tmp_path}/upload_files.parquet")
    columns = ["file_id", "row_idx", "client_name", F.round("lead_time", 6), "lead_time_source", "payment_terms", "payment_terms_source"]
    known = forecast.funnel_rows_completed_as_known(spark, str(tmp_path)).select(*columns).collect()
    assert len(known) > 0
    assert sorted(map(tuple, known), key=str) == sorted(map(tuple, forecast.funnel_rows_completed(spark, small_dir).select(*columns).collect()), key=str)

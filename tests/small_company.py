"""A small made-up funnel and backlog whose figures are worked out by hand.

As of 25 November 2025, the three valid lines bill (amount x probability x factor):

    Ardel - Rig       ICT SAPI  1000 x 0.50 x 0.4 = 200 on 2 January
    Brisk - Retrofit  REP LLC   2000 x 0.60 x 0.6 = 720 on 7 February
    Corvo - Line      FCT SAPI  3000 x 0.25 x 0.4 = 300: 90 on 1 December, 31 December
                                and 28 January, and 30 on 27 February
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

LINES = ("file_id long, row_idx long, account_name string, opportunity_name string, bu string, amount double, gross_margin double, "
         "probability double, close_date string, lead_time double, invoice_date string, sat_date string, payment_terms string, "
         "paid_in_advance double, region string, stage string, created_date string")
FILES = "file_id long, file_name string, kind string, size_bytes long, uploaded_at timestamp_ntz"
HISTORY = ("client_name string, project_name string, bu string, amount double, close_date string, lead_time double, payment_terms string, "
           "probability double, paid_in_advance double, created_at timestamp_ntz, load_seq long, load_row long")
SAPI = ("file_id long, row_idx long, project_name string, status string, location string, main_bu string, customer string, total_po string, "
        "billing_pct string, billing_date string, cost_of_sale string")
LLC = ("file_id long, row_idx long, project string, invoice_status string, invoice_amount double, invoice_date timestamp_ntz, main_bu string, "
       "customer string, location string, quoted_cost double")


def line(row, name, bu, amount, margin, probability, close, region, lead=4.0, terms="NET 30"):
    return (1, row, "Account", name, bu, amount, margin, probability, close, lead, None, None, terms, 0.0, region, "Open", "1/10/2025")


TABLES = {
    "upload_files": (FILES, [
        (1, "funnel.xlsx", "pipeline_export", 10, dt.datetime(2025, 11, 20)), (2, "s.xlsx", "sapi_billing", 10, dt.datetime(2025, 11, 20)),
        (3, "l.xlsx", "llc_database", 10, dt.datetime(2025, 11, 20)),
    ]),
    "pipeline_rows": (LINES, [
        line(1, "Ardel - Rig", "ICT", 1000.0, 200.0, 0.5, "5/12/2025", "MX"),
        line(2, "Brisk - Retrofit", "REP", 2000.0, 500.0, 0.6, "10/01/2026", "US"),
        line(3, "Corvo - Line", "FCT", 3000.0, 900.0, 0.25, "1/12/2025", "MX Norte"),
        line(4, "Won - Deal", "ICT", 500.0, 100.0, 1.0, "5/12/2025", "MX"),
        line(5, None, "XYZ", -1.0, 0.0, 0.5, "31/02/2026", None, None, ""),
    ]),
    "client_history": (HISTORY, []),
    # P-1 bills 400 in December and 600 in March; its cost falls into March. P-2 is closed, P-3 belongs to the other company.
    "sapi_backlog": (SAPI, [
        (2, 1, "P-1", "Abierto", "MX", "ICT", "Ardel", "1000", "0.4", "10/12/2025", "250"),
        (2, 2, "P-1", "Abierto", "MX", "ICT", "Ardel", "1000", "60", "10/03/2026", "250"),
        (2, 3, "P-2", "Cerrado", "MX", "ICT", "Ardel", "900", "1", "10/03/2026", "10"),
        (2, 4, "P-3", "Abierto", "LLC", "ICT", "Ardel", "900", "1", "10/03/2026", "10"),
    ]),
    "llc_backlog": (LLC, [
        (3, 1, "Q-1", "Pending", 70.0, dt.datetime(2025, 12, 3), "FCT", "Brisk", "US", 20.0),
        (3, 2, "Q-1", "pending ", 30.0, dt.datetime(2026, 1, 3), "FCT", "Brisk", "US", 20.0),
        (3, 3, "Q-1", "Invoiced", 999.0, dt.datetime(2026, 1, 3), "FCT", "Brisk", "US", 20.0),
    ]),
}


def write_folder(spark: SparkSession, folder: str) -> str:
    for name, (schema, rows) in TABLES.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder

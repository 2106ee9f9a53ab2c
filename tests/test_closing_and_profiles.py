"""Closing chances worked out by hand, and merged load figures against all rows; the data are made up."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest
from pyspark.sql import functions as F

from pipecast.plans.closing import chances_by_day, closing_chances
from pipecast.plans.load_profiles import client_profiles_by_loads
from tests.small_company import FILES, HISTORY, LINES, line


def test_chances_by_hand(spark):
    # Five at risk at first: one is won after 10 days, one was open when last seen after 12, two are won after 20.
    spans = [("ICT", 10, True), ("ICT", 12, False), ("ICT", 20, True), ("ICT", 20, True), ("ICT", 30, False), ("FCT", 0, True), ("REP", 5, False)]
    got = {(r.bu, r.days): tuple(r)[2:] for r in chances_by_day(spark.createDataFrame(spans, "bu string, days long, won boolean")).collect()}
    assert got == {
        ("ICT", 10): (5, 1, pytest.approx(0.2)), ("ICT", 20): (3, 2, pytest.approx(1 - 0.8 / 3)), ("FCT", 0): (1, 1, 1.0),
    }


def test_chances_from_exports(spark, tmp_path):
    created = lambda row, day: (*row[:-1], day)
    rows = [
        created(line(1, "A - 1", "ICT", 1.0, 0.0, 0.5, "1/12/2025", "MX"), "1/10/2025"),
        created(line(2, "A - 2", " ict ↑", 1.0, 0.0, 0.5, "1/12/2025", "MX"), "1/10/2025"),
        created(line(3, "A - 3", "ICT", 1.0, 0.0, 1.0, "11/10/2025", "MX"), "1/10/2025"),
        created(line(4, "A - 4", "ICT", 1.0, 0.0, 1.0, "11/09/2025", "MX"), "1/10/2025"),
        created(line(5, "A - 5", "ICT", 1.0, 0.0, 50.0, "11/12/2025", "MX"), "1/10/2025"),
    ]
    # The first one is won in the next export.
    rows.append((2, *created(line(1, "A - 1", "ICT", 1.0, 0.0, 1.0, "31/10/2025", "MX"), "1/10/2025")[1:]))
    spark.createDataFrame(rows, LINES).write.parquet(f"{tmp_path}/pipeline_rows.parquet")
    files = [(k, "x", "pipeline_export", 0, dt.datetime(2025, 11, k, 23)) for k in (1, 2)]
    spark.createDataFrame(files, FILES).write.parquet(f"{tmp_path}/upload_files.parquet")
    assert sorted(map(tuple, closing_chances(spark, str(tmp_path)).collect())) == [("ICT", 10, 2, 1, 0.5), ("ICT", 30, 1, 1, 1.0)]


def history_folder(spark, folder, rows, loads):
    table = spark.createDataFrame([r for r in rows if r[10] in loads], HISTORY)
    table.write.parquet(f"{folder}/client_history.parquet")
    return str(folder)


def test_profiles_of_merged_loads(spark, tmp_path):
    rng = random.Random(6)
    rows = [
        (client, f"P{rng.randrange(900)}" if client == "Ardel" else "", "ICT", rng.choice([None, 10.0, 25.0]), "d", rng.choice([None, float(rng.randrange(4, 60))]) if client != "Corvo" else None,
         "NET 30", 0.5, 0.0, dt.datetime(2025, 1, 1), load, k)
        for load in range(6) for k, client in enumerate(["Ardel"] * 400 + ["Brisk"] * 3 + ["Corvo"])
    ]
    rows += rows[:50]
    out = f"{tmp_path}/store"
    history_folder(spark, tmp_path / "a", rows, range(4))
    client_profiles_by_loads(spark, str(tmp_path / "a"), out_dir=out)
    # The second folder has changed amounts in a load that is stored already: it isn't read again.
    changed = [(*r[:3], 1e9, *r[4:]) if r[10] == 2 else r for r in rows]
    later = history_folder(spark, tmp_path / "b", changed, range(6))
    for first, last in ((None, None), (2, 4), (5, 5)):
        got = {r.client_name: r for r in client_profiles_by_loads(spark, later, first, last, out_dir=out).collect()}
        wanted = {r for r in rows if (first or 0) <= r[10] <= (5 if last is None else last)}
        for client, profile in got.items():
            own = [r for r in wanted if r[0] == client]
            projects, amounts, leads = len({r[1] for r in own}), [r[3] for r in own if r[3]], sorted(r[5] for r in own if r[5])
            assert profile.n_rows == len(own) and abs(profile.n_projects - projects) <= max(1, 0.05 * projects)
            assert profile.avg_amount == (pytest.approx(statistics.mean(amounts)) if amounts else None)
            if leads:
                near = 0.02 * len(leads) + 1
                assert leads.index(profile.median_lead_time) - near <= len(leads) / 2 <= len(leads) - leads[::-1].index(profile.median_lead_time) + near
            else:
                assert profile.median_lead_time is None
    assert spark.read.parquet(f"{out}/figures").groupBy("load", "client_name").agg(F.count("*").alias("n")).where("n > 1").count() == 0

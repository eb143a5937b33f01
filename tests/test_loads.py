"""Loading exports: all-or-nothing writes, quarantine, dense new keys, name resolution and
restarts. Export rows are made up for the tests."""

from __future__ import annotations

import os
import tempfile

import pytest
from bookingflow.sources.exports import read_export

AIR_COLS = ("client_name", "traveler_name", "departure_date", "airline_1", "flight_number_1", "departure_airport",
            "arrival_airport", "departure_time", "arrival_time", "confirmation_number", "pnr", "ticket_number",
            "agent")


@pytest.fixture(scope="module")
def parents(spark):
    clients = spark.createDataFrame([(1, "Zephyr"), (9, "Zephyr"), (2, "alder")], "cid bigint, name string")
    travelers = spark.createDataFrame(
        [(1, 1, "Mia", None, "Stone"), (2, 1, "Leo", "Ann", "Park"), (3, 2, "Ivy", None, "Cole")],
        "traveler_id bigint, client_id bigint, first_name string, middle_name string, last_name string")
    return clients, travelers


def air_rows(spark, n_good=9, bad_traveler=True):
    rows = [("Zephyr", "STONE/MIA", "3/7/2025", "dl", "100", "lax", "jfk", "9:05 PM", "23:10", f"C{i}", "P1", "T1", "x")
            for i in range(n_good)]
    if bad_traveler:
        rows.append(("Zephyr", "NOBODY/HERE", "3/7/2025", "dl", "100", "lax", "jfk", "9:05", "10:00", "C9", "P", "T", "x"))
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in AIR_COLS))


def fresh():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_csv_export_keeps_text(spark):
    folder = fresh()
    with open(os.path.join(folder, "x.csv"), "w") as f:
        f.write('code,note,empty\n007,"x ""q"" y",NA\n010,"two\nlines",\n')
    rows = read_export(spark, folder).collect()
    assert [tuple(r) for r in rows] == [("007", 'x "q" y', None), ("010", "two\nlines", None)]

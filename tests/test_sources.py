"""Export folders, repeated export rows, the month-clustered layout and snapshots written
beside the stored tables. CSV contents are made up for the tests."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

from bookingflow.plans import jobs
from bookingflow.plans import reports as Q
from bookingflow.session import Tables
from bookingflow.sources.exports import detect_mislabeled_exports, duplicate_export_rows


def fresh():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_header_verdicts_ignore_data_rows(spark):
    folder = fresh()
    files = {
        "air.csv": 'Client,Traveler,"Departure Date"\nA,B,Hotel\n',
        "hotel.csv": '"Client","Hotel","Net Rate"\n',
        "lower.csv": "client,hotel\nx,Net Rate\n",
    }
    for name, text in files.items():
        with open(os.path.join(folder, name), "w") as f:
            f.write(text)
    got = {r["file_name"]: (r["header_fields"], r["is_mislabeled"]) for r in
           detect_mislabeled_exports(spark, folder).collect()}
    assert got == {"air.csv": (["Client", "Traveler", "Departure Date"], False),
                   "hotel.csv": (["Client", "Hotel", "Net Rate"], True),
                   "lower.csv": (["client", "hotel"], False)}


def test_repeated_export_rows_match_a_counter(spark, sf001):
    t = Tables(spark, sf001)
    got = {(r["export"], tuple(sorted(r["row"].items()))): r["copies"]
           for r in duplicate_export_rows({"other_export": t["other_export"]}).collect()}
    rows = [tuple(sorted(r.asDict().items())) for r in t["other_export"].collect()]
    counts = Counter(r for r in rows if any(v is not None for _, v in r))
    want = {("other_export", r): n for r, n in counts.items() if n > 1}
    assert got == want


def test_restrict_delete_writes_a_new_snapshot(spark, sf001):
    out = fresh() + "/rd"
    verdicts = jobs.restrict_delete(spark, sf001, out)
    deletable = {r["cid"] for r in verdicts.where("deletable").collect()}
    snapshot = {r["cid"] for r in spark.read.parquet(f"{out}/client_accounts").collect()}
    stored = {r["cid"] for r in Tables(spark, sf001)["client_accounts"].collect()}
    assert snapshot == stored - deletable


def test_top_routes_keep_ties(spark):
    segs = spark.createDataFrame([("A", "B")] * 3 + [("A", "C")] * 2 + [("B", "C")] * 2 + [("C", "D")],
                                 "departure_city string, arrival_city string")
    got = sorted(tuple(r) for r in Q.top_routes(segs, 2).collect())
    assert got == [("A", "B", 3, 1), ("A", "C", 2, 2), ("B", "C", 2, 2)]


def test_restrict_delete_travelers_counts_every_reference(spark, sf001):
    from bookingflow.operators.checks import restrict_delete_travelers
    t = Tables(spark, sf001)
    proposed = t["traveler_profiles"].select("traveler_id")
    got = {r["traveler_id"]: r["referencing_rows"] for r in restrict_delete_travelers(proposed, t).collect()}
    want = Counter()
    for table, col in (("air_tickets", "traveler_id"), ("hotel_stays", "traveler_id"),
                       ("chauffeur_rides", "primary_traveler_id"), ("airline_credits", "traveler_id")):
        want.update(r[0] for r in t[table].select(col).collect() if r[0] in got)
    assert got == {k: want.get(k, 0) for k in got}

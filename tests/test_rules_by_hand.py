"""Rules that reference SQL could misread in the same way as the code, on rows made up for them."""

from __future__ import annotations

from pyspark.sql import functions as F

from bookingflow.operators.reshape import client_profile_slots
from bookingflow.plans import jobs
from bookingflow.session import Tables, fresh_path


def test_empty_client_slots_are_left_out(spark, tiny):
    slots = client_profile_slots(Tables(spark, tiny)["client_accounts"])
    assert slots.count() > 0 and slots.where("value is null").count() == 0


def test_na_tokens_are_no_reference_numbers(spark, tiny):
    folder, t = fresh_path(spark, "dump"), Tables(spark, tiny)
    t["air_export"].limit(1).withColumns({"confirmation_number": F.lit("N/A"), "pnr": F.lit(" R1 "), "ticket_number": F.lit("None")}) \
        .write.parquet(f"{folder}/air_export.parquet")
    for name, columns in {"air_tickets": ("airline_confirmation", "gds_pnr", "ticket_number"),
                          "hotel_stays": ("confirmation_number", "gds_pnr"), "chauffeur_rides": ("confirmation_number",)}.items():
        t[name].limit(1).withColumns({c: F.lit(v) for c, v in zip(columns, ("N/A", "R1", "None"))}).write.parquet(f"{folder}/{name}.parquet")
    found = {(r.ref, r.booking_type) for r in jobs.lookup_bookings(spark, folder).collect()}
    assert found == {("R1", "Air"), ("R1", "Hotel")}

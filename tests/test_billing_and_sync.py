"""Jobs that write new tables: drafted and loaded invoices, updated tickets, merged profiles."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from bookingflow.operators.identity import traveler_identity_clusters
from bookingflow.plans import jobs
from bookingflow.plans.billing import invoice_lines, load_invoices
from bookingflow.plans.profiles import write_merged_travelers
from bookingflow.session import Tables, fresh_path, read_if_exists

TICKET = ("air_id bigint, ticket_number string, airline_confirmation string, client_id bigint, departure_date date, "
          "gds_pnr string, segment1_airline string, segment1_arrival_city string, segment1_arrival_time string, "
          "segment1_departure_city string, segment1_departure_time string, segment1_flight_number string, "
          "traveler_id bigint, booked_via string, remarks string")


def _ticket(air_id, number, pnr=None, client=1, remarks=None):
    return (air_id, number, "C1", client, dt.date(2025, 3, 1), pnr, "DL", "JFK", None, "LAX", None, "DL1", 7, "Sabre", remarks)


def test_drafted_bookings_are_billed(spark, tiny):
    target = fresh_path(spark, "draft")
    drafts = jobs.draft_invoices(spark, tiny, target=target)
    t = Tables(spark, tiny)
    written = spark.read.parquet(f"{target}/invoices")
    assert drafts.count() == written.select("invoice_number").distinct().count() > 0
    assert written.join(t["client_invoices"], "invoice_id").count() == 0
    assert written.join(t["client_invoices"], "invoice_number").count() == 0
    lines = spark.read.parquet(f"{target}/invoice_lines")
    assert lines.agg(F.sum("amount")).first()[0] == drafts.agg(F.sum("total_amount")).first()[0]
    after = {tag: spark.read.parquet(f"{target}/{name}") for tag, name in
             (("Air", "air_tickets"), ("Hotel", "hotel_stays"), ("Chauffeur", "chauffeur_rides"))}
    assert invoice_lines(after, t["client_accounts"]).count() == 0
    assert after["Air"].count() == t["air_tickets"].count()


def test_rejected_invoices_stop_a_load(spark):
    columns = ("invoice_id bigint, client_id bigint, agent_id bigint, invoice_number string, invoice_date date, "
               "status string, total_amount decimal(10,2), payment_method string")
    day = dt.date(2025, 3, 1)
    batch = spark.createDataFrame([(1, 1, None, "INV-1", day, "Sent", Decimal(5), None), (2, 9, 8, "inv-2 ", day, "sent ", Decimal(5), None),
                                   (3, 1, 1, "INV-3", None, "Lost", Decimal(5), "Barter")], columns)
    stored = spark.createDataFrame([(0, 1, 1, "INV-2", day, "Paid", Decimal(5), None)], columns)
    clients, users = spark.createDataFrame([(1,)], "cid bigint"), spark.createDataFrame([(1,)], "id bigint")
    for on_error, kept in (("fail", None), ("quarantine", [1])):
        target = fresh_path(spark, "invoices")
        found = {r[0]: r[3] for r in load_invoices(batch, stored, clients, users, target, on_error).collect()}
        assert found == {1: [], 2: ["repeated_number", "unknown_agent", "unknown_client"],
                         3: ["bad_payment_method", "bad_status", "missing_value"]}
        assert spark.read.parquet(f"{target}/_quarantine").count() == 2
        written = read_if_exists(spark, f"{target}/invoices")
        assert (None if written is None else [r[0] for r in written.select("invoice_id").collect()]) == kept


def test_merged_profile_keeps_the_newest_known_values(spark):
    columns = ("traveler_id bigint, client_id bigint, first_name string, last_name string, date_of_birth date, "
               "nationality string, primary_email string, passport_1_number string, passport_1_country string, "
               "ff1_airline string, ff1_number string, last_updated timestamp")
    old, new = dt.datetime(2024, 1, 1), dt.datetime(2025, 1, 1)
    # Made-up people.
    travelers = spark.createDataFrame([
        (1, 1, "Mia", "Stone", None, "US", "m@x.test", "P1", "US", "DL", "11", old),
        (2, 2, " ", "STONE ", None, "CA", "M@x.test", "", "CA", "UA", None, new),
        (3, 3, "Max", "Lee", None, None, None, None, "DE", None, None, None)], columns)
    target = fresh_path(spark, "merged")
    row = write_merged_travelers(travelers, traveler_identity_clusters(travelers), target).collect()
    assert len(row) == 1
    assert tuple(row[0]) == (1, 2, "Mia", "STONE ", None, "CA", "M@x.test", "P1", "US", "DL", "11", new, 2, ["nationality"])
    after = spark.read.parquet(f"{target}/travelers")
    assert after.columns == travelers.columns
    assert sorted(r[0] for r in after.select("traveler_id").collect()) == [1, 3]


def test_merged_dump_keeps_every_person(spark, sf001):
    merged = jobs.merge_traveler_profiles(spark, sf001)
    clusters = jobs.traveler_identity_clusters(spark, sf001)
    assert merged.agg(F.sum("profiles")).first()[0] == clusters.count()
    assert merged.count() == clusters.select("cluster_id").distinct().count()

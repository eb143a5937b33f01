"""Hand-made report cases: window ends, a cancelled row, a stay under way, a null label,
the case-insensitive client sort, zero counts and unassigned agents. All rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bookingflow.plans import reports as Q


def d(s):
    return dt.date.fromisoformat("2025-" + s)


@pytest.fixture(scope="module")
def model(spark):
    users = spark.createDataFrame([(1, "Ana", None, "Reyes"), (2, "Bo", "J", "Lund")],
                                  "id bigint, first_name string, middle_name string, last_name string")
    clients = spark.createDataFrame(
        [(1, "Zephyr", "Band", "Active", "z@example.com", 1, 2), (2, "alder", "Artist", "Former", None, None, 1),
         (3, "Empty Co", "Company", "Prospect", None, None, None)],
        "cid bigint, name string, type string, status string, primary_email string, lead_agent_1 bigint, "
        "assigned_agent_1 bigint")
    travelers = spark.createDataFrame([(1, 1, "Mia", None, "Stone"), (2, 1, "Leo", "Ann", "Park"), (3, 2, "Ivy", None, "Cole")],
                                      "traveler_id bigint, client_id bigint, first_name string, middle_name string, "
                                      "last_name string")
    air = spark.createDataFrame(
        [(1, d("03-01"), 1, 1, "LAX", "JFK", "A1"), (2, d("03-31"), 1, 2, "JFK", None, "A2"),
         (3, d("04-01"), 2, 3, "SFO", "SEA", "A3")],
        "air_id bigint, departure_date date, client_id bigint, traveler_id bigint, segment1_departure_city string, "
        "segment1_arrival_city string, airline_confirmation string")
    hotel = spark.createDataFrame(
        [(1, 2, 3, "Harbor Inn", d("03-01"), d("03-04"), "Cancelled", "H1"),
         (2, 1, 1, "Hill Lodge", d("02-28"), d("03-02"), "Confirmed", "H2")],
        "hotel_id bigint, client_id bigint, traveler_id bigint, hotel_name string, check_in_date date, "
        "check_out_date date, status string, confirmation_number string")
    rides = spark.createDataFrame([(1, d("03-10"), 1, 2, "Hourly", "SUV", "C1")],
                                  "chauffeur_id bigint, date date, client_id bigint, primary_traveler_id bigint, "
                                  "movement_type string, vehicle_type string, confirmation_number string")
    return dict(users=users, clients=clients, travelers=travelers,
                frames={"Air": air, "Hotel": hotel, "Chauffeur": rides})


def test_upcoming_bookings_in_itinerary_order(model):
    rows = Q.upcoming_bookings(model["frames"], model["clients"], model["travelers"], "2025-03-01", 30).collect()
    assert [tuple(r) for r in rows] == [
        ("Hotel", 1, d("03-01"), "alder", "COLE/IVY", "Harbor Inn", "H1"),
        ("Air", 1, d("03-01"), "Zephyr", "STONE/MIA", "LAX → JFK", "A1"),
        ("Chauffeur", 1, d("03-10"), "Zephyr", "PARK/LEO ANN", "Hourly - SUV", "C1"),
        ("Air", 2, d("03-31"), "Zephyr", "PARK/LEO ANN", None, "A2"),
    ]


def test_client_summary_counts_and_agents(model):
    out = Q.client_summary(model["clients"], model["users"], model["travelers"], model["frames"]["Air"],
                           model["frames"]["Hotel"])
    got = {r["cid"]: (r["lead_agent_name"], r["assigned_agent_name"], r["total_travelers"], r["total_air_bookings"],
                      r["total_hotel_bookings"]) for r in out.collect()}
    assert got == {1: ("Ana Reyes", "Bo Lund", 2, 2, 1), 2: (None, "Ana Reyes", 1, 1, 1), 3: (None, None, 0, 0, 0)}


def test_client_bookings_ordered_by_date(model):
    rows = Q.client_bookings(model["frames"], 1, "2025-02-28", "2025-03-10").collect()
    assert [(r["type"], r["id"]) for r in rows] == [("Hotel", 2), ("Air", 1), ("Chauffeur", 1)]


def test_upcoming_filter_reaches_the_scan(spark, sf001):
    from bookingflow.plans import jobs
    plan = jobs.upcoming_bookings(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(departure_date), GreaterThanOrEqual(departure_date" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_search_covers_other_booking_tables_when_present(spark, model):
    import tempfile

    from bookingflow.plans import jobs
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    model["frames"]["Air"].withColumn("agent_id", F.lit(None).cast("bigint")).write.parquet(f"{folder}/air_tickets.parquet")
    model["frames"]["Hotel"].withColumn("agent_id", F.lit(7).cast("bigint")).write.parquet(f"{folder}/hotel_stays.parquet")
    model["frames"]["Chauffeur"].withColumn("agent_id", F.lit(None).cast("bigint")) \
        .write.parquet(f"{folder}/chauffeur_rides.parquet")
    spark.createDataFrame([(5, 1, None, None, d("03-02"), "Show")],
                          "other_booking_id bigint, client_id bigint, traveler_id bigint, agent_id bigint, "
                          "service_date date, service_name string") \
        .write.parquet(f"{folder}/other_bookings.parquet")
    got = sorted((r["booking_type"], r["booking_id"]) for r in
                 jobs.search_bookings(spark, folder, "2025-02-01", "2025-03-31", client_id=1).collect())
    assert got == [("Air", 1), ("Air", 2), ("Chauffeur", 1), ("Hotel", 2), ("Other", 5)]
    got = jobs.search_bookings(spark, folder, "2025-02-01", "2025-03-31", client_id=None, agent_id=7).collect()
    assert sorted(r["booking_id"] for r in got) == [1, 2] and {r["booking_type"] for r in got} == {"Hotel"}

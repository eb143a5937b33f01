"""Streams give the batch answer whatever the batch split, and resume after a stop."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from bookingflow.session import Tables
from bookingflow.streaming import air as SA
from bookingflow.streaming import change_log as SL
from tests.compare import assert_same, duck


def fresh():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def split_log(spark, log, parts):
    """The log written as ``parts`` files in a new folder, copies and late rows included."""
    folder = fresh() + "/log"
    log.withColumn("_p", F.pmod(F.xxhash64("log_id", "user_agent"), F.lit(parts))) \
        .repartition(parts, "_p").drop("_p").write.parquet(folder)
    return folder


def test_record_state_is_independent_of_batches_and_restarts(spark, sf001):
    from bookingflow.plans.oracles import ORACLES
    log = Tables(spark, sf001)["change_log"]
    source = split_log(spark, log, 5)
    out = fresh()
    # First run sees two files per batch; a restart with the same checkpoint sees nothing new.
    SL.record_state_from_log(spark, source, log.schema, f"{out}/t", f"{out}/c", files_per_batch=2)
    again = SL.record_state_from_log(spark, source, log.schema, f"{out}/t", f"{out}/c", files_per_batch=1)
    assert_same(again, duck(sf001), ORACLES["record_state_from_log"])


def test_hourly_counts_with_single_file_batches(spark, sf001):
    from bookingflow.plans.oracles import ORACLES
    log = Tables(spark, sf001)["change_log"]
    source = split_log(spark, log, 4)
    out = fresh()
    got = SL.change_counts_hourly(spark, source, log.schema, f"{out}/t", f"{out}/c", files_per_batch=1)
    assert_same(got, duck(sf001), ORACLES["change_counts_hourly"])


def test_client_air_counts_with_repeated_rows(spark, sf001):
    from bookingflow.plans.oracles import ORACLES
    t = Tables(spark, sf001)
    folder = fresh() + "/air"
    air = t["air_tickets"]
    air.unionByName(air.where("air_id % 7 = 0")).repartition(3).write.parquet(folder)
    out = fresh()
    got = SA.stream_client_air_counts(spark, folder, air.schema, t["client_accounts"], f"{out}/t", f"{out}/c",
                                      files_per_batch=1)
    assert_same(got, duck(sf001), ORACLES["stream_client_air_counts"])


def test_air_files_are_matched_by_header_and_hotel_files_refused(spark):
    clients = spark.createDataFrame([(1, "Zephyr")], "cid bigint, name string")
    travelers = spark.createDataFrame([(1, 1, "Mia", None, "Stone")], "traveler_id bigint, client_id bigint, "
                                      "first_name string, middle_name string, last_name string")
    incoming, out = fresh(), fresh()
    # Made-up exports: the second has its airports the other way round, the third holds hotel rows.
    files = {"a": "client_name,traveler_name,departure_date,departure_airport,arrival_airport\n"
                  "Zephyr,STONE/MIA,3/7/2025,LAX,JFK\n",
             "b": "client_name,traveler_name,departure_date,arrival_airport,departure_airport\n"
                  "Zephyr,STONE/MIA,3/8/2025,JFK,LAX\n",
             "c": "Client,Hotel,Net Rate\nZephyr,Inn,10\n"}
    for name, text in files.items():
        with open(f"{incoming}/{name}.csv", "w") as f:
            f.write(text)
    got = SA.stream_load_air_bookings(spark, incoming, clients, travelers, f"{out}/t", f"{out}/q", f"{out}/c", 10)
    rows = sorted((r["air_id"], r["segment1_departure_city"], r["segment1_arrival_city"]) for r in got.collect())
    assert rows == [(11, "LAX", "JFK"), (12, "LAX", "JFK")]
    assert [r["path"][-5:] for r in spark.read.parquet(f"{out}/q-files").collect()] == ["c.csv"]

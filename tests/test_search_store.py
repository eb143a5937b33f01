"""The booking search store: searches equal filters over all rows, and skip most of what is stored."""

from __future__ import annotations

import datetime as dt
import glob

import pyarrow.parquet as pq
import pytest

from bookingflow.operators.bookings import searched_booking_frames
from bookingflow.plans import jobs
from bookingflow.plans import search_store as S
from bookingflow.session import Tables, fresh_path


def rows_of(df):
    return sorted(map(repr, df.collect()))


@pytest.fixture(scope="module")
def store(spark):
    """All bookings of a dump, and a store of them in 320 files."""
    import os
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = S.searchable_bookings(searched_booking_frames(Tables(spark, folder))).cache()
    path = fresh_path(spark, "store")
    S.add_bookings(rows, path, files=320)
    return rows, path


def share_read(path, part, column, low, high):
    """The share of a part's rows in row groups whose statistics allow a value from low to high."""
    read = total = 0
    for file in glob.glob(f"{path}/sorted_by={part}/*.parquet"):
        meta = pq.ParquetFile(file).metadata
        at = pq.ParquetFile(file).schema_arrow.names.index(column)
        for g in range(meta.num_row_groups):
            group = meta.row_group(g)
            known = group.column(at).statistics
            total += group.num_rows
            if known.has_min_max and known.min <= high and known.max >= low:
                read += group.num_rows
    return read / total


def test_searches_equal_filters(spark, store):
    rows, path = store
    assert rows_of(S.find_bookings(spark, path)) == rows_of(rows)
    for search, where in (({"client_id": 1}, "client_id = 1"), ({"traveler_id": 77}, "traveler_id = 77"),
                          ({"start": "2025-03-01", "end": "2025-03-31"}, "service_date between '2025-03-01' and '2025-03-31'"),
                          ({"client_id": 1, "start": "2026-01-01"}, "client_id = 1 and service_date >= '2026-01-01'")):
        found = rows_of(S.find_bookings(spark, path, **search))
        assert found and found == rows_of(rows.where(where)), search
    both = rows.where("size(refs) > 1").first()
    wanted = [*both.refs, rows.where("booking_type = 'Hotel' and size(refs) > 0").first().refs[0], "no such number"]
    listed = ", ".join(f"'{r}'" for r in wanted)
    assert rows_of(S.find_bookings(spark, path, refs=wanted)) == rows_of(rows.where(f"arrays_overlap(refs, array({listed}))"))
    assert S.find_bookings(spark, path, refs=[]).count() == 0


def test_each_search_skips_most_rows(store):
    rows, path = store
    some = rows.where("client_id > 20 and traveler_id is not null and size(refs) > 0").orderBy("booking_id").first()
    assert share_read(path, "place", "client_id", some.client_id, some.client_id) < 0.5
    assert share_read(path, "place", "traveler_id", some.traveler_id, some.traveler_id) < 0.5
    assert share_read(path, "place", "service_date", dt.date(2025, 3, 1), dt.date(2025, 3, 14)) < 0.5
    assert share_read(path, "reference", "ref", some.refs[0], some.refs[0]) < 0.1


def test_filters_reach_the_scan(spark, store):
    plan = S.find_bookings(spark, store[1], client_id=7, refs=["X1"])._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(ref,X1)" in plan and "EqualTo(client_id,7)" in plan and "PartitionFilters: [isnotnull(sorted_by" in plan


def test_later_additions_equal_one_build(spark, store):
    rows, _ = store
    path = fresh_path(spark, "store")
    S.add_bookings(rows.where("service_date < '2025-01-01'"), path, files=4)
    before = set(glob.glob(f"{path}/*/*.parquet"))
    S.add_bookings(rows, path, files=4)
    S.add_bookings(rows, path, files=4)
    assert rows_of(S.find_bookings(spark, path)) == rows_of(rows)
    assert before < set(glob.glob(f"{path}/*/*.parquet"))


def test_group_hotels_and_rental_cars_are_searched(spark):
    # Made-up bookings; reference numbers carry white space, repeat or are missing.
    day = dt.date(2025, 5, 1)
    frames = {
        "Hotel Group": spark.createDataFrame([(1, 5, day, "\tG7 ")], "group_hotel_id int, client_id bigint, check_in_date date, confirmation_number string"),
        "Rental Car": spark.createDataFrame([(2, 5, 9, None, " ")], "rental_car_id int, client_id bigint, traveler_id bigint, pickup_date date, confirmation_number string"),
        "Hotel": spark.createDataFrame([(3, None, None, day, "b", "a"), (4, 5, 9, day, "G7", "G7\n")],
                                       "hotel_id bigint, client_id bigint, traveler_id bigint, check_in_date date, confirmation_number string, gds_pnr string"),
    }
    path = fresh_path(spark, "store")
    S.add_bookings(S.searchable_bookings(frames), path)
    assert sorted(map(tuple, S.find_bookings(spark, path).collect())) == [
        ("Hotel", 3, None, None, day, ["a", "b"]), ("Hotel", 4, 5, 9, day, ["G7"]),
        ("Hotel Group", 1, 5, None, day, ["G7"]), ("Rental Car", 2, 5, 9, None, [])]
    assert sorted(r.booking_id for r in S.find_bookings(spark, path, refs=["G7"]).collect()) == [1, 4]


def test_a_folder_with_rental_cars_is_looked_up(spark, tiny):
    class WithCars(Tables):
        def get(self, name, default=None):
            cars = "rental_car_id int, client_id bigint, traveler_id bigint, pickup_date date, confirmation_number string"
            return self.spark.createDataFrame([(2, 5, 9, None, "R-1")], cars) if name == "rental_car_bookings" else default

    refs = spark.createDataFrame([("R-1",)], "ref string")
    found = jobs.Q.lookup_bookings(searched_booking_frames(WithCars(spark, tiny)), refs).collect()
    assert list(map(tuple, found)) == [("R-1", "Rental Car", 2, "confirmation_number")]

"""Dirty export cells and what each cleaning expression makes of them. All values are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from bookingflow.functions import (
    enum_member, normalize_code, normalize_email, normalize_name, parse_date, parse_flag, parse_money, parse_time,
    ticketing_name, user_full_name,
)
from bookingflow.model import spec_for


def one(spark, values, expr, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"c {type_}")
    return [r[0] for r in df.select(expr(F.col("c"))).collect()]


def test_names_emails_codes(spark):
    assert one(spark, ["\tmia \n", "   ", " Ann "], normalize_name) == ["MIA", "", "ANN"]
    assert one(spark, ["  Mia@Example.COM \t"], normalize_email) == ["mia@example.com"]
    assert one(spark, ["lax "], normalize_code) == ["LAX "]


def test_dates(spark):
    got = one(spark, ["3/7/2025", "2025-3-7", "March 7, 2025", "7 Mar 2025", "3/7/2025 13:02", " 3/7/2025 ",
                      "2/30/2025", "TBD", "3/7/25", None], parse_date)
    day = dt.date(2025, 3, 7)
    assert got == [day, day, day, day, day, day, None, None, None, None]


def test_money(spark):
    got = one(spark, ["$1,234.50", "-$5", "1.005", "(5)", "12.5%", "99999999999", None], parse_money)
    assert got == [Decimal("1234.50"), Decimal("-5.00"), Decimal("1.01"), None, None, None, None]


def test_flags_and_times(spark):
    assert one(spark, ["TRUE", "yes", "checked", None], parse_flag) == [True, False, False, False]
    assert one(spark, ["9:05", "9:05 PM", "25:00", "TBA", "09:05:07"], parse_time) == [
        "09:05:00", "21:05:00", None, None, "09:05:07"]


def test_generated_names(spark):
    df = spark.createDataFrame([("Leo", "Ann", "Park"), ("Mia", None, "Stone"), (None, "X", "Y")],
                               "first string, middle string, last string")
    got = df.select(ticketing_name("last", "first", "middle"), user_full_name("first", "middle", "last")).collect()
    assert [tuple(r) for r in got] == [("PARK/LEO ANN", "Leo Ann Park"), ("STONE/MIA", "Mia  Stone"), (None, None)]


def test_enum_matching_ignores_case_accents_and_trailing_spaces(spark):
    domain = spec_for("travelers").column("type_vip_management_crew").domain
    got = one(spark, ["vip", "VIP  ", " vip", "Roadie", "", None], lambda c: enum_member(c, domain))
    assert got == ["VIP", "VIP", None, None, None, None]


def test_only_whole_json_values_and_clock_times_are_valid(spark):
    from bookingflow.functions.parse import is_clock_time, valid_json
    texts = {"[1]": True, '{"a": 1}': True, "[1] x": False, "[1], [2]": False, '{"a": 1} junk': False, "": False, "[1": False,
             ' "x" ': True, "1]": False}
    found = spark.createDataFrame([(t,) for t in texts], "v string").select("v", valid_json("v").isNotNull()).collect()
    assert dict(map(tuple, found)) == texts
    times = {"09:05:00": True, "09:05:00\n": False, "25:00:00": False}
    found = spark.createDataFrame([(t,) for t in times], "v string").select("v", is_clock_time("v")).collect()
    assert dict(map(tuple, found)) == times

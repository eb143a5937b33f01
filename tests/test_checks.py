"""Planted faults on small made-up tables: each rule finds exactly its faults."""

from __future__ import annotations

from bookingflow.operators import checks as C


class Dump:
    def __init__(self, frames):
        self.frames = frames

    def __getitem__(self, name):
        return self.frames[name]


def test_row_rules_find_planted_faults(spark):
    travelers = spark.createDataFrame(
        [(1, 1, "Mia", "Stone", "vip", "M"), (2, 1, None, "Park", "Roadie", "f"), (3, 2, "", "Cole", None, "X" * 3)],
        "traveler_id bigint, client_id bigint, first_name string, last_name string, "
        "type_vip_management_crew string, gender string")
    got = sorted((r["row_key"], r["rule"], r["column_name"]) for r in
                 C.check_not_null(travelers, "traveler_profiles").unionByName(
                     C.check_enums(travelers, "traveler_profiles")).collect())
    assert got == [(2, "enum", "type_vip_management_crew"), (2, "not_null", "first_name"), (3, "enum", "gender")]


def test_types_rules(spark):
    rides = spark.createDataFrame([(1, "09:05:00", "[1, 2]", "C" * 50), (2, "25:00:00", "[1,", "C" * 51),
                                   (3, "9:05", None, None)],
                                  "chauffeur_id bigint, pickup_time string, additional_travelers string, "
                                  "confirmation_number string")
    got = sorted((r["row_key"], r["rule"], r["column_name"]) for r in C.check_types(rides, "chauffeur_rides").collect())
    assert got == [(2, "json", "additional_travelers"), (2, "length", "confirmation_number"),
                   (2, "time", "pickup_time"), (3, "time", "pickup_time")]


def test_unique_ignores_case_accents_and_trailing_spaces(spark):
    users = spark.createDataFrame([(1, "a@example.com"), (2, "A@example.com "), (3, " a@example.com"), (4, None),
                                   (5, None), (5, "e@example.com")], "id bigint, email string")
    got = sorted((r["row_key"], r["column_name"], r["duplicates"]) for r in C.check_unique(users, "agency_users").collect())
    assert got == [(1, "email", 2), (2, "email", 2), (5, "id", 2), (5, "id", 2)]


def test_foreign_keys_and_redaction(spark):
    frames = {
        "agency_users": spark.createDataFrame([(1,)], "id bigint"),
        "client_accounts": spark.createDataFrame([(1, 1, 999, "4111111111111111")],
                                                 "cid bigint, lead_agent_1 bigint, assigned_agent_1 bigint, "
                                                 "credit_card_1_number string"),
        "traveler_profiles": spark.createDataFrame([(10, 1), (11, 2)], "traveler_id bigint, client_id bigint"),
        "air_tickets": spark.createDataFrame([(100, 1, 10, None, 7), (101, None, 12, 1, None)],
                                             "air_id bigint, client_id bigint, traveler_id bigint, agent_id bigint, "
                                             "invoice_id bigint"),
        "hotel_stays": spark.createDataFrame([], "hotel_id bigint, client_id bigint, traveler_id bigint"),
        "chauffeur_rides": spark.createDataFrame([], "chauffeur_id bigint, client_id bigint, primary_traveler_id bigint"),
        "airline_credits": spark.createDataFrame([], "credit_id bigint, client_id bigint, traveler_id bigint"),
        "client_invoices": spark.createDataFrame([(7, 1)], "invoice_id bigint, client_id bigint"),
    }
    got = sorted((r["table_name"], r["row_key"], r["rule"], r["column_name"], r["value"])
                 for r in C.check_foreign_keys(Dump(frames), include_invoices=True).collect())
    assert got == [("air_tickets", 101, "foreign_key", "traveler_id", "12"),
                   ("client_accounts", 1, "foreign_key", "assigned_agent_1", "999"),
                   ("traveler_profiles", 11, "foreign_key", "client_id", "2")]
    long_card = frames["client_accounts"].selectExpr("cid", "repeat('9', 300) AS credit_card_1_number")
    rows = C.check_types(long_card, "client_accounts").collect()
    assert [(r["column_name"], r["value"]) for r in rows] == [("credit_card_1_number", None)]


def keyed(spark, keys):
    """Made-up users with the given ids."""
    return spark.createDataFrame([(k, None) for k in keys], "id bigint, email string")


def test_only_runs_with_a_repeated_id_are_grouped(spark):
    low = -2**63
    ids = [*range(1, 300), 70, 70, 0, -1, -64, -64, low, low, 2**63 - 1, None, None]
    users = keyed(spark, ids)
    runs = C.crowded_id_ranges({"agency_users": users}).collect()
    assert sorted(r["id_range"] for r in runs) == [low // 64, -1, 1]
    got = sorted((r["row_key"], r["duplicates"]) for r in C.check_unique_tables({"agency_users": users}).collect())
    assert got == [(low, 2), (low, 2), (-64, 2), (-64, 2), (70, 3), (70, 3), (70, 3)]
    assert C.check_unique_tables({"agency_users": users.limit(0)}).count() == 0


def test_bitmaps_hold_exactly_the_parent_ids(spark):
    held = [1, 2, 7, 8, 9, 32_768, 32_769, 65_537, 0, -1, -32_767, -32_768, None]
    asked = sorted({k + d for k in held if k is not None for d in (-2, -1, 0, 1, 2)} | {2**63 - 1, -2**63})
    refs = spark.createDataFrame([("agency_users", k, "foreign_key", "agent_id", "agency_users", k) for k in asked],
                                 "table_name string, row_key bigint, rule string, column_name string, parent string, ref bigint")
    parents = {"agency_users": keyed(spark, held)}
    rows = C._unheld_rows(refs, C.key_bitmaps(parents))
    assert sorted(r["row_key"] for r in rows.collect()) == [k for k in asked if k not in held]
    assert sorted(map(tuple, rows.collect())) == sorted(map(tuple, C._orphan_rows(refs, parents).collect()))
    # Ids far apart would need more bitmaps than executors should hold; no ids at all need none.
    assert C.key_bitmaps({"agency_users": keyed(spark, [1, 2**62])}) is None
    assert C._unheld_rows(refs, C.key_bitmaps({"agency_users": keyed(spark, [])})).count() == len(asked)

"""Protection round trips, masks, audit rows against a brute-force comparison, and access
pairs. Card numbers and keys here are made up for the tests."""

from __future__ import annotations

import os


def test_json_lists_of_ids_and_of_recipients(spark):
    from bookingflow.operators.reshape import explode_json_lists
    # Made-up rides and templates.
    rides = spark.createDataFrame([(1, 7, '[7, "8", 8, 9.5, "x", null]'), (2, None, "[3"), (3, 4, None)],
                                  "chauffeur_id bigint, primary_traveler_id bigint, additional_travelers string")
    got = sorted(tuple(r) for r in explode_json_lists(rides, "chauffeur_id", "additional_travelers",
                                                      "primary_traveler_id").collect())
    assert got == [(1, 7, True), (1, 8, False), (3, 4, True)]
    templates = spark.createDataFrame([(1, '["a@x.test", "b@x.test", "a@x.test"]'), (2, "not json")],
                                      "template_id bigint, cc_recipients string")
    got = sorted(tuple(r) for r in explode_json_lists(templates, "template_id", "cc_recipients",
                                                      element="recipient", ids=False).collect())
    assert got == [(1, "a@x.test", False), (1, "b@x.test", False)]


def test_directory_search_ignores_case_and_accents(spark):
    from bookingflow.plans import reports as Q
    # Made-up directory rows.
    df = spark.createDataFrame([(1, "Köhler", "CREW "), (2, "kowalczyk", "crew"), (3, " Kovacs", "Crew"),
                                (4, "Kim", "Crew"), (5, None, "Crew")],
                               "traveler_id bigint, last_name string, type_vip_management_crew string")
    got = sorted(r[0] for r in Q.search_directory(df, {"type_vip_management_crew": "CREW"},
                                                  {"last_name": "KO"}).collect())
    assert got == [1, 2]

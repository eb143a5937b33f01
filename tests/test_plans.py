"""Plan shapes that matter at scale: filters in the scans, no Python in the hot path,
aggregation before joins, and windows partitioned by a key."""

from __future__ import annotations

import pytest

from bookingflow.plans import jobs

JVM_ONLY = ("client_summary", "upcoming_bookings", "search_bookings", "check_foreign_keys", "traveler_itinerary",
            "monthly_booking_counts", "top_routes", "lookup_bookings", "visible_rows", "apply_updates",
            "audit_history", "explode_json_lists", "unpivot_profile_groups", "overdue_invoices")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JVM_ONLY)
def test_no_python_functions_in_the_plan(spark, sf001, name):
    text = plan(getattr(jobs, name)(spark, sf001))
    assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_client_filter_and_dates_reach_the_scan(spark, sf001):
    text = plan(jobs.client_bookings(spark, sf001))
    assert "PushedFilters: [IsNotNull(client_id), IsNotNull(departure_date), EqualTo(client_id,1)" in text


def test_client_summary_aggregates_children_before_joining(spark, sf001):
    optimized = jobs.client_summary(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    # Every child table sits under its own aggregate; the join inputs are one row per client.
    assert optimized.count("Aggregate [client_id#") >= 3


def test_references_are_checked_without_shuffling_them(spark, sf001):
    text = plan(jobs.check_foreign_keys(spark, sf001))
    # The one exchange by key gathers the parents' bitmaps; referring rows meet them in a broadcast join.
    assert text.count("Exchange hashpartitioning") == 1 and "SortMergeJoin" not in text


def test_itinerary_numbering_needs_no_window_per_traveler(spark, sf001):
    # The rows are range-split and checkpointed; what remains is a join with per-slice offsets.
    text = plan(jobs.traveler_itinerary(spark, sf001))
    assert "row_number()" not in text and "ExistingRDD" in text

"""Earnings, statements, new users, undone changes and suggested names, on rows made up for each rule."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from bookingflow.operators.near_names import suggest_names
from bookingflow.plans import accounts, jobs
from bookingflow.plans.onboarding import check_new_users, onboard_users
from bookingflow.session import Tables, fresh_path, read_if_exists

UTC = dt.timezone.utc


def test_earnings_count_what_was_not_called_off(spark):
    march, april = dt.datetime(2025, 3, 31, 23, tzinfo=UTC), dt.datetime(2025, 4, 1, tzinfo=UTC)
    air = spark.createDataFrame(
        [(1, march, "Issued", D(10), D(5)), (1, march, None, None, D(1)), (1, april, "VOIDED ", D(9), D(9)),
         (9, march, "Issued", D(9), D(9)), (1, None, "Issued", D(9), D(9)), (None, march, "Issued", D(9), D(9))],
        "client_id long, created_at timestamp, ticket_status string, tta_ticket_fee decimal(10,2), tta_commission decimal(10,2)")
    stays = spark.createDataFrame([(1, march, "Confirmed"), (1, march, "cancelled"), (2, april, "No-Show")],
                                  "client_id long, created_at timestamp, status string")
    clients = spark.createDataFrame([(1, D(3), D(4)), (2, None, D(7))], "cid long, hotel_bookings decimal(10,2), chauffer_booking decimal(10,2)")
    found = {tuple(r) for r in accounts.client_earnings(air, stays, stays, clients).collect()}
    assert found == {(1, dt.date(2025, 3, 1), 4, D(17), D(6), D(23)), (2, dt.date(2025, 4, 1), 2, D(7), D(0), D(7))}


def test_statement_lines_and_balances(spark, tiny, monkeypatch):
    monkeypatch.setattr(accounts, "STRETCH", 7)
    invoices = Tables(spark, tiny)["client_invoices"]
    want, lines = {}, defaultdict(list)
    for r in invoices.collect():
        if r.client_id is None or (r.status or "").rstrip(" ").lower() in ("draft", "cancelled"):
            continue
        account = r.client_id, (r.currency or "").strip().upper() or "USD"
        if r.total_amount is not None:
            lines[account].append((r.invoice_date or dt.date.min, "invoice", r.invoice_id, r.total_amount))
        if r.paid_amount:
            lines[account].append((r.payment_date or r.invoice_date or dt.date.min, "payment", r.invoice_id, -r.paid_amount))
    for account, own in lines.items():
        balance = D(0)
        for seq, (day, kind, invoice, amount) in enumerate(sorted(own), 1):
            balance += amount
            want[invoice, kind] = (*account, seq, None if day == dt.date.min else day, amount, balance)
    found = {(r.invoice_id, r.line_type): (r.client_id, r.currency, r.seq, r.line_date, r.amount, r.balance)
             for r in jobs.client_statements(spark, tiny).collect()}
    assert found == want and len(want) > 100


USER = "id long, first_name string, last_name string, email string, role string, clients_access_to string"


def test_new_users_break_each_rule(spark):
    stored = spark.createDataFrame([(1, "A", "B", "Old@x.com", "admin", None)], USER)
    new = spark.createDataFrame([
        (10, "A", "B", "ok@x.com", "AGENT ", "[1, 2]"), (11, "A", "B", "öld@x.com  ", "agent", "[]"),
        (12, "A", None, " ok@x.com", "ágent", None), (13, "A", "B", "twin@x.com", "client", "[1, 99]"),
        (14, "A", "B", "TWIN@x.com", "client", "[1, \"2\"]"), (15, "A", "B", None, None, "{\"a\": 1}"),
        (16, "A", "B", "z@x.com", "client", "[1] trailing")], USER)
    clients = spark.createDataFrame([(1,), (2,)], "cid long")
    want = {10: [], 11: ["repeated_email"], 12: ["bad_role", "missing_value"], 13: ["repeated_email", "unknown_client"],
            14: ["bad_access", "repeated_email"], 15: ["bad_access", "missing_value"], 16: ["bad_access"]}
    found = check_new_users(new, stored, clients).collect()
    assert {r.id: r.violations for r in found} == want and all(r.accepted == (not r.violations) for r in found)

    target = fresh_path(spark, "onboard")
    onboard_users(new, stored, clients, target)
    assert read_if_exists(spark, f"{target}/agency_users") is None
    target = fresh_path(spark, "onboard")
    onboard_users(new, stored, clients, target, "quarantine")
    added = spark.read.parquet(f"{target}/agency_users").collect()
    assert [(r.id, r.email) for r in added] == [(17, "ok@x.com")]
    assert spark.read.parquet(f"{target}/_rejected").count() == 6
    with pytest.raises(ValueError):
        onboard_users(new, stored, clients, target, "skip")


def test_suggested_names_equal_a_full_comparison(spark):
    pick = random.Random(3)
    word = lambda: "".join(pick.choice("abé ") for _ in range(pick.randrange(1, 6)))
    left, right = ({k: sorted({word() for _ in range(120)} | extra) for k in ("client", "traveler")}
                   for extra in ({"Café X", "  Two  Words ", "Abc"}, {"Café x", "two words", "abd", "abc"}))
    frame = lambda names, column: spark.createDataFrame([(k, n, 5) for k, own in names.items() for n in own],
                                                        f"entity string, name string, {column} long")
    found = {(r.entity, r.export_name, r.stored_name, r.edits) for r in
             suggest_names(frame(left, "export_rows"), frame(right, "candidate_id")).collect()}

    def folded(name):
        import unicodedata
        return " ".join(unicodedata.normalize("NFC", name).lower().split())

    def edits(a, b):
        if a == b:
            return 0
        cut = lambda x: {x[:i] + x[i + 1:] for i in range(len(x))}
        one = a in cut(b) or b in cut(a) or (len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1)
        return 1 if one else 2
    want = {(k, a, b, edits(folded(a), folded(b))) for k in left for a in left[k] for b in right[k]
            if a not in right[k] and folded(a) and folded(b) and edits(folded(a), folded(b)) < 2}
    assert found == want and {("client", "Café X", "Café x", 0), ("client", "Abc", "abd", 1)} <= want


def test_jobs_over_a_dump(spark, tiny):
    assert jobs.suggest_name_matches(spark, tiny).where("edits not in (0, 1)").count() == 0
    users = jobs.onboard_users(spark, tiny, on_error="quarantine")
    assert users.select("id").distinct().count() == users.count() > 0
    undone = jobs.revert_user_changes(spark, tiny)
    assert undone.where("outcome = 'superseded' and restore_value is not null").count() == 0
    t = Tables(spark, tiny)
    booked = sum(t[n].where(F.col("created_at").isNotNull() & ~F.coalesce(F.lower(F.rtrim(F.col(s))).isin(
        "voided", "refunded", "cancelled"), F.lit(False))).join(t["client_accounts"], F.col("client_id") == F.col("cid"), "left_semi").count()
        for n, s in (("air_tickets", "ticket_status"), ("hotel_stays", "status"), ("chauffeur_rides", "status")))
    assert jobs.client_earnings(spark, tiny).agg(F.sum("bookings")).first()[0] == booked

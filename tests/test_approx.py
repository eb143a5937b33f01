"""Approximate counts and quantiles within their stated error against exact computation."""

from __future__ import annotations

import math

from bookingflow.plans import reports as Q
from bookingflow.session import Tables


def test_approx_counts_close_to_exact(spark, sf001):
    t = Tables(spark, sf001)
    args = (t["client_accounts"], t["traveler_profiles"], t["air_tickets"], t["hotel_stays"])
    approx = {r["cid"]: r for r in Q.approx_client_counts(*args).collect()}
    exact = {r["cid"]: r for r in Q.client_summary(t["client_accounts"], t["agency_users"], *args[1:]).collect()}
    pairs = [("approx_travelers", "total_travelers"), ("approx_air_bookings", "total_air_bookings"),
             ("approx_hotel_bookings", "total_hotel_bookings")]
    for cid, e in exact.items():
        for a, x in pairs:
            if e[x] == 0:
                assert approx[cid][a] == 0
            else:
                assert abs(approx[cid][a] - e[x]) <= 0.05 * e[x] + 1e-9


def test_quantiles_rank_error(spark, sf001):
    air = Tables(spark, sf001)["air_tickets"]
    got = {r["airline"]: r for r in Q.approx_ticket_price_quantiles(air).collect()}
    prices = {}
    for r in air.select("segment1_airline", "ticket_price").where("ticket_price is not null").collect():
        prices.setdefault(r[0], []).append(r[1])
    assert set(got) == set(prices)
    for airline, vals in prices.items():
        vals.sort()
        n = len(vals)
        assert got[airline]["tickets"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got[airline][col]]
            tol = 0 if n <= 100 else math.ceil(0.01 * n)
            assert any(abs(rk - target) <= tol for rk in ranks), (airline, col)

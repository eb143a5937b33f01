"""The no-show model learns a planted pattern and scores every pending confirmed stay.
The stays in the first test are made up for it."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from bookingflow.plans import stays as S
from bookingflow.session import Tables


def test_model_learns_a_planted_pattern(spark):
    rng = random.Random(3)
    rows = []
    for i in range(4000):
        check_in = dt.date(2024, 1, 1) + dt.timedelta(days=rng.randrange(400))
        lead = rng.randrange(0, 200)
        created = dt.datetime.combine(check_in - dt.timedelta(days=lead), dt.time(12))
        source = rng.choice(["Direct", "GDS", "Online", "Phone"])
        risky = lead > 120 or source == "Online"
        status = ("Cancelled" if rng.random() < (0.8 if risky else 0.1) else "Completed")
        if check_in >= dt.date(2025, 1, 1):
            status = "Confirmed"
        rows.append((i, 1, 1, check_in, check_in + dt.timedelta(days=2), created, 100.0, source, "King", "USD",
                     False, status))
    hotel = spark.createDataFrame(rows, "hotel_id bigint, client_id bigint, traveler_id bigint, check_in_date date, "
                                        "check_out_date date, created_at timestamp, gross_rate_per_night double, "
                                        "booking_source string, room_type string, currency string, cca_needed boolean, "
                                        "status string")
    travelers = spark.createDataFrame([(1, "Crew")], "traveler_id bigint, type_vip_management_crew string")
    clients = spark.createDataFrame([(1, "Band")], "cid bigint, type string")
    fitted = S.fit_no_show_model(S.stay_features(hotel, travelers, clients), "2025-01-01")
    assert fitted.auc > 0.8 and fitted.test_rows > 300


def test_scores_every_pending_confirmed_stay(spark, sf001):
    t = Tables(spark, sf001)
    scored = S.score_confirmed_stays(t["hotel_stays"], t["traveler_profiles"], t["client_accounts"], "2025-03-01")
    pending = (t["hotel_stays"].where((F.lower(F.rtrim("status")) == "confirmed")
                                      & (F.col("check_in_date") >= F.lit("2025-03-01").cast("date"))))
    assert scored.count() == pending.count()
    assert scored.where("p_cancel_or_no_show < 0 or p_cancel_or_no_show > 1").count() == 0

"""Operational reports over the booking model.

Every report is a function of DataFrames and parameters that returns a lazy
DataFrame. Filters are written against each table's own columns so that they
reach the Parquet scans; child tables are aggregated by client before they are
joined to it, so no join fans out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookingflow.functions import edge_trim, fold, label, ticketing_name
from bookingflow.operators.bookings import (MODEL_KINDS, REFERENCE_COLUMNS, STORED_KINDS, service_date_in,
                                            union_bookings)
from bookingflow.operators.sequence import number_within

ACTIVE = "Active"


def _d(value):
    return F.lit(value).cast("date")


def filter_upcoming(date_col: str, as_of, days: int = 30):
    """Condition: ``date_col`` lies in [as_of, as_of + days], both ends included (days + 1 dates)."""
    start = _d(as_of)
    return F.col(date_col).between(start, F.date_add(start, days))


def filter_client_range(date_col: str, client_id, start, end):
    """Condition: the row belongs to ``client_id`` and ``date_col`` lies in [start, end]."""
    return (F.col("client_id") == F.lit(client_id)) & F.col(date_col).between(_d(start), _d(end))


def agent_names(users: DataFrame) -> DataFrame:
    """User id with the label ``first last`` (null when a part is null)."""
    return users.select(F.col("id").alias("user_id"), label(["first_name", "last_name"], " ").alias("agent_name"))


def distinct_per_client(child: DataFrame, id_col: str, name: str) -> DataFrame:
    """Exact number of distinct ids per client_id, computed before any join."""
    return (child.where(F.col("client_id").isNotNull())
            .groupBy("client_id").agg(F.countDistinct(id_col).alias(name)))


def client_summary(clients: DataFrame, users: DataFrame, travelers: DataFrame, air: DataFrame,
                   hotel: DataFrame) -> DataFrame:
    """One row per client, whatever its status, with lead and assigned agent names and
    distinct counts of travelers, air bookings and transient hotel stays (0 when none).

    Each child is aggregated to one row per client first, so the result equals counting
    distinct ids over the fan-out join without ever building it.
    """
    names = agent_names(users)
    lead = names.select(F.col("user_id").alias("lead_agent_1"), F.col("agent_name").alias("lead_agent_name"))
    assigned = names.select(F.col("user_id").alias("assigned_agent_1"),
                            F.col("agent_name").alias("assigned_agent_name"))
    counts = [
        distinct_per_client(travelers, "traveler_id", "total_travelers"),
        distinct_per_client(air, "air_id", "total_air_bookings"),
        distinct_per_client(hotel, "hotel_id", "total_hotel_bookings"),
    ]
    out = (clients.select("cid", "name", "type", "status", "primary_email", "lead_agent_1", "assigned_agent_1")
           .join(lead, "lead_agent_1", "left")
           .join(assigned, "assigned_agent_1", "left"))
    for c in counts:
        out = out.join(c.withColumnRenamed("client_id", "cid"), "cid", "left")
    return out.select(
        "cid", "name", "type", "status", "primary_email", "lead_agent_name", "assigned_agent_name",
        *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n)
          for n in ("total_travelers", "total_air_bookings", "total_hotel_bookings")],
    )


def upcoming_rows(frames: dict[str, DataFrame], clients: DataFrame, travelers: DataFrame, as_of, days: int = 30,
                  extra: tuple[str, ...] = ()) -> DataFrame:
    """Air, transient-hotel and chauffeur bookings whose service date lies in
    [as_of, as_of + days], any status, each matched to its client and traveler."""
    rows = union_bookings(frames, ["booking_type", "booking_id", "service_date", "client_id", "traveler_id",
                                   "details", "confirmation"], kinds=STORED_KINDS,
                          where=lambda k: filter_upcoming(k.date, as_of, days))
    client_names = clients.select(F.col("cid").alias("client_id"), F.col("name").alias("client_name"))
    traveler_names = travelers.select(
        "traveler_id", ticketing_name("last_name", "first_name", "middle_name").alias("traveler_name"))
    return (rows.join(client_names, "client_id", "inner")
            .join(traveler_names, "traveler_id", "inner")
            .select("booking_type", "booking_id", "service_date", "client_name", "traveler_name", "details",
                    "confirmation", *extra))


def itinerary_order(df: DataFrame) -> DataFrame:
    """Sort by service date, client name ignoring case and accents, booking type and id."""
    return df.orderBy("service_date", F.collate("client_name", "UNICODE_CI_AI"), "booking_type", "booking_id")


def upcoming_bookings(frames, clients, travelers, as_of, days: int = 30) -> DataFrame:
    """Bookings starting in the next ``days`` days after ``as_of``, in itinerary order."""
    return itinerary_order(upcoming_rows(frames, clients, travelers, as_of, days))


def client_bookings(frames: dict[str, DataFrame], client_id: int, start, end) -> DataFrame:
    """One client's air, hotel and chauffeur bookings in [start, end], ordered by date; no
    joins, so bookings of unknown travelers stay."""
    rows = union_bookings(frames, ["booking_type", "booking_id", "service_date", "details"], kinds=STORED_KINDS,
                          where=lambda k: filter_client_range(k.date, client_id, start, end))
    return (rows.select(F.col("booking_type").alias("type"), F.col("booking_id").alias("id"),
                        F.col("service_date").alias("date"), "details")
            .orderBy("date"))


def search_bookings(frames: dict[str, DataFrame], start, end, client_id=None, traveler_id=None,
                    agent_id=None) -> DataFrame:
    """Date-range search over every booking table present; each given filter must equal the
    row's value (and never matches null), an absent one matches everything."""
    in_range = service_date_in(start, end)

    def where(k):
        cond = in_range(k)
        if client_id is not None:
            cond = cond & (F.col("client_id") == F.lit(client_id))
        if traveler_id is not None:
            cond = cond & ((F.col(k.traveler) == F.lit(traveler_id)) if k.traveler else F.lit(False))
        if agent_id is not None:
            cond = cond & (F.col("agent_id") == F.lit(agent_id))
        return cond

    return union_bookings(frames, ["booking_type", "booking_id", "service_date", "client_id", "traveler_id",
                                   "agent_id"], where=where)


def reference_cells(frames: dict[str, DataFrame]) -> DataFrame:
    """Long rows (booking_type, booking_id, ref_column, value) of every non-null reference number."""
    out = None
    for tag, df in frames.items():
        k, cols = {**STORED_KINDS, **MODEL_KINDS}[tag], REFERENCE_COLUMNS[tag]
        stacked = df.select(
            F.lit(tag).alias("booking_type"), F.col(k.id).alias("booking_id"),
            F.inline(F.array(*[F.struct(F.lit(c).alias("ref_column"), F.col(c).alias("value")) for c in cols])),
        ).where(F.col("value").isNotNull())
        out = stacked if out is None else out.unionByName(stacked)
    return out


def lookup_bookings(frames: dict[str, DataFrame], refs: DataFrame) -> DataFrame:
    """Bookings that carry any reference in ``refs`` (one column ``ref``), matched exactly and
    case-sensitively on every reference column: one row per (ref, booking, column)."""
    cells = reference_cells(frames)
    return (refs.distinct().join(cells, refs["ref"] == cells["value"], "inner")
            .select("ref", "booking_type", "booking_id", "ref_column"))


def search_directory(df: DataFrame, equals: dict[str, str] | None = None, prefix: dict[str, str] | None = None,
                     columns: list[str] | None = None) -> DataFrame:
    """Rows whose ``equals`` columns equal their values and whose ``prefix`` columns start with
    theirs, ignoring case, accents and trailing spaces; null never matches."""
    cond = F.lit(True)
    for c, v in (equals or {}).items():
        cond = cond & F.coalesce(fold(c) == F.lit(v), F.lit(False))
    for c, v in (prefix or {}).items():
        cond = cond & F.coalesce(fold(c).startswith(F.lit(v)), F.lit(False))
    out = df.where(cond)
    return out.select(*columns) if columns else out


def expiring_passports(travelers: DataFrame, as_of, days: int) -> DataFrame:
    """Passports in either slot expiring in [as_of, as_of + days], with days left."""
    start = _d(as_of)
    slots = travelers.select(
        "traveler_id", "client_id",
        F.inline(F.array(*[
            F.struct(F.lit(n).alias("passport_slot"), F.col(f"passport_{n}_number").alias("passport_number"),
                     F.col(f"passport_{n}_expiration_date").alias("expiration_date"))
            for n in (1, 2)])),
    )
    return (slots.where(F.col("expiration_date").between(start, F.date_add(start, days)))
            .withColumn("days_left", F.datediff("expiration_date", start)))


def trip_passport_alerts(air: DataFrame, travelers: DataFrame, as_of, days: int = 90,
                         months_valid: int = 6) -> DataFrame:
    """Air bookings, neither voided nor refunded, departing in [as_of, as_of + days] whose traveler holds no passport valid
    for ``months_valid`` months after the departure date, in either slot; the reason is
    'no_passport' when neither slot has an expiration date, else 'expires_too_soon'.

    The date filter runs in the air scan; only the (small) departing bookings meet the
    traveler table, in one equi-join.
    """
    start = _d(as_of)
    void = F.lower(F.rtrim("ticket_status")).isin("voided", "refunded")
    trips = (air.where(F.col("departure_date").between(start, F.date_add(start, days)) & ~F.coalesce(void, F.lit(False))
                       & F.col("traveler_id").isNotNull())
             .select("air_id", "traveler_id", "client_id", "departure_date"))
    passports = travelers.select("traveler_id", "passport_1_expiration_date", "passport_2_expiration_date")
    needed = F.add_months("departure_date", months_valid)
    valid = F.coalesce(F.col("passport_1_expiration_date") >= needed, F.lit(False)) | \
        F.coalesce(F.col("passport_2_expiration_date") >= needed, F.lit(False))
    reason = F.when(F.col("passport_1_expiration_date").isNull() & F.col("passport_2_expiration_date").isNull(),
                    "no_passport").otherwise("expires_too_soon")
    return (trips.join(passports, "traveler_id", "inner").where(~valid)
            .select("air_id", "traveler_id", "client_id", "departure_date", "passport_1_expiration_date",
                    "passport_2_expiration_date", reason.alias("reason")))


def _status_is(c: str, value: str):
    return F.lower(F.rtrim(F.col(c))) == F.lit(value.lower())


def expiring_credits(credits: DataFrame, as_of, days: int) -> DataFrame:
    """Active credits expiring in [as_of, as_of + days]: count, amount and earliest expiry per
    client, traveler, airline and currency. Amounts are never added across currencies."""
    start = _d(as_of)
    return (credits.where(_status_is("status", ACTIVE)
                          & F.col("expiration_date").between(start, F.date_add(start, days)))
            .groupBy("client_id", "traveler_id", "airline", "currency")
            .agg(F.count(F.lit(1)).alias("credits"),
                 F.sum("amount").cast("decimal(20,2)").alias("total_amount"),
                 F.min("expiration_date").alias("earliest_expiration")))


def stale_active_credits(credits: DataFrame, as_of) -> DataFrame:
    """Credits still marked active whose expiration date is before ``as_of``."""
    start = _d(as_of)
    return (credits.where(_status_is("status", ACTIVE) & (F.col("expiration_date") < start))
            .select("credit_id", "client_id", "traveler_id", "airline", "amount", "currency", "expiration_date",
                    F.datediff(start, "expiration_date").alias("days_past")))


def balance_due(total="total_amount", paid="paid_amount"):
    """Total minus paid, exactly; negative when overpaid, null when either is null."""
    return (F.col(total) - F.col(paid)).cast("decimal(11,2)")


def invoice_balance(invoices: DataFrame) -> DataFrame:
    return invoices.select("invoice_id", "total_amount", "paid_amount", balance_due().alias("balance_due"))


def overdue_invoices(invoices: DataFrame, as_of, default_terms: int = 30) -> DataFrame:
    """Sent or Overdue invoices with a positive balance whose effective due date is before
    ``as_of``. A null due date falls due ``payment_terms`` days after the invoice date."""
    start = _d(as_of)
    due = F.coalesce(F.col("due_date"),
                     F.date_add("invoice_date", F.coalesce(F.col("payment_terms"), F.lit(default_terms))))
    status = F.lower(F.rtrim(F.col("status")))
    return (invoices
            .select("invoice_id", "client_id", "invoice_number", "currency", "status",
                    due.alias("effective_due_date"), balance_due().alias("balance_due"))
            .where(status.isin("sent", "overdue") & (F.col("balance_due") > 0)
                   & (F.col("effective_due_date") < start))
            .select("invoice_id", "client_id", "invoice_number", "currency", "effective_due_date", "balance_due",
                    F.datediff(start, "effective_due_date").alias("days_late")))


# Age buckets of outstanding invoices: (label, lowest days past due, highest or None).
AGING_BUCKETS = (("current", None, 0), ("1-30", 1, 30), ("31-60", 31, 60), ("61-90", 61, 90), ("90+", 91, None))


def invoice_aging(invoices: DataFrame, as_of, default_terms: int = 30) -> DataFrame:
    """Outstanding balance of Sent or Overdue invoices per client, currency and age bucket of
    days past the effective due date on ``as_of`` ('current' when not yet due). Balances are
    summed within a currency only."""
    start = _d(as_of)
    due = F.coalesce(F.col("due_date"),
                     F.date_add("invoice_date", F.coalesce(F.col("payment_terms"), F.lit(default_terms))))
    late = F.datediff(start, due)
    bucket = None
    for name, low, high in AGING_BUCKETS:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (late >= low)
        if high is not None:
            cond = cond & (late <= high)
        bucket = F.when(cond, name) if bucket is None else bucket.when(cond, name)
    status = F.lower(F.rtrim(F.col("status")))
    open_rows = (invoices.where(status.isin("sent", "overdue"))
                 .select("client_id", "currency", bucket.alias("bucket"), balance_due().alias("balance_due"))
                 .where((F.col("balance_due") > 0) & F.col("bucket").isNotNull()))
    return open_rows.groupBy("client_id", "currency", "bucket").agg(
        F.count(F.lit(1)).alias("invoices"), F.sum("balance_due").alias("balance_due"))


def stay_nights(hotel: DataFrame) -> DataFrame:
    """The generated night count of each stay; stays whose check-out is not after check-in are
    flagged, never rejected."""
    nights = F.datediff("check_out_date", "check_in_date")
    return hotel.select("hotel_id", "check_in_date", "check_out_date", nights.alias("number_of_nights"),
                        (nights > 0).alias("date_order_ok"))


def cross_client_travelers(frames: dict[str, DataFrame], travelers: DataFrame) -> DataFrame:
    """Bookings whose traveler belongs to another client than the booking."""
    rows = union_bookings(frames, ["booking_type", "booking_id", "client_id", "traveler_id"], kinds=STORED_KINDS,
                          where=lambda k: F.col("client_id").isNotNull() & F.col(k.traveler).isNotNull())
    owners = travelers.select("traveler_id", F.col("client_id").alias("traveler_client_id")) \
        .where(F.col("traveler_client_id").isNotNull())
    return (rows.join(owners, "traveler_id", "inner")
            .where(F.col("client_id") != F.col("traveler_client_id"))
            .select("booking_type", "booking_id", F.col("client_id").alias("booking_client_id"), "traveler_id",
                    "traveler_client_id"))


def unbilled_bookings(frames: dict[str, DataFrame], invoices: DataFrame) -> DataFrame:
    """Bookings with no invoice, an unknown invoice, or an invoice billed to another client.

    Bookings without an invoice id need no lookup and are kept out of the join: a null key
    would send all of them to one shuffle partition.
    """
    rows = union_bookings(frames, ["booking_type", "booking_id", "client_id", "invoice_id"], kinds=STORED_KINDS)
    missing = rows.where(F.col("invoice_id").isNull()).withColumn("reason", F.lit("no_invoice"))
    billed = invoices.select("invoice_id", F.col("client_id").alias("invoice_client_id"),
                             F.lit(True).alias("invoice_exists"))
    reason = (F.when(F.col("invoice_exists").isNull(), "unknown_invoice")
              .when(F.col("client_id").isNotNull() & F.col("invoice_client_id").isNotNull()
                    & (F.col("client_id") != F.col("invoice_client_id")), "other_client"))
    linked = (rows.where(F.col("invoice_id").isNotNull()).join(billed, "invoice_id", "left")
              .select("booking_type", "booking_id", "client_id", "invoice_id", reason.alias("reason"))
              .where(F.col("reason").isNotNull()))
    return missing.select("booking_type", "booking_id", "client_id", "invoice_id", "reason").unionByName(linked)


def credit_usage_links(credits: DataFrame, air: DataFrame, chauffeur: DataFrame, hotel: DataFrame) -> DataFrame:
    """Resolve each used credit's booking reference, which names no table, to every booking
    table holding that id; a link to an air ticket also says whether the traveler agrees."""
    used = credits.where(F.col("used_for_booking_id").isNotNull()) \
        .select("credit_id", "used_for_booking_id", F.col("traveler_id").alias("credit_traveler"))
    air_ids = air.select(F.col("air_id").alias("used_for_booking_id"), F.lit(True).alias("in_air"),
                         F.col("traveler_id").alias("air_traveler"))
    ride_ids = chauffeur.select(F.col("chauffeur_id").alias("used_for_booking_id"),
                                F.lit(True).alias("in_chauffeur"))
    stay_ids = hotel.select(F.col("hotel_id").alias("used_for_booking_id"), F.lit(True).alias("in_hotel"))
    linked = (used.join(air_ids, "used_for_booking_id", "left")
              .join(ride_ids, "used_for_booking_id", "left")
              .join(stay_ids, "used_for_booking_id", "left"))
    types = F.array_compact(F.array(F.when(F.col("in_air"), F.lit("Air")),
                                    F.when(F.col("in_chauffeur"), F.lit("Chauffeur")),
                                    F.when(F.col("in_hotel"), F.lit("Hotel"))))
    return linked.select(
        "credit_id", "used_for_booking_id", types.alias("matching_types"),
        (F.size(types) > 1).alias("ambiguous"),
        F.when(F.col("in_air"), F.col("air_traveler") == F.col("credit_traveler")).alias("same_traveler"),
    )


def monthly_booking_counts(frames: dict[str, DataFrame]) -> DataFrame:
    """Bookings and distinct travelers per client, month and booking type."""
    rows = union_bookings(frames, ["booking_type", "booking_id", "service_date", "client_id", "traveler_id"],
                          kinds=STORED_KINDS,
                          where=lambda k: F.col("client_id").isNotNull() & F.col(k.date).isNotNull())
    return (rows.groupBy("client_id", F.trunc("service_date", "month").alias("month"), "booking_type")
            .agg(F.countDistinct("booking_id").alias("bookings"),
                 F.countDistinct("traveler_id").alias("travelers")))


def traveler_itinerary(frames: dict[str, DataFrame]) -> DataFrame:
    """Every traveler's bookings as one numbered timeline (dates ascending, nulls last).

    Numbering is range-partitioned on (traveler, date, type, id), so a traveler with very
    many bookings is split across tasks instead of being numbered in one.
    """
    rows = union_bookings(frames, ["traveler_id", "booking_type", "booking_id", "service_date", "client_id"],
                          kinds=STORED_KINDS, where=lambda k: F.col(k.traveler).isNotNull())
    numbered = number_within(rows, ["traveler_id"], [F.col("service_date").asc_nulls_last(), "booking_type",
                                                     "booking_id"])
    return numbered.select("traveler_id", "seq", "booking_type", "booking_id", "service_date", "client_id")


def agent_booking_counts(frames: dict[str, DataFrame], users: DataFrame) -> DataFrame:
    """Bookings entered per booked_by user and UTC month of entry, per booking type."""
    from bookingflow.functions import utc_month
    rows = union_bookings(frames, ["booking_type", "booking_id", "booked_by", "created_at"], kinds=STORED_KINDS,
                          where=lambda k: F.col("booked_by").isNotNull())
    counts = (rows.groupBy("booked_by", utc_month("created_at").alias("month"), "booking_type")
              .agg(F.countDistinct("booking_id").alias("bookings")))
    names = agent_names(users).withColumnRenamed("user_id", "booked_by")
    return counts.join(names, "booked_by", "left").select("booked_by", "agent_name", "month", "booking_type",
                                                          "bookings")


def ranked_top(counts: DataFrame, count_col: str, top: int) -> DataFrame:
    """Rows of ``counts`` whose rank (1 + number of rows with a larger count) is at most
    ``top``, with that rank; ties at the boundary are all kept.

    The rank is computed over the distinct count values only (few, however many rows), and
    then joined back, so no window runs over the row-level data.
    """
    by_value = counts.groupBy(count_col).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy(F.col(count_col).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = by_value.select(count_col, (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("int").alias("rank"))
    return counts.join(ranks.where(F.col("rank") <= top), count_col, "inner")


def top_routes(segments: DataFrame, top: int = 20) -> DataFrame:
    """The busiest (departure_city, arrival_city) pairs over all flight segments, ties kept."""
    routes = (segments.where(F.col("departure_city").isNotNull() & F.col("arrival_city").isNotNull())
              .groupBy("departure_city", "arrival_city").agg(F.count(F.lit(1)).alias("segments")))
    return ranked_top(routes, "segments", top).select("departure_city", "arrival_city", "segments", "rank")


def approx_client_counts(clients: DataFrame, travelers: DataFrame, air: DataFrame, hotel: DataFrame,
                         precision: int = 14) -> DataFrame:
    """Estimated distinct travelers, air bookings and hotel stays per client (HyperLogLog sketches of
    2^``precision`` buckets, which stay small for small clients); no child rows give exactly 0."""
    def est(child, id_col, name):
        return (child.where(F.col("client_id").isNotNull()).groupBy("client_id")
                .agg(F.hll_sketch_estimate(F.hll_sketch_agg(id_col, precision)).alias(name))
                .withColumnRenamed("client_id", "cid"))
    out = clients.select("cid")
    for part in (est(travelers, "traveler_id", "approx_travelers"), est(air, "air_id", "approx_air_bookings"),
                 est(hotel, "hotel_id", "approx_hotel_bookings")):
        out = out.join(part, "cid", "left")
    return out.select("cid", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                               for c in ("approx_travelers", "approx_air_bookings", "approx_hotel_bookings")])


def approx_ticket_price_quantiles(air: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile ticket price per first-segment airline.

    ``percentile_approx`` keeps a mergeable sketch per group, so a dominant airline is
    summarised map-side instead of being gathered in one task; its rank error is at most
    1/accuracy of the group size.
    """
    q = F.percentile_approx("ticket_price", [0.5, 0.9, 0.99], accuracy)
    return (air.where(F.col("ticket_price").isNotNull())
            .groupBy(F.col("segment1_airline").alias("airline"))
            .agg(F.count("ticket_price").alias("tickets"), q.alias("_q"))
            .select("airline", "tickets", *[F.col("_q")[i].cast("decimal(10,2)").alias(n)
                                            for i, n in enumerate(("p50", "p90", "p99"))]))


def open_credit_balance(credits: DataFrame, as_of: str) -> DataFrame:
    """What is left in active, unexpired airline credits, per traveler, airline and currency."""
    unexpired = F.col("expiration_date").isNull() | (F.col("expiration_date") >= F.lit(as_of).cast("date"))
    return (credits.where((F.lower(F.rtrim("status")) == "active") & unexpired)
            .groupBy("traveler_id", F.upper(edge_trim("airline")).alias("airline"),
                     F.upper(edge_trim("currency")).alias("currency"))
            .agg(F.count(F.lit(1)).alias("credits"), F.sum("amount").cast("decimal(20,2)").alias("balance"),
                 F.min("expiration_date").alias("next_expiration")))


def double_booked_stays(stays: DataFrame) -> DataFrame:
    """Pairs of a traveler's hotel stays that share a night.

    Stays meet only in weeks that both cover, and a pair counts in the week of its first shared night, so
    a traveler with very many stays is spread over weeks and each pair appears once."""
    void = F.coalesce(F.lower(F.rtrim("status")).isin("cancelled", "no-show"), F.lit(False))
    counted = stays.where(F.col("traveler_id").isNotNull() & (F.col("check_out_date") > F.col("check_in_date")) & ~void)
    nights = counted.select("traveler_id", "hotel_id", F.unix_date("check_in_date").alias("start"),
                            F.unix_date("check_out_date").alias("end"))
    weeks = nights.withColumn("week", F.explode(F.sequence(F.floor(F.col("start") / 7), F.floor((F.col("end") - 1) / 7))))
    a = weeks.select("traveler_id", "week", *[F.col(c).alias(f"{c}_1") for c in ("hotel_id", "start", "end")])
    b = weeks.select("traveler_id", "week", *[F.col(c).alias(f"{c}_2") for c in ("hotel_id", "start", "end")])
    first, last = F.greatest("start_1", "start_2"), F.least("end_1", "end_2")
    return (a.join(b, ["traveler_id", "week"])
            .where((F.col("hotel_id_1") < F.col("hotel_id_2")) & (first < last) & (F.floor(first / 7) == F.col("week")))
            .select("traveler_id", "hotel_id_1", "hotel_id_2", F.date_from_unix_date(first).alias("first_shared_night"),
                    (last - first).cast("int").alias("shared_nights")))

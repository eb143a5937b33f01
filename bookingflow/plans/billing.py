"""Invoices: drafting them for unbilled bookings and loading arrived ones.

Both jobs write their results under a new folder and never change a stored table in place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookingflow.functions import edge_trim, fold
from bookingflow.model import spec_for
from bookingflow.operators.bookings import STORED_KINDS
from bookingflow.operators.checks import enum_violation_sql, union_all
from bookingflow.operators.ids import assign_ids, max_key
from bookingflow.sources.tables import append_table

#: Booking type -> status, price, currency and fee: a column of the booking, or of its client.
CHARGES = {
    "Air": ("ticket_status", "ticket_price", None, "tta_ticket_fee"),
    "Hotel": ("status", "gross_total", "currency", "hotel_bookings"),
    "Chauffeur": ("status", "quoted_rate", None, "chauffer_booking"),
}
VOID = ("voided", "refunded", "cancelled")
HOME_CURRENCY = "USD"


def _unbilled(df: DataFrame, status: str) -> DataFrame:
    void = F.coalesce(F.lower(F.rtrim(status)).isin(*VOID), F.lit(False))
    return df.where(F.col("invoice_id").isNull() & ~void)


def invoice_lines(bookings: dict[str, DataFrame], clients: DataFrame) -> DataFrame:
    """One line per unbilled booking and amount. Prices are in the booking's currency, fees in USD, so
    a stay abroad has lines on two invoices. ``first`` marks a booking's first line on an invoice."""
    terms = clients.select(F.col("cid").alias("client_id"), "net_terms", "hotel_bookings", "chauffer_booking")
    parts = []
    for tag, df in bookings.items():
        status, price, currency, fee = CHARGES[tag]
        own = F.upper(edge_trim(currency)) if currency else F.lit(HOME_CURRENCY)
        priced = _unbilled(df, status).where(F.col(price).isNotNull()).select(
            "client_id", F.lit(tag).alias("booking_type"), F.col(STORED_KINDS[tag].id).alias("booking_id"),
            F.when(own != "", own).otherwise(F.lit(HOME_CURRENCY)).alias("own"), F.col(price).alias("price"),
            *([F.col(fee).alias("fee")] if fee in df.columns else []))
        billed = priced.join(terms, "client_id")
        lines = F.array(
            F.struct(F.col("own").alias("currency"), F.lit("service").alias("kind"), F.col("price").alias("amount"),
                     F.lit(True).alias("first")),
            F.struct(F.lit(HOME_CURRENCY).alias("currency"), F.lit("fee").alias("kind"),
                     F.col("fee" if fee in df.columns else fee).cast("decimal(10,2)").alias("amount"),
                     (F.col("own") != HOME_CURRENCY).alias("first")))
        parts.append(billed.select("client_id", "net_terms", "booking_type", "booking_id", F.inline(lines)))
    return union_all(parts).where("amount is not null")


def draft_invoices(bookings: dict[str, DataFrame], clients: DataFrame, invoices: DataFrame | None, target: str,
                   invoice_date: str) -> DataFrame:
    """Draft one invoice per client and currency for all bookings without one.

    Writes under ``target``: ``invoices`` with new ids and unused numbers, ``invoice_lines``, each booking
    table with the id of the invoice that holds a booking's price, and ``_review``, the unbilled bookings
    that have no price. Returns the invoices."""
    spark = clients.sparkSession
    invoice_lines(bookings, clients).write.parquet(f"{target}/_lines")
    lines = spark.read.parquet(f"{target}/_lines")

    def total(kind: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("amount"))), F.lit(0)).cast("decimal(20,2)")

    day = F.lit(invoice_date).cast("date")
    drafts = lines.groupBy("client_id", "currency").agg(
        F.first("net_terms").alias("net_terms"), F.count_if("first").alias("bookings"),
        total("service").alias("services_total"), total("fee").alias("fees_total"))
    drafts = drafts.select("client_id", "currency", day.alias("invoice_date"),
                           F.date_add(day, F.coalesce("net_terms", F.lit(30))).alias("due_date"), "bookings",
                           "services_total", "fees_total",
                           (F.col("services_total") + F.col("fees_total")).cast("decimal(20,2)").alias("total_amount"))
    drafts.write.parquet(f"{target}/_drafts")
    highest, number = 0, 0
    if invoices is not None:
        highest = max_key(invoices, "invoice_id")
        digits = F.regexp_extract("invoice_number", r"([0-9]+)\s*$", 1).try_cast("bigint")
        number = max_key(invoices.select(digits.alias("number")), "number")
    number = F.lit(number - highest) + F.col("invoice_id")
    # A number wider than nine digits is written whole.
    numbered = assign_ids(spark.read.parquet(f"{target}/_drafts"), "invoice_id", highest).withColumns({
        "invoice_number": F.concat(F.lit("INV-"), F.lpad(number.cast("string"), F.greatest(
            F.lit(9), F.length(number.cast("string"))), F.lit("0"))),
        "status": F.lit("Draft")})
    numbered.write.parquet(f"{target}/invoices")
    written = spark.read.parquet(f"{target}/invoices")

    placed = lines.join(written.select("client_id", "currency", "invoice_id"), ["client_id", "currency"])
    placed.select("invoice_id", "booking_type", "booking_id", "kind", "amount").write.parquet(f"{target}/invoice_lines")
    services = (spark.read.parquet(f"{target}/invoice_lines").where("kind = 'service'")
                .select("booking_type", "booking_id", F.col("invoice_id").alias("_new")))
    review = []
    for tag, df in bookings.items():
        status, price, _, _ = CHARGES[tag]
        kind = STORED_KINDS[tag]
        own = services.where(F.col("booking_type") == tag).select(F.col("booking_id").alias(kind.id), "_new")
        (df.join(own, kind.id, "left").withColumn("invoice_id", F.coalesce("invoice_id", "_new"))
         .select(*df.columns).write.parquet(f"{target}/{kind.table}"))
        review.append(_unbilled(df, status).where(F.col(price).isNull())
                      .select(F.lit(tag).alias("booking_type"), F.col(kind.id).alias("booking_id"), "client_id"))
    union_all(review).write.parquet(f"{target}/_review")
    return written.select("client_id", "currency", "invoice_date", "due_date", "bookings", "services_total",
                          "fees_total", "total_amount")


def judge_invoices(incoming: DataFrame, stored: DataFrame, clients: DataFrame, users: DataFrame) -> DataFrame:
    """The incoming invoices with ``violations``, the sorted names of the rules each breaks. Numbers and
    enum values compare ignoring case, accents and trailing spaces."""
    spec = spec_for("invoices")
    number = fold("invoice_number")
    held = stored.select(number.alias("_number")).unionByName(incoming.select(number.alias("_number")))
    repeated = (held.where("_number is not null").groupBy("_number").count().where("count > 1")
                .select("_number", F.lit(True).alias("_repeated")))
    known_clients = clients.select(F.col("cid").alias("_cid"))
    known_users = users.select(F.col("id").alias("_user"))
    marked = (incoming.withColumn("_number", number).join(repeated, "_number", "left")
              .join(known_clients, F.col("client_id") == F.col("_cid"), "left")
              .join(known_users, F.col("agent_id") == F.col("_user"), "left"))
    missing = F.lit(False)
    for c in ("client_id", "invoice_number", "invoice_date", "total_amount"):
        missing = missing | F.col(c).isNull()
    rules = {
        "bad_payment_method": F.expr(enum_violation_sql("payment_method", spec.column("payment_method").domain)),
        "bad_status": F.expr(enum_violation_sql("status", spec.column("status").domain)),
        "missing_value": missing,
        "repeated_number": F.col("_repeated"),
        "unknown_agent": F.col("agent_id").isNotNull() & F.col("_user").isNull(),
        "unknown_client": F.col("client_id").isNotNull() & F.col("_cid").isNull(),
    }
    broken = F.array_compact(F.array(*[F.when(rules[name], F.lit(name)) for name in sorted(rules)]))
    return marked.select(*incoming.columns, broken.alias("violations"))


def load_invoices(incoming: DataFrame, stored: DataFrame, clients: DataFrame, users: DataFrame, target: str,
                  on_error: str = "fail") -> DataFrame:
    """Judge arrived invoices and append the accepted ones to ``target/invoices``.

    With ``on_error='fail'`` nothing is appended when any invoice is rejected; with ``'quarantine'`` the
    others are. Rejected invoices go to ``target/_quarantine`` with their violations in both cases."""
    if on_error not in ("fail", "quarantine"):
        raise ValueError("on_error must be 'fail' or 'quarantine'")
    judge_invoices(incoming, stored, clients, users).write.parquet(f"{target}/_judged")
    judged = incoming.sparkSession.read.parquet(f"{target}/_judged")
    accepted = F.size("violations") == 0
    rejected = append_table(judged.where(~accepted), f"{target}/_quarantine")
    if on_error == "quarantine" or not rejected:
        append_table(judged.where(accepted).drop("violations"), f"{target}/invoices")
    return judged.select("invoice_id", "client_id", "invoice_number", "violations", accepted.alias("accepted"))

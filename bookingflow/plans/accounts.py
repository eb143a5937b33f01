"""What clients owe and what the agency earns from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookingflow.functions import edge_trim, utc_month
from bookingflow.operators.checks import union_all
from bookingflow.operators.sequence import number_within

#: Lines of one account whose balances one task adds up.
STRETCH = 50_000


def _status_is(column: str, *statuses: str) -> Column:
    """Whether a status is one of these, ignoring case and trailing spaces; false for null."""
    return F.coalesce(F.lower(F.rtrim(F.col(column))).isin(*statuses), F.lit(False))


def client_earnings(air: DataFrame, hotel: DataFrame, rides: DataFrame, clients: DataFrame) -> DataFrame:
    """Bookings, service fees and commissions per client and month of booking. Bookings are summed per client
    and month before they meet the clients' fees, so a client with very many of them is a few rows in the join."""
    def monthly(df: DataFrame, status: str, kind: str, fee: Column, commission: Column) -> DataFrame:
        return (df.where(F.col("created_at").isNotNull() & ~_status_is(status, "voided", "refunded", "cancelled"))
                .groupBy("client_id", utc_month("created_at").alias("month"))
                .agg(F.lit(kind).alias("kind"), F.count(F.lit(1)).alias("n"), F.sum(fee).cast("decimal(20,2)").alias("fee"),
                     F.sum(commission).cast("decimal(20,2)").alias("commission")))

    none = F.lit(None).cast("decimal(10,2)")
    bookings = union_all([monthly(air, "ticket_status", "air", F.col("tta_ticket_fee"), F.col("tta_commission")),
                          monthly(hotel, "status", "hotel", none, none), monthly(rides, "status", "ride", none, none)])
    rates = clients.select(F.col("cid").alias("client_id"), "hotel_bookings", "chauffer_booking")
    zero = F.lit(0).cast("decimal(20,2)")
    fixed = F.when(F.col("kind") == "hotel", F.col("hotel_bookings")).when(F.col("kind") == "ride", F.col("chauffer_booking"))
    fee = F.coalesce("fee", (fixed * F.col("n")).cast("decimal(20,2)"), zero)
    summed = bookings.join(rates, "client_id").groupBy("client_id", "month").agg(
        F.sum("n").alias("bookings"), F.sum(fee).cast("decimal(20,2)").alias("fees"),
        F.sum(F.coalesce("commission", zero)).cast("decimal(20,2)").alias("commissions"))
    return summed.withColumn("earnings", (F.col("fees") + F.col("commissions")).cast("decimal(20,2)"))


def client_statements(invoices: DataFrame) -> DataFrame:
    """Every client's invoices and payments per currency, numbered in date order, with the balance after each.
    Long accounts are cut into stretches: each is added up by itself, from the sum of those before it."""
    currency = F.upper(edge_trim("currency"))
    line = "struct<line_type:string,line_date:date,amount:decimal(10,2)>"
    invoice = F.when(F.col("total_amount").isNotNull(), F.struct(F.lit("invoice"), "invoice_date", "total_amount").cast(line))
    payment = F.when(F.col("paid_amount") != 0, F.struct(
        F.lit("payment"), F.coalesce("payment_date", "invoice_date"), -F.col("paid_amount")).cast(line))
    lines = (invoices.where(F.col("client_id").isNotNull() & ~_status_is("status", "draft", "cancelled"))
             .select("client_id", F.when(currency != "", currency).otherwise("USD").alias("currency"), "invoice_id",
                     F.inline(F.array_compact(F.array(invoice, payment)))))
    account = ["client_id", "currency"]
    numbered = number_within(lines, account, ["line_date", "line_type", "invoice_id"]).withColumn(
        "stretch", F.floor((F.col("seq") - 1) / STRETCH))
    earlier = Window.partitionBy(*account).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    before = (numbered.groupBy(*account, "stretch").agg(F.sum("amount").alias("sum"))
              .select(*account, "stretch", F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("before")))
    inside = Window.partitionBy(*account, "stretch").orderBy("seq")
    return (numbered.withColumn("so_far", F.sum("amount").over(inside)).join(before, [*account, "stretch"])
            .select(*account, "seq", "line_type", "invoice_id", "line_date", "amount",
                    (F.col("before") + F.col("so_far")).cast("decimal(20,2)").alias("balance")))

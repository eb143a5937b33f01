"""One store of all bookings, laid out so that each usual search reads a small part of it.

Every booking is kept once in the order of a space-filling curve over client, traveler and service
date, and once more for each of its reference numbers, in their order. A file then spans few clients,
few travelers and few weeks, or a short run of reference numbers, and Parquet's statistics let a
search skip the others. Both copies are written by one Spark job, so a stopped addition leaves
nothing behind, and an addition writes new files only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookingflow.operators.bookings import union_bookings
from bookingflow.session import read_if_exists

FIELDS = ("booking_type", "booking_id", "client_id", "traveler_id", "service_date", "refs")
KEY = ["booking_type", "booking_id"]
STORED = ("booking_type string, booking_id bigint, client_id bigint, traveler_id bigint, service_date date, "
          "refs array<string>, ref string, sorted_by string")

# Bits of the curve for each of client, traveler and date.
BITS = 6


def searchable_bookings(frames: dict[str, DataFrame]) -> DataFrame:
    """One row per booking, any status: type, id, client, traveler, service date and reference numbers."""
    return union_bookings(frames, FIELDS)


def _curve(rows: DataFrame) -> Column:
    """A booking's place on the curve: the bits of its traveler's, date's and client's cells in turn. Cells lie
    between percentiles, so each holds about as many bookings, however uneven the values; null comes first."""
    values = [F.col("traveler_id"), F.unix_date("service_date").cast("bigint"), F.col("client_id")]
    steps = [k / 2**BITS for k in range(1, 2**BITS)]
    bounds = rows.select(*[F.percentile_approx(v, steps, 10_000) for v in values]).first()
    cells = [_number_below(bound or [], value) for value, bound in zip(values, bounds)]
    return reduce(Column.__add__, [F.shiftleft(F.getbit(cell, F.lit(b)).cast("bigint"), 3 * b + axis)
                                   for axis, cell in enumerate(cells) for b in range(BITS)])


def _number_below(bounds: list[int], value: Column) -> Column:
    return F.size(F.filter(F.array(*map(F.lit, bounds)).cast("array<bigint>"), lambda bound: bound < value))


def add_bookings(rows: DataFrame, path: str, files: int | None = None) -> None:
    """Add the bookings that the store at ``path`` lacks, creating it where there is none. A booking is known by its
    type and id, so repeating an addition changes nothing. ``files`` sets how many are written at most;
    otherwise the session's shuffle settings do."""
    stored = read_if_exists(rows.sparkSession, path)
    if stored is not None:
        known = stored.where("sorted_by = 'place'").select(KEY).join(rows.select(KEY), KEY, "left_semi")
        rows = rows.join(known, KEY, "left_anti")
    placed = rows.withColumn("curve", _curve(rows))
    by_place = placed.withColumns({"ref": F.lit(None).cast("string"), "sorted_by": F.lit("place")})
    by_ref = placed.withColumn("ref", F.explode("refs")).withColumn("sorted_by", F.lit("reference"))
    order = ["sorted_by", "ref", "curve", *KEY]
    both = by_place.unionByName(by_ref)
    dealt = both.repartitionByRange(files, *order) if files else both.repartitionByRange(*order)
    dealt.sortWithinPartitions(*order).drop("curve").write.mode("append").partitionBy("sorted_by").parquet(path)


def find_bookings(spark: SparkSession, path: str, client_id: int | None = None, traveler_id: int | None = None,
                  start=None, end=None, refs: list[str] | None = None) -> DataFrame:
    """Bookings of a client, of a traveler, in a date range (both ends included) or with any of some reference
    numbers, matched exactly; filters given together must all hold, and null matches none."""
    rows = spark.read.schema(STORED).parquet(path)
    if refs is None:
        rows = rows.where("sorted_by = 'place'")
    else:
        # A booking with several of the numbers is taken from its copy under the first of them.
        wanted = F.array(*[F.lit(r) for r in refs]).cast("array<string>")
        rows = rows.where((F.col("sorted_by") == "reference") & F.col("ref").isin(refs)
                          & (F.col("ref") == F.get(F.array_intersect("refs", wanted), F.lit(0))))
    for column, value in (("client_id", client_id), ("traveler_id", traveler_id)):
        if value is not None:
            rows = rows.where(F.col(column) == value)
    if start is not None:
        rows = rows.where(F.col("service_date") >= F.lit(start).cast("date"))
    if end is not None:
        rows = rows.where(F.col("service_date") <= F.lit(end).cast("date"))
    return rows.select(*FIELDS)

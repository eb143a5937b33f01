"""One tagged shape for unlike booking tables.

Each booking table keeps its own key, date and traveler column. ``union_bookings``
projects every table to the same named fields, tags the rows with the booking
type and keeps duplicates; ids are unique only together with the tag.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookingflow.functions import edge_trim, label


@dataclass(frozen=True)
class BookingKind:
    tag: str
    table: str
    id: str
    date: str
    traveler: str | None
    details: Callable[[], Column] | None = None
    confirmation: str | None = None


# The booking tables of the stored dump and how each maps onto the common shape.
STORED_KINDS: dict[str, BookingKind] = {
    "Air": BookingKind("Air", "air_tickets", "air_id", "departure_date", "traveler_id",
                       lambda: label(["segment1_departure_city", "segment1_arrival_city"], " → "),
                       "airline_confirmation"),
    "Hotel": BookingKind("Hotel", "hotel_stays", "hotel_id", "check_in_date", "traveler_id",
                         lambda: F.col("hotel_name"), "confirmation_number"),
    "Chauffeur": BookingKind("Chauffeur", "chauffeur_rides", "chauffeur_id", "date", "primary_traveler_id",
                             lambda: label(["movement_type", "vehicle_type"], " - "), "confirmation_number"),
}

# The remaining booking tables of the model, searched when a dump holds them.
MODEL_KINDS: dict[str, BookingKind] = {
    "Hotel Group": BookingKind("Hotel Group", "hotel_group_bookings", "group_hotel_id", "check_in_date", None,
                               lambda: F.col("hotel_name"), "confirmation_number"),
    "Rental Car": BookingKind("Rental Car", "rental_car_bookings", "rental_car_id", "pickup_date", "traveler_id",
                              lambda: F.col("rental_company"), "confirmation_number"),
    "Greeter": BookingKind("Greeter", "airport_greeter_bookings", "id", "date", "primary_traveler_id",
                           lambda: F.col("greeter_type"), None),
    "Other": BookingKind("Other", "other_bookings", "other_booking_id", "service_date", "traveler_id",
                         lambda: F.col("service_name"), None),
}

# Reference-number columns of each booking table.
REFERENCE_COLUMNS = {
    "Air": ("airline_confirmation", "gds_pnr", "ticket_number"),
    "Hotel": ("confirmation_number", "gds_pnr"),
    "Chauffeur": ("confirmation_number",),
    "Hotel Group": ("confirmation_number",),
    "Rental Car": ("confirmation_number",),
}


def reference_numbers(kind: BookingKind) -> Column:
    """A booking's distinct reference numbers in code point order, without edge white space; empty ones are left out."""
    cells = [F.nullif(edge_trim(c), F.lit("")) for c in REFERENCE_COLUMNS.get(kind.tag, ())]
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*cells).cast("array<string>"))))


# Field name -> how to read it from one booking table.
_FIELDS: dict[str, Callable[[BookingKind, DataFrame], Column]] = {
    "booking_type": lambda k, df: F.lit(k.tag),
    "booking_id": lambda k, df: F.col(k.id).cast("bigint"),
    "service_date": lambda k, df: F.col(k.date),
    "client_id": lambda k, df: F.col("client_id"),
    "traveler_id": lambda k, df: F.col(k.traveler).cast("bigint") if k.traveler else F.lit(None).cast("bigint"),
    "agent_id": lambda k, df: F.col("agent_id") if "agent_id" in df.columns else F.lit(None).cast("bigint"),
    "booked_by": lambda k, df: (F.col("booked_by").try_cast("bigint") if "booked_by" in df.columns
                                else F.lit(None).cast("bigint")),
    "created_at": lambda k, df: F.col("created_at"),
    "invoice_id": lambda k, df: F.col("invoice_id") if "invoice_id" in df.columns else F.lit(None).cast("bigint"),
    "details": lambda k, df: k.details() if k.details else F.lit(None).cast("string"),
    "refs": lambda k, df: reference_numbers(k),
    "confirmation": lambda k, df: F.col(k.confirmation) if k.confirmation else F.lit(None).cast("string"),
}


class _Present:
    """The column names of a frame, looked up once."""

    def __init__(self, columns):
        self.columns = set(columns)


def union_bookings(frames: dict[str, DataFrame], fields: Iterable[str],
                   kinds: dict[str, BookingKind] | None = None,
                   where: Callable[[BookingKind], Column] | None = None) -> DataFrame:
    """Project each booking table to ``fields`` and union them, tagged by booking type.

    ``where`` gives a per-table filter written against the table's own columns, so it is
    applied below the union and reaches each Parquet scan.
    """
    kinds = kinds or {**STORED_KINDS, **MODEL_KINDS}
    fields = list(fields)
    out = None
    for tag, df in frames.items():
        k = kinds[tag]
        if where is not None:
            df = df.where(where(k))
        present = _Present(df.columns)
        part = df.select([_FIELDS[f](k, present).alias(f) for f in fields])
        out = part if out is None else out.unionByName(part)
    return out


def stored_booking_frames(tables, tags: Iterable[str] = ("Air", "Hotel", "Chauffeur")) -> dict[str, DataFrame]:
    """The stored booking tables of a dump, keyed by booking type."""
    return {t: tables[STORED_KINDS[t].table] for t in tags}


def searched_booking_frames(tables) -> dict[str, DataFrame]:
    """The stored booking tables, and those of the model's other ones with reference numbers that the dump holds."""
    frames = stored_booking_frames(tables)
    for tag in ("Hotel Group", "Rental Car"):
        found = tables.get(MODEL_KINDS[tag].table)
        if found is not None:
            frames[tag] = found
    return frames


def service_date_in(start, end) -> Callable[[BookingKind], Column]:
    """Filter keeping rows whose service date lies in [start, end], both ends included."""
    return lambda k: F.col(k.date).between(F.lit(start).cast("date"), F.lit(end).cast("date"))

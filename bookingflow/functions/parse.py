"""Parsing export text into dates, clock times, amounts and flags.

Every parser uses Spark's ``try_`` functions, so text that does not parse
gives null instead of failing the job under ANSI mode. A pattern must match
the whole cell; ``yyyy`` refuses two-digit years, so ``3/7/25`` gives null
rather than a date in the wrong century.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bookingflow.functions.text import _c, edge_trim

# Accepted date layouts, month first: 3/7/2025, 2025-3-7, March 7, 2025, 7 Mar 2025.
DATE_FORMATS = ("M/d/yyyy", "yyyy-M-d", "MMMM d, yyyy", "d MMM yyyy")
# Date-and-time layouts whose time of day is dropped: 3/7/2025 13:02.
DATETIME_FORMATS = ("M/d/yyyy H:mm",)
# Accepted clock-time layouts: 9:05, 09:05:07, 9:05 PM.
TIME_FORMATS = ("H:mm", "H:mm:ss", "h:mm a")

# A plain decimal number, optionally signed, optionally with an exponent.
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_date(c, formats=DATE_FORMATS, datetime_formats=DATETIME_FORMATS) -> Column:
    """First format that reads the edge-trimmed text as a date; null when none does."""
    s = edge_trim(c)
    tries = [F.try_to_date(s, f) for f in formats]
    tries += [F.to_date(F.try_to_timestamp(s, F.lit(f))) for f in datetime_formats]
    return F.coalesce(*tries)


def clock_time(c, formats=TIME_FORMATS) -> Column:
    """A clock time as a timestamp of the epoch day, or null."""
    s = edge_trim(c)
    return F.coalesce(*[F.try_to_timestamp(s, F.lit(f)) for f in formats])


def parse_time(c, formats=TIME_FORMATS) -> Column:
    """Clock text in 12- or 24-hour form as ``HH:mm:ss``; other text gives null."""
    return F.date_format(clock_time(c, formats), "HH:mm:ss")


# Stored clock time: exactly HH:mm:ss with hours 00-23 and minutes and seconds 00-59.
CLOCK_TIME = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$" "(?!\n)"


def is_clock_time(c) -> Column:
    """Stored time text that is exactly ``HH:mm:ss`` with a valid hour, minute and second."""
    return _c(c).rlike(CLOCK_TIME)


def money_text(c) -> Column:
    """The cell with every ``$`` and ``,`` removed, edge-trimmed."""
    return edge_trim(F.translate(_c(c), "$,", ""))


def looks_numeric(c) -> Column:
    """True when the cleaned amount text is a number, whether or not it fits the column."""
    return money_text(c).rlike(NUMBER)


def parse_money(c, type_: str = "decimal(10,2)") -> Column:
    """Amount text as a decimal rounded half up; null for anything that is not a number
    and for a number too large for ``type_`` (see :func:`looks_numeric` to tell them apart)."""
    s = money_text(c)
    return F.when(s.rlike(NUMBER), s.try_cast(type_))


def parse_flag(c) -> Column:
    """True only when the lower-cased text is exactly ``true``; null gives false."""
    return F.lower(_c(c)).eqNullSafe(F.lit("true"))


#: SQL test of a text being one whole JSON value. Spark's parsers ignore what follows the first value; wrapped
#: in brackets and as an object's member, such text no longer parses or counts as more than one element.
STRICT_JSON = ("coalesce(json_array_length(concat('[', {0}, ']')) = 1 AND try_parse_json(concat('[', {0}, ']')) IS NOT NULL "
               "AND try_parse_json(concat('{{\"v\":', {0}, '}}')) IS NOT NULL, false)")


def valid_json(name: str) -> Column:
    """The named text column where it holds exactly one valid JSON value, else null."""
    return F.expr(f"CASE WHEN {STRICT_JSON.format(f'`{name}`')} THEN `{name}` END")

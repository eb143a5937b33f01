"""Text cleaning and labelling expressions.

Python's ``str.strip`` removes tabs, newlines and no-break spaces as well as
spaces, while Spark's ``trim`` removes only spaces; ``EDGE_WS`` matches every
Unicode white-space character at either end.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space.
EDGE_WS = r"(?U)^\s+|\s+$"

# Collation that compares text ignoring case, accents and trailing spaces.
FOLDED = "UNICODE_CI_AI_RTRIM"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def edge_trim(c) -> Column:
    """Remove white space of any kind from both ends."""
    return F.regexp_replace(_c(c), EDGE_WS, "")


def squeeze_spaces(c) -> Column:
    """Edge-trim and turn every inner run of white space into one space."""
    return F.regexp_replace(edge_trim(c), r"(?U)\s+", " ")


def normalize_name(c) -> Column:
    """Strip, then upper-case; white space only gives ''."""
    return F.upper(edge_trim(c))


def normalize_email(c) -> Column:
    """Lower-case, then strip; no validation."""
    return edge_trim(F.lower(_c(c)))


def normalize_code(c) -> Column:
    """Upper-case airline and airport codes, keeping white space."""
    return F.upper(_c(c))


def fold(c) -> Column:
    """Text compared ignoring case, accents and trailing spaces (leading spaces count)."""
    return F.collate(_c(c), FOLDED)


def ticketing_name(last, first, middle) -> Column:
    """``LAST/FIRST MIDDLE``; the space and middle name vanish together when middle is null,
    and the whole name is null when first or last is null."""
    return F.concat(F.upper(_c(last)), F.lit("/"), F.upper(_c(first)),
                    F.coalesce(F.concat(F.lit(" "), F.upper(_c(middle))), F.lit("")))


def user_full_name(first, middle, last) -> Column:
    """First, middle and last joined by spaces; a null middle leaves two spaces."""
    return F.concat(_c(first), F.lit(" "), F.coalesce(_c(middle), F.lit("")), F.lit(" "), _c(last))


def label(parts: Iterable, sep: str) -> Column:
    """Parts joined by ``sep``; any null part makes the label null."""
    cols = [_c(p) for p in parts]
    out = [cols[0]]
    for p in cols[1:]:
        out += [F.lit(sep), p]
    return F.concat(*out)


def enum_member(c, domain: Iterable[str]) -> Column:
    """The declared spelling of the domain member that ``c`` matches ignoring case and
    trailing spaces; null when it matches none (or is null)."""
    col = _c(c)
    expr = None
    for member in domain:
        hit = F.lower(F.rtrim(col)) == F.lit(member.lower())
        expr = F.when(hit, F.lit(member)) if expr is None else expr.when(hit, F.lit(member))
    return expr


def canonical_enum(c, domain: Iterable[str]) -> Column:
    """The declared spelling when ``c`` matches a member; otherwise ``c`` unchanged."""
    return F.coalesce(enum_member(c, domain), _c(c))


def _utc_days(ts) -> Column:
    return F.floor(F.unix_micros(_c(ts)) / F.lit(86_400_000_000))


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(_utc_days(ts).cast("int"))


def utc_month(ts) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def utc_hour(ts) -> Column:
    """Start of the UTC hour holding a timestamp."""
    hour = F.lit(3_600_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(_c(ts)) / hour) * hour)

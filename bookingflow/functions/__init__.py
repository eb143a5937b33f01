"""Column expressions that clean, parse and label values; all built-in Spark functions."""

from bookingflow.functions.parse import (
    DATE_FORMATS,
    TIME_FORMATS,
    clock_time,
    is_clock_time,
    looks_numeric,
    money_text,
    parse_date,
    parse_flag,
    parse_money,
    parse_time,
)
from bookingflow.functions.text import (
    EDGE_WS,
    canonical_enum,
    edge_trim,
    enum_member,
    fold,
    label,
    normalize_code,
    normalize_email,
    normalize_name,
    squeeze_spaces,
    ticketing_name,
    user_full_name,
    utc_date,
    utc_hour,
    utc_month,
)

__all__ = [
    "DATE_FORMATS", "TIME_FORMATS", "EDGE_WS", "canonical_enum", "clock_time", "edge_trim",
    "enum_member", "fold", "is_clock_time", "label", "looks_numeric", "money_text", "normalize_code",
    "normalize_email", "normalize_name", "parse_date", "parse_flag", "parse_money", "parse_time",
    "squeeze_spaces", "ticketing_name", "user_full_name", "utc_date", "utc_hour", "utc_month",
]

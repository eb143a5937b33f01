"""Comparing a Spark result with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ("agency_users", "client_accounts", "traveler_profiles", "air_tickets", "hotel_stays", "chauffeur_rides",
          "airline_credits", "client_invoices", "change_log", "traveler_export", "air_export", "other_export")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v == v.to_integral_value() else format(v, "f").rstrip("0").rstrip(".")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def rows_of_spark(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def rows_of_duck(con, sql):
    return sorted((tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same(spark_df, con, sql):
    cols = [d[0] for d in con.execute(sql).description]
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got, want = rows_of_spark(spark_df), rows_of_duck(con, sql)
    if got != want:
        g, w = Counter(got), Counter(want)
        missing, extra = list((w - g).elements())[:5], list((g - w).elements())[:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)}; missing {missing}; extra {extra}")

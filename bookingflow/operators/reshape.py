"""Repeating groups and JSON lists turned into long rows.

The model stores lists as numbered columns (four flight segments, nine
frequent-flyer pairs) or as JSON text. These operators unpivot them with
``inline`` over an array of structs, which stays inside whole-stage codegen and
needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookingflow.functions.parse import valid_json
from bookingflow.model import CLIENT_PROGRAMS

SEGMENT_FIELDS = ("airline", "flight_number", "departure_city", "departure_time", "arrival_city", "arrival_time")


def flight_segments(air: DataFrame, segments: int = 4) -> DataFrame:
    """One row per flight segment with any non-null field, keeping its position."""
    structs = [
        F.struct(F.lit(n).alias("segment"), *[F.col(f"segment{n}_{f}").alias(f) for f in SEGMENT_FIELDS])
        for n in range(1, segments + 1)
    ]
    filled = F.greatest(*[F.col(f).isNotNull() for f in SEGMENT_FIELDS])
    return (air.select("air_id", "departure_date", F.inline(F.array(*structs)))
            .where(filled)
            .select("air_id", "segment", "departure_date", *SEGMENT_FIELDS))


# Traveler loyalty groups: (group, label column pattern, value column pattern, slots).
TRAVELER_GROUPS = (
    ("air", "ff{n}_airline", "ff{n}_number", 9),
    ("hotel", "hh{n}_brand", "hh{n}_number", 7),
    ("rail", "rail{n}_brand", "rail{n}_number", 1),
    ("car", "car{n}_brand", "car{n}_number", 5),
)
# Client team-role columns present in the stored dump, as slots 1 to 6.
CLIENT_TEAM_SLOTS = ("lead_agent_1", "lead_agent_2", "assigned_agent_1", "assigned_agent_2", "coordinator_1",
                     "finance_1")


def _slots(owner: str, id_col: str, df: DataFrame, entries) -> DataFrame:
    """entries: (group, slot, label expr, value expr). The label of a client's slot is its column name, so only
    the value tells whether it is filled."""
    structs = [F.struct(F.lit(g).alias("program_group"), F.lit(s).alias("slot"), lab.cast("string").alias("label"),
                        val.cast("string").alias("value")) for g, s, lab, val in entries]
    return (df.select(F.lit(owner).alias("owner"), F.col(id_col).alias("owner_id"), F.inline(F.array(*structs)))
            .where(F.col("value").isNotNull() | (F.col("label").isNotNull() & F.lit(owner == "traveler"))))


def traveler_profile_slots(travelers: DataFrame) -> DataFrame:
    """One row per filled loyalty slot of each traveler."""
    entries = [(g, n, F.col(lab.format(n=n)), F.col(val.format(n=n)))
               for g, lab, val, count in TRAVELER_GROUPS for n in range(1, count + 1)]
    return _slots("traveler", "traveler_id", travelers, entries)


def client_profile_slots(clients: DataFrame, team=CLIENT_TEAM_SLOTS, programs=None) -> DataFrame:
    """One row per team role (label the column name, value the user id as text) and per
    corporate airline program (label the column name, value the account number) that is filled."""
    programs = programs or [c for c in CLIENT_PROGRAMS if c in clients.columns]
    entries = [("team", i, F.lit(c), F.col(c)) for i, c in enumerate(team, 1)]
    entries += [("corporate_program", i, F.lit(c), F.col(c)) for i, c in enumerate(programs, 1)]
    return _slots("client", "cid", clients, entries)


def unpivot_profile_groups(travelers: DataFrame, clients: DataFrame) -> DataFrame:
    return traveler_profile_slots(travelers).unionByName(client_profile_slots(clients))


def json_id_list(name: str):
    """A JSON array text column read as a list of ids: integer elements and strings holding decimal
    integers count, anything else is skipped; null or invalid JSON gives an empty list."""
    ints = F.filter(json_text_list(name), lambda x: x.rlike(r"^-?[0-9]+$"))
    return F.transform(ints, lambda x: x.try_cast("bigint"))


def json_integers(name: str):
    """The unquoted integers of a JSON array text column; null or invalid JSON gives an empty list."""
    items = F.try_variant_get(F.try_parse_json(valid_json(name)), "$", "array<variant>")
    ints = F.filter(items, lambda x: F.schema_of_variant(x) == "BIGINT")
    return F.coalesce(F.transform(ints, lambda x: x.cast("bigint")), F.array().cast("array<bigint>"))


def json_text_list(name: str):
    """A JSON array text column read as a list of non-null element texts; null or invalid gives []."""
    items = F.coalesce(F.from_json(valid_json(name), "array<string>"), F.array().cast("array<string>"))
    return F.filter(items, lambda x: x.isNotNull())


def explode_json_lists(df: DataFrame, id_col: str, list_col: str, primary_col: str | None = None,
                       element: str = "traveler_id", ids: bool = True) -> DataFrame:
    """One row per distinct (row, element) among the primary element (when not null) and the
    elements of the row's JSON list, flagged when it is the primary one.

    With ``ids`` the elements are ids (integers, or strings holding decimal integers; others
    are skipped); without, they are the element texts, such as e-mail recipients."""
    items = json_id_list(list_col) if ids else json_text_list(list_col)
    if primary_col:
        primary = F.col(primary_col).cast("bigint" if ids else "string")
        items = F.concat(F.array(primary), items)
    members = F.array_distinct(F.filter(items, lambda x: x.isNotNull()))
    out = df.select(id_col, *([primary_col] if primary_col else []), F.explode(members).alias(element))
    flag = (F.col(element) == F.col(primary_col)) if primary_col else F.lit(False)
    return out.select(id_col, element, F.coalesce(flag, F.lit(False)).alias("is_primary"))

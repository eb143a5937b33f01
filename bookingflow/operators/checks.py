"""The model's integrity rules, checked over whole tables.

Parquet enforces none of the constraints the model declares, so each rule is a
job that returns its violations in one shape:
``(table_name, row_key, rule, column_name, value)``, where ``row_key`` is the
row's first column and ``value`` the stored value as text (null for card
numbers and security codes). Row-local rules (null, enum, length, time, JSON)
are one pass over the table; for uniqueness and references, bits of the ids rule
out nearly all rows before any is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookingflow.functions import fold
from bookingflow.functions.text import FOLDED
from bookingflow.functions.parse import CLOCK_TIME, STRICT_JSON
from bookingflow.model import CHECKED_TABLES, STORED_NAME, spec_for
from bookingflow.session import ensure_checkpoint_dir

VIOLATION_COLUMNS = ("table_name", "row_key", "rule", "column_name", "value")

# Ids that one bitmap covers, its size, and the most that bitmaps may take in every executor's memory.
BITMAP_IDS, BITMAP_BYTES, MOST_BITMAP_BYTES = 32_768, 4_096, 128 * 2**20

# The most id ranges holding a repeated id that are sent to every executor.
MOST_CROWDED = 1_000_000


def _q(name: str) -> str:
    return f"`{name}`"


def _s(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _value_sql(table_name: str, column: str) -> str:
    spec = spec_for(table_name)
    try:
        sensitive = spec.column(column).sensitive
    except KeyError:
        sensitive = False
    return "CAST(NULL AS STRING)" if sensitive else f"CAST({_q(column)} AS STRING)"


def enum_violation_sql(column: str, domain) -> str:
    """SQL: a non-null value matching no domain member ignoring case, accents and trailing
    spaces."""
    members = ", ".join(_s(m) for m in domain)
    return f"({_q(column)} IS NOT NULL AND NOT (collate({_q(column)}, '{FOLDED}') IN ({members})))"


def rule_conditions(table_name: str, present, rules=("not_null", "enum", "length", "time", "json")):
    """(condition SQL, rule, column) for every row-local rule of the table's columns present."""
    spec = spec_for(table_name)
    out = []
    for c in spec.columns:
        if c.name not in present or c.kind == "key":
            continue
        q = _q(c.name)
        if "not_null" in rules and c.required:
            out.append((f"{q} IS NULL", "not_null", c.name))
        if "enum" in rules and c.kind == "enum":
            out.append((enum_violation_sql(c.name, c.domain), "enum", c.name))
        if "length" in rules and c.length is not None and c.type == "string":
            out.append((f"length({q}) > {c.length}", "length", c.name))
        if "time" in rules and c.kind == "time":
            out.append((f"({q} IS NOT NULL AND NOT {q} RLIKE {_s(CLOCK_TIME)})", "time", c.name))
        if "json" in rules and (c.kind == "json" or c.json_text):
            out.append((f"({q} IS NOT NULL AND NOT {STRICT_JSON.format(q)})", "json", c.name))
    return out


def _row_violations(df: DataFrame, table_name: str, rules) -> DataFrame:
    """One pass over the table: every rule is a condition in one array expression, whose
    non-null entries are exploded into violation rows."""
    cols = df.columns
    key = spec_for(table_name).key if spec_for(table_name).key in cols else cols[0]
    conds = rule_conditions(table_name, set(cols), rules)
    if not conds:
        return df.sparkSession.createDataFrame(
            [], "table_name string, row_key bigint, rule string, column_name string, value string")
    structs = ", ".join(
        f"CASE WHEN {cond} THEN named_struct('rule', {_s(rule)}, 'column_name', {_s(col)}, 'value', "
        f"{'CAST(NULL AS STRING)' if rule == 'not_null' else _value_sql(table_name, col)}) END"
        for cond, rule, col in conds)
    return (df.select(F.lit(table_name).alias("table_name"), F.col(key).cast("bigint").alias("row_key"),
                      F.inline(F.expr(f"array_compact(array({structs}))")))
            .select(*VIOLATION_COLUMNS))


def check_not_null(df: DataFrame, table_name: str) -> DataFrame:
    """Nulls in the required columns; an empty or blank string passes."""
    return _row_violations(df, table_name, ("not_null",))


def check_enums(df: DataFrame, table_name: str) -> DataFrame:
    """Values outside their declared domain, matching ignoring case, accents and trailing
    spaces (leading spaces count); null passes."""
    return _row_violations(df, table_name, ("enum",))


def check_types(df: DataFrame, table_name: str) -> DataFrame:
    """Text longer than its declared length (in characters), stored clock times that are not
    ``HH:mm:ss``, and JSON columns that do not parse."""
    return _row_violations(df, table_name, ("length", "time", "json"))


def unique_columns(table_name: str, df: DataFrame) -> list[str]:
    spec = spec_for(table_name)
    return [c for c in (spec.key, *spec.unique) if c in df.columns]


def crowded_id_ranges(frames: dict[str, DataFrame]) -> DataFrame:
    """(table_name, id_range) of the runs of 64 ids in which some id of the table occurs twice. A run is counted
    as its rows and as one bit for each id present, so where ids are stored in order, what is shuffled is a
    small part of them; a run with as many bits as rows holds no repeated id."""
    runs = []
    for name, df in frames.items():
        key = F.col(spec_for(name).key).cast("bigint")
        runs.append(df.select(F.lit(name).alias("table_name"), id_range(key).alias("id_range"),
                              F.expr(f"shiftleft(1L, CAST({_q(spec_for(name).key)} & 63 AS INT))").alias("bit"))
                    .where("id_range is not null"))
    counted = union_all(runs).groupBy("table_name", "id_range").agg(
        F.count(F.lit(1)).alias("rows"), F.bit_count(F.bit_or("bit")).alias("ids"))
    return counted.where("rows > ids").select("table_name", "id_range")


def id_range(key: Column) -> Column:
    """The run of 64 ids that an id lies in."""
    return F.shiftright(key, 6)


def check_unique_tables(frames: dict[str, DataFrame]) -> DataFrame:
    """``check_unique`` of whole tables. Runs of ids without a repeated one are found first and written, so that
    only rows of the other runs are grouped by id."""
    ensure_checkpoint_dir(next(iter(frames.values())).sparkSession)
    crowded = crowded_id_ranges(frames).checkpoint()
    few = crowded.count() <= MOST_CROWDED
    parts = []
    for name, df in frames.items():
        own = crowded.where(F.col("table_name") == name).select("id_range")
        parts.append(check_unique(df, name, crowded=F.broadcast(own) if few else own))
    return union_all(parts)


def check_unique(df: DataFrame, table_name: str, existing: DataFrame | None = None,
                 crowded: DataFrame | None = None) -> DataFrame:
    """Rows sharing a value of a unique column with another row, with the group size.

    With ``crowded``, the ``id_range`` of every repeated id of the table, the key is checked there only. Text compares ignoring case, accents and trailing spaces; null never equals anything.
    With ``existing``, stored rows also count as holders of a value, so a new row that
    repeats a stored one is reported. Values are counted by a grouped aggregation and only
    the repeated ones are joined back, so a hot value is never gathered with its rows.
    """
    key = spec_for(table_name).key
    types = dict(df.dtypes)
    out = None
    for c in unique_columns(table_name, df):
        is_text = types[c] == "string"
        k = fold(c) if is_text else F.col(c)
        rows = df.select(F.col(key).cast("bigint").alias("row_key"), F.col(c).cast("string").alias("value"),
                         k.alias("_k"), F.lit(1).alias("_batch")).where(F.col("_k").isNotNull())
        if crowded is not None and c == key:
            rows = rows.join(crowded, id_range(F.col("_k").cast("bigint")) == crowded["id_range"], "left_semi")
        holders = rows.select("_k", "_batch")
        if existing is not None and c in existing.columns:
            old = existing.select((fold(c) if is_text else F.col(c)).alias("_k"), F.lit(0).alias("_batch"))
            holders = holders.unionByName(old.where(F.col("_k").isNotNull()))
        repeated = (holders.groupBy("_k").agg(F.count(F.lit(1)).alias("duplicates"))
                    .where(F.col("duplicates") > 1))
        part = rows.join(repeated, "_k", "inner").select(
            F.lit(table_name).alias("table_name"), "row_key", F.lit("unique").alias("rule"),
            F.lit(c).alias("column_name"), "value", "duplicates")
        out = part if out is None else out.unionByName(part)
    return out


def _references(tables, include_invoices: bool) -> list[tuple[str, str, str, str]]:
    """(child table, column, parent stored table, rule) for every reference to check."""
    refs = []
    for name in CHECKED_TABLES:
        present = set(tables[name].columns)
        spec = spec_for(name)
        for c in spec.columns:
            if c.ref and c.name in present:
                refs.append((name, c.name, STORED_NAME[c.ref], "foreign_key"))
        if include_invoices:
            for col, parent in spec.undeclared_refs:
                if col in present:
                    refs.append((name, col, STORED_NAME[parent], "undeclared_reference"))
    return refs


def _reference_rows(tables, include_invoices: bool) -> DataFrame:
    """Every non-null reference of every checked table as one long table:
    (table_name, row_key, rule, column_name, parent, ref), one scan per child table."""
    by_child: dict[str, list[tuple[str, str, str]]] = {}
    for child, col, parent, rule in _references(tables, include_invoices):
        by_child.setdefault(child, []).append((col, parent, rule))
    return union_all([_referring_rows(tables[child], child, refs) for child, refs in by_child.items()])


def _referring_rows(df: DataFrame, child: str, refs: list[tuple[str, str, str]]) -> DataFrame:
    """The non-null references of one table, unpivoted; ``refs`` lists (column, parent, rule)."""
    entries = ", ".join(
        f"named_struct('rule', {_s(rule)}, 'column_name', {_s(col)}, 'parent', {_s(parent)}, "
        f"'ref', CAST({_q(col)} AS BIGINT))" for col, parent, rule in refs)
    return df.select(
        F.lit(child).alias("table_name"), F.col(spec_for(child).key).cast("bigint").alias("row_key"),
        F.inline(F.expr(f"array({entries})"))).where(F.col("ref").isNotNull())


def _parent_keys(parents: dict[str, DataFrame]) -> DataFrame:
    return union_all([df.select(F.lit(p).alias("parent"), F.col(spec_for(p).key).cast("bigint").alias("ref"))
                      for p, df in parents.items()]).where(F.col("ref").isNotNull())


def key_bitmaps(parents: dict[str, DataFrame]) -> DataFrame | None:
    """Which ids the parent tables hold, one bit each: (parent, run, held). None where the ids lie so far apart
    that the bitmaps could take more than MOST_BITMAP_BYTES; their spans alone tell."""
    keys = _parent_keys(parents)
    spans = keys.groupBy("parent").agg(F.min("ref").alias("low"), F.max("ref").alias("high")).collect()
    if sum((r["high"] - r["low"]) // BITMAP_IDS + 2 for r in spans) * BITMAP_BYTES > MOST_BITMAP_BYTES:
        return None
    return (keys.groupBy("parent", F.bitmap_bucket_number("ref").alias("run"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("ref")).alias("held")))


def _unheld_rows(refs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """The referring rows whose id has no bit. They are tested where they are read, so none is shuffled."""
    place = F.bitmap_bit_position("ref")
    byte = F.conv(F.hex(F.substring("held", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    held = F.getbit(byte, (place % 8).cast("int")) == 1
    return (refs.withColumn("run", F.bitmap_bucket_number("ref")).join(F.broadcast(bitmaps), ["parent", "run"], "left")
            .where(~F.coalesce(held, F.lit(False)))
            .select("table_name", "row_key", "rule", "column_name", F.col("ref").cast("string").alias("value")))


def _orphan_rows(refs: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """The referring rows whose parent key does not exist. The distinct values are compared with the
    parents' keys, and only the orphan values, which are few, are joined back."""
    orphans = refs.select("parent", "ref").distinct().join(_parent_keys(parents), ["parent", "ref"], "left_anti")
    return refs.join(orphans, ["parent", "ref"], "inner").select(
        "table_name", "row_key", "rule", "column_name", F.col("ref").cast("string").alias("value"))


def union_all(parts: list[DataFrame]) -> DataFrame:
    """Union frames of one shape by name, pairwise, so the plan is a shallow tree."""
    while len(parts) > 1:
        parts = [parts[i].unionByName(parts[i + 1]) if i + 1 < len(parts) else parts[i]
                 for i in range(0, len(parts), 2)]
    return parts[0]


def check_foreign_keys(tables, include_invoices: bool = False) -> DataFrame:
    """References to a parent key that does not exist; a null reference passes.

    All references are unpivoted into one long table, one scan per child table, and looked up in bitmaps of
    the parents' ids. Only where these would be too large are references and ids shuffled and compared.
    """
    parents = {p: tables[p] for p in sorted({p for _, _, p, _ in _references(tables, include_invoices)})}
    refs, bitmaps = _reference_rows(tables, include_invoices), key_bitmaps(parents)
    return _orphan_rows(refs, parents) if bitmaps is None else _unheld_rows(refs, bitmaps)


def all_violations(tables, names: Iterable[str] = CHECKED_TABLES, include_invoices: bool = True) -> DataFrame:
    """Every integrity violation of every stored table, in the common shape: one pass per
    table for the row-local rules, one pass over the unique columns, one reference job."""
    frames = {name: tables[name] for name in names}
    parts = [check_foreign_keys(tables, include_invoices), check_unique_tables(frames).drop("duplicates")]
    for name, df in frames.items():
        parts.append(_row_violations(df, name, ("not_null", "enum", "length", "time", "json")))
    return union_all(parts)


def summarize_violations(violations: DataFrame) -> DataFrame:
    """Violations, distinct rows and the smallest row key per (table, rule, column)."""
    return violations.groupBy("table_name", "rule", "column_name").agg(
        F.count(F.lit(1)).alias("violations"), F.countDistinct("row_key").alias("rows"),
        F.min("row_key").alias("example_key"))


def restrict_delete_keys(keys: DataFrame, references: Iterable[DataFrame], key: str = "key") -> DataFrame:
    """Split keys proposed for deletion into deletable ones and ones still referenced.

    ``keys`` has one column ``key``; each frame in ``references`` has one column ``ref``
    holding a reference to that key (every child row counts). The references are semi-joined
    to the proposed keys first and then counted per key, so only rows that block a deletion
    are aggregated. Deletes nothing.
    """
    refs = None
    for r in references:
        part = r.select(F.col("ref").alias(key)).where(F.col(key).isNotNull())
        refs = part if refs is None else refs.unionByName(part)
    counts = (refs.join(keys, key, "left_semi")
              .groupBy(key).agg(F.count(F.lit(1)).alias("referencing_rows")))
    out = keys.join(counts, key, "left").select(
        key, F.coalesce(F.col("referencing_rows"), F.lit(0)).cast("bigint").alias("referencing_rows"))
    return out.withColumn("deletable", F.col("referencing_rows") == 0)


def restrict_delete(clients: DataFrame, children: Iterable[DataFrame], status: str = "Former") -> DataFrame:
    """Split the clients proposed for deletion (status ``Former``, ignoring case and trailing
    spaces) into deletable ones and ones still referenced by child rows. Deletes nothing."""
    targets = clients.where(F.lower(F.rtrim("status")) == F.lit(status.lower())).select("cid")
    return restrict_delete_keys(targets, [c.select(F.col("client_id").alias("ref")) for c in children], "cid")


def restrict_delete_travelers(travelers_to_delete: DataFrame, tables) -> DataFrame:
    """Split traveler ids (column ``traveler_id``) proposed for deletion into deletable ones and
    ones still referenced by air bookings, hotel stays, chauffeur rides or credits."""
    refs = [tables["air_tickets"].select(F.col("traveler_id").alias("ref")),
            tables["hotel_stays"].select(F.col("traveler_id").alias("ref")),
            tables["chauffeur_rides"].select(F.col("primary_traveler_id").alias("ref")),
            tables["airline_credits"].select(F.col("traveler_id").alias("ref"))]
    return restrict_delete_keys(travelers_to_delete.select("traveler_id"), refs, "traveler_id")


def check_batch(batch: DataFrame, table_name: str, stored: dict[str, DataFrame]) -> DataFrame | None:
    """Rules that a numbered batch for ``table_name`` breaks only in view of other rows, as (``row_key``,
    ``found``), an array of ``rule:column``: references that no stored parent holds, and unique values
    repeated within the batch or by a stored row. ``stored`` maps model tables to their stored rows; a
    parent that it lacks is not checked. None where the table has no such rule."""
    spec = spec_for(table_name)
    refs = [(c.name, c.ref, "foreign_key") for c in spec.columns
            if c.ref and c.ref in stored and c.name in batch.columns]
    parts = []
    if refs:
        parts.append(_orphan_rows(_referring_rows(batch, table_name, refs), {p: stored[p] for _, p, _ in refs}))
    if any(c in batch.columns for c in spec.unique):
        parts.append(check_unique(batch, table_name, stored.get(table_name)).drop("duplicates"))
    if not parts:
        return None
    return union_all(parts).groupBy("row_key").agg(
        F.sort_array(F.collect_set(F.concat_ws(":", "rule", "column_name"))).alias("found"))


def validate_rows(df: DataFrame, table_name: str, extra: list[tuple[Column, str, str]] = ()) -> Column:
    """An array of ``rule:column`` names violated by each row of a batch about to be written
    to ``table_name`` (required, enum, length, time, JSON), plus ``extra`` (condition, rule, column)."""
    conds = rule_conditions(table_name, set(df.columns), ("not_null", "enum", "length", "time", "json"))
    found = [F.expr(f"CASE WHEN {cond} THEN {_s(rule + ':' + col)} END") for cond, rule, col in conds]
    for cond, rule, col in extra:
        found.append(F.when(cond, F.lit(f"{rule}:{col}")))
    return F.array_compact(F.array(*found)) if found else F.array().cast("array<string>")

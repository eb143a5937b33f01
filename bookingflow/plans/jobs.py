"""Runnable jobs: each reads the stored tables of one dump folder and returns its result.

Every job takes ``(spark, folder)``, where ``folder`` holds the dump's Parquet
tables, plus keyword parameters with the defaults used in operations. Jobs that
write (loads, snapshots, streams) write under a fresh folder below the session's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookingflow.functions import edge_trim, ticketing_name
from bookingflow.model import CHECKED_TABLES, STORED_NAME, spec_for
from bookingflow.operators import checks as C
from bookingflow.operators import governance as G
from bookingflow.operators import identity as I
from bookingflow.operators import reshape as R
from bookingflow.operators.bookings import MODEL_KINDS, searched_booking_frames, stored_booking_frames
from bookingflow.operators.ids import max_key
from bookingflow.operators.near_names import suggest_names
from bookingflow.operators.resolve import duplicate_name_report as _duplicate_names
from bookingflow.plans import accounts as A
from bookingflow.plans import billing as B
from bookingflow.plans import loads as L
from bookingflow.plans import profiles as P
from bookingflow.plans import onboarding as O
from bookingflow.plans import reports as Q
from bookingflow.plans import reversal as V
from bookingflow.plans import search_store as S
from bookingflow.plans.stays import score_confirmed_stays
from bookingflow.plans.sync import sync_tickets
from bookingflow.session import Tables, fresh_path, read_if_exists
from bookingflow.sources.csv_folder import read_csv_folder
from bookingflow.sources.exports import duplicate_export_rows as _duplicate_rows
from bookingflow.sources.exports import is_blank, null_na_tokens
from bookingflow.sources.tables import write_date_clustered as _write_clustered
from bookingflow.streaming import air as SA
from bookingflow.streaming import change_log as SL

AS_OF = "2025-03-01"
EXPORTS = ("traveler_export", "air_export", "other_export")


def _t(spark, folder) -> Tables:
    return Tables(spark, folder)


def _export(t: Tables, name: str) -> DataFrame | None:
    """A folder's export with NA tokens as null, or None where there is none."""
    raw = t.get(name)
    return None if raw is None else null_na_tokens(raw)


# --- reports -------------------------------------------------------------------------


def client_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return Q.client_summary(t["client_accounts"], t["agency_users"], t["traveler_profiles"], t["air_tickets"],
                            t["hotel_stays"])


def upcoming_bookings(spark: SparkSession, folder: str, as_of: str = AS_OF, days: int = 30) -> DataFrame:
    t = _t(spark, folder)
    return Q.upcoming_bookings(stored_booking_frames(t), t["client_accounts"], t["traveler_profiles"], as_of, days)


def client_bookings(spark: SparkSession, folder: str, client_id: int = 1, start: str = "2025-02-28",
                    end: str = "2025-03-10") -> DataFrame:
    return Q.client_bookings(stored_booking_frames(_t(spark, folder)), client_id, start, end)


def search_bookings(spark: SparkSession, folder: str, start: str = "2025-01-01", end: str = "2025-06-30",
                    client_id: int | None = 1, traveler_id: int | None = None,
                    agent_id: int | None = None) -> DataFrame:
    """Date-range search over the stored booking tables and over any other booking table of
    the model (group hotel, rental car, greeter, other) that the folder holds."""
    t = _t(spark, folder)
    frames = stored_booking_frames(t)
    present = _listing(spark, folder)
    for tag, kind in MODEL_KINDS.items():
        if kind.table in present:
            frames[tag] = t[kind.table]
    return Q.search_bookings(frames, start, end, client_id, traveler_id, agent_id)


def _listing(spark: SparkSession, folder: str) -> set[str]:
    """Names of the tables in a folder on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return set()
    return {s.getPath().getName().removesuffix(".parquet") for s in fs.listStatus(path)}


def lookup_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings carrying any confirmation, record-locator or ticket number in the air export."""
    t = _t(spark, folder)
    export = _export(t, "air_export")
    refs = (export.select(F.explode(F.array("confirmation_number", "pnr", "ticket_number")).alias("ref"))
            .select(edge_trim("ref").alias("ref")).where(F.col("ref").isNotNull() & (F.col("ref") != "")))
    return Q.lookup_bookings(searched_booking_frames(t), refs)


def booking_search_store(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Build the booking search store under the new folder ``target`` and return all bookings in it."""
    path = f"{target or fresh_path(spark, 'search_store')}/bookings"
    S.add_bookings(S.searchable_bookings(searched_booking_frames(_t(spark, folder))), path)
    return S.find_bookings(spark, path)


def client_earnings(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return A.client_earnings(t["air_tickets"], t["hotel_stays"], t["chauffeur_rides"], t["client_accounts"])


def client_statements(spark: SparkSession, folder: str) -> DataFrame:
    return A.client_statements(_t(spark, folder)["client_invoices"])


def onboard_users(spark: SparkSession, folder: str, arrived: str = "2022-06-01", on_error: str = "fail",
                  target: str | None = None) -> DataFrame:
    """Users created from ``arrived`` on (UTC), or without a date, checked against the earlier ones."""
    t = _t(spark, folder)
    stored = F.coalesce(F.col("created_at") < F.to_timestamp(F.lit(arrived + " 00:00:00+00:00")), F.lit(False))
    users = t["agency_users"]
    return O.onboard_users(users.where(~stored), users.where(stored), t["client_accounts"],
                           target or fresh_path(spark, "onboard"), on_error)


def revert_user_changes(spark: SparkSession, folder: str, user_id: int = 39, since: str = "2024-01-01 00:00:00",
                        target: str | None = None) -> DataFrame:
    """Values to put back after ``user_id`` was misused from ``since`` on. Rows that the user inserted or deleted
    are written to ``_review`` under the new folder ``target``."""
    log = _t(spark, folder)["change_log"]
    V.rows_to_review(log, user_id, since).write.parquet(f"{target or fresh_path(spark, 'revert')}/_review")
    return V.values_to_restore(log, user_id, since)


def suggest_name_matches(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Stored clients and travelers that the exports' unmatched names may mean, written to a review table under
    the new folder ``target``. Nothing is resolved by them."""
    t = _t(spark, folder)
    names = [_export(t, e).select(F.lit("client").alias("entity"), F.col("client_name").alias("name")) for e in EXPORTS]
    names.append(_export(t, "air_export").select(F.lit("traveler").alias("entity"), F.col("traveler_name").alias("name")))
    exported = (C.union_all(names).where("name is not null").groupBy("entity", "name")
                .agg(F.count(F.lit(1)).alias("export_rows")))
    travelers = t["traveler_profiles"].select(
        F.lit("traveler").alias("entity"), ticketing_name("last_name", "first_name", "middle_name").alias("name"),
        F.col("traveler_id").alias("id"))
    stored = (t["client_accounts"].select(F.lit("client").alias("entity"), "name", F.col("cid").alias("id")).unionByName(travelers)
              .where("name is not null").groupBy("entity", "name").agg(F.max("id").alias("candidate_id")))
    path = f"{target or fresh_path(spark, 'suggest')}/name_suggestions"
    suggest_names(exported, stored).write.parquet(path)
    return spark.read.parquet(path)


def search_directory(spark: SparkSession, folder: str, equals=None, prefix=None) -> DataFrame:
    equals = equals if equals is not None else {"type_vip_management_crew": "crew"}
    prefix = prefix if prefix is not None else {"last_name": "ko"}
    return Q.search_directory(_t(spark, folder)["traveler_profiles"], equals, prefix,
                              ["traveler_id", "client_id", "first_name", "last_name", "type_vip_management_crew"])


def expiring_passports(spark: SparkSession, folder: str, as_of: str = AS_OF, days: int = 180) -> DataFrame:
    return Q.expiring_passports(_t(spark, folder)["traveler_profiles"], as_of, days)


def trip_passport_alerts(spark: SparkSession, folder: str, as_of: str = AS_OF, days: int = 90) -> DataFrame:
    t = _t(spark, folder)
    return Q.trip_passport_alerts(t["air_tickets"], t["traveler_profiles"], as_of, days)


def expiring_credits(spark: SparkSession, folder: str, as_of: str = AS_OF, days: int = 90) -> DataFrame:
    return Q.expiring_credits(_t(spark, folder)["airline_credits"], as_of, days)


def stale_active_credits(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    return Q.stale_active_credits(_t(spark, folder)["airline_credits"], as_of)


def open_credit_balance(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    return Q.open_credit_balance(_t(spark, folder)["airline_credits"], as_of)


def double_booked_stays(spark: SparkSession, folder: str) -> DataFrame:
    return Q.double_booked_stays(_t(spark, folder)["hotel_stays"])


def overdue_invoices(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    return Q.overdue_invoices(_t(spark, folder)["client_invoices"], as_of)


def invoice_aging(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    return Q.invoice_aging(_t(spark, folder)["client_invoices"], as_of)


def invoice_balance(spark: SparkSession, folder: str) -> DataFrame:
    return Q.invoice_balance(_t(spark, folder)["client_invoices"])


def stay_nights(spark: SparkSession, folder: str) -> DataFrame:
    return Q.stay_nights(_t(spark, folder)["hotel_stays"])


def cross_client_travelers(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return Q.cross_client_travelers(stored_booking_frames(t), t["traveler_profiles"])


def unbilled_bookings(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return Q.unbilled_bookings(stored_booking_frames(t), t["client_invoices"])


def credit_usage_links(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return Q.credit_usage_links(t["airline_credits"], t["air_tickets"], t["chauffeur_rides"], t["hotel_stays"])


def monthly_booking_counts(spark: SparkSession, folder: str) -> DataFrame:
    return Q.monthly_booking_counts(stored_booking_frames(_t(spark, folder)))


def traveler_itinerary(spark: SparkSession, folder: str) -> DataFrame:
    return Q.traveler_itinerary(stored_booking_frames(_t(spark, folder)))


def agent_booking_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return Q.agent_booking_counts(stored_booking_frames(t), t["agency_users"])


def top_routes(spark: SparkSession, folder: str, top: int = 20) -> DataFrame:
    return Q.top_routes(R.flight_segments(_t(spark, folder)["air_tickets"]), top)


def approx_client_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return Q.approx_client_counts(t["client_accounts"], t["traveler_profiles"], t["air_tickets"], t["hotel_stays"])


def approx_ticket_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return Q.approx_ticket_price_quantiles(_t(spark, folder)["air_tickets"])


def user_upcoming_bookings(spark: SparkSession, folder: str, as_of: str = AS_OF, days: int = 30) -> DataFrame:
    """Each active user's view of the upcoming itinerary."""
    t = _t(spark, folder)
    rows = Q.upcoming_rows(stored_booking_frames(t), t["client_accounts"], t["traveler_profiles"], as_of, days,
                           extra=("client_id",))
    return G.visible_rows(rows, t["agency_users"], ["booking_type", "booking_id", "service_date"]).select(
        "user_id", "booking_type", "booking_id", "service_date", "client_id")


def duplicate_name_report(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return _duplicate_names(t["client_accounts"], t["traveler_profiles"])


def duplicate_export_rows(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return _duplicate_rows({name: t[name] for name in EXPORTS})


# --- reshaping -------------------------------------------------------------------------


def flight_segments(spark: SparkSession, folder: str) -> DataFrame:
    return R.flight_segments(_t(spark, folder)["air_tickets"])


def unpivot_profile_groups(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return R.unpivot_profile_groups(t["traveler_profiles"], t["client_accounts"])


def explode_json_lists(spark: SparkSession, folder: str) -> DataFrame:
    return R.explode_json_lists(_t(spark, folder)["chauffeur_rides"], "chauffeur_id", "additional_travelers",
                                "primary_traveler_id")


def visible_rows(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return G.visible_rows(t["air_tickets"], t["agency_users"], ["air_id"])


# --- integrity -------------------------------------------------------------------------


def _checked(spark, folder, check) -> DataFrame:
    t = _t(spark, folder)
    out = None
    for name in CHECKED_TABLES:
        part = check(t[name], name)
        out = part if out is None else out.unionByName(part)
    return out


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return _checked(spark, folder, C.check_not_null)


def check_enums(spark: SparkSession, folder: str) -> DataFrame:
    return _checked(spark, folder, C.check_enums)


def check_types(spark: SparkSession, folder: str) -> DataFrame:
    return _checked(spark, folder, C.check_types)


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return C.check_unique_tables({name: t[name] for name in CHECKED_TABLES})


def check_foreign_keys(spark: SparkSession, folder: str, include_invoices: bool = False) -> DataFrame:
    return C.check_foreign_keys(_t(spark, folder), include_invoices)


def integrity_audit(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every rule over every stored table; the full violation rows are written beside the
    summary, and the summary is computed from the written rows."""
    out = out or fresh_path(spark, "integrity_audit")
    C.all_violations(_t(spark, folder)).write.mode("errorifexists").parquet(f"{out}/violations")
    summary = C.summarize_violations(spark.read.parquet(f"{out}/violations"))
    summary.write.mode("errorifexists").parquet(f"{out}/summary")
    return spark.read.parquet(f"{out}/summary")


def restrict_delete(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Former clients split into deletable and still referenced; a new clients snapshot
    without the deletable ones is written to a new folder, never in place."""
    t = _t(spark, folder)
    children = [t[n] for n in ("traveler_profiles", "air_tickets", "hotel_stays", "chauffeur_rides",
                               "airline_credits", "client_invoices")]
    out = out or fresh_path(spark, "restrict_delete")
    C.restrict_delete(t["client_accounts"], children).write.mode("errorifexists").parquet(f"{out}/verdicts")
    verdicts = spark.read.parquet(f"{out}/verdicts")
    deletable = verdicts.where("deletable").select("cid")
    (t["client_accounts"].join(deletable, "cid", "left_anti")
     .write.mode("errorifexists").parquet(f"{out}/client_accounts"))
    return verdicts


def apply_updates(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Logged client updates merged into a new clients snapshot, written to a new folder."""
    t = _t(spark, folder)
    out = out or fresh_path(spark, "apply_updates")
    G.apply_updates(t["client_accounts"], t["change_log"]).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def audit_changes(spark: SparkSession, folder: str, out: str | None = None, user_id: int | None = None) -> DataFrame:
    """Audit rows between the stored clients and the clients after the logged updates; the
    rows are appended to an audit log folder with a user id and timestamp."""
    t = _t(spark, folder)
    out = out or fresh_path(spark, "audit_changes")
    merged = apply_updates(spark, folder, f"{out}/clients")
    changes = G.audit_changes(t["client_accounts"], merged, "cid", G.UPDATABLE_CLIENT_FIELDS, "clients")
    changes.write.mode("errorifexists").parquet(f"{out}/changes")
    result = spark.read.parquet(f"{out}/changes")
    stamped = result.withColumns({"user_id": F.lit(user_id).cast("bigint"), "timestamp": F.current_timestamp()})
    G.audit_log_rows(stamped).write.mode("append").parquet(f"{out}/audit_log")
    return result


def audit_history(spark: SparkSession, folder: str) -> DataFrame:
    return G.audit_history(_t(spark, folder)["change_log"])


def protect_sensitive_columns(spark: SparkSession, folder: str, key: bytes | str | None = None,
                              mode: str = "encrypt") -> DataFrame:
    """Clients' card columns encrypted with the caller's key, which ``encrypt`` requires, or masked."""
    if mode == "encrypt" and key is None:
        raise ValueError("encrypting needs a key, or nobody could read the columns again")
    return G.protect_client_cards(_t(spark, folder)["client_accounts"], mode, key)


def write_date_clustered(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Air bookings stored by departure month and client; returns the rows read back."""
    out = out or fresh_path(spark, "air_by_month")
    _write_clustered(_t(spark, folder)["air_tickets"], out, "departure_date", ["client_id"],
                     tie_breaker="air_id")
    return spark.read.parquet(out).select("air_id", "client_id", "departure_date", "departure_month")


# --- identity --------------------------------------------------------------------------


def traveler_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return I.traveler_identity_clusters(_t(spark, folder)["traveler_profiles"])


def repoint_duplicate_travelers(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Rows that reference a duplicate profile, with the survivor; rewritten snapshots of the
    four referencing tables are written to new folders."""
    t = _t(spark, folder)
    out = out or fresh_path(spark, "repoint_travelers")
    I.traveler_identity_clusters(t["traveler_profiles"]).write.mode("errorifexists").parquet(f"{out}/clusters")
    clusters = spark.read.parquet(f"{out}/clusters")
    frames = {table: t[table] for _, table, _, _ in I.TRAVELER_REFERENCES}
    for _, table, _, col in I.TRAVELER_REFERENCES:
        I.repointed_table(frames[table], col, clusters).write.mode("errorifexists").parquet(f"{out}/{table}")
    return I.repoint_rows(frames, clusters)


def restrict_delete_travelers(spark: SparkSession, folder: str) -> DataFrame:
    """The duplicate traveler profiles (every cluster member but its survivor), split into
    those no booking or credit references, which can be deleted outright, and those that
    must be repointed first."""
    t = _t(spark, folder)
    clusters = I.traveler_identity_clusters(t["traveler_profiles"])
    duplicates = clusters.where(F.col("traveler_id") != F.col("cluster_id")).select("traveler_id")
    return C.restrict_delete_travelers(duplicates, t)


# --- loads -----------------------------------------------------------------------------


def _load(spark, folder, feed, table_name, conform, on_error, id_base, target=None, stored=None,
          raw: DataFrame | None = None):
    t = _t(spark, folder)
    target = target or fresh_path(spark, f"load_{table_name}")
    raw = null_na_tokens(raw if raw is not None else t[feed])
    outcome = L.load_feed(spark, feed, raw, conform, table_name, target, f"{target}/_work", on_error, id_base,
                          stored=stored)
    return outcome


def load_travelers(spark: SparkSession, folder: str, on_error: str = "fail", target: str | None = None) -> DataFrame:
    t = _t(spark, folder)
    base = max_key(t["traveler_profiles"], "traveler_id")
    out = _load(spark, folder, "traveler_export", "travelers", lambda df: L.conform_travelers(df, t["client_accounts"]),
                on_error, base, target)
    return out.batch.select("traveler_id", "client_id", "first_name", "middle_name", "last_name", "full_name",
                            "date_of_birth", "passport_1_issue_date", "passport_1_expiration_date", "primary_email",
                            "type_vip_management_crew")


def load_air_bookings(spark: SparkSession, folder: str, on_error: str = "fail", target: str | None = None) -> DataFrame:
    t = _t(spark, folder)
    base = max_key(t["air_tickets"], "air_id")
    out = _load(spark, folder, "air_export", "air_bookings",
                lambda df: L.conform_air(df, t["client_accounts"], t["traveler_profiles"]), on_error, base, target)
    return out.batch.select("air_id", "client_id", "traveler_id", "departure_date", "segment1_airline",
                            "segment1_flight_number", "segment1_departure_city", "segment1_arrival_city",
                            "segment1_departure_time", "segment1_arrival_time", "airline_confirmation", "gds_pnr",
                            "ticket_number", "booked_via", "agent_id")


def load_other_bookings(spark: SparkSession, folder: str, on_error: str = "fail",
                        target: str | None = None) -> DataFrame:
    """Other-services rows; names matched ambiguously or not at all go to a review table."""
    t = _t(spark, folder)
    target = target or fresh_path(spark, "load_other_bookings")
    out = _load(spark, folder, "other_export", "other_bookings",
                lambda df: L.conform_other(df, t["client_accounts"], t["traveler_profiles"]), on_error, 0, target)
    batch = out.batch
    L.write_name_review(batch, f"{target}/_name_review")
    return batch.select("other_booking_id", "client_id", "traveler_id", F.col("_match_status").alias("match_status"),
                        "service_type", "service_name", "description", "vendor", "location", "service_date",
                        "quoted_rate")


def load_users(spark: SparkSession, folder: str, on_error: str = "fail", target: str | None = None) -> DataFrame:
    """The stored users read as an incoming batch and loaded into an empty users table."""
    t = _t(spark, folder)
    raw = t["agency_users"].select("first_name", "middle_name", "last_name", "email", "role", "is_active")
    out = _load(spark, folder, "agency_users", "users", L.conform_users, on_error, 0, target, raw=raw)
    return out.batch.select("id", "first_name", "last_name", "full_name", "email", "role", "is_active")


def load_hotel_transient(spark: SparkSession, raw: DataFrame, folder: str, on_error: str = "fail",
                         target: str | None = None) -> DataFrame:
    """Load a transient-hotel export (reference headers such as ``C/I Date``)."""
    t = _t(spark, folder)
    out = _load(spark, folder, "hotel_export", "hotel_transient_bookings",
                lambda df: L.conform_hotel_transient(df, t["client_accounts"], t["traveler_profiles"]),
                on_error, 0, target, raw=raw)
    return out.batch.select("hotel_id", "client_id", "traveler_id", "hotel_name", "hotel_chain", "room_type",
                            "check_in_date", "check_out_date", "number_of_nights", "cca_needed", "cca_submitted_date",
                            "confirmation_number", "status")


def load_hotel_group(spark: SparkSession, raw: DataFrame, folder: str, on_error: str = "fail",
                     target: str | None = None) -> DataFrame:
    """Load a hotel room-block export."""
    t = _t(spark, folder)
    out = _load(spark, folder, "group_export", "hotel_group_bookings",
                lambda df: L.conform_hotel_group(df, t["client_accounts"]), on_error, 0, target, raw=raw)
    return out.batch.select("group_hotel_id", "client_id", "group_name", "hotel_name", "check_in_date",
                            "check_out_date", "number_of_nights", "contracted_rate_net",
                            "contracted_rate_estimated_taxes", "contracted_rate_gross", "confirmation_number",
                            "status")


def load_passenger_credits(spark: SparkSession, raw: DataFrame, folder: str, on_error: str = "fail",
                           target: str | None = None) -> DataFrame:
    """Load an airline-credit export; the client comes from the resolved traveler only."""
    t = _t(spark, folder)
    out = _load(spark, folder, "credit_export", "passenger_credits",
                lambda df: L.conform_credits(df, t["traveler_profiles"]), on_error, 0, target, raw=raw)
    return out.batch.select("credit_id", "traveler_id", "client_id", "airline", "amount", "expiration_date",
                            "mco_ticket_number", "currency", "status")


def load_table(spark: SparkSession, raw: DataFrame, folder: str, table_name: str = "clients", on_error: str = "fail",
               target: str | None = None) -> DataFrame:
    """Load any model table from an export whose headers are its column names. References must exist
    in the folder's tables, and unique values must be new to them."""
    t = _t(spark, folder)
    spec = spec_for(table_name)
    named = {name: t.get(STORED_NAME.get(name, name)) for name in {table_name, *(c.ref for c in spec.columns if c.ref)}}
    stored = {name: df for name, df in named.items() if df is not None}
    base = max_key(stored.get(table_name), spec.key)
    parents = {"clients": t["client_accounts"], "travelers": t["traveler_profiles"]}
    out = _load(spark, folder, f"{table_name}_export", table_name, lambda df: L.conform_table(df, table_name, parents),
                on_error, base, target, stored=stored, raw=raw)
    return out.batch.select(*spec.names)


def migrate_all(spark: SparkSession, folder: str, on_error: str = "fail", feeds=None,
                target: str | None = None) -> DataFrame:
    """Load the traveler, air and other exports into a fresh model folder, parents first."""
    t = _t(spark, folder)
    target = target or fresh_path(spark, "migrate_all")
    exports = {"travelers": _export(t, "traveler_export"), "air": _export(t, "air_export"),
               "other": _export(t, "other_export")}
    stored = {"clients": t["client_accounts"], "travelers": t["traveler_profiles"], "air_bookings": t["air_tickets"]}
    return L.migrate(spark, exports, stored, target, on_error, feeds)


def migrate_csv_exports(spark: SparkSession, exports: str, folder: str, on_error: str = "quarantine", feeds=None,
                        target: str | None = None) -> DataFrame:
    """Load all seven feeds from a folder of CSV files with the old system's headers, ``exports``, against
    the dump in ``folder``."""
    t = _t(spark, folder)
    stored = {"clients": t["client_accounts"], "travelers": t["traveler_profiles"], "air_bookings": t["air_tickets"]}
    return L.migrate(spark, read_csv_folder(spark, exports), stored, target or fresh_path(spark, "migrate_csv"), on_error,
                     feeds, reported=L.FEED_TARGETS, unsplit=True)


def reconcile_migration(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Migrate in quarantine mode into the new folder ``target``, then compare each table with its export."""
    target = target or fresh_path(spark, "reconcile")
    migrate_all(spark, folder, on_error="quarantine", target=target)
    return compare_migrated(spark, folder, target)


def compare_migrated(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Per table of the migration in ``target``: rows expected (non-blank rows of the raw export), loaded,
    missing (not loaded as conformed, or lost before that), unexpected (loaded but never expected) and
    orphaned (loaded rows whose client or traveler does not exist). Every table is reported; an absent
    export expects no rows."""
    t = _t(spark, folder)
    clients = t["client_accounts"].select(F.col("cid").alias("client_id"))
    travelers_loaded = read_if_exists(spark, f"{target}/travelers")
    known_travelers = t["traveler_profiles"].select("traveler_id")
    if travelers_loaded is not None:
        known_travelers = known_travelers.unionByName(travelers_loaded.select("traveler_id"))
    rows = []
    for feed in L.FEEDS:
        table_name = L.FEED_TARGETS[feed]
        raw = _export(t, f"{'traveler' if feed == 'travelers' else feed}_export")
        promised = 0 if raw is None else raw.where(~is_blank(raw)).count()
        started = read_if_exists(spark, f"{target}/_started/{feed}")
        loaded = read_if_exists(spark, f"{target}/{table_name}")
        if started is None:  # nothing of this feed was loaded by the migration
            held = 0 if loaded is None else loaded.count()
            rows.append((table_name, promised, held, promised, held, 0))
            continue
        staged = L.staged_batch(spark, table_name, started.first()["work"])
        key = spec_for(table_name).key
        compare = [c for c in staged.columns if not c.startswith("_") and c not in (key, "created_at", "updated_at",
                                                                                     "last_updated")]
        expected = staged.select(*compare)
        got = loaded.select(*compare) if loaded is not None else expected.limit(0)
        orphan = F.lit(False)
        checked = loaded if loaded is not None else staged.limit(0)
        joined = checked.join(clients.withColumn("_c", F.lit(True)), "client_id", "left")
        orphan = F.col("client_id").isNotNull() & F.col("_c").isNull()
        if "traveler_id" in checked.columns and table_name != "travelers":
            joined = joined.join(known_travelers.withColumn("_t", F.lit(True)), "traveler_id", "left")
            orphan = orphan | (F.col("traveler_id").isNotNull() & F.col("_t").isNull())
        lost = promised - expected.count()
        rows.append((table_name, promised, got.count(), lost + expected.exceptAll(got).count(),
                     got.exceptAll(expected).count(), joined.where(orphan).count()))
    return spark.createDataFrame(rows, "table_name string, rows_expected bigint, rows_loaded bigint, "
                                       "rows_missing bigint, rows_unexpected bigint, rows_orphaned bigint")


def load_invoices(spark: SparkSession, folder: str, since: str = "2025-01-01", on_error: str = "fail",
                  target: str | None = None) -> DataFrame:
    """Load the folder's invoices dated ``since`` or later, or undated, beside the earlier ones."""
    t = _t(spark, folder)
    earlier = F.coalesce(F.col("invoice_date") < F.lit(since).cast("date"), F.lit(False))
    return B.load_invoices(t["client_invoices"].where(~earlier), t["client_invoices"].where(earlier),
                           t["client_accounts"], t["agency_users"], target or fresh_path(spark, "load_invoices"), on_error)


def draft_invoices(spark: SparkSession, folder: str, invoice_date: str = "2026-12-31",
                   target: str | None = None) -> DataFrame:
    """Draft invoices for every booking that has none."""
    t = _t(spark, folder)
    return B.draft_invoices(stored_booking_frames(t), t["client_accounts"], t.get("client_invoices"),
                            target or fresh_path(spark, "draft_invoices"), invoice_date)


def sync_air_export(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Update the stored air tickets from the air export's valid rows."""
    t = _t(spark, folder)
    target = target or fresh_path(spark, "sync_air")
    rows = L.conform_nonblank(_export(t, "air_export"),
                              lambda df: L.conform_air(df, t["client_accounts"], t["traveler_profiles"]))
    rows.write.parquet(f"{target}/_incoming")
    valid = spark.read.parquet(f"{target}/_incoming").where(F.size("_violations") == 0)
    return sync_tickets(valid.select(*spec_for("air_bookings").names), t["air_tickets"], target)


def merge_traveler_profiles(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Merge each duplicated person's profiles and write the travelers that result."""
    travelers = _t(spark, folder)["traveler_profiles"]
    merged = P.write_merged_travelers(travelers, I.traveler_identity_clusters(travelers),
                                      target or fresh_path(spark, "merged_travelers"))
    return merged.select("traveler_id", "client_id", "first_name", "middle_name", "last_name", "date_of_birth",
                         "nationality", "primary_email", "primary_phone", "passport_1_number", "passport_1_country",
                         "passport_1_expiration_date", "profiles", "conflicts")


# --- model -----------------------------------------------------------------------------


def stay_no_show_model(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    t = _t(spark, folder)
    return score_confirmed_stays(t["hotel_stays"], t["traveler_profiles"], t["client_accounts"], as_of)


# --- streams ---------------------------------------------------------------------------


def _exact_file(t: Tables, name: str) -> str:
    # A one-character class makes the file path a pattern, which the file stream source accepts.
    path = t.path(name)
    return path[:-1] + "[" + path[-1] + "]"


def record_state_from_log(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    t = _t(spark, folder)
    out = out or fresh_path(spark, "record_state")
    return SL.record_state_from_log(spark, _exact_file(t, "change_log"), t["change_log"].schema, f"{out}/table",
                                    f"{out}/checkpoint")


def change_counts_hourly(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    t = _t(spark, folder)
    out = out or fresh_path(spark, "change_counts_hourly")
    return SL.change_counts_hourly(spark, _exact_file(t, "change_log"), t["change_log"].schema, f"{out}/table",
                                   f"{out}/checkpoint")


def stream_client_air_counts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    t = _t(spark, folder)
    out = out or fresh_path(spark, "client_air_counts")
    return SA.stream_client_air_counts(spark, _exact_file(t, "air_tickets"), t["air_tickets"].schema,
                                       t["client_accounts"], f"{out}/table", f"{out}/checkpoint")


def stream_load_air_bookings(spark: SparkSession, incoming: str, folder: str, out: str | None = None) -> DataFrame:
    """Load air export files arriving in ``incoming`` against the dump in ``folder``."""
    t = _t(spark, folder)
    out = out or fresh_path(spark, "stream_air")
    base = max_key(t["air_tickets"], "air_id")
    return SA.stream_load_air_bookings(spark, incoming, t["client_accounts"], t["traveler_profiles"],
                                       f"{out}/air_bookings", f"{out}/quarantine", f"{out}/checkpoint", base)

"""The relational booking model: every table, column, type and rule.

The specification is data. Conforming a batch to a table, checking integrity
rules and loading exports all read the same :class:`Table` objects, so a rule
is declared once.

Types are Spark SQL type names. ``time`` and ``json`` columns are stored as
strings; ``kind`` records what the text must hold. An ``enum`` column is a
string whose values come from ``domain``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class Column:
    name: str
    type: str = "string"
    kind: str = "text"          # text, key, enum, time, json, plain
    length: int | None = None
    required: bool = False
    domain: tuple[str, ...] = ()
    default: object = None
    ref: str | None = None      # parent table (its key) for a foreign key
    generated: bool = False
    sensitive: bool = False
    json_text: bool = False     # free text that must hold a JSON array


@dataclass(frozen=True)
class Table:
    name: str
    columns: tuple[Column, ...]
    unique: tuple[str, ...] = ()
    undeclared_refs: tuple[tuple[str, str], ...] = field(default=())

    @property
    def key(self) -> str:
        return self.columns[0].name

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name}.{name}")

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    def struct(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, spark_type(c.type), not (c.required or c.kind == "key"))
                             for c in self.columns])


_SIMPLE_TYPES = {"string": T.StringType(), "bigint": T.LongType(), "int": T.IntegerType(), "date": T.DateType(),
                 "timestamp": T.TimestampType(), "boolean": T.BooleanType()}


def spark_type(name: str) -> T.DataType:
    """The Spark type of a model type name such as ``bigint`` or ``decimal(10,2)``."""
    if name.startswith("decimal("):
        precision, scale = (int(x) for x in name[len("decimal("):-1].split(","))
        return T.DecimalType(precision, scale)
    return _SIMPLE_TYPES[name]


def key(name):
    return Column(name, "bigint", kind="key", required=True)


def text(name, length=None, required=False, default=None, sensitive=False, json_text=False):
    return Column(name, "string", length=length, required=required, default=default,
                  sensitive=sensitive, json_text=json_text)


def enum(name, domain, default=None, required=False):
    return Column(name, "string", kind="enum", domain=tuple(domain), default=default, required=required)


def ref(name, parent, required=False):
    return Column(name, "bigint", kind="plain", ref=parent, required=required)


def plain(name, type_, required=False, default=None, generated=False):
    return Column(name, type_, kind="plain", required=required, default=default, generated=generated)


def time(name):
    return Column(name, "string", kind="time")


def json(name):
    return Column(name, "string", kind="json")


def money(name, required=False, default=None, precision=10):
    return plain(name, f"decimal({precision},2)", required=required, default=default)


def stamps(refreshed="updated_at"):
    return (plain("created_at", "timestamp", default="now"), plain(refreshed, "timestamp", default="now"))


USERS = Table("users", (
    key("id"),
    text("first_name", 100, required=True),
    text("middle_name", 100),
    text("last_name", 100, required=True),
    Column("full_name", "string", length=255, generated=True),
    text("email", 255, required=True),
    text("password_hash", 255, required=True),
    text("primary_phone", 20), text("secondary_phone", 20),
    enum("role", ("admin", "agent", "client", "traveler"), default="agent", required=True),
    text("clients_access_to", json_text=True),
    plain("is_active", "boolean", default=True),
    plain("last_login_at", "timestamp"),
    plain("created_at", "timestamp", default="now"),
    plain("updated_at", "timestamp", default="now"),
    plain("two_factor_enabled", "boolean", default=False),
    text("reset_token", 255),
), unique=("email",))


CARD_TYPES = ("Visa", "MasterCard", "Amex", "Discover")


def _card(n):
    p = f"credit_card_{n}_"
    return (
        enum(p + "type", CARD_TYPES),
        text(p + "number", 255, sensitive=True),
        text(p + "expiration", 10), text(p + "security_code", 10, sensitive=True),
        text(p + "name", 255), text(p + "country", 100), text(p + "street_address"),
        text(p + "city", 100), text(p + "state", 100), text(p + "zip_postal", 20),
        text(p + "scan_front", 500), text(p + "scan_back", 500),
        text(p + "id", 100),
    )


# Corporate airline programs and ground-transport accounts of the clients table, in table order.
CLIENT_PROGRAMS = (
    "air_canada_for_business", "air_france_klm_bluebiz", "alaska_airlines_easybiz",
    "american_airlines_business_extra", "ana_biz_all_nippon_airways", "asiana_corporate_rewards",
    "british_airways_on_business", "cathay_pacific_business_plus", "delta_skybonus",
    "emirates_business_rewards", "ethiopian_airlines_corporate_bonus_program", "etihad_businessconnect",
    "finnair_corporate_program", "japan_airlines_jal_business_on_web",
    "jetblue_business_via_bluebiz_air_france_klm", "kenya_airways_corporate_loyalty_program",
    "korean_air_kalbiz", "lot_polish_airlines_corporate_program", "lufthansa_partnerplusbenefit",
    "qantas_business_rewards", "qatar_airways_beyond_business", "saudia_alfursan_business",
    "sas_credits_scandinavian_airlines", "singapore_airlines_highflyer",
    "south_african_airways_voyager_for_corporates", "southwest_business_swabiz", "united_perksplus",
)
CLIENT_CAR_ACCOUNTS = (
    "enterprise_national_contract", "enterprise_national_billing_number", "avis_budget_awd",
    "avis_budget_billing_number", "hertz_dollar_thrifty_contract",
    "hertz_dollar_thrifty_contract_billing_number", "sixt_contract", "sixt_billing_number",
)
# Team-role columns of the clients table, in table order; each names a user.
CLIENT_TEAM = ("lead_agent_1", "lead_agent_2", "assigned_agent_1", "assigned_agent_2",
               "coordinator_1", "coordinator_2", "coordinator_3", "finance_1", "finance_2")
# Fee schedule columns of the clients table.
CLIENT_FEES = ("air_domestic_tf", "air_international_tf", "air_domestic_change_tf",
               "air_international_change_tf", "air_domestic_refund", "air_international_refund",
               "air_charters", "air_miles_award_bookings", "hotel_bookings", "cca_charge",
               "car_rental_booking", "chauffer_booking", "rail_ticket", "after_hours_emergency_line")

CLIENTS = Table("clients", (
    key("cid"),
    text("name", 255, required=True),
    enum("type", ("Band", "Artist", "Company", "Management", "Individual"), default="Band"),
    enum("status", ("Active", "Inactive", "Prospect", "Former"), default="Active"),
    plain("client_enroll_date", "date"),
    ref("client_enrolled_by", "users"),
    text("company_country", 100), text("company_street_address"),
    text("company_city", 100), text("company_state", 100), text("company_zip_postal", 20),
    text("tax_id_ein", 50), text("w9", 500), text("internal_notes"),
    text("primary_contact", 255), text("primary_email", 255), text("primary_phone", 20),
    text("business_manager_contact", 255), text("business_manager_email", 255),
    text("business_manager_phone", 20),
    text("additional_email_1", 255), text("additional_email_2", 255), text("additional_email_3", 255),
    text("service_agreement", 500), text("cca_agreement", 500),
    text("credit_card_1_nickname", 100),
    *_card(1), text("credit_card_2_nickname", 100),
    *_card(2), text("credit_card_3_nickname", 100),
    *_card(3),
    *(text(n, 100) for n in CLIENT_PROGRAMS + CLIENT_CAR_ACCOUNTS),
    text("preferred_ground_vendor_us", 255), text("preferred_ground_vendor_eu", 255),
    text("preferred_ground_asia", 255), text("preferred_ground_australia", 255),
    text("alpha_priority_account", 100), text("beat_the_street_account", 100),
    text("empire_cls_account", 100), text("star_transportation_account", 100),
    *(ref(n, "users") for n in CLIENT_TEAM),
    plain("rates_as_of_date", "date"), plain("rates_expiration_date", "date"),
    *(money(n) for n in CLIENT_FEES),
    plain("net_terms", "int", default=30),
    money("cc_payment_fee", precision=5),
    *stamps(),
))


TRAVELERS = Table("travelers", (
    key("traveler_id"),
    ref("client_id", "clients", required=True),
    text("first_name", 100, required=True),
    text("middle_name", 100),
    text("last_name", 100, required=True),
    Column("full_name", "string", length=255, generated=True),
    plain("date_of_birth", "date"),
    enum("gender", ("M", "F", "Other")),
    text("nationality", 100),
    enum("type_vip_management_crew", ("VIP", "Management", "Crew", "Talent"), default="Crew"),
    text("role", 100),
    text("primary_email", 255), text("primary_phone", 20),
    text("alternate_email", 255), text("alternate_phone", 20),
    text("home_street_address"), text("home_city", 100), text("home_state_region", 100),
    text("home_zip_postal_code", 20), text("home_country", 100),
    text("emergency_contact_name", 255), text("emergency_contact_relationship", 100),
    text("emergency_contact_phone", 20), text("emergency_contact_email", 255),
    text("passport_1_number", 50), text("passport_1_country", 100),
    plain("passport_1_issue_date", "date"), plain("passport_1_expiration_date", "date"),
    text("passport_1_scan", 500),
    text("passport_2_number", 50), text("passport_2_country", 100),
    plain("passport_2_issue_date", "date"), plain("passport_2_expiration_date", "date"),
    text("passport_2_scan", 500),
    enum("air_class_of_service", ("Economy", "Premium Economy", "Business", "First"), default="Economy"),
    text("hotel_room_type", 100), text("seat_preference", 100), text("meal_preference", 100),
    text("special_assistance_required"), text("preferred_airline", 100),
    *(text(f"ff{n}_{p}", 50) for n in range(1, 10) for p in ("airline", "number")),
    text("preferred_hotel", 100),
    *(text(f"hh{n}_{p}", 50) for n in range(1, 8) for p in ("brand", "number")),
    text("preferred_rail", 100),
    text("rail1_brand", 50), text("rail1_number", 50),
    text("preferred_car", 100),
    *(text(f"car{n}_{p}", 50) for n in range(1, 6) for p in ("brand", "number")),
    text("global_entry_tsa_pre_nexus", 100),
    text("notes"),
    plain("last_updated", "timestamp", default="now"),
    ref("documented_by", "users"),
    plain("created_at", "timestamp", default="now"),
))


def _segment(n):
    p = f"segment{n}_"
    return (text(p + "airline", 10), text(p + "flight_number", 10), text(p + "departure_city", 10),
            time(p + "departure_time"), text(p + "arrival_city", 10), time(p + "arrival_time"))


AIR_BOOKINGS = Table("air_bookings", (
    key("air_id"),
    plain("departure_date", "date", required=True),
    ref("client_id", "clients", required=True),
    ref("traveler_id", "travelers", required=True),
    ref("agent_id", "users"),
    *_segment(1), *_segment(2), *_segment(3), *_segment(4),
    text("airline_confirmation", 50),
    enum("booked_via", ("Sabre", "Online", "Phone", "Other"), default="Sabre"),
    text("gds_pnr", 20), text("ticket_number", 50),
    enum("class_of_service", ("Y", "M", "B", "F"), default="Y"),
    text("baggage_allowance", 100),
    plain("ticketing_date", "date"),
    enum("ticket_status", ("Issued", "Voided", "Refunded", "Exchanged"), default="Issued"),
    money("ticket_price"), money("tta_ticket_fee"), money("tta_commission"),
    ref("booked_by", "users"), ref("inputted_by", "users"),
    plain("invoice_id", "bigint"), plain("service_order_id", "bigint"),
    text("remarks"),
    *stamps(),
), undeclared_refs=(("invoice_id", "invoices"),))


HOTEL_TRANSIENT = Table("hotel_transient_bookings", (
    key("hotel_id"),
    ref("client_id", "clients", required=True),
    ref("traveler_id", "travelers", required=True),
    ref("agent_id", "users"),
    text("hotel_name", 255, required=True), text("hotel_chain", 100),
    plain("check_in_date", "date", required=True), plain("check_out_date", "date", required=True),
    plain("number_of_nights", "int", generated=True),
    text("room_type", 100),
    money("net_rate_per_night"), money("gross_rate_per_night"), money("gross_total"),
    text("currency", 10, default="USD"),
    text("confirmation_number", 50),
    enum("status", ("Confirmed", "Cancelled", "No-Show", "Completed"), default="Confirmed"),
    text("loyalty_program", 100),
    enum("booking_source", ("Direct", "GDS", "Online", "Phone"), default="Direct"),
    text("gds_pnr", 20),
    plain("cca_needed", "boolean", default=False),
    plain("cca_submitted_date", "date"),
    ref("cca_submitted_by", "users"),
    text("cca_pdf", 500), text("final_invoice", 500),
    plain("invoice_id", "bigint"),
    ref("booked_by", "users"), ref("inputted_by", "users"),
    text("remarks"),
    *stamps(),
), undeclared_refs=(("invoice_id", "invoices"),))


HOTEL_GROUP = Table("hotel_group_bookings", (
    key("group_hotel_id"),
    ref("client_id", "clients", required=True),
    ref("agent_id", "users"),
    text("group_name", 255),
    text("hotel_name", 255, required=True), text("hotel_chain", 100),
    plain("check_in_date", "date", required=True), plain("check_out_date", "date", required=True),
    plain("number_of_nights", "int", generated=True),
    text("room_block_details"), text("rooming_list_link", 500),
    money("contracted_rate_net"), money("contracted_rate_estimated_taxes"),
    money("contracted_rate_gross"), money("contracted_rate_total"),
    text("currency", 10, default="USD"),
    money("commissionable_rate"), money("commission_amount"),
    enum("rate_type", ("Net", "Commissionable", "Contract"), default="Net"),
    text("confirmation_number", 50),
    enum("status", ("Contracted", "Confirmed", "Cancelled", "Completed"), default="Contracted"),
    text("hotel_sales_contact_name", 255), text("hotel_sales_contact_email", 255),
    text("hotel_sales_contact_phone", 20),
    text("hotel_coordinator_contact_name", 255), text("hotel_coordinator_contact_email", 255),
    text("hotel_coordinator_contact_phone", 20),
    text("cca_pdf", 500), text("contract_pdf", 500), text("hotel_roominglist_pdf", 500),
    text("final_invoice", 500),
    plain("invoice_id", "bigint"),
    ref("booked_by", "users"), ref("inputted_by", "users"),
    text("remarks"),
    *stamps(),
), undeclared_refs=(("invoice_id", "invoices"),))


CHAUFFEUR = Table("chauffeur_bookings", (
    key("chauffeur_id"),
    plain("date", "date", required=True),
    ref("client_id", "clients", required=True),
    ref("primary_traveler_id", "travelers", required=True),
    ref("agent_id", "users"),
    json("additional_travelers"),
    text("vendor", 255),
    enum("movement_type", ("Airport Transfer", "Rider Directed", "Point to Point", "Hourly"),
         default="Airport Transfer"),
    enum("vehicle_type", ("Sedan", "SUV", "Van", "Sprinter", "Bus", "Limo"), default="Sedan"),
    time("pickup_time"),
    text("pickup_location"), text("dropoff_location"),
    plain("passenger_count", "int", default=1), plain("luggage_count", "int", default=0),
    text("chauffeur_company", 255), text("confirmation_number", 50),
    text("passenger_contact", 255), text("passenger_contact_number", 20),
    enum("status", ("Confirmed", "Cancelled", "Completed", "No-Show"), default="Confirmed"),
    money("quoted_rate"),
    plain("invoice_id", "bigint"),
    ref("booked_by", "users"), ref("inputted_by", "users"),
    text("remarks"),
    *stamps(),
), undeclared_refs=(("invoice_id", "invoices"),))


RENTAL_CARS = Table("rental_car_bookings", (
    key("rental_car_id"),
    ref("client_id", "clients", required=True),
    ref("traveler_id", "travelers", required=True),
    ref("agent_id", "users"),
    enum("rental_company", ("Enterprise", "Hertz", "Avis", "Budget", "National", "Alamo", "Thrifty",
                            "Dollar", "Sixt"), required=True),
    text("vehicle_type", 100),
    plain("pickup_date", "date", required=True), time("pickup_time"), text("pickup_location", 255),
    plain("dropoff_date", "date", required=True), time("dropoff_time"), text("dropoff_location", 255),
    text("confirmation_number", 50), text("loyalty_program", 100),
    money("base_rate"), money("gross_rate"), money("quoted_rate"), money("commission"),
    text("final_invoice", 500),
    plain("invoice_id", "bigint"),
    ref("booked_by", "users"), ref("inputted_by", "users"),
    text("remarks"),
    *stamps(),
), undeclared_refs=(("invoice_id", "invoices"),))


GREETERS = Table("airport_greeter_bookings", (
    key("id"),
    plain("date", "date", required=True),
    ref("client_id", "clients", required=True),
    ref("primary_traveler_id", "travelers", required=True),
    ref("agent_id", "users"),
    json("additional_travelers"),
    enum("greeter_type", ("Meet & Greet", "Fast Track", "Lounge Access", "VIP Service",
                          "Customs Assistance"), default="Meet & Greet"),
    text("airport_code", 10, required=True),
    text("flight_info", 255), text("greeter_details"),
    money("quoted_rate"), money("invoice_total"),
    text("invoice_reference", 100),
    text("booked_by", 255), text("inputted_by", 255),
    text("remarks"),
    *stamps(),
))


OTHER_BOOKINGS = Table("other_bookings", (
    key("other_booking_id"),
    ref("client_id", "clients", required=True),
    ref("traveler_id", "travelers"),
    ref("agent_id", "users"),
    enum("service_type", ("Disney", "Cruise", "Tours", "Entertainment", "Transportation", "Other"),
         default="Other"),
    text("service_name", 255), text("vendor", 255),
    plain("service_date", "date"), plain("end_date", "date"),
    text("location", 255), text("description"),
    money("quoted_rate"),
    text("final_invoice", 500),
    plain("invoice_id", "bigint"),
    ref("booked_by", "users"), ref("inputted_by", "users"),
    text("remarks"),
    *stamps(),
), undeclared_refs=(("invoice_id", "invoices"),))


PASSENGER_CREDITS = Table("passenger_credits", (
    key("credit_id"),
    ref("client_id", "clients", required=True),
    ref("traveler_id", "travelers", required=True),
    ref("agent_id", "users"),
    text("airline", 50, required=True),
    money("amount", required=True),
    text("currency", 10, default="USD"),
    plain("expiration_date", "date"),
    text("mco_ticket_number", 50),
    enum("status", ("Active", "Used", "Expired", "Cancelled"), default="Active"),
    plain("used_date", "date"),
    plain("used_for_booking_id", "bigint"),
    text("notes"),
    *stamps(),
))


VENDORS = Table("vendor_websites", (
    key("vendor_id"),
    text("name", 255, required=True),
    enum("vendor_type", ("Airline", "Hotel", "Car Rental", "Vacation Package", "Ground Transportation",
                         "Other"), required=True),
    text("website_url", 500),
    text("login_username", 255), text("login_password", 255, sensitive=True),
    text("account_number", 100), text("notes"),
    plain("is_active", "boolean", default=True),
    plain("last_login_attempt", "timestamp"),
    *stamps(),
))


EMAIL_TEMPLATES = Table("email_templates", (
    key("template_id"),
    text("name", 255, required=True), text("subject", 500), text("body"),
    enum("template_type", ("Commission", "Rooming List", "Confirmation", "Reminder", "Invoice", "Other"),
         default="Other"),
    text("cc_recipients", json_text=True),
    plain("is_active", "boolean", default=True),
    ref("created_by", "users"),
    *stamps(),
))


INVOICES = Table("invoices", (
    key("invoice_id"),
    ref("client_id", "clients", required=True),
    ref("agent_id", "users"),
    text("invoice_number", 50, required=True),
    plain("invoice_date", "date", required=True),
    plain("due_date", "date"),
    enum("status", ("Draft", "Sent", "Paid", "Overdue", "Cancelled"), default="Draft"),
    money("subtotal", default="0.00"), money("tax_amount", default="0.00"),
    money("total_amount", required=True), money("paid_amount", default="0.00"),
    Column("balance_due", "decimal(10,2)", kind="plain", generated=True),
    text("currency", 10, default="USD"),
    plain("payment_terms", "int", default=30),
    enum("payment_method", ("Credit Card", "Check", "Wire Transfer", "ACH", "Other")),
    plain("payment_date", "date"),
    text("notes"), text("pdf_file_path", 500),
    *stamps(),
), unique=("invoice_number",))


AUDIT_LOG = Table("audit_log", (
    key("log_id"),
    text("table_name", 100, required=True),
    plain("record_id", "bigint", required=True),
    enum("action", ("INSERT", "UPDATE", "DELETE"), required=True),
    ref("user_id", "users"),
    json("changed_fields"), json("old_values"), json("new_values"),
    text("ip_address", 45), text("user_agent"),
    plain("timestamp", "timestamp", default="now"),
))


TABLES: dict[str, Table] = {t.name: t for t in (
    USERS, CLIENTS, TRAVELERS, AIR_BOOKINGS, HOTEL_TRANSIENT, HOTEL_GROUP, CHAUFFEUR, RENTAL_CARS,
    GREETERS, OTHER_BOOKINGS, PASSENGER_CREDITS, VENDORS, EMAIL_TEMPLATES, INVOICES, AUDIT_LOG,
)}

# Names under which a legacy dump stores the model tables, and the model table each one holds.
STORED_TABLES: dict[str, str] = {
    "agency_users": "users",
    "client_accounts": "clients",
    "traveler_profiles": "travelers",
    "air_tickets": "air_bookings",
    "hotel_stays": "hotel_transient_bookings",
    "chauffeur_rides": "chauffeur_bookings",
    "airline_credits": "passenger_credits",
    "client_invoices": "invoices",
    "change_log": "audit_log",
}
STORED_NAME = {model: stored for stored, model in STORED_TABLES.items()}

# The stored tables whose rows the integrity rules cover, in parent-first order.
CHECKED_TABLES = ("agency_users", "client_accounts", "traveler_profiles", "air_tickets", "hotel_stays",
                  "chauffeur_rides", "airline_credits", "client_invoices")


def spec_for(name: str) -> Table:
    """The model table for a model or stored table name."""
    return TABLES[STORED_TABLES.get(name, name)]


def sensitive_columns(table: Table) -> list[str]:
    return [c.name for c in table.columns if c.sensitive]

"""Reservation data model: typed schemas and the constraints declared on them.

Every table of the reservation schema is described once here.  Operators read
the metadata (required columns, length limits, enums, keys, references) instead
of hard-coding it, so the integrity checks work on any set of tables that follow
the model.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

L = T.LongType()
S = T.StringType()
TS = T.TimestampNTZType()
B = T.BooleanType()
SH = T.ShortType()
D = T.DateType()
MONEY = T.DecimalType(10, 2)
EXTRA = T.DecimalType(8, 2)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "airports": _schema(
        ("airport_id", L), ("iata_code", S), ("airport_name", S), ("city", S),
        ("region_id", L), ("timezone", S), ("created_at", TS)),
    "airlines": _schema(
        ("airline_id", L), ("iata_code", S), ("airline_name", S), ("country", S),
        ("is_active", B), ("created_at", TS)),
    "flights": _schema(
        ("flight_id", L), ("flight_number", S), ("airline_id", L), ("aircraft_id", L),
        ("origin_airport_id", L), ("dest_airport_id", L), ("departure_time", TS),
        ("arrival_time", TS), ("base_price", MONEY), ("status", S), ("created_at", TS),
        ("updated_at", TS)),
    "seats": _schema(
        ("seat_id", L), ("flight_id", L), ("aircraft_id", L), ("seat_number", S),
        ("class_id", SH), ("seat_status", S), ("extra_price", EXTRA), ("created_at", TS),
        ("updated_at", TS)),
    "passengers": _schema(
        ("passenger_id", L), ("first_name", S), ("last_name", S), ("email", S), ("phone", S),
        ("date_of_birth", D), ("passport_number", S), ("nationality", S),
        ("password_hash", S), ("city", S), ("is_active", B), ("created_at", TS),
        ("updated_at", TS)),
    "bookings": _schema(
        ("booking_id", L), ("booking_ref", S), ("passenger_id", L), ("flight_id", L),
        ("seat_id", L), ("class_id", SH), ("booking_status", S), ("total_price", MONEY),
        ("currency", S), ("reserved_at", TS), ("confirmed_at", TS), ("cancelled_at", TS),
        ("completed_at", TS), ("cancellation_reason", S), ("created_at", TS),
        ("updated_at", TS)),
    "payments": _schema(
        ("payment_id", L), ("booking_id", L), ("method_id", SH), ("amount", MONEY),
        ("currency", S), ("payment_status", S), ("transaction_ref", S),
        ("gateway_response_code", S), ("payment_date", TS), ("refund_amount", MONEY),
        ("refunded_at", TS), ("created_at", TS), ("updated_at", TS)),
    "users": _schema(
        ("user_id", L), ("passenger_id", L), ("username", S), ("email", S),
        ("password_hash", S), ("role_id", SH), ("is_active", B), ("last_login_at", TS),
        ("created_at", TS), ("updated_at", TS)),
    "user_sessions": _schema(
        ("session_id", L), ("user_id", L), ("token_hash", S), ("ip_address", S),
        ("user_agent", S), ("expires_at", TS), ("revoked", B), ("created_at", TS)),
    "access_requests": _schema(
        ("request_id", L), ("requested_at", TS), ("user_id", L), ("token", S), ("action", S),
        ("db_account", S), ("db_object", S), ("db_privilege", S)),
    "change_requests": _schema(
        ("request_id", L), ("received_at", TS), ("requested_at", TS), ("kind", S),
        ("passenger_id", L), ("flight_id", L), ("seat_number", S), ("booking_ref", S),
        ("booking_id", L), ("total_price", MONEY), ("class_id", SH), ("method_id", SH),
        ("reason", S), ("new_price", MONEY), ("new_status", S), ("payment_id", L),
        ("refund_amount", MONEY), ("user_id", L)),
    "audit_logs": _schema(
        ("log_id", L), ("user_id", L), ("action", S), ("entity_type", S), ("entity_id", L),
        ("old_value", S), ("new_value", S), ("ip_address", S), ("user_agent", S),
        ("created_at", TS)),
    "flight_price_history": _schema(
        ("price_history_id", L), ("flight_id", L), ("class_id", SH), ("old_price", MONEY),
        ("new_price", MONEY), ("changed_by", L), ("changed_at", TS)),
}

# Tables that hold the operational data (the order parents come before children).
DATA_TABLES = ["airlines", "airports", "flights", "seats", "passengers", "bookings",
               "payments", "users", "user_sessions", "audit_logs"]

# Request logs that feed the bulk operators.
REQUEST_TABLES = ["access_requests", "change_requests"]

# Allowed values of the enum columns, in declaration order (first is the default).
ENUMS: dict[tuple[str, str], list[str]] = {
    ("flights", "status"): ["scheduled", "boarding", "departed", "arrived", "cancelled",
                            "delayed"],
    ("seats", "seat_status"): ["available", "reserved", "booked", "unavailable"],
    ("bookings", "booking_status"): ["reserved", "confirmed", "cancelled", "completed",
                                     "no_show"],
    ("payments", "payment_status"): ["pending", "completed", "failed", "refunded",
                                     "partially_refunded"],
}
FLIGHT_STATUSES = ENUMS[("flights", "status")]

# Columns that may be null; every other column of a data table is required.
NULLABLE: dict[str, set[str]] = {
    "passengers": {"phone", "date_of_birth", "passport_number", "nationality", "city"},
    "users": {"passenger_id", "last_login_at"},
    "bookings": {"confirmed_at", "cancelled_at", "completed_at", "cancellation_reason"},
    "payments": {"transaction_ref", "gateway_response_code", "payment_date", "refunded_at"},
    "user_sessions": {"ip_address", "user_agent"},
    "audit_logs": {"ip_address", "user_agent", "user_id", "old_value", "new_value"},
}

# Maximum string lengths in characters, by column name (table-specific entries win).
MAX_LENGTH: dict[str, int] = {
    "flight_number": 10, "seat_number": 5, "booking_ref": 8, "currency": 3,
    "first_name": 80, "last_name": 80, "nationality": 80, "action": 80,
    "email": 180, "phone": 25, "passport_number": 30, "city": 100, "country": 100,
    "username": 60, "entity_type": 50, "cancellation_reason": 500, "user_agent": 512,
    "ip_address": 45, "transaction_ref": 128, "gateway_response_code": 30, "timezone": 60,
    "password_hash": 255, "token_hash": 255,
}
MAX_LENGTH_BY_TABLE: dict[tuple[str, str], int] = {
    ("airports", "iata_code"): 3, ("airlines", "iata_code"): 2,
    ("airports", "airport_name"): 150, ("airlines", "airline_name"): 150,
}

# Small unsigned integer columns (TINYINT UNSIGNED in the declared schema).
TINY_RANGE = (0, 255)
TINY_COLUMNS = {"class_id", "method_id", "role_id"}

# JSON text columns.
JSON_COLUMNS: dict[str, list[str]] = {"audit_logs": ["old_value", "new_value"]}

# Primary and unique keys; the first entry of each table is its primary key.
UNIQUE_KEYS: dict[str, list[tuple[str, ...]]] = {
    "airports": [("airport_id",), ("iata_code",)],
    "airlines": [("airline_id",), ("iata_code",)],
    "flights": [("flight_id",)],
    "seats": [("seat_id",), ("flight_id", "seat_number")],
    "passengers": [("passenger_id",), ("email",), ("passport_number",)],
    "bookings": [("booking_id",), ("booking_ref",), ("seat_id", "booking_status")],
    "payments": [("payment_id",), ("transaction_ref",)],
    "users": [("user_id",), ("username",), ("email",)],
    "user_sessions": [("session_id",), ("token_hash",)],
    "audit_logs": [("log_id",)],
}


@dataclass(frozen=True)
class Reference:
    """A foreign key: child.column refers to parent.parent_column."""
    child: str
    column: str
    parent: str
    parent_column: str
    on_delete: str = "restrict"


REFERENCES: list[Reference] = [
    Reference("flights", "airline_id", "airlines", "airline_id"),
    Reference("flights", "origin_airport_id", "airports", "airport_id"),
    Reference("flights", "dest_airport_id", "airports", "airport_id"),
    Reference("seats", "flight_id", "flights", "flight_id", "cascade"),
    Reference("bookings", "flight_id", "flights", "flight_id"),
    Reference("bookings", "seat_id", "seats", "seat_id"),
    Reference("bookings", "passenger_id", "passengers", "passenger_id"),
    Reference("users", "passenger_id", "passengers", "passenger_id", "set_null"),
    Reference("payments", "booking_id", "bookings", "booking_id"),
    Reference("user_sessions", "user_id", "users", "user_id", "cascade"),
]


@dataclass(frozen=True)
class CodeSet:
    """A reference to a fixed code list that has no table of its own."""
    table: str
    column: str
    low: int
    high: int


CODE_SETS: list[CodeSet] = [
    CodeSet("seats", "class_id", 1, 3),
    CodeSet("bookings", "class_id", 1, 3),
    CodeSet("payments", "method_id", 1, 4),
    CodeSet("users", "role_id", 1, 3),
]

# Seat cabins: class id, code and display name.
SEAT_CLASSES: list[tuple[int, str, str]] = [
    (1, "F", "First Class"),
    (2, "B", "Business Class"),
    (3, "E", "Economy Class"),
]
ECONOMY_CLASS_ID = 3

# Permission ids 1-12 in order, and the permission ids each role holds.
PERMISSIONS: list[str] = [
    "flight.create", "flight.update", "flight.delete", "flight.view", "seat.manage",
    "booking.create", "booking.cancel", "booking.view_all", "payment.view",
    "payment.refund", "user.manage", "report.view",
]
ROLES: list[tuple[int, str]] = [(1, "admin"), (2, "airline_staff"), (3, "customer")]
ROLE_PERMISSION_IDS: dict[int, list[int]] = {
    1: list(range(1, 13)),
    2: [1, 2, 4, 5, 8, 12],
    3: [4, 6, 7],
}
LOGOUT_ACTION = "session.logout"

# Database account grant matrix: account -> list of (object or '*', privileges).
# S = SELECT, I = INSERT, U = UPDATE; nobody is granted DELETE.
ACCOUNT_GRANTS: dict[str, list[tuple[str, str]]] = {
    "admin": [("*", "SIU")],
    "staff": [("flights", "SIU"), ("seats", "SU"), ("bookings", "S"), ("passengers", "S")],
    "app": [("bookings", "SIU"), ("seats", "SU"), ("payments", "SI"), ("flights", "S"),
            ("passengers", "S"), ("v_flight_availability", "S"),
            ("v_passenger_bookings", "S")],
}
PRIVILEGE_LETTERS = {"S": "SELECT", "I": "INSERT", "U": "UPDATE"}

# Change request kinds and the fields each needs, in checking order.
REQUEST_FIELDS: dict[str, list[str]] = {
    "reserve": ["passenger_id", "flight_id", "seat_number", "booking_ref", "total_price",
                "method_id"],
    "cancel": ["booking_id"],
    "confirm": ["booking_id"],
    "reprice": ["flight_id", "new_price"],
    "flight_status": ["flight_id", "new_status"],
    "refund": ["payment_id", "refund_amount"],
}

# Column defaults applied when a column is omitted on insert ("now" = time of load).
BOOKING_DEFAULTS: dict[str, object] = {
    "booking_status": "reserved",
    "currency": "USD",
    "reserved_at": "now",
    "created_at": "now",
    "updated_at": "now",
    "confirmed_at": None,
    "cancelled_at": None,
    "completed_at": None,
    "cancellation_reason": None,
}


def first_column(table: str) -> str:
    return SCHEMAS[table].fields[0].name

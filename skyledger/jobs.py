"""Runnable jobs: each takes a SparkSession and a folder of table data.

A job reads the tables it needs with their declared schemas from ``data_dir``
(one ``<table>.parquet`` dataset per table), runs one operator and returns its
result as a DataFrame.  Jobs that change tables write the new tables and their
outcome tables below the shared ``spark.checkpoint.dir`` and return the outcome
read back from storage.  Parameters of parameterized reports have defaults and
can be overridden by keyword.
"""

from __future__ import annotations

import datetime as dt
import functools
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import model
from skyledger.functions import at_time
from skyledger.operators import (access, audit, bookings, change_log, changes, duplicates, history, integrity, keys,
                                 layout, load, masking, no_shows, payments, reports, requests, views)
from skyledger.plans import validate
from skyledger.session import append_files, copy_only_small, cut, new_work_dir, scratch
from skyledger.sources.tables import load_tables
from skyledger.streaming import streams

# Defaults of the parameterized reports.
SEARCH_ORIGIN = "anmoek "
SEARCH_DEST = "MARGI"
SEARCH_DAY = dt.date(2025, 9, 26)
SEAT_FLIGHT = 1
HISTORY_PASSENGER = 1
OCCUPANCY_DAY = dt.date(2026, 6, 20)
ACTIVE_AT = dt.datetime(2026, 6, 1)
INSERT_CUTOFF = dt.datetime(2026, 5, 1)
BOOKINGS_AT = dt.datetime(2026, 1, 1)
NO_SHOW_CUTOFF = dt.datetime(2026, 5, 1)


def _tidy(job):
    """A job that writes its results, leaves no intermediate tables behind and spares the driver large tables."""
    @functools.wraps(job)
    def run(spark: SparkSession, *args, **kwargs) -> DataFrame:
        with scratch(spark), copy_only_small(spark):
            return job(spark, *args, **kwargs)
    return run


# ---------------------------------------------------------------- reports

def search_flights(spark: SparkSession, data_dir: str, origin_city: str = SEARCH_ORIGIN,
                   dest_city: str = SEARCH_DEST, day=SEARCH_DAY) -> DataFrame:
    """Non-cancelled flights between two cities on a day, with free seat counts, earliest first."""
    t = load_tables(spark, data_dir, "flights", "airlines", "airports", "seats")
    return reports.search_flights(t, origin_city, dest_city, day)


def available_seats(spark: SparkSession, data_dir: str, flight_id: int = SEAT_FLIGHT) -> DataFrame:
    """Free seats of one flight with class name and seat price, by class then seat number."""
    t = load_tables(spark, data_dir, "seats", "flights")
    return reports.available_seats(t, flight_id)


def booking_history(spark: SparkSession, data_dir: str,
                    passenger_id: int = HISTORY_PASSENGER) -> DataFrame:
    """One passenger's bookings, newest first, one row per payment attempt."""
    t = load_tables(spark, data_dir, "bookings", "flights", "airports", "seats", "payments")
    return reports.booking_history(t, passenger_id)


def booking_history_with_airline(spark: SparkSession, data_dir: str,
                                 passenger_id: int = HISTORY_PASSENGER) -> DataFrame:
    """Booking history of one passenger with the airline name."""
    t = load_tables(spark, data_dir, "bookings", "flights", "airlines", "airports", "seats",
                    "payments")
    return reports.booking_history(t, passenger_id, with_airline=True)


def passenger_bookings(spark: SparkSession, data_dir: str,
                       passenger_id: int | None = None) -> DataFrame:
    """Bookings with flight number, cities and departure, optionally for one passenger."""
    t = load_tables(spark, data_dir, "bookings", "flights", "airports")
    return reports.passenger_bookings(t, passenger_id)


def passenger_bookings_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booking history rows of all passengers with booking and passenger ids."""
    t = load_tables(spark, data_dir, "bookings", "flights", "airports", "seats", "payments")
    return reports.passenger_bookings_detail(t)


def daily_occupancy(spark: SparkSession, data_dir: str, as_of=OCCUPANCY_DAY) -> DataFrame:
    """Share of booked seat rows of the flights leaving on a day, fullest first."""
    t = load_tables(spark, data_dir, "flights", "seats")
    return reports.daily_occupancy(t, as_of)


def daily_occupancy_with_reserved(spark: SparkSession, data_dir: str,
                                  as_of=OCCUPANCY_DAY) -> DataFrame:
    """Daily occupancy counting booked and reserved seats."""
    t = load_tables(spark, data_dir, "flights", "seats")
    return reports.daily_occupancy(t, as_of, count_reserved=True)


def occupancy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occupancy (booked + reserved) of every flight that has seats."""
    t = load_tables(spark, data_dir, "flights", "seats")
    return reports.occupancy_report(t)


def flight_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flight with airline, cities, times, fare and available seats."""
    t = load_tables(spark, data_dir, "flights", "airlines", "airports", "seats")
    return reports.flight_availability(t)


def flight_availability_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight availability with available seats per cabin and duration."""
    t = load_tables(spark, data_dir, "flights", "airlines", "airports", "seats")
    return reports.flight_availability(t, detail=True)


def revenue_per_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid bookings, gross, refunds and net per flight, highest net first."""
    t = load_tables(spark, data_dir, "flights", "airlines", "bookings", "payments")
    return reports.revenue_per_flight(t)


def revenue_per_flight_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per flight keeping every flight with a known airline."""
    t = load_tables(spark, data_dir, "flights", "airlines", "bookings", "payments")
    return reports.revenue_per_flight(t, keep_empty=True)


def revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unordered revenue figures of every flight with a known airline."""
    t = load_tables(spark, data_dir, "flights", "airlines", "bookings", "payments")
    return reports.revenue_report(t)


def revenue_by_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue report summed per origin region, the shard key of the facts."""
    t = load_tables(spark, data_dir, "flights", "airlines", "airports", "bookings", "payments")
    return reports.revenue_by_partition(t)


# ---------------------------------------------------------------- integrity

def _data_tables(spark: SparkSession, data_dir: str) -> dict:
    return load_tables(spark, data_dir, *model.DATA_TABLES)


def check_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls in required columns, overlong text, out-of-range codes and bad JSON."""
    return integrity.check_columns(_data_tables(spark, data_dir))


def check_enums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status values outside their allowed sets."""
    return integrity.check_enums(load_tables(spark, data_dir, "flights", "seats", "bookings",
                                             "payments"))


def check_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights not arriving after departure and refunds above the paid amount."""
    return integrity.check_rules(load_tables(spark, data_dir, "flights", "payments"))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows sharing a primary or unique key under the schema collation."""
    return integrity.check_unique(_data_tables(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child rows whose reference has no parent, and codes outside their sets."""
    return integrity.check_foreign_keys(_data_tables(spark, data_dir))


def reconcile_seats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seats whose status disagrees with their bookings, and mismatched bookings."""
    return integrity.reconcile_seats(load_tables(spark, data_dir, "seats", "bookings"))


@_tidy
def validate_load(spark: SparkSession, data_dir: str,
                  out_dir: str | None = None) -> DataFrame:
    """Validate a raw load, write clean and quarantined rows, return counts per constraint."""
    out_dir = out_dir or new_work_dir(spark, "validate_load")
    return validate.validate_load(spark, _data_tables(spark, data_dir), out_dir)


# ---------------------------------------------------------------- access

def _write(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def _written(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def effective_permissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per user and permission held through the user's role."""
    return access.effective_permissions(load_tables(spark, data_dir, "users"))


def authorize_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allowed or denied per logged call, judged on the claimed user's role."""
    return access.authorize_actions(load_tables(spark, data_dir, "access_requests", "users"))


def validate_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The session each call's token names and whether it is usable then."""
    return access.validate_sessions(load_tables(spark, data_dir, "access_requests",
                                                "user_sessions"))


def authorize_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full check of each call: a valid session, then the owner's grants."""
    return access.authorize_requests(load_tables(spark, data_dir, "access_requests",
                                                 "user_sessions", "users"))


@_tidy
def revoke_sessions(spark: SparkSession, data_dir: str,
                    out_dir: str | None = None) -> DataFrame:
    """Revoke the sessions named by logout calls; writes the new sessions table."""
    out_dir = out_dir or new_work_dir(spark, "revoke_sessions")
    t = load_tables(spark, data_dir, "access_requests", "user_sessions")
    new_sessions, matched = access.revoke_sessions(t)
    _write(new_sessions, os.path.join(out_dir, "user_sessions"))
    _write(matched, os.path.join(out_dir, "revoked"))
    return _written(spark, os.path.join(out_dir, "revoked"))


def active_sessions(spark: SparkSession, data_dir: str, at=ACTIVE_AT) -> DataFrame:
    """Usable sessions per user at a moment."""
    return access.active_sessions(load_tables(spark, data_dir, "user_sessions"), at)


def audit_table_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged database statements that the account grant matrix does not cover."""
    return access.audit_table_access(load_tables(spark, data_dir, "access_requests"))


# ---------------------------------------------------------------- audit log

def audit_booking_inserts(spark: SparkSession, data_dir: str, cutoff=INSERT_CUTOFF) -> DataFrame:
    """booking_created audit rows for bookings created since a cutoff."""
    after = load_tables(spark, data_dir, "bookings")["bookings"]
    before = after.filter(F.col("created_at") < at_time(cutoff))
    return audit.audit_booking_inserts(before, after)


def audit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every audit row with the acting user's name."""
    return audit.audit_summary(load_tables(spark, data_dir, "audit_logs", "users"))


def audit_trail(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    """Audit history by entity, user, action or period with JSON values unpacked."""
    return audit.audit_trail(load_tables(spark, data_dir, "audit_logs"), **filters)


def latest_audit_rows(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The most recently written audit rows by log id."""
    return audit.latest_audit_rows(load_tables(spark, data_dir, "audit_logs"), n)


def price_history_from_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare history per flight rebuilt from price_updated audit rows."""
    return audit.price_history_from_audit(load_tables(spark, data_dir, "audit_logs"))


def compact_audit_logs(spark: SparkSession, data_dir: str,
                       out_dir: str | None = None) -> DataFrame:
    """The audit log with copies removed, written partitioned by day."""
    out_dir = out_dir or new_work_dir(spark, "compact_audit_logs")
    df = audit.compact_audit_logs(load_tables(spark, data_dir, "audit_logs"))
    audit.write_compacted(df, os.path.join(out_dir, "audit_logs"))
    return _written(spark, os.path.join(out_dir, "audit_logs")).select(*df.columns)


def bookings_as_of(spark: SparkSession, data_dir: str, at=BOOKINGS_AT) -> DataFrame:
    """The bookings as they stood at a past moment, rebuilt from the audit log."""
    return history.bookings_as_of(load_tables(spark, data_dir, "audit_logs"), at)


def reconcile_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings and payments whose present state the audit log doesn't account for."""
    return history.reconcile_audit_log(load_tables(spark, data_dir, "audit_logs", "bookings", "payments"))


def sales_by_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fare that a flight has had, how long it was in force and what was sold under it."""
    return history.sales_by_fare(load_tables(spark, data_dir, "audit_logs", "flights", "bookings"))


# ---------------------------------------------------------------- booking changes

_BOOKING_INPUTS = ("change_requests", "seats", "bookings", "payments", "passengers", "flights")


def _change_tables(spark: SparkSession, data_dir: str) -> dict:
    return load_tables(spark, data_dir, *_BOOKING_INPUTS)


def _write_change(spark: SparkSession, change: bookings.BookingChange, out_dir: str,
                  tables: tuple) -> DataFrame:
    """Write the changed tables, the new audit rows and the outcomes; return the outcomes."""
    for name in tables:
        _write(change.tables[name], os.path.join(out_dir, name))
    _write(change.audit, os.path.join(out_dir, "audit_logs_appended"))
    _write(change.outcomes, os.path.join(out_dir, "outcomes"))
    return _written(spark, os.path.join(out_dir, "outcomes"))


@_tidy
def reserve_seats(spark: SparkSession, data_dir: str,
                  out_dir: str | None = None) -> DataFrame:
    """Apply reserve requests in order; writes new seats, bookings, audit rows and outcomes."""
    t = _change_tables(spark, data_dir)
    change = bookings.reserve_seats(t, t["change_requests"])
    return _write_change(spark, change, out_dir or new_work_dir(spark, "reserve_seats"),
                         ("seats", "bookings"))


@_tidy
def book_seats(spark: SparkSession, data_dir: str,
               out_dir: str | None = None) -> DataFrame:
    """Book seats with generated references, prices and pending payments."""
    t = _change_tables(spark, data_dir)
    change = bookings.book_seats(t, t["change_requests"])
    return _write_change(spark, change, out_dir or new_work_dir(spark, "book_seats"),
                         ("seats", "bookings", "payments"))


@_tidy
def confirm_bookings(spark: SparkSession, data_dir: str,
                     out_dir: str | None = None) -> DataFrame:
    """Confirm paid reserved bookings in order; the seats become booked."""
    t = _change_tables(spark, data_dir)
    change = bookings.confirm_bookings(t, t["change_requests"])
    return _write_change(spark, change, out_dir or new_work_dir(spark, "confirm_bookings"),
                         ("seats", "bookings"))


@_tidy
def cancel_bookings(spark: SparkSession, data_dir: str,
                    out_dir: str | None = None) -> DataFrame:
    """Cancel cancellable bookings in order and free their seats."""
    t = _change_tables(spark, data_dir)
    change = bookings.cancel_bookings(t, t["change_requests"])
    return _write_change(spark, change, out_dir or new_work_dir(spark, "cancel_bookings"),
                         ("seats", "bookings"))


@_tidy
def replay_requests(spark: SparkSession, data_dir: str,
                    out_dir: str | None = None) -> DataFrame:
    """Replay mixed reserve, confirm and cancel requests in one order."""
    t = _change_tables(spark, data_dir)
    change = bookings.replay_requests(t, t["change_requests"])
    return _write_change(spark, change, out_dir or new_work_dir(spark, "replay_requests"),
                         ("seats", "bookings"))


def occupancy_after_replay(spark: SparkSession, data_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Occupancy of every flight after the request batch is replayed."""
    out_dir = out_dir or new_work_dir(spark, "occupancy_after_replay")
    replay_requests(spark, data_dir, out_dir)
    t = load_tables(spark, data_dir, "flights")
    t["seats"] = _written(spark, os.path.join(out_dir, "seats"))
    return reports.occupancy_report(t)


def revenue_after_cancellations(spark: SparkSession, data_dir: str,
                                out_dir: str | None = None) -> DataFrame:
    """Revenue per flight after the cancellation requests are applied."""
    out_dir = out_dir or new_work_dir(spark, "revenue_after_cancellations")
    cancel_bookings(spark, data_dir, out_dir)
    t = load_tables(spark, data_dir, "flights", "airlines", "payments")
    t["bookings"] = _written(spark, os.path.join(out_dir, "bookings"))
    return reports.revenue_per_flight(t)


def audit_booking_status(spark: SparkSession, data_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Status-change audit rows between the bookings before and after a replay."""
    out_dir = out_dir or new_work_dir(spark, "audit_booking_status")
    replay_requests(spark, data_dir, out_dir)
    before = load_tables(spark, data_dir, "bookings")["bookings"]
    after = _written(spark, os.path.join(out_dir, "bookings"))
    return audit.audit_booking_status(before, after)


@_tidy
def apply_change_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply requests of all kinds in one order; writes the new tables, audit rows, fares and outcomes."""
    out_dir = out_dir or new_work_dir(spark, "apply_change_log")
    t = _change_tables(spark, data_dir)
    change = change_log.apply_change_log(t, t["change_requests"])
    results = {**change.tables, "audit_logs_appended": change.audit, "flight_price_history_appended": change.fare_history,
               "violations": change.violations, "outcomes": change.outcomes}
    for name, rows in results.items():
        _write(rows, os.path.join(out_dir, name))
    return _written(spark, os.path.join(out_dir, "outcomes"))


# ---------------------------------------------------------------- keyed changes

def _keyed_change(spark, change: changes.KeyedChange, out_dir: str, table: str) -> DataFrame:
    _write(change.table, os.path.join(out_dir, table))
    _write(change.audit, os.path.join(out_dir, "audit_logs_appended"))
    if change.history is not None:
        _write(change.history, os.path.join(out_dir, "flight_price_history_appended"))
    _write(change.outcomes, os.path.join(out_dir, "outcomes"))
    return _written(spark, os.path.join(out_dir, "outcomes"))


@_tidy
def apply_fare_changes(spark: SparkSession, data_dir: str,
                       out_dir: str | None = None) -> DataFrame:
    """Apply fare changes in order with fare history and price_updated audit rows."""
    t = load_tables(spark, data_dir, "change_requests", "flights")
    return _keyed_change(spark, changes.apply_fare_changes(t, t["change_requests"]),
                         out_dir or new_work_dir(spark, "apply_fare_changes"), "flights")


@_tidy
def apply_flight_status_changes(spark: SparkSession, data_dir: str,
                                out_dir: str | None = None) -> DataFrame:
    """Apply flight status changes in order with audit rows."""
    t = load_tables(spark, data_dir, "change_requests", "flights")
    return _keyed_change(spark, changes.apply_flight_status_changes(t, t["change_requests"]),
                         out_dir or new_work_dir(spark, "apply_flight_status_changes"), "flights")


@_tidy
def apply_refunds(spark: SparkSession, data_dir: str,
                  out_dir: str | None = None) -> DataFrame:
    """Apply refunds in order, refusing any above the paid amount."""
    t = load_tables(spark, data_dir, "change_requests", "payments")
    return _keyed_change(spark, changes.apply_refunds(t, t["change_requests"]),
                         out_dir or new_work_dir(spark, "apply_refunds"), "payments")


def _images(spark, data_dir, job, table, out_dir):
    out_dir = out_dir or new_work_dir(spark, job)
    {"flights_fare": apply_fare_changes, "flights_status": apply_flight_status_changes,
     "payments": apply_refunds}[table](spark, data_dir, out_dir)
    name = "payments" if table == "payments" else "flights"
    before = load_tables(spark, data_dir, name)[name]
    return before, _written(spark, os.path.join(out_dir, name))


def capture_price_history(spark: SparkSession, data_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Fare-history rows between the flights before and after fare changes."""
    before, after = _images(spark, data_dir, "capture_price_history", "flights_fare", out_dir)
    return audit.capture_price_history(before, after)


def audit_price_changes(spark: SparkSession, data_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """price_updated audit rows between the flights before and after fare changes."""
    before, after = _images(spark, data_dir, "audit_price_changes", "flights_fare", out_dir)
    return audit.audit_price_changes(before, after)


def audit_flight_status(spark: SparkSession, data_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Status audit rows between the flights before and after status changes."""
    before, after = _images(spark, data_dir, "audit_flight_status", "flights_status", out_dir)
    return audit.audit_flight_status(before, after)


def audit_payment_status(spark: SparkSession, data_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Status audit rows between the payments before and after refunds."""
    before, after = _images(spark, data_dir, "audit_payment_status", "payments", out_dir)
    return audit.audit_payment_status(before, after)


# ---------------------------------------------------------------- loads and layout

RESERVATION_DATABASE = "reservations"
LAYOUT_DATABASE = "reservations_layout"
DEFAULTS_NOW = dt.datetime(2026, 6, 22)
DELETE_BEFORE = dt.datetime(2026, 1, 1)


def create_reservation_tables(spark: SparkSession, data_dir: str,
                              location: str | None = None) -> DataFrame:
    """Create the namespace and every typed table if absent."""
    location = location or new_work_dir(spark, "create_reservation_tables")
    first = load.create_tables(spark, RESERVATION_DATABASE, location)
    # Creating again leaves the existing tables untouched.
    again = load.create_tables(spark, RESERVATION_DATABASE, location)
    counts = load.table_summary({n: spark.table(f"{RESERVATION_DATABASE}.{n}")
                                 for n in model.SCHEMAS})
    return (first.join(again.select("table_name", F.col("existed").alias("existed_on_rerun")),
                       "table_name")
            .join(counts.select("table_name", "rows"), "table_name"))


def read_typed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every table with its declared schema; row counts and schemas."""
    names = model.DATA_TABLES + model.REQUEST_TABLES
    return load.table_summary(load_tables(spark, data_dir, *names))


@_tidy
def insert_ignore_passengers(spark: SparkSession, data_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Load passengers in order, skipping rows that collide on a unique key."""
    out_dir = out_dir or new_work_dir(spark, "insert_ignore_passengers")
    p = load_tables(spark, data_dir, "passengers")["passengers"]
    res = load.insert_ignore(p, ["passenger_id", "email", "passport_number"],
                             ["created_at", "passenger_id"])
    res = res.persist()
    _write(res.filter(F.col("outcome") == "inserted").drop("outcome", "conflict"),
           os.path.join(out_dir, "passengers"))
    _write(res.select("passenger_id", "outcome", "conflict"), os.path.join(out_dir, "outcomes"))
    res.unpersist()
    return _written(spark, os.path.join(out_dir, "outcomes"))


@_tidy
def append_rows_strict(spark: SparkSession, data_dir: str,
                       out_dir: str | None = None) -> DataFrame:
    """Append the batch of new bookings only when every row passes every check.

    The rows join the table at ``out_dir/bookings`` as one new folder; the files that it
    already has stay as they are, and a refused batch writes nothing.
    """
    out_dir = out_dir or new_work_dir(spark, "append_rows_strict")
    t = _change_tables(spark, data_dir)
    change = bookings.reserve_seats(t, t["change_requests"])
    batch = cut(change.result.new_bookings)
    bad = load.strict_append_check(t["bookings"], batch, t)
    n_batch, n_bad = batch.count(), bad.count()
    committed = n_bad == 0
    if committed:
        append_files(batch, os.path.join(out_dir, "bookings"))
    return spark.createDataFrame([(n_batch, n_bad, committed)],
                                 "batch_rows long, violations long, committed boolean")


def apply_defaults(spark: SparkSession, data_dir: str, now=DEFAULTS_NOW) -> DataFrame:
    """Booking rows from reserve requests with omitted columns defaulted."""
    r = load_tables(spark, data_dir, "change_requests")["change_requests"]
    rows = (r.filter(F.col("kind") == "reserve").dropDuplicates(["request_id"])
            .select("request_id", "booking_ref", "passenger_id", "flight_id", "total_price"))
    return load.apply_defaults(rows, model.BOOKING_DEFAULTS, now).select(
        "request_id", "booking_ref", "passenger_id", "flight_id", "total_price", "booking_status",
        "currency", "reserved_at", "created_at", "updated_at", "confirmed_at", "cancelled_at",
        "completed_at", "cancellation_reason")


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive booking ids above the current maximum in request order."""
    t = load_tables(spark, data_dir, "change_requests", "bookings")
    rows = (t["change_requests"].filter(F.col("kind") == "reserve").dropDuplicates(["request_id"])
            .select("request_id", "requested_at"))
    return load.assign_ids(rows, t["bookings"].select("booking_id"),
                           ["requested_at", "request_id"]).select("request_id", "booking_id")


def register_views(spark: SparkSession, data_dir: str, passenger_id: int = HISTORY_PASSENGER
                   ) -> DataFrame:
    """Register tables and views, then query a view with a bound parameter."""
    t = load_tables(spark, data_dir, "flights", "airlines", "airports", "seats", "bookings")
    views.register_views(spark, t)
    return spark.sql("SELECT * FROM v_passenger_bookings WHERE passenger_id = :pid",
                     args={"pid": passenger_id})


def register_report_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the occupancy, revenue and audit reports as views; rows in each.

    They answer SQL with bound parameters, such as
    ``SELECT * FROM v_revenue_report WHERE flight_id = :flight``.
    """
    names = ("flights", "seats", "airlines", "bookings", "payments", "audit_logs", "users")
    views.register_views(spark, load_tables(spark, data_dir, *names))
    count = "SELECT '{0}' AS view_name, count(*) AS rows FROM {0}"
    return spark.sql(" UNION ALL ".join(count.format(v) for v in ("v_occupancy_report", "v_revenue_report", "v_audit_summary")))


def write_partitioned_bookings(spark: SparkSession, data_dir: str,
                               out_dir: str | None = None) -> DataFrame:
    """Write bookings partitioned by origin region; rows per partition."""
    out_dir = out_dir or new_work_dir(spark, "write_partitioned_bookings")
    t = load_tables(spark, data_dir, "bookings", "flights", "airports")
    path = os.path.join(out_dir, "bookings_by_region")
    layout.write_partitioned(layout.bookings_by_origin_region(t), path, "region_id",
                             ["booking_id"])
    return (spark.read.parquet(path).groupBy("region_id").agg(F.count("*").alias("rows"))
            .select(F.col("region_id").cast("long"), "rows"))


def write_airline_shards(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write flights with their seats, bookings and payments by airline and year; rows per shard."""
    t = load_tables(spark, data_dir, "flights", "seats", "bookings", "payments")
    return layout.write_airline_shards(t, out_dir or new_work_dir(spark, "write_airline_shards"))


def write_clustered_tables(spark: SparkSession, data_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Lay the large tables out for their lookups; rows per written table."""
    out_dir = out_dir or new_work_dir(spark, "write_clustered_tables")
    t = load_tables(spark, data_dir, "flights", "seats", "bookings", "payments", "audit_logs",
                    "user_sessions")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return layout.write_clustered(t, out_dir).unionByName(
        layout.write_bucketed(t, LAYOUT_DATABASE, os.path.join(out_dir, "bucketed"), buckets))


@_tidy
def delete_flights(spark: SparkSession, data_dir: str, before=DELETE_BEFORE,
                   out_dir: str | None = None) -> DataFrame:
    """Delete old cancelled flights with their seats unless bookings block them."""
    out_dir = out_dir or new_work_dir(spark, "delete_flights")
    t = load_tables(spark, data_dir, "flights", "seats", "bookings")
    res, new = keys.delete_flights(t, keys.old_cancelled_flights(t["flights"], before))
    for name, df in new.items():
        _write(df, os.path.join(out_dir, name))
    _write(res, os.path.join(out_dir, "outcomes"))
    return _written(spark, os.path.join(out_dir, "outcomes"))


@_tidy
def delete_passengers(spark: SparkSession, data_dir: str,
                      out_dir: str | None = None) -> DataFrame:
    """Delete inactive passengers unless bookings block them; unlink users."""
    out_dir = out_dir or new_work_dir(spark, "delete_passengers")
    t = load_tables(spark, data_dir, "passengers", "bookings", "users")
    res, new = keys.delete_passengers(t, t["passengers"].filter(~F.col("is_active")))
    for name, df in new.items():
        _write(df, os.path.join(out_dir, name))
    _write(res, os.path.join(out_dir, "outcomes"))
    return _written(spark, os.path.join(out_dir, "outcomes"))


@_tidy
def merge_duplicate_passengers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep one record of each passenger; writes the new passengers, bookings and users."""
    out_dir = out_dir or new_work_dir(spark, "merge_duplicate_passengers")
    removed, new = duplicates.merge_duplicate_passengers(load_tables(spark, data_dir, "passengers", "bookings", "users"))
    for name, df in new.items():
        _write(df, os.path.join(out_dir, name))
    _write(removed, os.path.join(out_dir, "removed"))
    return _written(spark, os.path.join(out_dir, "removed"))


@_tidy
def rekey_airports(spark: SparkSession, data_dir: str, offset: int = 10000,
                   out_dir: str | None = None, mapping: DataFrame | None = None) -> DataFrame:
    """Give airports new ids and carry them to the flights.

    ``mapping`` has columns (old_id, new_id) and may name only some airports;
    without it every id grows by ``offset``.
    """
    out_dir = out_dir or new_work_dir(spark, "rekey_airports")
    t = load_tables(spark, data_dir, "airports", "flights")
    if mapping is None:
        mapping = t["airports"].select(F.col("airport_id").alias("old_id"),
                                       (F.col("airport_id") + offset).alias("new_id"))
    new = keys.rekey_airports(t, mapping)
    for name, df in new.items():
        _write(df, os.path.join(out_dir, name))
    return _written(spark, os.path.join(out_dir, "flights")).select(
        "flight_id", "origin_airport_id", "dest_airport_id")


def validate_change_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """First problem and lateness of each change request."""
    r = load_tables(spark, data_dir, "change_requests")["change_requests"]
    return requests.validate_change_requests(r)


# ---------------------------------------------------------------- streams

def stream_session_checks(spark: SparkSession, data_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Session checks of the access log as it streams in."""
    return streams.stream_session_checks(spark, data_dir,
                                         out_dir or new_work_dir(spark, "stream_session_checks"))


def stream_validate_requests(spark: SparkSession, data_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Validate streaming change requests into clean and quarantine sinks."""
    return streams.stream_validate_requests(
        spark, data_dir, out_dir or new_work_dir(spark, "stream_validate_requests"))


def stream_fare_history(spark: SparkSession, data_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Fare history from streaming reprice requests, fare kept as keyed state."""
    return streams.stream_fare_history(spark, data_dir,
                                       out_dir or new_work_dir(spark, "stream_fare_history"))


def stream_reservations(spark: SparkSession, data_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Reserve, confirm and cancel requests applied as they stream in."""
    return streams.stream_reservations(spark, data_dir,
                                       out_dir or new_work_dir(spark, "stream_reservations"))


def stream_audit(spark: SparkSession, data_dir: str,
                 out_dir: str | None = None) -> DataFrame:
    """Audit rows for every change the request stream makes."""
    return streams.stream_audit(spark, data_dir, out_dir or new_work_dir(spark, "stream_audit"))


def stream_availability(spark: SparkSession, data_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Available seats per flight kept current from the request stream."""
    return streams.stream_availability(spark, data_dir,
                                       out_dir or new_work_dir(spark, "stream_availability"))


# ---------------------------------------------------------------- route and passenger analytics

def route_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights, occupancy and net revenue per origin-destination route."""
    t = load_tables(spark, data_dir, "flights", "airports", "seats", "bookings", "payments")
    return reports.route_performance(t)


def passenger_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid bookings, gross, refunds and net per passenger."""
    return reports.passenger_revenue(load_tables(spark, data_dir, "bookings", "payments"))


def no_show_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed bookings, no-shows and no-show share per flight."""
    return reports.no_show_report(load_tables(spark, data_dir, "bookings", "flights"))


def predict_no_shows(spark: SparkSession, data_dir: str, cutoff=NO_SHOW_CUTOFF) -> DataFrame:
    """How likely the passengers of coming flights are not to show up."""
    return no_shows.predict_no_shows(load_tables(spark, data_dir, "bookings", "flights"), cutoff)


def no_show_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of finished bookings that ended as no-show, per flight and per route."""
    return reports.no_show_rate(load_tables(spark, data_dir, "flights", "bookings"))


def refund_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money paid per flight that could still have to be refunded."""
    return reports.refund_exposure(load_tables(spark, data_dir, "flights", "bookings", "payments"))


def route_load_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occupancy per route and month of departure."""
    return reports.route_load_factor(load_tables(spark, data_dir, "flights", "seats"))


def session_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logins, logouts and API calls per user and day."""
    return access.session_activity(load_tables(spark, data_dir, "audit_logs", "access_requests"))


# ---------------------------------------------------------------- payments, permissions and personal data

def reconcile_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings that are unpaid, underpaid, charged twice, paid in another currency or after cancellation."""
    return payments.reconcile_payments(load_tables(spark, data_dir, "bookings", "payments"))


def review_permissions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Which permissions each role holds, uses or is refused; also stores the grants that the table of them lacks."""
    out_dir = out_dir or new_work_dir(spark, "review_permissions")
    access.store_role_permissions(access.role_permissions(spark), os.path.join(out_dir, "role_permissions"))
    return access.review_permissions(load_tables(spark, data_dir, "users", "user_sessions", "access_requests"))


def export_masked_tables(spark: SparkSession, data_dir: str, secret: str = "change-me", out_dir: str | None = None) -> DataFrame:
    """Write copies of the tables about people without names, contacts or credentials; returns the passengers.

    The folders of the copies must not exist yet.
    """
    out_dir = out_dir or new_work_dir(spark, "export_masked_tables")
    for name, table in load_tables(spark, data_dir, "passengers", "users", "user_sessions", "bookings", "audit_logs").items():
        masking.mask(table, secret).write.parquet(os.path.join(out_dir, name))
    return _written(spark, os.path.join(out_dir, "passengers")).drop(*masking.EMPTIED)

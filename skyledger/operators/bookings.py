"""Bulk booking changes: reserve, book, confirm, cancel and mixed replays.

Each operator takes the current tables and a table of change requests, and
returns the outcome of every request plus the changed tables, as if the
requests had been applied one at a time in (requested_at, request_id) order.
The ordered replay itself lives in :mod:`skyledger.plans.replay`; this module
chooses the request kinds and rules and shapes the outcome tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.plans.replay import ReplayConfig, ReplayResult, apply_to_tables, replay


@dataclass
class BookingChange:
    """Outcomes of one batch and the tables after it."""
    outcomes: DataFrame
    tables: dict
    audit: DataFrame
    result: ReplayResult


def _run(t: dict, requests: DataFrame, cfg: ReplayConfig, columns: list) -> BookingChange:
    res = replay(t, requests, cfg)
    return BookingChange(res.outcomes.select(*columns), apply_to_tables(t, res), res.audit, res)


def reserve_seats(t: dict, requests: DataFrame) -> BookingChange:
    """The first valid request for an available seat wins and adds a reserved booking.

    Outcomes in order: invalid, seat_not_found, seat_unavailable, duplicate_ref,
    duplicate_key, reserved.
    """
    cfg = ReplayConfig(kinds=("reserve",))
    return _run(t, requests, cfg, ["request_id", "outcome", "seat_id",
                                   F.col("result_booking_id").alias("booking_id")])


def book_seats(t: dict, requests: DataFrame) -> BookingChange:
    """Reserve, generate a base-36 reference, price the seat and add a pending payment.

    Outcomes in order: invalid, seat_not_found, class_mismatch,
    seat_unavailable (the message names the seat's status), duplicate_key, booked.
    """
    cfg = ReplayConfig(kinds=("reserve",), check_refs=False, booking_mode=True)
    return _run(t, requests, cfg, [
        "request_id", "outcome", F.col("result_booking_id").alias("booking_id"),
        F.when(F.col("outcome") == "booked", F.col("booking_ref")).alias("booking_ref"),
        F.when(F.col("outcome") == "booked", F.col("payment_id")).alias("payment_id"),
        F.when(F.col("outcome") == "booked", F.col("total_price")).alias("total_price"),
        "message"])


def confirm_bookings(t: dict, requests: DataFrame) -> BookingChange:
    """Confirm reserved bookings that have a completed payment; the seat becomes booked.

    Outcomes in order: not_found, refused, unpaid, duplicate_key, confirmed.
    """
    cfg = ReplayConfig(kinds=("confirm",))
    return _run(t, requests, cfg, ["request_id", "booking_id", "outcome"])


def cancel_bookings(t: dict, requests: DataFrame) -> BookingChange:
    """Cancel cancellable bookings and free their seats; terminal bookings are refused.

    Outcomes in order: not_found, refused, duplicate_key, cancelled.  Payments
    are untouched.
    """
    cfg = ReplayConfig(kinds=("cancel",))
    return _run(t, requests, cfg, ["request_id", "booking_id", "outcome", "message"])


def replay_requests(t: dict, requests: DataFrame) -> BookingChange:
    """Mixed reserve, confirm and cancel requests in one order, so freed seats resell.

    Reserve requests whose reference is used for different seats are refused
    up front (ref_conflict).
    """
    cfg = ReplayConfig(kinds=("reserve", "confirm", "cancel"), ref_conflict=True)
    return _run(t, requests, cfg, ["request_id", "kind", "outcome",
                                   F.col("result_booking_id").alias("booking_id")])

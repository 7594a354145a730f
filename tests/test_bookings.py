import datetime as dt
import decimal
import os

import pytest
from pyspark.sql import functions as F

from skyledger.model import SCHEMAS
from skyledger.operators import bookings
from skyledger.sources.tables import load_tables
from tests.sequential import replay_model

INPUTS = ("change_requests", "seats", "bookings", "payments", "passengers", "flights")


def _rows(df):
    return [r.asDict() for r in df.collect()]


def _model_inputs(t):
    return {k: _rows(t[k]) for k in ("seats", "bookings", "payments", "passengers", "flights")}


def _check(change, t, kinds, id_col="booking_id", **kw):
    want, want_seats, _ = replay_model(_model_inputs(t), _rows(t["change_requests"]), kinds, **kw)
    got = {r.request_id: (r.outcome, r[id_col]) for r in change.outcomes.collect()}
    assert set(got) == set(want)
    bad = [(k, got[k], want[k]) for k in want if got[k][0] != want[k][0]]
    assert not bad, bad[:10]
    return got, want, want_seats


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reserve_matches_sequential_model(spark, data_root, folder):
    t = load_tables(spark, os.path.join(data_root, folder), *INPUTS)
    change = bookings.reserve_seats(t, t["change_requests"])
    got, want, want_seats = _check(change, t, ("reserve",))
    assert {k: v[1] for k, v in got.items()} == {k: v[1] for k, v in want.items()}
    seats = {r.seat_id: r.seat_status.rstrip(" ").lower() for r in change.tables["seats"].collect()}
    assert seats == want_seats


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cancel_matches_sequential_model(spark, data_root, folder):
    t = load_tables(spark, os.path.join(data_root, folder), *INPUTS)
    change = bookings.cancel_bookings(t, t["change_requests"])
    _check(change, t, ("cancel",))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_confirm_matches_sequential_model(spark, data_root, folder):
    t = load_tables(spark, os.path.join(data_root, folder), *INPUTS)
    change = bookings.confirm_bookings(t, t["change_requests"])
    _check(change, t, ("confirm",))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_book_seats_matches_sequential_model(spark, data_root, folder):
    t = load_tables(spark, os.path.join(data_root, folder), *INPUTS)
    change = bookings.book_seats(t, t["change_requests"])
    got, want, _ = _check(change, t, ("reserve",), booking_mode=True, check_refs=False)
    assert {k: v[1] for k, v in got.items()} == {k: v[1] for k, v in want.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_replay_matches_sequential_model(spark, data_root, folder):
    t = load_tables(spark, os.path.join(data_root, folder), *INPUTS)
    change = bookings.replay_requests(t, t["change_requests"])
    got, want, want_seats = _check(change, t, ("reserve", "confirm", "cancel"), ref_conflict=True)
    assert {k: v[1] for k, v in got.items()} == {k: v[1] for k, v in want.items()}
    seats = {r.seat_id: r.seat_status.rstrip(" ").lower() for r in change.tables["seats"].collect()}
    assert seats == want_seats


def _made_up_tables(spark):
    # Made-up tables for the test: two flights, four seats, two bookings.
    ts = dt.datetime(2026, 5, 1)
    dep = dt.datetime(2026, 7, 1)
    D = decimal.Decimal
    flights = [(1, "AA1", 1, 1, 1, 2, dep, dep + dt.timedelta(hours=2), D("100.00"), "scheduled", ts, ts),
               (2, "AA2", 1, 1, 2, 1, dep, dep + dt.timedelta(hours=2), D("90.00"), "scheduled", ts, ts)]
    seats = [(10, 1, 1, "1A", 1, "available", D("50.00"), ts, ts),
             (11, 1, 1, "1B", 3, "Reserved ", D("0.00"), ts, ts),
             (12, 2, 1, "2A", 3, "available", D("0.00"), ts, ts),
             (13, 2, 1, "2B", 3, "available", D("0.00"), ts, ts)]
    bookings_ = [(100, "REFA0001", 1, 1, 11, 3, "reserved", D("90.00"), "USD", ts, None, None, None,
                  None, ts, ts),
                 (101, "REFA0002", 1, 2, 12, 3, "cancelled", D("90.00"), "USD", ts, None, ts, None,
                  None, ts, ts)]
    payments = [(1000, 100, 1, D("90.00"), "USD", "completed", None, None, ts, D("0.00"), None, ts, ts)]
    passengers = [(1, "A", "B", "a@x.org", None, None, None, None, "h", None, True, ts, ts)]
    t = {"flights": spark.createDataFrame(flights, SCHEMAS["flights"]),
         "seats": spark.createDataFrame(seats, SCHEMAS["seats"]),
         "bookings": spark.createDataFrame(bookings_, SCHEMAS["bookings"]),
         "payments": spark.createDataFrame(payments, SCHEMAS["payments"]),
         "passengers": spark.createDataFrame(passengers, SCHEMAS["passengers"])}
    return t


def _req(rid, minute, kind, **kw):
    base = dict(request_id=rid, received_at=dt.datetime(2026, 6, 1, 0, minute),
                requested_at=dt.datetime(2026, 6, 1, 0, minute), kind=kind, passenger_id=None,
                flight_id=None, seat_number=None, booking_ref=None, booking_id=None,
                total_price=None, class_id=None, method_id=None, reason=None, new_price=None,
                new_status=None, payment_id=None, refund_amount=None, user_id=None)
    base.update(kw)
    return base


def _run_case(spark, op, reqs, kinds, **kw):
    t = _made_up_tables(spark)
    t["change_requests"] = spark.createDataFrame([tuple(r.values()) for r in reqs],
                                                 SCHEMAS["change_requests"])
    change = op(t, t["change_requests"])
    want, _, _ = replay_model(_model_inputs(t), _rows(t["change_requests"]), kinds, **kw)
    got = {r.request_id: (r.outcome, r.booking_id) for r in change.outcomes.collect()}
    return got, want


def test_replay_resells_freed_seat_and_cancels_new_booking(spark):
    D = decimal.Decimal
    reqs = [
        _req(1, 1, "reserve", passenger_id=1, flight_id=1, seat_number="1a ", booking_ref="NEW00001",
             total_price=D("150.00")),
        _req(2, 2, "confirm", booking_id=100),
        _req(3, 3, "cancel", booking_id=102, reason="made-up reason"),   # the booking request 1 creates
        _req(4, 4, "reserve", passenger_id=1, flight_id=1, seat_number="1A", booking_ref="NEW00002",
             total_price=D("150.00")),
        _req(5, 5, "cancel", booking_id=100),
        _req(6, 6, "reserve", passenger_id=1, flight_id=1, seat_number="1B", booking_ref="NEW00003",
             total_price=D("90.00")),
        _req(7, 7, "cancel", booking_id=104),   # the booking request 6 creates
        _req(7, 7, "cancel", booking_id=104),   # an exact copy
    ]
    got, want = _run_case(spark, bookings.replay_requests, reqs, ("reserve", "confirm", "cancel"),
                          ref_conflict=True)
    assert got == {k: (v[0], v[1]) for k, v in want.items()}
    assert got[3] == ("cancelled", 102) and got[4] == ("reserved", 103)


def test_reserve_reference_taken_on_another_seat(spark):
    D = decimal.Decimal
    reqs = [
        _req(1, 1, "reserve", passenger_id=1, flight_id=2, seat_number="2A", booking_ref="DUP00001",
             total_price=D("1.00")),
        _req(2, 2, "reserve", passenger_id=1, flight_id=2, seat_number="2B", booking_ref="dup00001",
             total_price=D("1.00")),
        _req(3, 3, "reserve", passenger_id=1, flight_id=2, seat_number="2B", booking_ref="REFA0001",
             total_price=D("1.00")),
        _req(4, 4, "reserve", passenger_id=1, flight_id=2, seat_number="2B", booking_ref="OK000001",
             total_price=D("1.00")),
        _req(5, 0, "reserve", passenger_id=9, flight_id=2, seat_number="2A", booking_ref="X0000001",
             total_price=D("1.00")),
    ]
    got, want = _run_case(spark, bookings.reserve_seats, reqs, ("reserve",))
    assert got == {k: (v[0], v[1]) for k, v in want.items()}
    assert [got[i][0] for i in (1, 2, 3, 4, 5)] == ["reserved", "duplicate_ref", "duplicate_ref",
                                                     "reserved", "invalid"]


def test_cancel_on_a_seat_missing_from_seats_counts_its_bookings(spark):
    # Made-up case: booking 101 (cancelled) and a new live booking share seat 99,
    # which is not in the seats table; cancelling the live one breaks the seat key.
    t = _made_up_tables(spark)
    extra = t["bookings"].filter("booking_id = 101").selectExpr(
        "102 AS booking_id", "'REFA0003' AS booking_ref", *[c for c in t["bookings"].columns
                                                            if c not in ("booking_id", "booking_ref")])
    extra = extra.withColumn("booking_status", F.lit("reserved"))
    t["bookings"] = (t["bookings"].unionByName(extra.select(*t["bookings"].columns))
                     .withColumn("seat_id", F.when(F.col("booking_id").isin(101, 102), F.lit(99))
                                 .otherwise(F.col("seat_id"))))
    reqs = [_req(1, 1, "cancel", booking_id=102)]
    t["change_requests"] = spark.createDataFrame([tuple(r.values()) for r in reqs],
                                                 SCHEMAS["change_requests"])
    got = {r.request_id: r.outcome for r in bookings.cancel_bookings(t, t["change_requests"]).outcomes.collect()}
    want, _, _ = replay_model(_model_inputs(t), _rows(t["change_requests"]), ("cancel",))
    assert got == {k: v[0] for k, v in want.items()} == {1: "duplicate_key"}

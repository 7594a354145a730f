"""Past states, fares and gaps read from audit logs that are made up for the tests."""

import datetime as dt
import decimal
import random

import pytest

from skyledger.model import SCHEMAS
from skyledger.operators.audit import price_history_from_audit
from skyledger.operators.history import bookings_as_of, reconcile_audit_log, sales_by_fare

D = decimal.Decimal
DAY = lambda d, h=0: dt.datetime(2026, 1, d, h)


def _table(spark, name, rows):
    fields = SCHEMAS[name].fieldNames()
    return spark.createDataFrame([tuple((dict.fromkeys(fields) | row).values()) for row in rows], SCHEMAS[name])


def _log(spark, rows):
    """Audit rows (log_id, entity_type, entity_id, action, new_value, created_at); every third one is repeated."""
    keys = ["log_id", "entity_type", "entity_id", "action", "new_value", "created_at"]
    rows = [dict(zip(keys, row)) for row in rows]
    return _table(spark, "audit_logs", rows + rows[::3])


MADE = '{"booking_ref":"R1","passenger_id":7,"flight_id":8,"seat_id":9,"booking_status":"reserved","total_price":250.00}'


def test_bookings_at_a_moment(spark):
    log = _log(spark, [
        (1, "booking", 1, "booking_created", MADE, DAY(1)),
        (2, "booking", 1, "status_changed_to_cancelled", None, DAY(5)),
        (3, "booking", 1, "status_changed_to_confirmed", None, DAY(3)),  # logged late
        (4, "booking", 1, "status_changed_to_no_show", None, DAY(9)),  # after the moment
        (5, "booking", 2, "booking_created", MADE.replace("R1", "R2"), DAY(2)),
        (6, "booking", 2, "booking_created", MADE, DAY(4)),  # a second creation
        (7, "booking", 3, "booking_created", MADE[:40], DAY(2)),
        (8, "booking", 4, "booking_created", "[1]", DAY(2)),
        (9, "booking", 4, "status_changed_to_confirmed", None, DAY(2)),
        (10, "booking", 5, "status_changed_to_confirmed", None, DAY(2)),  # never created
        (11, "booking", 6, "booking_created", MADE, DAY(8)),
        (12, "payment", 1, "status_changed_to_failed", None, DAY(6)),
        (13, "booking", 7, "booking_created", MADE, DAY(7)),
        (14, "booking", 7, "status_changed_to_completed", None, DAY(7)),
        (15, "booking", 7, "status_changed_to_confirmed", None, DAY(7)),  # the same time, logged later
    ])
    got = sorted(tuple(r) for r in bookings_as_of({"audit_logs": log}, DAY(7)).collect())
    fields = (7, 8, 9, D("250.00"))
    none = (None,) * 5
    assert got == [(1, "R1", *fields, "cancelled", DAY(5)), (2, "R2", *fields, "reserved", DAY(2)), (3, *none, None, None),
                   (4, *none, "confirmed", DAY(2)), (7, "R1", *fields, "confirmed", DAY(7))]


def test_one_case_for_each_fault(spark):
    log = _log(spark, [
        (1, "booking", 1, "booking_created", MADE, DAY(1)), (2, "booking", 1, "status_changed_to_confirmed", None, DAY(2)),
        (3, "booking", 2, "status_changed_to_cancelled", None, DAY(2)), (4, "booking", 3, "booking_created", MADE, DAY(1)),
        (5, "booking", 9, "booking_created", MADE, DAY(1)), (6, "booking", 4, "booking_created", "{", DAY(1)),
        (7, "payment", 1, "status_changed_to_completed", None, DAY(3)), (8, "payment", 1, "status_changed_to_failed", None, DAY(2)),
        (9, "payment", 2, "status_changed_to_failed", None, DAY(2)), (10, "payment", 8, "viewed", None, DAY(2)),
        (11, "flight", 77, "price_updated", None, DAY(2)),
    ])
    bookings = _table(spark, "bookings", [dict(booking_id=i, booking_status=s) for i, s in
                                          [(1, "Confirmed "), (2, "cancelled"), (3, "completed"), (4, "no_show"), (5, "reserved")]])
    payments = _table(spark, "payments", [dict(payment_id=i, payment_status=s) for i, s in [(1, "completed"), (2, "pending"), (3, "pending")]])
    got = {tuple(r) for r in reconcile_audit_log({"audit_logs": log, "bookings": bookings, "payments": payments}).collect()}
    assert got == {("booking", 2, "not_created", "cancelled", "cancelled"), ("booking", 3, "status_differs", "completed", "reserved"),
                   ("booking", 5, "not_created", "reserved", None), ("booking", 9, "unknown_entity", None, "reserved"),
                   ("payment", 2, "status_differs", "pending", "failed"), ("payment", 8, "unknown_entity", None, None)}


def _prices(spark, rows):
    return _table(spark, "audit_logs", [dict(log_id=i, entity_type="flight", entity_id=f, action="price_updated", created_at=at,
                                             old_value=old, new_value=new) for i, f, at, old, new in rows])


@pytest.mark.parametrize("text,price", [
    ('{"base_price": 250.00}', D("250.00")), (' {"base_price":25e1, "x": [1]}\n', D("250.00")), ('{"base_price": 1, "base_price": 2}', D("2.00")),
    ('{"base_price": 250.00} x', None), ('{"base_price": "250"}', None), ('{"base_price": true}', None), ('{"base_price": NaN}', None),
    ('{"base_price": null}', None), ("250", None), ('{"base_pri', None), ("{}", None), (None, None)])
def test_only_valid_json_gives_a_fare(spark, text, price):
    log = _prices(spark, [(1, 1, DAY(1), '{"base_price": 5}', text)])
    got = [r.new_price for r in price_history_from_audit({"audit_logs": log}).collect()]
    assert got == ([] if price is None else [price])


def test_each_sale_counts_under_one_fare(spark):
    """Many changes and bookings at the same few moments, so that bounds are met exactly."""
    rng = random.Random(8)
    flights = {1: D("10.00"), 2: None, 3: D("30.00"), 4: D("40.00")}
    changes = [(i, rng.choice([1, 1, 1, 1, 2, 3, 99]), DAY(rng.randint(2, 20)), D(rng.randint(1, 9)), D(rng.randint(1, 9))) for i in range(1, 120)]
    bookings = [(i, rng.choice([1, 1, 1, 2, 3, 4, 77]), DAY(rng.randint(1, 21)), rng.choice(["confirmed", "Completed ", "cancelled"]), D(i)) for i in range(1, 300)]
    t = {"audit_logs": _prices(spark, [(i, f, at, f'{{"base_price": {a}}}', f'{{"base_price": {b}}}') for i, f, at, a, b in changes]),
         "flights": _table(spark, "flights", [dict(flight_id=f, base_price=p) for f, p in flights.items()]),
         "bookings": _table(spark, "bookings", [dict(booking_id=i, flight_id=f, reserved_at=at, booking_status=s, total_price=p) for i, f, at, s, p in bookings])}
    want = []
    for flight, price in flights.items():
        mine = sorted((at, i, a, b) for i, f, at, a, b in changes if f == flight)
        fares = [mine[0][2] if mine else price] + [b for *_, b in mine]
        bounds = [None] + [at for at, *_ in mine] + [None]
        for k, fare in enumerate(fares):
            low, high = bounds[k], bounds[k + 1]
            sold = [p for _, f, at, s, p in bookings if f == flight and s != "cancelled" and (low is None or at >= low) and (high is None or at < high)]
            want.append((flight, k, fare, low, high, len(sold), sum(sold, D(0))))
    got = [tuple(r) for r in sales_by_fare(t).collect()]
    assert sorted(got, key=lambda r: r[:2]) == want
    assert sum(r[5] for r in got) == sum(f in flights and s != "cancelled" for _, f, _, s, _ in bookings)

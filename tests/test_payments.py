"""Payments that don't fit their bookings, on rows made up for the test."""

import datetime as dt
from decimal import Decimal as D

from skyledger import jobs
from skyledger.operators.payments import reconcile_payments
from skyledger.operators.payments_sql import RECONCILE_PAYMENTS_SQL
from tests.compare import assert_same
from tests.test_small_reports import table

DAY = dt.datetime(2026, 3, 1)


def test_matches_sql(spark, sf):
    assert_same(jobs.reconcile_payments(spark, sf), sf, RECONCILE_PAYMENTS_SQL)


def test_each_fault(spark):
    def booking(i, status):
        return dict(booking_id=i, booking_status=status, total_price=D("100.00"), currency="USD", cancelled_at=DAY if status == "cancelled" else None)

    def payment(booking_id, amount, currency="usd ", status="completed", day=DAY):
        return dict(booking_id=booking_id, amount=D(amount), currency=currency, payment_status=status, payment_date=day)

    later = DAY + dt.timedelta(days=1)
    t = {"bookings": table(spark, "bookings", booking(1, "Confirmed "), booking(2, "no_show"), booking(3, "completed"), booking(4, "confirmed"),
                           booking(5, "cancelled"), booking(6, "cancelled"), booking(7, "reserved"), booking(8, "confirmed")),
         "payments": table(spark, "payments", payment(1, "100.00", status="failed"), payment(2, "60.00", status="Partially_refunded"), payment(2, "30.00"),
                           payment(3, "50.00"), payment(3, "50.00", "USD"), payment(4, "10.00", "EUR"), payment(4, "10.00"),
                           payment(5, "100.00", day=later), payment(6, "100.00"), payment(6, "90.00", day=None), payment(8, "100.00"),
                           payment(99, "5.00"), payment(99, "5.00"))}
    got = {(r.booking_id, r.fault, r.total_price and str(r.total_price), str(r.paid_amount)) for r in reconcile_payments(t).collect()}
    assert got == {(1, "unpaid", "100.00", "0.00"), (2, "underpaid", "100.00", "90.00"), (3, "charged_twice", "100.00", "100.00"),
                   (4, "currency_differs", "100.00", "20.00"), (5, "paid_after_cancel", "100.00", "100.00"), (99, "unknown_booking", None, "10.00")}

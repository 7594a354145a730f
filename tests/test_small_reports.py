"""Reports over a few made-up rows, with the expected rows written out."""

import datetime as dt
from decimal import Decimal as D

import pytest

from skyledger import model
from skyledger.operators import access, reports
from skyledger.operators.views import register_views

DAY = dt.datetime(2026, 6, 20)


def table(spark, name, *rows):
    """A typed table from dicts; columns that a row leaves out are null."""
    schema = model.SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def flight(i, hour, status="scheduled"):
    at = DAY + dt.timedelta(hours=hour)
    return dict(flight_id=i, flight_number=f"X{i}", airline_id=1, origin_airport_id=1, dest_airport_id=2,
                departure_time=at, arrival_time=at + dt.timedelta(hours=2), base_price=D("100.00"), status=status)


def seat(i, flight_id, status, class_id=3):
    return dict(seat_id=i, flight_id=flight_id, seat_number=f"{i}A", class_id=class_id, seat_status=status,
                extra_price=D("5.00"))


def booking(i, flight_id, status, seat_id, day):
    return dict(booking_id=i, booking_ref=f"R{i}", passenger_id=7, flight_id=flight_id, seat_id=seat_id, class_id=3,
                booking_status=status, total_price=D("105.00"), reserved_at=dt.datetime(2026, 5, day))


def payment(i, booking_id, status, amount, refund="0.00"):
    return dict(payment_id=i, booking_id=booking_id, payment_status=status, amount=D(amount), refund_amount=D(refund))


@pytest.fixture(scope="module")
def t(spark):
    # Flight 1 is sold out, 2 has free seats, 3 has no seats, 4 is cancelled and 5 leaves at the next midnight.
    return {
        "airports": table(spark, "airports", dict(airport_id=1, city="Oslo", region_id=1),
                          dict(airport_id=2, city="Rome", region_id=2)),
        "airlines": table(spark, "airlines", dict(airline_id=1, airline_name="Made-up Air")),
        "flights": table(spark, "flights", flight(1, 0), flight(2, 23), flight(3, 5), flight(4, 6, "Cancelled "),
                         flight(5, 24)),
        "seats": table(spark, "seats", seat(1, 1, "booked"), seat(2, 1, "reserved"), seat(3, 2, "Available "),
                       seat(4, 2, "booked"), seat(5, 2, "unavailable"), seat(6, 5, "booked")),
        # Booking 1 has two payments, booking 2 was refunded whole, booking 3 has no payment.
        "bookings": table(spark, "bookings", booking(1, 1, "confirmed", 1, 1), booking(2, 2, "completed", 4, 3),
                          booking(3, 1, "reserved", 2, 2)),
        "payments": table(spark, "payments", payment(1, 1, "completed", "60.00"),
                          payment(2, 1, "partially_refunded", "45.00", "5.00"),
                          payment(3, 2, "refunded", "105.00", "105.00")),
    }


def test_search_shows_sold_out_and_seatless_flights_of_the_day(t):
    rows = reports.search_flights(t, "oslo", "ROME ", DAY.date()).collect()
    assert [(r.flight_id, r.available_seats) for r in rows] == [(1, 0), (3, 0), (2, 1)]


def test_daily_occupancy(t):
    rows = reports.daily_occupancy(t, "2026-06-20").collect()
    assert [(r.flight_id, r.total_seats, r.booked_seats, r.occupancy_pct) for r in rows] == [
        (1, 2, 1, D("50.00")), (2, 3, 1, D("33.33"))]
    rows = reports.daily_occupancy(t, "2026-06-20", count_reserved=True).collect()
    assert [(r.flight_id, r.occupancy_pct) for r in rows] == [(1, D("100.00")), (2, D("33.33"))]


def test_daily_occupancy_takes_today_by_default(spark, t):
    now = spark.sql("SELECT current_date()").first()[0]
    today = dict(flight(9, 0), departure_time=dt.datetime.combine(now, dt.time(12)))
    tables = dict(t, flights=table(spark, "flights", flight(1, 0), today), seats=table(spark, "seats", seat(1, 9, "booked")))
    assert [r.flight_id for r in reports.daily_occupancy(tables).collect()] == [9]


def test_revenue_counts_a_booking_with_two_payments_once(t):
    money = lambda df: [(r.flight_id, r.total_bookings, r.gross_revenue, r.total_refunds, r.net_revenue)
                        for r in df.collect()]
    paid = (1, 1, D("105.00"), D("5.00"), D("100.00"))
    zero = D("0.00")
    assert money(reports.revenue_per_flight(t)) == [paid]
    assert money(reports.revenue_per_flight(t, keep_empty=True)) == [
        paid, (2, 1, zero, zero, zero), (3, 0, zero, zero, zero), (4, 0, zero, zero, zero), (5, 0, zero, zero, zero)]


def test_booking_history_is_newest_first_with_a_row_per_payment(t):
    rows = [(r.booking_ref, r.payment_status) for r in reports.booking_history(t, 7).collect()]
    assert rows[:2] == [("R2", "refunded"), ("R3", None)]
    assert sorted(rows[2:]) == [("R1", "completed"), ("R1", "partially_refunded")]


def test_views_answer_bound_parameters(spark, t):
    logs = {"audit_logs": table(spark, "audit_logs", dict(log_id=1, user_id=4), dict(log_id=2)),
            "users": table(spark, "users", dict(user_id=4, username="made-up"))}
    names = register_views(spark, {**t, **logs})
    ask = lambda sql, **args: [tuple(r) for r in spark.sql(sql, args=args).collect()]
    assert ask("SELECT available_seats FROM v_flight_availability WHERE flight_id = :f", f=2) == [(1,)]
    assert ask("SELECT count(*) FROM v_passenger_bookings WHERE passenger_id = :p", p=7) == [(3,)]
    assert ask("SELECT occupancy_pct FROM v_occupancy_report WHERE flight_id = :f", f=1) == [(D("100.00"),)]
    assert ask("SELECT net_revenue FROM v_revenue_report WHERE flight_id = :f", f=1) == [(D("100.00"),)]
    assert ask("SELECT username FROM v_audit_summary WHERE log_id = :i", i=1) == [("made-up",)]
    for name in names:
        spark.catalog.dropTempView(name)


def test_no_show_rate_of_flights_and_routes(spark, t):
    ended = [booking(i, f, s, i, 1) for i, (f, s) in enumerate([(1, "completed"), (1, "No_show "), (1, "completed"), (2, "completed"), (2, "confirmed"), (99, "no_show")])]
    got = {tuple(r) for r in reports.no_show_rate(dict(t, bookings=table(spark, "bookings", *ended))).collect()}
    assert got == {("flight", 1, 2, 1, 3, 1, D("0.3333")), ("flight", 1, 2, 2, 1, 0, D("0.0000")), ("route", 1, 2, None, 4, 1, D("0.2500"))}


def test_refund_exposure(t):
    assert [tuple(r) for r in reports.refund_exposure(t).collect()] == [(1, "X1", DAY.date(), 2, D("100.00"))]


def test_route_load_factor(t):
    assert [tuple(r) for r in reports.route_load_factor(t).collect()] == [(1, 2, dt.date(2026, 6, 1), 3, 6, 4, D("66.67"))]


def test_session_activity(spark):
    at = lambda day: dt.datetime(2026, 6, day, 23)
    log = [dict(log_id=i, user_id=u, action=a, created_at=at(d)) for i, u, a, d in
           [(1, 5, "login", 1), (1, 5, "login", 1), (2, 5, "Logout ", 1), (3, None, "login", 1), (4, 6, "login", 2), (5, 6, "price_updated", 3)]]
    calls = [dict(request_id=i, user_id=u, action="session.logout", requested_at=at(d)) for i, u, d in [(1, 5, 1), (2, 5, 2), (3, None, 2)]]
    got = access.session_activity({"audit_logs": table(spark, "audit_logs", *log), "access_requests": table(spark, "access_requests", *calls)})
    assert {tuple(r) for r in got.collect()} == {(5, at(1).date(), 1, 1, 1), (5, at(2).date(), 0, 0, 1), (6, at(2).date(), 1, 0, 0)}

"""Named views for SQL users, with bound parameters instead of literal text."""

from __future__ import annotations

from pyspark.sql import SparkSession

from skyledger.operators import audit, reports

#: View name, the tables it needs and the report that it shows.
VIEWS = [
    ("v_flight_availability", {"flights", "airlines", "airports", "seats"}, reports.flight_availability),
    ("v_passenger_bookings", {"bookings", "flights", "airports"}, reports.passenger_bookings),
    ("v_occupancy_report", {"flights", "seats"}, reports.occupancy_report),
    ("v_revenue_report", {"flights", "airlines", "bookings", "payments"}, reports.revenue_report),
    ("v_audit_summary", {"audit_logs", "users"}, audit.audit_summary),
]


def register_views(spark: SparkSession, t: dict) -> list[str]:
    """Expose every table, and every view whose tables are given, by name; returns the registered names.

    v_flight_availability: every flight with its available seats;
    v_passenger_bookings: bookings with flight number, cities and departure;
    v_occupancy_report: the share of seats taken on each flight;
    v_revenue_report: bookings, gross, refunds and net of each flight;
    v_audit_summary: audit rows with the acting user's name.
    Callers filter with bound parameters, e.g.
    ``spark.sql("SELECT * FROM v_passenger_bookings WHERE passenger_id = :p", args={"p": 1})``.
    """
    names = []
    for name, df in t.items():
        df.createOrReplaceTempView(name)
        names.append(name)
    for name, needed, report in VIEWS:
        if needed <= set(t):
            report(t).createOrReplaceTempView(name)
            names.append(name)
    return names

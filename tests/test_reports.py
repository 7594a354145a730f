import pytest

from skyledger import jobs
from skyledger.operators import report_sql
from tests.compare import assert_same

CASES = [
    ("search_flights", report_sql.SEARCH_FLIGHTS_SQL, True),
    ("available_seats", report_sql.AVAILABLE_SEATS_SQL, False),
    ("booking_history", report_sql.BOOKING_HISTORY_SQL, False),
    ("booking_history_with_airline", report_sql.BOOKING_HISTORY_WITH_AIRLINE_SQL, False),
    ("passenger_bookings", report_sql.PASSENGER_BOOKINGS_SQL, False),
    ("passenger_bookings_detail", report_sql.PASSENGER_BOOKINGS_DETAIL_SQL, False),
    ("daily_occupancy", report_sql.DAILY_OCCUPANCY_SQL, True),
    ("daily_occupancy_with_reserved", report_sql.DAILY_OCCUPANCY_WITH_RESERVED_SQL, True),
    ("occupancy_report", report_sql.OCCUPANCY_REPORT_SQL, False),
    ("flight_availability", report_sql.FLIGHT_AVAILABILITY_SQL, False),
    ("flight_availability_detail", report_sql.FLIGHT_AVAILABILITY_DETAIL_SQL, False),
    ("revenue_per_flight", report_sql.REVENUE_PER_FLIGHT_SQL, True),
    ("revenue_per_flight_all", report_sql.REVENUE_PER_FLIGHT_ALL_SQL, True),
    ("revenue_report", report_sql.REVENUE_REPORT_SQL, False),
    ("revenue_by_partition", report_sql.REVENUE_BY_PARTITION_SQL, False),
    ("route_performance", report_sql.ROUTE_PERFORMANCE_SQL, False),
    ("passenger_revenue", report_sql.PASSENGER_REVENUE_SQL, False),
    ("no_show_report", report_sql.NO_SHOW_REPORT_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, sf, name, sql, ordered):
    df = getattr(jobs, name)(spark, sf)
    assert_same(df, sf, sql, ordered=ordered)


def test_occupancy_rounding_half_up(spark):
    from skyledger.operators.reports import _pct
    from pyspark.sql import functions as F
    df = spark.createDataFrame([(1, 32), (23, 160), (1, 3), (2, 3), (0, 7), (5, 5)], "a long, b long")
    got = [r[0] for r in df.select(_pct(F.col("a"), F.col("b"))).collect()]
    assert [str(x) for x in got] == ["3.13", "14.38", "33.33", "66.67", "0.00", "100.00"]

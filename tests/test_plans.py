"""Plan checks: filters reach the Parquet scan and no join pairs every row with every row."""

import contextlib
import io

import pytest

from skyledger import jobs


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


READ_ONLY = ["search_flights", "available_seats", "booking_history", "booking_history_with_airline",
             "passenger_bookings", "passenger_bookings_detail", "daily_occupancy",
             "occupancy_report", "flight_availability_detail", "revenue_per_flight",
             "revenue_per_flight_all", "revenue_by_partition", "check_columns", "check_enums",
             "check_rules", "check_unique", "check_foreign_keys", "reconcile_seats",
             "effective_permissions", "authorize_actions", "validate_sessions",
             "authorize_requests", "active_sessions", "audit_table_access", "audit_summary",
             "audit_trail", "latest_audit_rows", "validate_change_requests", "apply_defaults"]


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_cartesian_product(spark, sf, name):
    plan = plan_of(getattr(jobs, name)(spark, sf))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_day_and_key_filters_reach_the_scan(spark, sf):
    plan = plan_of(jobs.search_flights(spark, sf))
    assert "GreaterThanOrEqual(departure_time,2025-09-26T00:00)" in plan
    assert "LessThan(departure_time,2025-09-27T00:00)" in plan
    assert "EqualTo(passenger_id,1)" in plan_of(jobs.booking_history(spark, sf))
    assert "EqualTo(flight_id,1)" in plan_of(jobs.available_seats(spark, sf))


def test_projection_is_pruned(spark, sf):
    plan = plan_of(jobs.revenue_per_flight(spark, sf))
    assert "ReadSchema: struct<booking_id:bigint,flight_id:bigint,booking_status:string>" in plan


def test_revenue_counts_bookings_without_distinct_aggregate(spark, sf):
    plan = plan_of(jobs.revenue_per_flight(spark, sf))
    assert "count(distinct" not in plan.lower()


def test_selected_flights_narrow_the_seat_scan(spark, sf):
    plan = plan_of(jobs.search_flights(spark, sf))
    assert "LeftSemi" in plan

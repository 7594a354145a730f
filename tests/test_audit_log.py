import datetime as dt
import json


from skyledger import jobs
from skyledger.operators import audit, audit_sql
from skyledger.sources.tables import load_tables
from tests.compare import assert_same, rows_of_sql


def test_audit_summary(spark, sf):
    assert assert_same(jobs.audit_summary(spark, sf), sf, audit_sql.AUDIT_SUMMARY_SQL) > 0


def test_latest_audit_rows(spark, sf):
    assert assert_same(jobs.latest_audit_rows(spark, sf), sf, audit_sql.LATEST_AUDIT_ROWS_SQL,
                       ordered=True) == 10


def test_price_history_from_audit(spark, sf):
    assert assert_same(jobs.price_history_from_audit(spark, sf), sf,
                       audit_sql.PRICE_HISTORY_FROM_AUDIT_SQL) > 0


def test_compact_audit_logs(spark, sf):
    assert assert_same(jobs.compact_audit_logs(spark, sf), sf,
                       audit_sql.COMPACT_AUDIT_LOGS_SQL) > 0


def test_audit_booking_inserts(spark, sf):
    rows = jobs.audit_booking_inserts(spark, sf).collect()
    _, [(n,)] = rows_of_sql(sf, audit_sql.AUDIT_BOOKING_INSERTS_COUNT_SQL)
    assert len(rows) == n > 0
    one = json.loads(rows[0].new_value)
    assert set(one) == {"booking_ref", "passenger_id", "flight_id", "seat_id", "booking_status",
                        "total_price"}
    assert rows[0].old_value is None and rows[0].user_id is None


def test_audit_trail_filters_and_unpacks(spark):
    # Made-up audit rows for the test, including a copy and a cut-short JSON value.
    ts = dt.datetime(2026, 1, 1)
    rows = [(1, None, "price_updated", "flight", 5, '{"base_price": 250.00}',
             '{"base_price": 260.50}', None, None, ts),
            (1, None, "price_updated", "flight", 5, '{"base_price": 250.00}',
             '{"base_price": 260.50}', None, None, ts),
            (2, 3, "login", "user", 3, None, '{"ok": true, "s": "x", "n": null', None, None, ts),
            (3, None, "price_updated", "flight", 6, "[1]", None, None, None, ts)]
    from skyledger.model import SCHEMAS
    log = spark.createDataFrame(rows, SCHEMAS["audit_logs"])
    got = audit.audit_trail({"audit_logs": log}).collect()
    assert [r.log_id for r in got] == [3, 2, 1]
    assert got[2].old_fields == {"base_price": "250.00"} and got[2].valid_json
    assert got[1].new_fields is None and not got[1].valid_json
    assert got[0].old_fields is None and got[0].valid_json
    only = audit.audit_trail({"audit_logs": log}, entity_type="flight", entity_id=5).collect()
    assert [r.log_id for r in only] == [1]


def test_latest_rows_with_many_copies_of_the_newest_row(spark):
    # Made-up log: the newest row is copied 500 times across partitions.
    from skyledger.model import SCHEMAS
    ts = dt.datetime(2026, 1, 1)
    rows = [(i, None, "login", "user", i, None, None, None, None, ts) for i in range(1, 1000)]
    rows += [(1000, None, "login", "user", 1000, None, None, None, None, ts)] * 500
    log = spark.createDataFrame(rows, SCHEMAS["audit_logs"]).repartition(7)
    got = [r.log_id for r in audit.latest_audit_rows({"audit_logs": log}, 3).collect()]
    assert got == [1000, 999, 998]
    empty = spark.createDataFrame([], SCHEMAS["audit_logs"])
    assert audit.latest_audit_rows({"audit_logs": empty}, 3).count() == 0


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_summary_does_not_sort_the_log(spark, sf):
    plan = _plan(jobs.audit_summary(spark, sf))
    assert "ShuffledHashJoin" in plan and "Sort [" not in plan


def test_copies_in_the_log_are_dropped_after_one_sort(spark, sf):
    log = load_tables(spark, sf, "audit_logs")["audit_logs"]
    plan = _plan(audit.distinct_log(log))
    assert plan.count("Sort [") == plan.count("Exchange hashpartitioning(log_id") == 1

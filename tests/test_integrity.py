import pytest

from skyledger import jobs, model
from skyledger.operators import integrity, integrity_sql
from skyledger.sources.tables import load_tables
from tests.compare import assert_same, copied_parents

CASES = [
    ("check_enums", integrity_sql.CHECK_ENUMS_SQL),
    ("check_rules", integrity_sql.CHECK_RULES_SQL),
    ("check_foreign_keys", integrity_sql.CHECK_FOREIGN_KEYS_SQL),
    ("reconcile_seats", integrity_sql.RECONCILE_SEATS_SQL),
    ("check_unique", integrity_sql.CHECK_UNIQUE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_check_matches_sql(spark, sf, name, sql):
    n = assert_same(getattr(jobs, name)(spark, sf), sf, sql)
    assert n > 0


def test_check_columns_finds_injected_faults(spark):
    # Made-up rows for the test: one clean booking and one with several faults.
    from skyledger.model import SCHEMAS
    import datetime as dt
    import decimal
    ts = dt.datetime(2026, 1, 1)
    good = (1, "ABCD1234", 1, 1, 1, 1, "reserved", decimal.Decimal("10.00"), "USD", ts, None,
            None, None, None, ts, ts)
    bad = (2, "TOO-LONG-REF", 1, 1, None, 300, "reserved", decimal.Decimal("10.00"), "USDX",
           ts, None, None, None, "x" * 501, ts, ts)
    df = spark.createDataFrame([good, bad], SCHEMAS["bookings"])
    got = {(r.constraint_name, r.row_key) for r in integrity.check_columns({"bookings": df}).collect()}
    assert got == {("booking_ref:max_length", "2"), ("seat_id:not_null", "2"),
                   ("class_id:range", "2"), ("currency:max_length", "2"),
                   ("cancellation_reason:max_length", "2")}


def test_check_columns_runs_on_all_tables(spark, sf):
    df = jobs.check_columns(spark, sf)
    names = {r.constraint_name for r in df.select("constraint_name").distinct().collect()}
    assert "new_value:json" in names
    assert df.count() == df.distinct().count()


def test_unique_collation_treats_case_and_accents_alike(spark):
    df = spark.createDataFrame([(1, "Ann@x.org"), (2, "ann@x.org "), (3, "Änn@x.org"), (4, None),
                                (5, None), (6, "bob@x.org")], "passenger_id long, email string")
    got = sorted(r.passenger_id for r in integrity.duplicate_keys(df, ("email",)).collect())
    assert got == [1, 2, 3]


def test_validate_load_splits_every_table(spark, sf, tmp_path):
    df = jobs.validate_load(spark, sf, str(tmp_path))
    for table in ("flights", "bookings"):
        stored = spark.read.parquet(f"{tmp_path}/rows/{table}")
        assert stored.count() == load_tables(spark, sf, table)[table].count()
        assert stored.filter("(result = 'quarantined') != (constraint_names is not null)").count() == 0
    assert not stored.filter("result = 'quarantined'").isEmpty()
    valid = {n: spark.read.parquet(f"{tmp_path}/rows/{n}").filter("result = 'valid'") for n in ("flights", "bookings")}
    assert valid["bookings"].join(valid["flights"], "flight_id", "left_anti").count() == 0
    rows = {(r.table_name, r.constraint_name): r.violations for r in df.collect()}
    assert rows[("bookings", "parent_quarantined")] > 0
    assert all(v > 0 for v in rows.values())


def test_parents_are_not_copied_to_every_executor(spark, sf):
    assert copied_parents(jobs.check_foreign_keys(spark, sf)) == []


def test_repeated_keys_are_found_without_sorting_the_rows(spark, sf):
    rows = load_tables(spark, sf, "payments")["payments"]
    plan = integrity.duplicate_keys(rows, ("payment_id",))._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Sort [" not in plan


def test_all_checks_together_do_not_copy_the_parents(spark, sf):
    assert copied_parents(integrity.all_violations(load_tables(spark, sf, *model.DATA_TABLES))) == []

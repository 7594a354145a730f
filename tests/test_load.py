import os

import pytest
from pyspark.sql import functions as F

from skyledger import jobs
from skyledger.operators import load, load_sql
from skyledger.session import SMALL_TABLE
from skyledger.sources.tables import load_tables
from tests.compare import assert_same, copied_parents

CASES = [
    ("validate_change_requests", load_sql.VALIDATE_CHANGE_REQUESTS_SQL),
    ("assign_ids", load_sql.ASSIGN_IDS_SQL),
    ("apply_defaults", load_sql.APPLY_DEFAULTS_SQL),
    ("delete_flights", load_sql.DELETE_FLIGHTS_SQL),
    ("delete_passengers", load_sql.DELETE_PASSENGERS_SQL),
    ("rekey_airports", load_sql.REKEY_AIRPORTS_SQL),
    ("write_partitioned_bookings", load_sql.WRITE_PARTITIONED_BOOKINGS_SQL),
    ("register_views", load_sql.REGISTER_VIEWS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_load_job_matches_sql(spark, sf, name, sql):
    assert assert_same(getattr(jobs, name)(spark, sf), sf, sql) > 0


def _collated(s):
    import unicodedata
    if s is None:
        return None
    s = unicodedata.normalize("NFKD", s.rstrip(" ").lower())
    return "".join(ch for ch in s if not unicodedata.combining(ch))


def insert_ignore_model(rows, keys):
    taken = {k: set() for k in keys}
    out = {}
    for r in sorted(rows, key=lambda r: (r["created_at"], r["passenger_id"])):
        vals = {k: (_collated(r[k]) if isinstance(r[k], str) else r[k]) for k in keys}
        hit = [k for k in keys if vals[k] is not None and vals[k] in taken[k]]
        if hit:
            out.setdefault(r["passenger_id"], []).append(("skipped", hit[0]))
        else:
            for k in keys:
                if vals[k] is not None:
                    taken[k].add(vals[k])
            out.setdefault(r["passenger_id"], []).append(("inserted", None))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_insert_ignore_matches_sequential_model(spark, data_root, folder):
    p = load_tables(spark, os.path.join(data_root, folder), "passengers")["passengers"]
    keys = ["passenger_id", "email", "passport_number"]
    got = {}
    for r in load.insert_ignore(p, keys, ["created_at", "passenger_id"]).collect():
        got.setdefault(r.passenger_id, []).append((r.outcome, r.conflict))
    want = insert_ignore_model([r.asDict() for r in p.collect()], keys)
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in want.items()}


def test_insert_ignore_later_rows_not_blocked_by_skipped(spark):
    # Made-up rows: keys (a,x), (a,y), (b,y); the first and third are inserted.
    import datetime as dt
    ts = [dt.datetime(2026, 1, 1, 0, i) for i in range(3)]
    df = spark.createDataFrame([(1, "a", "x", ts[0]), (1, "a ", "y", ts[1]), (2, "b", "Y", ts[2])],
                               "passenger_id long, email string, passport_number string, created_at timestamp_ntz")
    rows = load.insert_ignore(df.drop("passenger_id").withColumn("passenger_id", F.lit(0)),
                              ["email", "passport_number"], ["created_at"]).orderBy("created_at").collect()
    assert [(r.outcome, r.conflict) for r in rows] == [("inserted", None), ("skipped", "email"),
                                                        ("inserted", None)]


def test_assign_ids_do_not_depend_on_partitioning(spark, sf):
    t = load_tables(spark, sf, "change_requests", "bookings")
    rows = t["change_requests"].filter("kind = 'reserve'").dropDuplicates(["request_id"])
    a = {r.request_id: r.booking_id for r in load.assign_ids(
        rows.repartition(7), t["bookings"].select("booking_id"), ["requested_at", "request_id"]).collect()}
    b = {r.request_id: r.booking_id for r in load.assign_ids(
        rows.coalesce(1), t["bookings"].select("booking_id"), ["requested_at", "request_id"],
    ).collect()}
    assert a == b and sorted(a.values()) == list(range(min(a.values()), min(a.values()) + len(a)))


def test_other_load_jobs_run(spark, sf):
    assert jobs.create_reservation_tables(spark, sf).filter("existed_on_rerun").count() == 13
    assert jobs.read_typed_tables(spark, sf).count() == 12
    row = jobs.append_rows_strict(spark, sf).first()
    assert row.batch_rows > 0 and row.committed == (row.violations == 0)
    assert jobs.write_clustered_tables(spark, sf).count() == 8


def test_bucketed_bookings_and_payments_join_without_shuffle(spark, sf):
    import contextlib
    import io
    jobs.write_clustered_tables(spark, sf)
    b = spark.table("reservations_layout.bookings_by_booking")
    p = spark.table("reservations_layout.payments_by_booking")
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        buf = io.StringIO()
        with contextlib.redirect_stdout(buf):
            b.join(p, "booking_id").explain()
        plan = buf.getvalue()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_update_rows_guard_and_changed_flag(spark):
    import datetime as dt
    from skyledger.operators.changes import update_rows
    # Made-up payments and updates for the test.
    table = spark.createDataFrame(
        [(1, "completed", 10.0, dt.datetime(2026, 1, 1)), (2, "pending", 5.0, dt.datetime(2026, 1, 1)),
         (3, "completed", 7.0, dt.datetime(2026, 1, 1))],
        "payment_id long, payment_status string, refund_amount double, updated_at timestamp_ntz")
    updates = spark.createDataFrame([(1, "refunded"), (2, "refunded"), (3, "completed"), (9, "x")],
                                    "payment_id long, payment_status string")
    now = dt.datetime(2026, 6, 1)
    new, flags = update_rows(table, "payment_id", updates, now,
                             guard=F.col("payment_status") == "completed")
    rows = {r.payment_id: (r.payment_status, r.updated_at) for r in new.collect()}
    assert rows == {1: ("refunded", now), 2: ("pending", dt.datetime(2026, 1, 1)),
                    3: ("completed", dt.datetime(2026, 1, 1))}
    got = {r.payment_id: (r.matched, r.applied, r.changed) for r in flags.collect()}
    assert got == {1: (True, True, True), 2: (True, False, False), 3: (True, True, False),
                   9: (False, False, False)}


def test_update_rows_refuses_what_breaks_a_constraint(spark):
    from decimal import Decimal as D
    from skyledger.operators.changes import update_rows
    # Made-up payments and updates: an unknown status, a refund above the amount, a missing status, a good one.
    table = spark.createDataFrame([(i, "completed", D("10.00"), D("0.00")) for i in range(1, 5)],
                                  "payment_id long, payment_status string, amount decimal(10,2), refund_amount decimal(10,2)")
    updates = spark.createDataFrame(
        [(1, "lost", D("1.00")), (2, "refunded", D("10.01")), (3, None, D("1.00")), (4, "refunded", D("10.00"))],
        "payment_id long, payment_status string, refund_amount decimal(10,2)")
    new, flags = update_rows(table, "payment_id", updates, name="payments")
    assert sorted((r.payment_id, r.payment_status, r.refund_amount) for r in new.collect()) == [
        (1, "completed", D("0.00")), (2, "completed", D("0.00")), (3, "completed", D("0.00")), (4, "refunded", D("10.00"))]
    assert {r.payment_id: (r.refused, r.applied) for r in flags.collect()} == {
        1: (True, False), 2: (True, False), 3: (True, False), 4: (False, True)}


def test_rekey_rows_follows_every_reference(spark, sf):
    t = load_tables(spark, sf, "airports", "flights")
    mapping = t["airports"].select(F.col("airport_id").alias("old_id"),
                                   (F.col("airport_id") * 2 + 100000).alias("new_id"))
    from skyledger.operators.keys import rekey_rows
    new = rekey_rows(t, "airports", mapping)
    assert new["flights"].join(new["airports"], new["flights"]["origin_airport_id"]
                               == new["airports"]["airport_id"]).count() == \
        t["flights"].join(t["airports"], t["flights"]["origin_airport_id"]
                          == t["airports"]["airport_id"]).count()


def test_generic_delete_agrees_with_the_flight_and_passenger_deletes(spark, sf):
    from skyledger.operators import keys
    t = load_tables(spark, sf, "flights", "seats", "bookings", "passengers", "users")
    targets = keys.old_cancelled_flights(t["flights"], "2026-01-01")
    res, _ = keys.delete_flights(t, targets)
    gen = keys.delete_rows(t, "flights", targets)
    assert {r.flight_id: r.outcome == "blocked" for r in res.collect()} == \
        {r.flight_id: r.blocked for r in gen["outcomes"].collect()}
    # Every flight is a target: flights with bookings are blocked, the rest go with their seats.
    gen_all = keys.delete_rows(t, "flights", t["flights"])
    booked = {r.flight_id for r in t["bookings"].select("flight_id").distinct().collect()}
    blocked = {r.flight_id for r in gen_all["outcomes"].filter("blocked").collect()}
    assert booked & {r.flight_id for r in t["flights"].collect()} <= blocked
    assert gen_all["seats"].join(gen_all["flights"], "flight_id", "left_anti").count() == \
        t["seats"].join(t["flights"], "flight_id", "left_anti").count()
    pas = t["passengers"].filter(~F.col("is_active"))
    res_p, new_p = keys.delete_passengers(t, pas)
    gen_p = keys.delete_rows(t, "passengers", pas)
    assert {r.passenger_id: r.outcome == "blocked" for r in res_p.collect()} == \
        {r.passenger_id: r.blocked for r in gen_p["outcomes"].collect()}
    assert sorted(map(tuple, new_p["users"].collect())) == sorted(map(tuple, gen_p["users"].collect()))


@pytest.mark.parametrize("seed", [11, 12, 13])
def test_insert_ignore_random_collisions_match_model(spark, seed):
    # Made-up passengers drawn from small pools so keys collide often.
    import datetime as dt
    import random
    rng = random.Random(seed)
    emails = ["a@x.org", "A@x.org ", "b@x.org", "é@x.org", "e@x.org", "c@x.org"]
    passports = [None, None, "P1", "p1", "P2", "P3 "]
    rows = [(rng.randint(1, 25), rng.choice(emails), rng.choice(passports),
             dt.datetime(2026, 1, 1) + dt.timedelta(minutes=rng.randint(0, 30))) for _ in range(40)]
    df = spark.createDataFrame(rows, "passenger_id long, email string, passport_number string, "
                                     "created_at timestamp_ntz")
    keys = ["passenger_id", "email", "passport_number"]
    got = {}
    for r in load.insert_ignore(df, keys, ["created_at", "passenger_id"]).collect():
        got.setdefault((r.passenger_id, r.email, r.passport_number, r.created_at), []).append(
            (r.outcome, r.conflict))
    want_rows = sorted(({"passenger_id": a, "email": b, "passport_number": c, "created_at": d}
                        for a, b, c, d in rows), key=lambda r: (r["created_at"], r["passenger_id"]))
    # Rows equal in (created_at, passenger_id) keep input order in the model; compare as multisets.
    want = {}
    taken = {k: set() for k in keys}
    for r in want_rows:
        vals = {k: (_collated(r[k]) if isinstance(r[k], str) else r[k]) for k in keys}
        hit = [k for k in keys if vals[k] is not None and vals[k] in taken[k]]
        if not hit:
            for k in keys:
                if vals[k] is not None:
                    taken[k].add(vals[k])
        want.setdefault((r["passenger_id"], r["email"], r["passport_number"], r["created_at"]),
                        []).append(("skipped", hit[0]) if hit else ("inserted", None))
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in want.items()}


def test_strict_append_does_not_copy_the_parents(spark, sf):
    t = load_tables(spark, sf, "bookings", "flights", "seats", "passengers")
    batch = t["bookings"].where("booking_id <= 5")
    assert copied_parents(load.strict_append_check(t["bookings"], batch, t)) == []


def test_strict_append_copies_only_small_tables(spark, sf, monkeypatch):
    limits = []

    def check(existing, batch, t):
        limits.append(int(spark.conf.get("spark.sql.autoBroadcastJoinThreshold")))
        return batch.select("booking_id").limit(1)

    monkeypatch.setattr(load, "strict_append_check", check)
    jobs.append_rows_strict(spark, sf)
    assert limits == [SMALL_TABLE]

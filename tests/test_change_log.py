"""Mixed logs of all six kinds must give what one request at a time gives.  Tables and requests are made up."""

import datetime as dt
import decimal
import random

import pytest
from pyspark.sql import functions as F

from skyledger import jobs
from skyledger.model import SCHEMAS
from skyledger.operators import change_log
from skyledger.operators.change_log import apply_change_log
from skyledger.session import SMALL_TABLE
from skyledger.sources.tables import load_tables
from tests.compare import copied_parents
from tests.sequential import replay_model
from tests.test_changes import fare_model, refund_model, status_model
from tests.test_replay_random import _requests, _tables

D = decimal.Decimal


def _mixed(rng, tables):
    """Requests of all kinds; refunds come between the confirmations that depend on them."""
    out = {}
    for r in _requests(rng, tables, 40):
        if r["request_id"] in out:
            continue
        kind = rng.choice([r["kind"]] * 4 + ["reprice", "flight_status", "refund", "refund", "Reserve"])
        if kind != r["kind"]:
            r.update(kind=kind, flight_id=rng.choice([1, 2, 2, 9]), user_id=5)
            if kind == "reprice":
                r.update(new_price=rng.choice([D("100.00"), D("90.00"), D("-1.00"), None]))
            elif kind == "flight_status":
                r.update(new_status=rng.choice(["Delayed", "delayed ", "on time", None, "scheduled"]))
            elif kind == "refund":
                r.update(payment_id=rng.choice([p[0] for p in tables["payments"]] + [7]), refund_amount=rng.choice([D("50.00"), D("0.00"), D("99.00"), None]))
        out[r["request_id"]] = r
    rows = list(out.values())
    return rows + rng.sample(rows, 5)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_mixed_log_equals_one_request_at_a_time(spark, seed):
    rng = random.Random(seed)
    rows = _tables(rng)
    reqs = _mixed(rng, rows)
    t = {k: spark.createDataFrame(v, SCHEMAS[k]) for k, v in rows.items()}
    requests = spark.createDataFrame([tuple(r.values()) for r in reqs], SCHEMAS["change_requests"])
    got = apply_change_log(t, requests)
    named = {k: [dict(zip(SCHEMAS[k].fieldNames(), v)) for v in rows[k]] for k in rows}

    booked, seats, bookings = replay_model(named, reqs, ("reserve", "confirm", "cancel", "refund"), ref_conflict=True)
    fares, price = fare_model(named["flights"], reqs)
    statuses, status = status_model(named["flights"], reqs)
    refunds, payments, _ = refund_model(named["payments"], reqs)
    want = {i: v[0] for part in (booked, fares, statuses, refunds) for i, v in part.items()}
    want |= {r["request_id"]: "unknown_kind" for r in reqs if r["kind"] == "Reserve"}
    outcomes = {r.request_id: (r.kind, r.outcome) for r in got.outcomes.collect()}
    assert outcomes == {r["request_id"]: (r["kind"], want[r["request_id"]]) for r in reqs}
    assert got.outcomes.count() == len(outcomes)

    canon = lambda s: s.rstrip(" ").lower()
    assert {r.seat_id: canon(r.seat_status) for r in got.tables["seats"].collect()} == seats
    assert {r.booking_id: canon(r.booking_status) for r in got.tables["bookings"].collect()} == bookings
    assert {r.payment_id: (r.refund_amount, r.payment_status) for r in got.tables["payments"].collect()} == {
        i: (p["refund_amount"], p["payment_status"]) for i, p in payments.items()}
    last = {f["flight_id"]: f["updated_at"] for f in named["flights"]}
    for r in sorted(reqs, key=lambda r: (r["requested_at"], r["request_id"])):
        if r["kind"] in ("reprice", "flight_status") and want[r["request_id"]] == "changed":
            last[r["flight_id"]] = r["requested_at"]
    assert {r.flight_id: (r.base_price, r.status, r.updated_at) for r in got.tables["flights"].collect()} == {
        i: (price[i], status[i], last[i]) for i in last}
    changed = [i for i, (kind, outcome) in outcomes.items() if outcome in ("reserved", "confirmed", "cancelled", "changed")]
    logged = [r.request_id for r in got.audit.collect() if r.entity_type != "payment"]
    assert sorted(logged) == sorted(changed)
    assert got.fare_history.count() == sum(v[0] == "changed" for v in fares.values())


def test_refund_ends_a_payment_for_later_confirmations_only(spark):
    """Two bookings with one payment each; one is confirmed before its refund, the other after."""
    rng = random.Random(1)
    rows = _tables(rng)
    now = dt.datetime(2026, 6, 1)
    seats = [s[0] for s in rows["seats"]]
    rows["bookings"] = [(i, f"REF{i}", 1, 1, seats[i], 3, "reserved", D("50.00"), "USD", now, None, None, None, None, now, now) for i in (1, 2)]
    rows["payments"] = [(i, i, 1, D("50.00"), "USD", "completed", None, None, now, D("0.00"), None, now, now) for i in (1, 2)]
    base = dict.fromkeys(SCHEMAS["change_requests"].fieldNames())
    at = lambda minute, **kw: tuple((base | dict(request_id=minute, received_at=now, requested_at=now + dt.timedelta(minutes=minute)) | kw).values())
    log = [at(4, kind="confirm", booking_id=2), at(3, kind="refund", payment_id=2, refund_amount=D("50.00")),
           at(2, kind="refund", payment_id=1, refund_amount=D("50.00")), at(1, kind="confirm", booking_id=1)]
    t = {k: spark.createDataFrame(v, SCHEMAS[k]) for k, v in rows.items()}
    got = apply_change_log(t, spark.createDataFrame(log, SCHEMAS["change_requests"]))
    assert {r.request_id: r.outcome for r in got.outcomes.collect()} == {1: "confirmed", 2: "applied", 3: "applied", 4: "unpaid"}
    assert got.violations.where("constraint_name = 'append'").count() == 0


def test_check_of_changed_rows_does_not_copy_the_parents(spark, sf):
    t = load_tables(spark, sf, "bookings", "flights", "seats", "passengers", "payments")
    created = t["bookings"].where("booking_id <= 5")
    audit = created.select(F.lit("booking").alias("entity_type"), F.col("booking_id").alias("entity_id"))
    found = change_log._violations(t, t, audit, created)
    assert set(copied_parents(found)) <= {"booking_id"}


def test_job_copies_only_small_tables(spark, sf, monkeypatch):
    limits = []

    def check(t, requests):
        limits.append(int(spark.conf.get("spark.sql.autoBroadcastJoinThreshold")))
        raise ValueError("made up")

    monkeypatch.setattr(change_log, "apply_change_log", check)
    with pytest.raises(ValueError):
        jobs.apply_change_log(spark, sf)
    assert limits == [SMALL_TABLE]

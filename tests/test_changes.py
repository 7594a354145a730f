import json
import os

import pytest

from skyledger import jobs
from skyledger.operators import audit, changes
from skyledger.sources.tables import load_tables

STATUSES = {"scheduled", "boarding", "departed", "arrived", "cancelled", "delayed"}


def _canon(s):
    return None if s is None else s.rstrip(" ").lower()


def _ordered(rows, kind):
    seen, out = set(), []
    for r in rows:
        if r["kind"] == kind and r["request_id"] not in seen:
            seen.add(r["request_id"])
            out.append(r)
    return sorted(out, key=lambda r: (r["requested_at"], r["request_id"]))


def fare_model(flights, requests):
    price = {f["flight_id"]: f["base_price"] for f in flights}
    out = {}
    for r in _ordered(requests, "reprice"):
        fid = r["flight_id"]
        if fid not in price:
            out[r["request_id"]] = ("not_found", None)
        elif r["new_price"] is None or r["new_price"] < 0:
            out[r["request_id"]] = ("invalid", price[fid])
        elif r["new_price"] == price[fid]:
            out[r["request_id"]] = ("unchanged", price[fid])
        else:
            out[r["request_id"]] = ("changed", price[fid])
            price[fid] = r["new_price"]
    return out, price


def status_model(flights, requests):
    status = {f["flight_id"]: f["status"] for f in flights}
    out = {}
    for r in _ordered(requests, "flight_status"):
        fid, new = r["flight_id"], _canon(r["new_status"])
        if fid not in status:
            out[r["request_id"]] = ("not_found", None, None)
        elif new not in STATUSES:
            out[r["request_id"]] = ("invalid", status[fid], None)
        elif new == _canon(status[fid]):
            out[r["request_id"]] = ("unchanged", status[fid], new)
        else:
            out[r["request_id"]] = ("changed", status[fid], new)
            status[fid] = new
    return out, status


def refund_model(payments, requests):
    pay = {p["payment_id"]: dict(p) for p in payments}
    out, logged = {}, set()
    for r in _ordered(requests, "refund"):
        p = pay.get(r["payment_id"])
        amt = r["refund_amount"]
        if p is None:
            out[r["request_id"]] = ("not_found", None)
        elif amt is None or amt < 0:
            out[r["request_id"]] = ("invalid", None)
        elif amt > p["amount"]:
            out[r["request_id"]] = ("refused", None)
        else:
            new = "refunded" if amt == p["amount"] else "partially_refunded"
            if _canon(p["payment_status"]) != new:
                logged.add(r["request_id"])
            p.update(refund_amount=amt, payment_status=new)
            out[r["request_id"]] = ("applied", new)
    return out, pay, logged


def _rows(df):
    return [r.asDict() for r in df.collect()]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fares_match_sequential_model(spark, data_root, folder):
    t = load_tables(spark, os.path.join(data_root, folder), "change_requests", "flights")
    ch = changes.apply_fare_changes(t, t["change_requests"])
    want, price = fare_model(_rows(t["flights"]), _rows(t["change_requests"]))
    got = {r.request_id: (r.outcome, r.old_price) for r in ch.outcomes.collect()}
    assert got == want
    assert {r.flight_id: r.base_price for r in ch.table.collect()} == price
    assert ch.history.count() == ch.audit.count() == sum(v[0] == "changed" for v in want.values())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_flight_status_matches_sequential_model(spark, data_root, folder):
    t = load_tables(spark, os.path.join(data_root, folder), "change_requests", "flights")
    ch = changes.apply_flight_status_changes(t, t["change_requests"])
    want, status = status_model(_rows(t["flights"]), _rows(t["change_requests"]))
    got = {r.request_id: (r.outcome, r.old_status, r.new_status) for r in ch.outcomes.collect()}
    assert got == want
    assert {r.flight_id: r.status for r in ch.table.collect()} == status


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_refunds_match_sequential_model(spark, data_root, folder):
    t = load_tables(spark, os.path.join(data_root, folder), "change_requests", "payments")
    ch = changes.apply_refunds(t, t["change_requests"])
    want, pay, logged = refund_model(_rows(t["payments"]), _rows(t["change_requests"]))
    got = {r.request_id: (r.outcome, r.new_status) for r in ch.outcomes.collect()}
    assert got == want
    table = {r.payment_id: (r.refund_amount, r.payment_status) for r in ch.table.collect()}
    assert table == {k: (v["refund_amount"], v["payment_status"]) for k, v in pay.items()}
    assert {r.request_id for r in ch.audit.collect()} == logged


def test_image_audits_follow_the_changed_tables(spark, sf):
    t = load_tables(spark, sf, "change_requests", "flights", "payments")
    fare = changes.apply_fare_changes(t, t["change_requests"])
    hist = {r.flight_id: (r.old_price, r.new_price) for r in
            audit.capture_price_history(t["flights"], fare.table).collect()}
    before = {r.flight_id: r.base_price for r in t["flights"].collect()}
    after = {r.flight_id: r.base_price for r in fare.table.collect()}
    want = {k: (before[k], after[k]) for k in before
            if before[k] is not None and after[k] is not None and before[k] != after[k]}
    assert hist == want and hist
    rows = audit.audit_price_changes(t["flights"], fare.table).collect()
    assert {r.entity_id: (json.loads(r.old_value)["base_price"], json.loads(r.new_value)["base_price"])
            for r in rows} == {k: (float(a), float(b)) for k, (a, b) in want.items()}
    st = changes.apply_flight_status_changes(t, t["change_requests"])
    rows = audit.audit_flight_status(t["flights"], st.table).collect()
    old = {r.flight_id: r.status for r in t["flights"].collect()}
    new = {r.flight_id: r.status for r in st.table.collect()}
    assert {r.entity_id for r in rows} == {k for k in old if _canon(old[k]) != _canon(new[k])}
    assert all(r.action == "status_changed_to_" + new[r.entity_id] for r in rows)


def test_audit_jobs_run(spark, sf):
    for job in (jobs.capture_price_history, jobs.audit_price_changes, jobs.audit_flight_status,
                jobs.audit_payment_status):
        assert job(spark, sf).count() > 0

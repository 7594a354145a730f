"""Random small batches: the parallel replay must equal the one-at-a-time model.

The tables and requests are made up for the test; references are drawn from a
small pool so that many requests compete for the same reference and seat.
"""

import datetime as dt
import decimal
import random

import pytest

from skyledger.model import SCHEMAS
from skyledger.plans.replay import ReplayConfig, replay
from tests.sequential import replay_model

D = decimal.Decimal
T0 = dt.datetime(2026, 6, 1)


def _tables(rng):
    ts = dt.datetime(2026, 5, 1)
    flights = [(1, "XX1", 1, 1, 1, 2, dt.datetime(2026, 8, 1), dt.datetime(2026, 8, 1, 2),
                D("100.00"), "scheduled", ts, ts),
               (2, "XX2", 1, 1, 2, 1, T0 + dt.timedelta(minutes=30), T0 + dt.timedelta(hours=3),
                D("80.00"), "scheduled", ts, ts)]
    statuses = ["available", "available", "Available ", "reserved", "booked", "unavailable"]
    seats, n = [], 10
    for fid in (1, 2):
        for row in ("1A", "1B", "2A"):
            seats.append((n, fid, 1, row, rng.choice([1, 3]), rng.choice(statuses), D("5.00"), ts, ts))
            n += 1
    bstat = ["reserved", "confirmed", "cancelled", "Completed", "no_show", "Reserved "]
    bookings, payments = [], []
    for bid in range(100, 100 + rng.randint(2, 6)):
        seat = rng.choice(seats)
        bookings.append((bid, f"OLD{bid:05d}", 1, seat[1], seat[0], seat[4], rng.choice(bstat),
                         D("50.00"), "USD", ts, None, None, None, None, ts, ts))
        if rng.random() < 0.6:
            payments.append((bid * 10, bid, 1, D("50.00"), "USD", rng.choice(["completed", "failed"]),
                             None, None, ts, D("0.00"), None, ts, ts))
    passengers = [(p, "A", "B", f"p{p}@x.org", None, None, None, None, "h", None, True, ts, ts)
                  for p in (1, 2, 3)]
    return {"flights": flights, "seats": seats, "bookings": bookings, "payments": payments,
            "passengers": passengers}


def _requests(rng, tables, n=36):
    max_id = max(b[0] for b in tables["bookings"])
    ids = [b[0] for b in tables["bookings"]] + list(range(max_id + 1, max_id + 6)) + [999, None]
    refs = ["R0000001", "r0000001", "R0000002", "R0000003", "OLD00100", None]
    out = []
    for rid in range(1, n + 1):
        recv = T0 + dt.timedelta(minutes=rid)
        req = recv - dt.timedelta(minutes=rng.choice([0, 0, 1, 40]))
        kind = rng.choice(["reserve", "reserve", "reserve", "confirm", "cancel", "cancel"])
        row = dict(request_id=rid, received_at=recv, requested_at=req, kind=kind,
                   passenger_id=None, flight_id=None, seat_number=None, booking_ref=None,
                   booking_id=None, total_price=None, class_id=None, method_id=None, reason=None,
                   new_price=None, new_status=None, payment_id=None, refund_amount=None,
                   user_id=None)
        if kind == "reserve":
            row.update(passenger_id=rng.choice([1, 2, 3, 3, 7]), flight_id=rng.choice([1, 2]),
                       seat_number=rng.choice(["1A", "1b ", "2A", "9Z"]), booking_ref=rng.choice(refs),
                       total_price=D("10.00"), class_id=rng.choice([None, 1, 3]), method_id=1)
        else:
            row.update(booking_id=rng.choice(ids), reason="made up")
        out.append(row)
        if rng.random() < 0.1:
            out.append(dict(row))
    return out


CONFIGS = {
    "reserve": (ReplayConfig(kinds=("reserve",)), dict()),
    "replay": (ReplayConfig(ref_conflict=True), dict(ref_conflict=True)),
    "arrival": (ReplayConfig(time_col="received_at", departed_check=True),
                dict(time_col="received_at", departed_check=True)),
    "book": (ReplayConfig(kinds=("reserve",), check_refs=False, booking_mode=True),
             dict(booking_mode=True, check_refs=False)),
}


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("mode", list(CONFIGS))
def test_random_batches_match_model(spark, seed, mode):
    rng = random.Random(seed * 7919 + len(mode))
    rows = _tables(rng)
    reqs = _requests(rng, rows)
    t = {k: spark.createDataFrame(v, SCHEMAS[k]) for k, v in rows.items()}
    t["change_requests"] = spark.createDataFrame([tuple(r.values()) for r in reqs],
                                                 SCHEMAS["change_requests"])
    cfg, kw = CONFIGS[mode]
    res = replay(t, t["change_requests"], cfg)
    got = {r.request_id: (r.outcome, r.result_booking_id) for r in res.outcomes.collect()}
    model_in = {k: [dict(zip(SCHEMAS[k].fieldNames(), v)) for v in rows[k]] for k in rows}
    want, _, _ = replay_model(model_in, reqs, cfg.kinds, **kw)
    assert got == want

"""A one-request-at-a-time model of the booking rules, for checking the replay.

Plain Python over small tables: it applies the requests strictly in order, so
the parallel replay must produce exactly its outcomes and ids.
"""

from __future__ import annotations

TERMINAL = {"cancelled", "completed", "no_show"}


def _canon(s):
    return None if s is None else s.rstrip(" ").lower()


def _seat_key(flight_id, seat_number):
    return (flight_id, None if seat_number is None else seat_number.rstrip(" ").upper())


def replay_model(tables: dict, requests: list[dict], kinds, ref_conflict=False,
                 booking_mode=False, check_refs=True, time_col="requested_at",
                 departed_check=False):
    seats = {s["seat_id"]: dict(s, st=_canon(s["seat_status"])) for s in tables["seats"]}
    index = {}
    for s in tables["seats"]:
        k = _seat_key(s["flight_id"], s["seat_number"])
        index[k] = min(index.get(k, s["seat_id"]), s["seat_id"])
    bookings = {b["booking_id"]: dict(b, st=_canon(b["booking_status"])) for b in tables["bookings"]}
    on_seat: dict = {}
    for b in bookings.values():
        on_seat.setdefault(b["seat_id"], set()).add(b["booking_id"])
    refs = {b["booking_ref"].lower() for b in tables["bookings"] if b.get("booking_ref") is not None}
    passengers = {p["passenger_id"] for p in tables["passengers"]}
    payments = {p["payment_id"]: dict(p, st=_canon(p["payment_status"])) for p in tables["payments"]}
    completed: dict = {}
    for p in payments.values():
        if p["st"] == "completed":
            completed.setdefault(p["booking_id"], set()).add(p["payment_id"])
    flights = {f["flight_id"]: f for f in tables["flights"]}
    next_id = max(bookings) if bookings else 0

    seen, reqs = set(), []
    for r in requests:
        if r["kind"] in kinds and r["request_id"] not in seen:
            seen.add(r["request_id"])
            reqs.append(r)
    reqs.sort(key=lambda r: (r[time_col], r["request_id"]))
    conflict = set()
    if ref_conflict:
        by_ref: dict = {}
        for r in reqs:
            if r["kind"] == "reserve" and r["booking_ref"] is not None:
                by_ref.setdefault(r["booking_ref"].lower(), set()).add(
                    _seat_key(r["flight_id"], r["seat_number"]))
        conflict = {k for k, v in by_ref.items() if len(v) > 1}

    def departed(request, seat_id):
        flight = flights.get(seats[seat_id]["flight_id"]) if seat_id in seats else None
        return departed_check and flight is not None and request[time_col] >= flight["departure_time"]

    out = {}
    for r in reqs:
        kind = r["kind"]
        if kind == "refund":
            p, amount = payments.get(r["payment_id"]), r["refund_amount"]
            if p is not None and amount is not None and 0 <= amount <= p["amount"]:
                completed.get(p["booking_id"], set()).discard(p["payment_id"])
            continue
        if kind == "reserve":
            ref = r["booking_ref"].lower() if r["booking_ref"] is not None else None
            need = ["passenger_id", "flight_id", "seat_number"]
            need += ["method_id"] if booking_mode else ["booking_ref", "total_price"]
            sid = index.get(_seat_key(r["flight_id"], r["seat_number"]))
            seat = seats.get(sid)
            if ref is not None and ref in conflict:
                res = ("ref_conflict", None)
            elif any(r[c] is None for c in need) or r["passenger_id"] not in passengers:
                res = ("invalid", None)
            elif sid is None:
                res = ("seat_not_found", None)
            elif departed(r, sid):
                res = ("departed", None)
            elif booking_mode and r["class_id"] is not None and r["class_id"] != seat["class_id"]:
                res = ("class_mismatch", None)
            elif seat["st"] != "available":
                res = ("seat_unavailable", None)
            elif check_refs and ref in refs:
                res = ("duplicate_ref", None)
            elif any(bookings[b]["st"] == "reserved" for b in on_seat.get(sid, ())):
                res = ("duplicate_key", None)
            else:
                next_id += 1
                bookings[next_id] = {"booking_id": next_id, "seat_id": sid, "st": "reserved"}
                on_seat.setdefault(sid, set()).add(next_id)
                seat["st"] = "reserved"
                if check_refs:
                    refs.add(ref)
                res = ("booked" if booking_mode else "reserved", next_id)
        else:
            b = bookings.get(r["booking_id"])
            if b is None:
                res = ("not_found", None)
            elif departed(r, b["seat_id"]):
                res = ("departed", None)
            elif kind == "confirm":
                others = on_seat.get(b["seat_id"], set()) - {b["booking_id"]}
                if b["st"] != "reserved":
                    res = ("refused", None)
                elif not completed.get(b["booking_id"]):
                    res = ("unpaid", None)
                elif any(bookings[o]["st"] == "confirmed" for o in others):
                    res = ("duplicate_key", None)
                else:
                    b["st"] = "confirmed"
                    seats[b["seat_id"]]["st"] = "booked"
                    res = ("confirmed", b["booking_id"])
            else:
                others = on_seat.get(b["seat_id"], set()) - {b["booking_id"]}
                if b["st"] in TERMINAL:
                    res = ("refused", None)
                elif any(bookings[o]["st"] == "cancelled" for o in others):
                    res = ("duplicate_key", None)
                else:
                    b["st"] = "cancelled"
                    if b["seat_id"] in seats:
                        seats[b["seat_id"]]["st"] = "available"
                    res = ("cancelled", b["booking_id"])
        out[r["request_id"]] = res
    return out, {k: v["st"] for k, v in seats.items()}, {k: v["st"] for k, v in bookings.items()}

"""Merging passengers; all people are made up."""

import datetime as dt
import random
import unicodedata

from skyledger.model import SCHEMAS
from skyledger.operators.duplicates import merge_duplicate_passengers

NOW = dt.datetime(2026, 1, 1)


def _row(table, **values):
    return tuple((dict.fromkeys(SCHEMAS[table].fieldNames()) | values).values())


def _tables(spark, people, bookings, users):
    passengers = [_row("passengers", passenger_id=i, email=e, passport_number=p, created_at=NOW) for i, e, p in people]
    rows = {"passengers": passengers, "bookings": [_row("bookings", booking_id=i, passenger_id=p) for i, p in enumerate(bookings)],
            "users": [_row("users", user_id=i, passenger_id=p) for i, p in enumerate(users)]}
    return {k: spark.createDataFrame(v, SCHEMAS[k]) for k, v in rows.items()}


def _plain(text):
    """Text as the schema compares it."""
    return None if text is None else "".join(c for c in unicodedata.normalize("NFD", text.rstrip(" ").lower()) if not unicodedata.combining(c))


def _merged(people):
    """Each passenger's kept id, by comparing all pairs until nothing changes."""
    kept = {i: i for i, *_ in people}
    while True:
        before = dict(kept)
        for i, *a in people:
            for j, *b in people:
                if any(x is not None and _plain(x) == _plain(y) for x, y in zip(a, b)):
                    kept[i] = kept[j] = min(kept[i], kept[j])
        if kept == before:
            return kept


def test_chains_over_both_keys(spark):
    rng = random.Random(3)
    people = [(1, "Zoé@x.org", None), (2, "zoe@X.org ", "P1"), (3, "other@x.org", "p1 "), (4, "OTHER@x.org", None), (5, "five@x.org", None)]
    people += [(i, f"mail{rng.randrange(150)}@x.org", rng.choice([None, f"N{rng.randrange(90)}"])) for i in range(10, 150)]
    # One long chain: each shares its e-mail with the one before and its passport with the one after.
    people += [(i, f"chain{i // 2}@x.org", f"C{(i + 1) // 2}") for i in range(200, 240)]
    bookings, users = [rng.choice(people)[0] for _ in range(400)] + [9999], [rng.choice(people)[0] for _ in range(100)] + [None]
    rng.shuffle(people)
    t = _tables(spark, people, bookings, users)
    removed, new = merge_duplicate_passengers(t)
    kept = _merged(people)
    want = {(i, k, bookings.count(i), users.count(i)) for i, k in kept.items() if i != k}
    assert {tuple(r) for r in removed.collect()} == want and removed.count() == len(want)
    assert (3, 1) in {(w[0], w[1]) for w in want} and kept[239] == 200
    assert sorted(r.passenger_id for r in new["passengers"].collect()) == sorted(set(kept.values()))
    assert {r.booking_id: r.passenger_id for r in new["bookings"].collect()} == {i: kept.get(p, p) for i, p in enumerate(bookings)}
    assert {r.user_id: r.passenger_id for r in new["users"].collect()} == {i: kept.get(p, p) for i, p in enumerate(users)}
    again, _ = merge_duplicate_passengers(new)
    assert again.count() == 0


def test_nobody_twice(spark):
    removed, new = merge_duplicate_passengers(_tables(spark, [(1, "a@x.org", None), (2, "b@x.org", None)], [1], [2]))
    assert removed.count() == 0 and new["passengers"].count() == 2

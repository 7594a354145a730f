"""Shards by airline and year, on tables made up for the test."""

import datetime as dt

from skyledger.model import SCHEMAS
from skyledger.operators.layout import write_airline_shards


def _table(spark, name, rows):
    return spark.createDataFrame([tuple((dict.fromkeys(SCHEMAS[name].fieldNames()) | row).values()) for row in rows], SCHEMAS[name])


def test_shards_are_complete(spark, tmp_path):
    at = lambda year: dt.datetime(year, 5, 1)
    t = {"flights": _table(spark, "flights", [dict(flight_id=1, airline_id=5), dict(flight_id=2, airline_id=6), dict(flight_id=3, airline_id=5)]),
         "seats": _table(spark, "seats", [dict(seat_id=i, flight_id=f) for i, f in enumerate([1, 1, 2, 3, 9])]),
         "bookings": _table(spark, "bookings", [dict(booking_id=i, flight_id=f, reserved_at=at(y)) for i, f, y in
                                                [(1, 1, 2025), (2, 3, 2026), (3, 2, 2025), (4, 9, 2025)]]),
         "payments": _table(spark, "payments", [dict(payment_id=i, booking_id=b) for i, b in enumerate([1, 1, 2, 3, 4, 88])])}
    got = {tuple(r) for r in write_airline_shards(t, str(tmp_path)).collect()}
    assert got == {("flights", 5, None, 2), ("flights", 6, None, 1), ("seats", 5, None, 3), ("seats", 6, None, 1), ("seats", None, None, 1),
                   ("bookings", 5, 2025, 1), ("bookings", 5, 2026, 1), ("bookings", 6, 2025, 1), ("bookings", None, 2025, 1),
                   ("payments", 5, 2025, 2), ("payments", 5, 2026, 1), ("payments", 6, 2025, 1), ("payments", None, 2025, 1), ("payments", None, None, 1)}
    for name, rows in t.items():
        written = spark.read.schema(SCHEMAS[name]).parquet(str(tmp_path / name)).select(rows.columns)
        assert written.exceptAll(rows).isEmpty() and rows.exceptAll(written).isEmpty()
    one = spark.read.schema(SCHEMAS["payments"]).parquet(str(tmp_path / "payments" / "shard_airline_id=5" / "booking_year=2025"))
    assert sorted(r.payment_id for r in one.collect()) == [0, 1]

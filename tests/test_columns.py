import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from skyledger.functions import at_time, json_fields, json_valid, left_join_spread
from skyledger.operators import keys, reports


@pytest.fixture
def new_york():
    """A process whose time zone is not the session's."""
    before = os.environ.get("TZ")
    os.environ["TZ"] = "America/New_York"
    time.tzset()
    yield
    os.environ.pop("TZ") if before is None else os.environ.update(TZ=before)
    time.tzset()


def test_times_do_not_shift_with_the_process_time_zone(spark, new_york):
    for moment in (dt.datetime(2026, 6, 20, 1, 30), "2026-06-20T01:30:00"):
        assert spark.range(1).select(at_time(moment).cast("string")).first()[0] == "2026-06-20 01:30:00"
    flights = spark.sql("SELECT * FROM VALUES (TIMESTAMP_NTZ'2026-06-20 01:00:00'), (TIMESTAMP_NTZ'2026-06-21 01:00:00') AS t(at)")
    found = flights.where(reports._on_day("at", dt.date(2026, 6, 20))).select(F.col("at").cast("string")).collect()
    assert [r[0] for r in found] == ["2026-06-20 01:00:00"]


# All texts are made up.
@pytest.mark.parametrize("text, valid, fields", [
    ('{"a": 1.50, "b": {"c": 2.50, "d": [1]}, "e": null, "f": "x", "g": true}', True,
     {"a": "1.50", "b": '{"c": 2.50, "d": [1]}', "e": None, "f": "x", "g": "true"}),
    ('{"a":1} trailing', False, None),
    ('{"a":1,"a":2}', True, {"a": "2"}),
    ('{"a":NaN}', False, None),
    (' { } ', True, {}),
    ("[1]", True, None),
    ('{"a":', False, None),
    ("", False, None),
    (None, True, None),
])
def test_json_rules(spark, text, valid, fields):
    row = spark.createDataFrame([(text,)], "t string").select(json_valid("t"), json_fields("t")).first()
    assert tuple(row) == (valid, fields)


def test_rows_without_a_key_survive_the_join(spark):
    rows = spark.createDataFrame([(i, None if i % 2 else i) for i in range(20)], "id long, user long")
    users = spark.createDataFrame([(i, f"u{i}") for i in range(0, 20, 4)] + [(None, "nobody")], "uid long, name string")
    found = left_join_spread(rows, users, "user", "uid", "id").collect()
    assert {(r.id, r.name) for r in found} == {(i, f"u{i}" if i % 4 == 0 else None) for i in range(20)}


def test_only_mapped_airports_change_keys(spark):
    tables = {"airports": spark.createDataFrame([(1, "A"), (2, "B")], "airport_id long, city string"),
              "flights": spark.createDataFrame([(7, 1, 2)], "flight_id long, origin_airport_id long, dest_airport_id long")}
    new = keys.rekey_airports(tables, spark.createDataFrame([(1, 50)], "old_id long, new_id long"))
    assert tuple(new["flights"].first()) == (7, 50, 2)
    assert {r.airport_id for r in new["airports"].collect()} == {50, 2}

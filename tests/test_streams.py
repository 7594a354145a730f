import datetime as dt
import os
import tempfile
from decimal import Decimal

import pyarrow.parquet as pq

from skyledger import jobs
from skyledger.model import SCHEMAS
from skyledger.operators import access, changes
from skyledger.plans.replay import ReplayConfig, replay
from skyledger.sources.tables import load_tables
from skyledger.streaming import streams
from tests.sequential import replay_model

LINKED = ["seats", "bookings", "payments", "passengers", "flights", "airlines", "airports",
          "user_sessions", "users", "access_requests"]


def _split_requests(src_dir, parts, first_parts=None):
    """A scratch table folder whose change_requests come as several files in arrival order."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in LINKED:
        os.symlink(os.path.join(src_dir, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    table = pq.read_table(os.path.join(src_dir, "change_requests.parquet"))
    os.makedirs(os.path.join(folder, "change_requests.parquet"))
    size = -(-table.num_rows // parts)
    chunks = [table.slice(i * size, size) for i in range(parts)]

    def write(i):
        path = os.path.join(folder, "change_requests.parquet", f"part-{i:03d}.parquet")
        pq.write_table(chunks[i], path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))

    for i in range(first_parts if first_parts is not None else parts):
        write(i)
    return folder, write


def _rows(df):
    return [r.asDict() for r in df.collect()]


def _model(spark, folder, kinds=("reserve", "confirm", "cancel")):
    t = load_tables(spark, folder, "change_requests", "seats", "bookings", "payments",
                    "passengers", "flights")
    inputs = {k: _rows(t[k]) for k in ("seats", "bookings", "payments", "passengers", "flights")}
    return replay_model(inputs, _rows(t["change_requests"]), kinds,
                        time_col="received_at", departed_check=True)


def test_stream_reservations_equal_sequential_model_across_batches_and_restart(spark, sf):
    folder, write = _split_requests(sf, 4, first_parts=2)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    streams.stream_reservations(spark, folder, work, max_files_per_trigger=1)
    write(2)
    write(3)
    got_rows = streams.stream_reservations(spark, folder, work, max_files_per_trigger=1).collect()
    got = {r.request_id: (r.outcome, r.booking_id) for r in got_rows}
    assert len(got) == len(got_rows)
    want, _, _ = _model(spark, folder)
    assert got == want


def test_seats_leave_the_state_when_their_flight_departs(spark, tmp_path, monkeypatch):
    """Made-up requests: a seat is reserved and its flight departs; late requests for it change nothing."""
    monkeypatch.setattr(streams, "MERGE_EVERY", 1)
    at = lambda hour: dt.datetime(2026, 6, 1, hour)
    rows = {
        "flights": [{"flight_id": i, "departure_time": at(h)} for i, h in ((1, 10), (2, 20))],
        "passengers": [{"passenger_id": 1}], "payments": [], "bookings": [],
        "seats": [{"seat_id": i, "flight_id": i, "seat_number": "1A", "class_id": 3, "seat_status": "available"} for i in (1, 2)],
    }
    reserve = lambda flight, ref: {"kind": "reserve", "flight_id": flight, "seat_number": "1A", "passenger_id": 1, "booking_ref": ref, "total_price": Decimal(5)}
    log = [[reserve(1, "R1")], [reserve(2, "R2")], [{"kind": "cancel", "booking_id": 1}, reserve(1, "R3"), reserve(2, "r1"), {"kind": "cancel", "booking_id": 2}],
           [reserve(2, "r1"), reserve(2, "R4")]]
    when, requests = iter([8, 9, 10, 11, 12, 13, 14, 15]), []
    frame = lambda name, some: spark.createDataFrame([tuple(r.get(c) for c in SCHEMAS[name].names) for r in some], SCHEMAS[name])
    for name, some in rows.items():
        frame(name, some).write.parquet(str(tmp_path / f"{name}.parquet"))
    os.makedirs(tmp_path / "change_requests.parquet")
    for k, part in enumerate(log):
        for r in part:
            r.update(request_id=len(requests) + 1, received_at=at(next(when)), requested_at=at(7))
            requests.append(r)
        frame("change_requests", part).coalesce(1).write.parquet(str(tmp_path / f"part{k}"))
        file = next((tmp_path / f"part{k}").glob("*.parquet"))
        os.utime(file, (1_700_000_000 + k, 1_700_000_000 + k))
        os.rename(file, tmp_path / "change_requests.parquet" / f"part-{k}.parquet")
    work = str(tmp_path / "work")
    got = {r.request_id: (r.outcome, r.booking_id) for r in streams.stream_reservations(spark, str(tmp_path), work, 1).collect()}
    full = dict.fromkeys(SCHEMAS["change_requests"].names)
    assert got == replay_model(rows, [full | r for r in requests], ("reserve", "confirm", "cancel"), time_col="received_at", departed_check=True)[0]
    assert [got[i][0] for i in range(1, 9)] == ["reserved", "reserved", "departed", "departed", "seat_unavailable", "cancelled", "duplicate_ref", "reserved"]
    held = lambda name, batch: sorted(r.seat_id for r in spark.read.parquet(f"{work}/_state/{name}/batch_id={batch}").collect())
    assert [held("seats", k) for k in range(4)] == [[1], [1, 2], [2], [2]]
    assert held("bookings", 2) == [2] and held("bookings_settled", 2) == [1]


def test_stream_session_checks_equal_batch(spark, sf):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = {tuple(r) for r in streams.stream_session_checks(spark, sf, work).collect()}
    t = load_tables(spark, sf, "access_requests", "user_sessions")
    want = {tuple(r) for r in access.validate_sessions(t).collect()}
    assert got == want


def test_stream_validate_equal_batch_and_routes_each_once(spark, sf):
    folder, _ = _split_requests(sf, 3)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = _rows(streams.stream_validate_requests(spark, folder, work, max_files_per_trigger=1))
    want = _rows(jobs.validate_change_requests(spark, sf))
    key = lambda r: r["request_id"]
    assert sorted(got, key=key) == sorted(want, key=key)
    clean = spark.read.parquet(os.path.join(work, "clean")).count()
    quarantine = spark.read.parquet(os.path.join(work, "quarantine")).count()
    assert clean + quarantine == len(want)


def test_stream_fare_history_equal_batch(spark, sf):
    folder, _ = _split_requests(sf, 3)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = {tuple(r) for r in streams.stream_fare_history(spark, folder, work,
                                                         max_files_per_trigger=1)
           .select("request_id", "flight_id", "class_id", "old_price", "new_price", "changed_by",
                   "changed_at").collect()}
    t = load_tables(spark, sf, "change_requests", "flights")
    want = {tuple(r) for r in changes.apply_fare_changes(t, t["change_requests"],
                                                         ["received_at", "request_id"])
            .history.collect()}
    assert got == want


def test_stream_audit_and_availability_run(spark, sf):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    audit = streams.stream_audit(spark, sf, work)
    actions = {r.action for r in audit.select("action").distinct().collect()}
    assert {"booking_created", "price_updated", "status_changed_to_cancelled"} <= actions
    assert audit.count() == audit.distinct().count()
    work2 = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    avail = streams.stream_availability(spark, sf, work2)
    seats = spark.read.parquet(os.path.join(work2, "_state", "seats"))
    assert avail.count() > 0 and seats.count() > 0


def test_stream_availability_equals_counts_on_final_seats(spark, sf):
    folder, _ = _split_requests(sf, 3)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = {r.flight_id: r.available_seats for r in
           streams.stream_availability(spark, folder, work, max_files_per_trigger=1).collect()}
    _, final_seats, _ = _model(spark, folder)
    seats = load_tables(spark, sf, "seats")["seats"].select("seat_id", "flight_id").collect()
    want = {}
    for s in seats:
        want.setdefault(s.flight_id, 0)
        want[s.flight_id] += final_seats[s.seat_id] == "available"
    assert got and all(got[f] == want.get(f, 0) for f in got)


def test_stream_audit_equals_batch_changes_in_arrival_order(spark, sf):
    folder, _ = _split_requests(sf, 3)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    cols = ["request_id", "entity_type", "entity_id", "action", "old_value", "new_value",
            "user_id", "created_at"]
    got = sorted(tuple(r) for r in streams.stream_audit(spark, folder, work, max_files_per_trigger=1)
                 .select(*cols).collect())
    t = load_tables(spark, sf, "change_requests", "seats", "bookings", "payments", "passengers",
                    "flights")
    order = ["received_at", "request_id"]
    refund = changes.apply_refunds(t, t["change_requests"], order)
    first = changes.first_refunds(refund, t["change_requests"].dropDuplicates(["request_id"]), order)
    res = replay(dict(t, first_refunds=first), t["change_requests"],
                 ReplayConfig(time_col="received_at", departed_check=True))
    fare = changes.apply_fare_changes(t, t["change_requests"], order)
    status = changes.apply_flight_status_changes(dict(t, flights=fare.table), t["change_requests"],
                                                 order)
    want = sorted(tuple(r) for part in (res.audit, fare.audit, status.audit, refund.audit)
                  for r in part.select(*cols).collect())
    assert got == want


def test_requests_far_out_of_order_are_kept(spark, tmp_path):
    """Three made-up requests, one of them three days late, in one file or in three."""
    at = dt.datetime(2026, 6, 10)
    rows = [(1, at), (2, at + dt.timedelta(days=4)), (3, at + dt.timedelta(days=1)), (1, at)]
    schema = "request_id long, received_at timestamp_ntz"
    for k, files in enumerate(([rows], [[r] for r in rows])):
        folder = str(tmp_path / f"in{k}")
        for part in files:
            spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(folder)
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)
        out = str(tmp_path / f"out{k}")
        streams._run(streams.first_arrivals(stream).writeStream.format("parquet").option("path", out), str(tmp_path / f"check{k}"))
        assert sorted(r.request_id for r in spark.read.parquet(out).collect()) == [1, 2, 3]


def test_a_confirm_sees_earlier_refunds_of_its_batch(spark):
    """Made-up tables: a booking's only completed payment is refunded before or after the confirm."""
    at = dt.datetime(2026, 6, 1)
    tables = {
        "flights": [{"flight_id": 1, "departure_time": at + dt.timedelta(days=9)}],
        "passengers": [{"passenger_id": 1}],
        "seats": [{"seat_id": i, "flight_id": 1, "seat_number": f"{i}A", "seat_status": "reserved"} for i in (1, 2)],
        "bookings": [{"booking_id": i, "seat_id": i, "flight_id": 1, "booking_status": "reserved"} for i in (1, 2)],
        "payments": [{"payment_id": i, "booking_id": i, "amount": Decimal(50), "payment_status": "completed"} for i in (1, 2)],
    }
    requests = [{"request_id": k, "kind": kind, "booking_id": b, "payment_id": b, "refund_amount": Decimal(50),
                 "requested_at": at + dt.timedelta(minutes=k), "received_at": at + dt.timedelta(minutes=k)}
                for k, (kind, b) in enumerate((("refund", 1), ("confirm", 1), ("confirm", 2), ("refund", 2)))]

    def frame(name, rows):
        return spark.createDataFrame([tuple(r.get(c) for c in SCHEMAS[name].names) for r in rows], SCHEMAS[name])

    t, batch = {n: frame(n, rows) for n, rows in tables.items()}, frame("change_requests", requests)
    order = ["received_at", "request_id"]
    t["first_refunds"] = changes.first_refunds(changes.apply_refunds(t, batch, order), batch, order)
    outcomes = replay(t, batch, ReplayConfig(kinds=("confirm",), time_col="received_at")).outcomes
    got = {r.request_id: r.outcome for r in outcomes.collect()}
    assert got == {1: "unpaid", 2: "confirmed"}
    model = replay_model(tables, [{"booking_ref": None} | r for r in requests],
                         ("confirm", "refund"), time_col="received_at")[0]
    assert {k: v[0] for k, v in model.items()} == got


def test_changed_rows_are_merged_every_few_batches(spark, tmp_path):
    from pyspark.sql import types as T
    from skyledger.streaming.streams import Overlay
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("value", T.StringType())])
    state = Overlay(spark, str(tmp_path), "made_up", "id", schema, merge_every=2)
    for batch in range(5):
        state.write(spark.createDataFrame([(0, f"v{batch}"), (batch + 1, "new")], schema), batch)
    # A batch that runs again after a failure leaves the same state.
    state.write(spark.createDataFrame([(0, "v4"), (5, "new")], schema), 4)
    assert sorted(map(tuple, state.rows_before(5).collect())) == [(0, "v4"), *[(i, "new") for i in range(1, 6)]]
    assert sorted(map(tuple, state.rows_before(2).collect())) == [(0, "v1"), (1, "new"), (2, "new")]
    merged = spark.read.parquet(str(tmp_path / "made_up" / "batch_id=4"))
    assert sorted(map(tuple, merged.collect())) == [(0, "v4"), *[(i, "new") for i in range(1, 6)]]

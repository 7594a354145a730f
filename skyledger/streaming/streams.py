"""Structured Streaming forms of the request and access-log jobs.

Every stream reads its log with an explicit schema, drops copies of a request,
and writes through a checkpointed query,
so a stop and restart neither loses nor repeats rows.  Sinks written from
``foreachBatch`` go to one folder per batch id, overwritten on a replay of the
same batch, which makes them idempotent.

Stateful booking logic (one holder per seat, unique references, new ids in
processing order) runs the batch replay engine on each micro-batch against the
current tables.  The state between micro-batches is an overlay of the rows the
stream has changed, versioned by batch id: the current table is the base table
with the latest overlay rows in place of the originals.  It holds seats and
bookings until their flight departs; then nothing can change them any more, and
their final rows move to an archive that is only added to.
"""

from __future__ import annotations

import os
import sys
from functools import reduce

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from skyledger.functions import canon
from skyledger.model import ECONOMY_CLASS_ID, SCHEMAS
from skyledger.operators import access, changes, reports
from skyledger.operators.requests import late_of, problem_of
from skyledger.plans.replay import ReplayConfig, apply_to_tables, replay
from skyledger.session import cut, scratch
from skyledger.sources.tables import table_path

# The Python functions of this module that run in tasks are shipped with the
# job itself, so executors do not need the package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ARRIVAL_ORDER = ["received_at", "request_id"]

#: Every so many micro-batches the changed rows are merged into one version, and those of departed flights leave the state.
MERGE_EVERY = 16


def stream_source(location: str, name: str) -> str:
    """A path ``readStream`` accepts for a table stored as one file or a folder."""
    path = table_path(location, name)
    if os.path.isfile(path):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def read_stream(spark: SparkSession, location: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source(location, name))


def first_arrivals(requests: DataFrame) -> DataFrame:
    """Each request id once, at its first arrival (copies are dropped).

    Ids are remembered without a time limit, so no request is ever taken for a
    late one.  The state is eight bytes a request; keep it in RocksDB, as
    ``recommended_settings`` does.
    """
    return requests.dropDuplicates(["request_id"])


def _run(writer, checkpoint: str) -> None:
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def _batch_path(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch_id={batch_id}")


def _read_written(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The rows below ``root``; none when no batch has been written yet.  Any other fault is raised."""
    none = spark.createDataFrame([], schema)
    try:
        return spark.read.schema(schema).parquet(root).select(none.columns)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return none


# ---------------------------------------------------------------- overlay state

class Overlay:
    """Changed rows of a table, one version per micro-batch.

    Every ``merge_every``-th version holds the latest row of every key changed so
    far, so a batch reads at most that many versions, however long the stream runs.
    Rows that a merge finds settled go to the archive instead, once and for good.
    """

    def __init__(self, spark: SparkSession, root: str, name: str, key: str, schema, merge_every: int | None = None):
        self.spark, self.root, self.key, self.schema = spark, os.path.join(root, name), key, schema
        self.archive = os.path.join(root, f"{name}_settled")
        self.merge_every = merge_every or MERGE_EVERY

    def _written(self, root: str) -> DataFrame:
        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema.fields)
        return _read_written(self.spark, root, f"{fields}, batch_id long")

    def rows_before(self, batch_id: int) -> DataFrame:
        """The latest overlay row per key written by batches before ``batch_id``."""
        merged = (batch_id - 1) // self.merge_every * self.merge_every
        df = (self._written(self.root)
              .filter((F.col("batch_id") >= merged) & (F.col("batch_id") < batch_id)))
        cols = [f.name for f in self.schema.fields]
        latest = df.groupBy(self.key).agg(F.max_by(F.struct(*cols), "batch_id").alias("_r"))
        return latest.select("_r.*")

    def current(self, base: DataFrame, batch_id: int) -> DataFrame:
        settled = self._written(self.archive).filter(F.col("batch_id") < batch_id).drop("batch_id")
        over = self.rows_before(batch_id).unionByName(settled)
        return base.join(over.select(self.key), self.key, "left_anti").unionByName(over)

    def write(self, changed: DataFrame, batch_id: int, settled=None) -> None:
        """Add a version; ``settled`` picks those of some rows that can't change any more."""
        if batch_id % self.merge_every == 0:
            before = self.rows_before(batch_id)
            changed = changed.unionByName(before.join(changed.select(self.key), self.key, "left_anti"))
            if settled is not None:
                changed = cut(changed)
                done = settled(changed)
                done.write.mode("overwrite").parquet(_batch_path(self.archive, batch_id))
                changed = changed.join(done.select(self.key), self.key, "left_anti")
        changed.write.mode("overwrite").parquet(_batch_path(self.root, batch_id))


# ---------------------------------------------------------------- session checks

def stream_session_checks(spark: SparkSession, location: str, work_dir: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """validate_sessions over the access log as it streams in (stream-static join)."""
    sessions = access.sessions_by_hash(
        spark.read.schema(SCHEMAS["user_sessions"]).parquet(table_path(location, "user_sessions")))
    calls = read_stream(spark, location, "access_requests", max_files_per_trigger)
    by_hash = sessions.select(F.col("token_hash").alias("_h"), "session_id",
                              F.col("user_id").alias("session_user"), "expires_at", "revoked")
    checked = (calls.withColumn("_rh", F.sha2("token", 256))
               .join(by_hash, F.col("_rh") == F.col("_h"), "left")
               .select("request_id", "session_id", F.col("session_user").alias("user_id"),
                       F.coalesce(F.col("session_id").isNotNull()
                                  & (F.col("requested_at") < F.col("expires_at"))
                                  & ~F.col("revoked"), F.lit(False)).alias("valid")))
    sink = os.path.join(work_dir, "session_checks")
    _run(checked.writeStream.format("parquet").option("path", sink).outputMode("append"),
         os.path.join(work_dir, "_checkpoints", "session_checks"))
    return spark.read.parquet(sink)


# ---------------------------------------------------------------- request validation

def stream_validate_requests(spark: SparkSession, location: str, work_dir: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Validate requests as they arrive; route them to a clean or a quarantine sink."""
    reqs = first_arrivals(read_stream(spark, location, "change_requests", max_files_per_trigger))
    checked = reqs.withColumn("problem", problem_of()).withColumn("late", late_of())
    roots = {k: os.path.join(work_dir, k) for k in ("results", "quarantine", "clean")}

    def each(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        batch.select("request_id", "kind", "problem", "late").write.mode("overwrite") \
            .parquet(_batch_path(roots["results"], batch_id))
        batch.filter(F.col("problem").isNotNull()).write.mode("overwrite") \
            .parquet(_batch_path(roots["quarantine"], batch_id))
        batch.filter(F.col("problem").isNull()).drop("problem").write.mode("overwrite") \
            .parquet(_batch_path(roots["clean"], batch_id))
        batch.unpersist()

    _run(checked.writeStream.foreachBatch(each), os.path.join(work_dir, "_checkpoints", "validate"))
    return spark.read.parquet(roots["results"]).drop("batch_id")


# ---------------------------------------------------------------- fare history

_FARE_STATE = "price decimal(10,2), known boolean"
_FARE_OUT = ("request_id long, flight_id long, class_id smallint, old_price decimal(10,2), "
             "new_price decimal(10,2), changed_by long, changed_at timestamp_ntz")


def _fare_updates(key, batches, state):
    """Apply one flight's reprice requests of a micro-batch in arrival order."""
    pdf = pd.concat(list(batches), ignore_index=True).sort_values(["received_at", "request_id"])
    if state.exists:
        price, known = state.get
    else:
        price, known = pdf["base_price"].iloc[0], bool(pdf["_exists"].iloc[0])
    out = []
    for r in pdf.itertuples(index=False):
        new = r.new_price
        if not known or new is None or pd.isna(new) or new < 0:
            continue
        if price is not None and not pd.isna(price) and new == price:
            continue
        cls = ECONOMY_CLASS_ID if r.class_id is None or pd.isna(r.class_id) else int(r.class_id)
        out.append((r.request_id, key[0], cls, None if price is None or pd.isna(price) else price,
                    new, None if pd.isna(r.user_id) else int(r.user_id), r.requested_at))
        price = new
    state.update((None if price is None or pd.isna(price) else price, known))
    yield pd.DataFrame(out, columns=["request_id", "flight_id", "class_id", "old_price",
                                     "new_price", "changed_by", "changed_at"])


def stream_fare_history(spark: SparkSession, location: str, work_dir: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Fare history rows for reprice requests as they stream in.

    The current fare of each flight is the query's keyed state
    (``applyInPandasWithState``), seeded from the flights table on first use.
    """
    flights = spark.read.schema(SCHEMAS["flights"]).parquet(table_path(location, "flights")) \
        .select("flight_id", "base_price", F.lit(True).alias("_exists"))
    reqs = first_arrivals(read_stream(spark, location, "change_requests", max_files_per_trigger))
    reprice = (reqs.filter(F.col("kind") == "reprice")
               .select("request_id", "received_at", "requested_at", "flight_id", "new_price",
                       "class_id", "user_id")
               .join(flights, "flight_id", "left")
               .withColumn("_exists", F.coalesce("_exists", F.lit(False))))
    hist = reprice.groupBy("flight_id").applyInPandasWithState(
        _fare_updates, _FARE_OUT, _FARE_STATE, "append", GroupStateTimeout.NoTimeout)
    sink = os.path.join(work_dir, "fare_history")
    _run(hist.writeStream.format("parquet").option("path", sink).outputMode("append"),
         os.path.join(work_dir, "_checkpoints", "fare_history"))
    return spark.read.parquet(sink)


# ---------------------------------------------------------------- reservations and audit

class RequestStreamState:
    """Overlays for the tables that the request stream changes."""

    def __init__(self, spark: SparkSession, base: dict, state_dir: str):
        self.base = base
        self.overlays = {
            "seats": Overlay(spark, state_dir, "seats", "seat_id", SCHEMAS["seats"]),
            "bookings": Overlay(spark, state_dir, "bookings", "booking_id", SCHEMAS["bookings"]),
            "flights": Overlay(spark, state_dir, "flights", "flight_id", SCHEMAS["flights"]),
            "payments": Overlay(spark, state_dir, "payments", "payment_id", SCHEMAS["payments"]),
        }

    def tables(self, batch_id: int) -> dict:
        t = dict(self.base)
        for name, ov in self.overlays.items():
            if name in t:
                t[name] = ov.current(t[name], batch_id)
        return t

    def save(self, name: str, new_table: DataFrame, changed_keys: DataFrame, batch_id: int, settled=None) -> None:
        ov = self.overlays[name]
        ov.write(new_table.join(changed_keys.select(ov.key).distinct(), ov.key, "left_semi"),
                 batch_id, settled)

    def departed_by(self, now):
        """Picks the seats or bookings whose seat's flight has left; requests come in the order of their arrival."""
        gone = self.base["flights"].filter(F.col("departure_time") <= F.lit(now).cast("timestamp_ntz")).select("flight_id")
        seats = self.base["seats"].select("seat_id", "flight_id").join(gone, "flight_id", "left_semi").select("seat_id")
        return lambda rows: rows.join(seats, "seat_id", "left_semi")


def _reservation_batch(t: dict, batch: DataFrame):
    cfg = ReplayConfig(kinds=("reserve", "confirm", "cancel"), time_col="received_at",
                       departed_check=True)
    res = replay(t, batch, cfg)
    new = apply_to_tables(t, res)
    changed_bookings = res.booking_changes.select("booking_id").unionByName(
        res.new_bookings.select("booking_id"))
    old_st = t["seats"].select("seat_id", "flight_id", canon("seat_status").alias("_old"))
    deltas = (res.seat_changes.join(old_st, "seat_id")
              .select("flight_id", ((F.col("seat_status") == "available").cast("int")
                                    - (F.col("_old") == "available").cast("int")).alias("delta"))
              .groupBy("flight_id").agg(F.sum("delta").cast("long").alias("delta")))
    return res, new, changed_bookings, deltas


def run_request_stream(spark: SparkSession, location: str, work_dir: str, with_changes: bool,
                       max_files_per_trigger: int | None = None) -> dict:
    """Apply the change-request stream in arrival order; returns the sink folders.

    Sinks: outcomes (reserve, confirm, cancel), audit rows tagged with their
    request, and per-flight deltas of available seats.
    """
    names = ["seats", "bookings", "payments", "passengers", "flights"]
    base = {n: spark.read.schema(SCHEMAS[n]).parquet(table_path(location, n)) for n in names}
    state = RequestStreamState(spark, base, os.path.join(work_dir, "_state"))
    sinks = {k: os.path.join(work_dir, k) for k in ("outcomes", "audit", "seat_deltas")}
    reqs = first_arrivals(read_stream(spark, location, "change_requests", max_files_per_trigger))

    def each(batch: DataFrame, batch_id: int) -> None:
        with scratch(spark):
            apply(batch, batch_id)

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        t = state.tables(batch_id)
        if with_changes:
            # A refund ends a payment, so later confirms of the same batch must see it.
            ref = changes.apply_refunds(t, batch, ARRIVAL_ORDER)
            t["first_refunds"] = changes.first_refunds(ref, batch, ARRIVAL_ORDER)
        res, new, changed_bookings, deltas = _reservation_batch(t, batch)
        settled = state.departed_by(batch.agg(F.max("received_at").cast("string")).first()[0])
        state.save("seats", new["seats"], res.seat_changes, batch_id, settled)
        state.save("bookings", new["bookings"], changed_bookings, batch_id, settled)
        audit = [res.audit]
        if with_changes:
            fare = changes.apply_fare_changes(t, batch, ARRIVAL_ORDER)
            st = changes.apply_flight_status_changes(dict(t, flights=fare.table), batch,
                                                     ARRIVAL_ORDER)
            flights_changed = fare.outcomes.filter(F.col("outcome") == "changed") \
                .select("flight_id").unionByName(
                    st.outcomes.filter(F.col("outcome") == "changed").select("flight_id"))
            state.save("flights", st.table, flights_changed, batch_id)
            state.save("payments", ref.table,
                       ref.outcomes.filter(F.col("outcome") == "applied").select("payment_id"),
                       batch_id)
            audit += [fare.audit, st.audit, ref.audit]
        res.outcomes.select("request_id", "kind", "outcome",
                            F.col("result_booking_id").alias("booking_id")) \
            .write.mode("overwrite").parquet(_batch_path(sinks["outcomes"], batch_id))
        reduce(lambda a, b: a.unionByName(b), audit).write.mode("overwrite") \
            .parquet(_batch_path(sinks["audit"], batch_id))
        deltas.write.mode("overwrite").parquet(_batch_path(sinks["seat_deltas"], batch_id))
        batch.unpersist()

    name = "requests_with_changes" if with_changes else "reservations"
    _run(reqs.writeStream.foreachBatch(each), os.path.join(work_dir, "_checkpoints", name))
    return sinks


_OUTCOME_SCHEMA = "request_id long, kind string, outcome string, booking_id long"
_AUDIT_SCHEMA = ("request_id long, entity_type string, entity_id long, action string, "
                 "old_value string, new_value string, user_id long, created_at timestamp_ntz")


def stream_reservations(spark: SparkSession, location: str, work_dir: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """One holder per seat while reserve, confirm and cancel requests stream in."""
    sinks = run_request_stream(spark, location, work_dir, False, max_files_per_trigger)
    return _read_written(spark, sinks["outcomes"], _OUTCOME_SCHEMA)


def stream_audit(spark: SparkSession, location: str, work_dir: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Audit rows for every change the request stream makes, tagged by request."""
    sinks = run_request_stream(spark, location, work_dir, True, max_files_per_trigger)
    return _read_written(spark, sinks["audit"], _AUDIT_SCHEMA)


def stream_availability(spark: SparkSession, location: str, work_dir: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Available seats per flight kept current from the reservation stream's seat changes.

    The opening counts come from the tables as read; a second streaming query
    sums the per-flight deltas the reservation stream emits (a keyed streaming
    aggregate, one state row per flight) and the result adds them up.
    """
    sinks = run_request_stream(spark, location, work_dir, False, max_files_per_trigger)
    deltas = (spark.readStream.schema("flight_id long, delta long")
              .parquet(sinks["seat_deltas"]))
    totals = deltas.groupBy("flight_id").agg(F.sum("delta").alias("delta"))
    totals_path = os.path.join(work_dir, "availability_deltas")

    def each(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(totals_path)

    _run(totals.writeStream.outputMode("complete").foreachBatch(each),
         os.path.join(work_dir, "_checkpoints", "availability"))
    t = {n: spark.read.schema(SCHEMAS[n]).parquet(table_path(location, n))
         for n in ("flights", "airlines", "airports", "seats")}
    d = _read_written(spark, totals_path, "flight_id long, delta long")
    opening = reports.flight_availability(t)
    return (opening.join(d, "flight_id", "left")
            .withColumn("available_seats",
                        (F.col("available_seats") + F.coalesce("delta", F.lit(0))).cast("long"))
            .drop("delta"))


__all__ = ["stream_session_checks", "stream_validate_requests", "stream_fare_history",
           "stream_reservations", "stream_audit", "stream_availability"]

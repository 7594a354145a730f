"""What the audit log says about the past: earlier states, fares with their sales, and gaps in the log.

The log is large and partly written late, so events take their place by
(created_at, log_id).  States come from aggregates per entity (the first or last event of a
kind), which also absorb repeated rows; no entity's events are sorted or gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions import at_time, canon, json_fields
from skyledger.operators.audit import price_history_from_audit
from skyledger.plans.ranking import carry_last
from skyledger.session import cut

_STATUS = "status_changed_to_"
_SOLD = ["confirmed", "completed"]


def _last_events(log: DataFrame) -> DataFrame:
    """For each entity in the log: how it was created (null if it isn't logged), and its last status change."""
    place = F.struct("created_at", "log_id")
    created, changed = F.col("action") == "booking_created", F.startswith("action", F.lit(_STATUS))
    return (log.groupBy("entity_type", "entity_id")
            .agg(F.min(F.when(created, F.struct("created_at", "log_id", "new_value"))).alias("made"),
                 F.max_by(F.struct(F.substring("action", len(_STATUS) + 1, 1000).alias("status"), F.col("created_at").alias("at")),
                          F.when(changed, place)).alias("last")))


def bookings_as_of(t: dict, at) -> DataFrame:
    """The bookings as they stood at a moment, rebuilt from the audit log alone.

    A booking exists once its creation is logged.  Its fields are those of the first
    creation row, null if that holds no valid JSON object; its status is that of the last
    status change up to the moment, else the one it was created with.
    """
    log = t["audit_logs"].where((F.col("entity_type") == "booking") & (F.col("created_at") <= at_time(at)))
    events = _last_events(log).where("made is not null").withColumn("fields", json_fields("made.new_value"))
    field = lambda name: F.col("fields").getItem(name)
    status = F.coalesce("last.status", field("booking_status"))
    return events.select(
        F.col("entity_id").alias("booking_id"), field("booking_ref").alias("booking_ref"),
        *[field(c).try_cast("long").alias(c) for c in ("passenger_id", "flight_id", "seat_id")],
        field("total_price").try_cast("decimal(10,2)").alias("total_price"), status.alias("booking_status"),
        F.when(status.isNotNull(), F.coalesce("last.at", "made.created_at")).alias("status_since"))


def reconcile_audit_log(t: dict) -> DataFrame:
    """Bookings and payments whose present state the audit log doesn't account for.

    Faults: unknown_entity (logged, but not in its table), not_created (a booking whose
    creation isn't logged) and status_differs (the last logged status isn't the present one,
    ignoring case and trailing spaces).
    """
    events = _last_events(t["audit_logs"].where(F.col("entity_type").isin("booking", "payment")))
    unclear = (F.col("entity_type") == "booking") & F.col("last").isNull()
    opening = json_fields(F.when(unclear, F.col("made.new_value"))).getItem("booking_status")
    logged = events.select("entity_type", "entity_id", F.coalesce("last.status", opening).alias("logged_status"),
                           F.col("made").isNotNull().alias("made"), F.lit(True).alias("logged"))
    present = [t[f"{name}s"].select(F.lit(name).alias("entity_type"), F.col(f"{name}_id").alias("entity_id"),
                                    F.col(f"{name}_status").alias("table_status"), F.lit(True).alias("present"))
               for name in ("booking", "payment")]
    both = logged.join(present[0].unionByName(present[1]), ["entity_type", "entity_id"], "full")
    known = F.col("present").isNotNull()
    faults = F.array(
        F.when(~known, F.lit("unknown_entity")),
        F.when(known & (F.col("entity_type") == "booking") & ~F.coalesce("made", F.lit(False)), F.lit("not_created")),
        F.when(known & (canon("logged_status") != F.coalesce(canon("table_status"), F.lit(""))), F.lit("status_differs")))
    return both.select("entity_type", "entity_id", F.explode(F.array_compact(faults)).alias("fault"), "table_status", "logged_status")


def fare_periods(t: dict) -> DataFrame:
    """(flight_id, period, fare, valid_from, valid_to): every fare of every flight in turn.

    Period 0 lasts until the first logged change and has that change's old price, or the
    flight's base price if there is none.  An open end is null.
    """
    changes = cut(price_history_from_audit(t).join(t["flights"].select("flight_id"), "flight_id", "left_semi")
                  .select("flight_id", F.col("seq").alias("period"), "old_price", "new_price", "changed_at"))
    ends = changes.select("flight_id", (F.col("period") - 1).alias("period"), F.col("changed_at").alias("valid_to"))
    first = changes.where("period = 1").select("flight_id", "old_price", F.lit(True).alias("changed"))
    opening = t["flights"].join(first, "flight_id", "left").select(
        "flight_id", F.lit(0).alias("period"), F.when(F.col("changed"), F.col("old_price")).otherwise(F.col("base_price")).alias("fare"),
        F.lit(None).cast("timestamp_ntz").alias("valid_from"))
    later = changes.select("flight_id", "period", F.col("new_price").alias("fare"), F.col("changed_at").alias("valid_from"))
    return opening.unionByName(later).join(ends, ["flight_id", "period"], "left")


def sales_by_fare(t: dict) -> DataFrame:
    """What was sold under each fare that a flight has had.

    Confirmed and completed bookings count in the period in force when they were reserved,
    each in exactly one.  Changes and bookings are sorted together by flight and time, and
    each booking takes the last change before it, so a busy flight spreads over many tasks.
    """
    periods = cut(fare_periods(t))
    events = periods.where("period > 0").select("flight_id", F.col("valid_from").alias("time"), F.lit(0).alias("is_booking"),
                                                F.col("period").cast("long").alias("id"), "period", F.lit(None).cast("decimal(10,2)").alias("price"))
    sold = t["bookings"].where(canon("booking_status").isin(_SOLD)).select(
        "flight_id", F.col("reserved_at").alias("time"), F.lit(1).alias("is_booking"), F.col("booking_id").alias("id"),
        F.lit(None).cast("int").alias("period"), F.col("total_price").alias("price"))
    placed = carry_last(events.unionByName(sold), F.col("period"), ["time", "is_booking", "id"], ["flight_id"], "sold_in")
    sales = (placed.where("is_booking = 1").groupBy("flight_id", F.coalesce("sold_in", F.lit(0)).alias("period"))
             .agg(F.count("*").alias("bookings"), F.sum("price").alias("sales")))
    return periods.join(sales, ["flight_id", "period"], "left").select(
        "flight_id", "period", "fare", "valid_from", "valid_to", F.coalesce("bookings", F.lit(0)).alias("bookings"),
        F.coalesce("sales", F.lit(0)).cast("decimal(20,2)").alias("sales"))

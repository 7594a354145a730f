"""Ordered replay of reserve, confirm and cancel requests, in parallel rounds.

A batch must give the same result as applying its requests one at
a time in processing order.  Requests only interact through the seat they touch
(its status and the statuses of the bookings on it) and through booking
references, which must stay unique.  So the replay works per seat, in rounds:

1. Requests that fail for reasons that do not depend on other requests
   (missing fields, unknown seat or booking, class mismatch) are settled first.
2. Each round joins the pending requests to the current state of their seat
   and booking and evaluates what each would do *now*.  Per seat, the earliest
   request that would change state is found with a partial min-aggregate (a
   seat with a huge share of the requests is still aggregated map-side).  All
   earlier requests on that seat are refused with the reason the current state
   gives; the earliest changer is applied, and the seat's state moves on.
3. A reserve whose outcome depends on a booking reference also used by an
   earlier, still unsettled request on another seat waits a round.  The
   globally earliest pending request is never blocked, so every round settles
   at least one request; in practice a seat changes state a handful of times,
   so a batch needs only a few rounds.

Each round's state is checkpointed, so the plan stays short and a lost
executor recomputes at most one round.  New bookings get ids above the current
maximum in processing order via the distributed ranking in
:mod:`skyledger.plans.ranking`.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions import base36_ref, canon, json_object
from skyledger.operators.audit import booking_created_rows
from skyledger.plans.ranking import row_numbers
from skyledger.session import cut

TERMINAL = ["cancelled", "completed", "no_show"]

STATE_CUT_EVERY = 4

CANCEL_OK = "OK: booking cancelled"
CANCEL_REFUSED = "ERROR: booking cannot be cancelled"


@dataclass
class ReplayConfig:
    """How a batch is replayed.

    kinds: request kinds handled (others are ignored).
    time_col: the time that orders requests (``requested_at``, or ``received_at``
      when requests are handled as they arrive).
    check_refs: reserve requests need a booking reference unused so far.
    ref_conflict: refuse up front reserve requests whose reference is used on
      requests for different seats.
    booking_mode: reserve requests are bookings: the reference is generated,
      the seat is priced, the class must match and a pending payment is added.
    departed_check: refuse requests that come, by ``time_col``, at or after the
      departure of their seat's flight; a seat without a known flight never departs.
    """
    kinds: tuple = ("reserve", "confirm", "cancel")
    time_col: str = "requested_at"
    check_refs: bool = True
    ref_conflict: bool = False
    booking_mode: bool = False
    departed_check: bool = False


@dataclass
class ReplayResult:
    outcomes: DataFrame        # request_id, kind, outcome, seat_id, booking_id, message, ...
    seat_changes: DataFrame    # seat_id, seat_status, updated_at
    booking_changes: DataFrame  # booking_id and the changed booking columns
    new_bookings: DataFrame    # full booking rows
    new_payments: DataFrame    # full payment rows (booking mode)
    audit: DataFrame           # request_id + audit columns


def _distinct_requests(requests: DataFrame, kinds) -> DataFrame:
    return requests.filter(F.col("kind").isin(list(kinds))).dropDuplicates(["request_id"])


class Replay:
    """One replay of a request batch against the current tables."""

    def __init__(self, t: dict, requests: DataFrame, cfg: ReplayConfig):
        self.t = t
        self.cfg = cfg
        self.requests = _distinct_requests(requests, cfg.kinds)
        self._requests_base = None

    # ------------------------------------------------------------ static pass

    def _base(self) -> DataFrame:
        """The distinct requests with their order key, materialized once per replay."""
        if self._requests_base is None:
            cfg = self.cfg
            r = (self.requests
                 .withColumn("o", F.struct(F.col(cfg.time_col).alias("t"),
                                           F.col("request_id").alias("id")))
                 .withColumn("ts", F.col("requested_at"))
                 .withColumn("ref", F.lower("booking_ref"))
                 .withColumn("_sn", F.upper(F.rtrim("seat_number"))))
            self._requests_base = cut(r)
        return self._requests_base

    def _static(self, new_booking_seats: DataFrame | None) -> DataFrame:
        cfg = self.cfg
        r = self._base()
        parts = []
        if "reserve" in cfg.kinds:
            parts.append(self._static_reserve(r.filter(F.col("kind") == "reserve")))
        others = [k for k in ("confirm", "cancel") if k in cfg.kinds]
        if others:
            parts.append(self._static_booking(r.filter(F.col("kind").isin(others)),
                                              new_booking_seats))
        out = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
        for name, typ in (("seat_class", "smallint"), ("extra_price", "decimal(8,2)")):
            if name not in out.columns:
                out = out.withColumn(name, F.lit(None).cast(typ))
        return out.drop("_sn")

    def _static_reserve(self, r: DataFrame) -> DataFrame:
        """Outcomes of reserve requests that no other request can change.

        Every lookup table is first cut down to the keys the (materialized)
        requests name, so a batch reads the rows it needs instead of
        aggregating whole tables.
        """
        cfg, t = self.cfg, self.t
        required = ["passenger_id", "flight_id", "seat_number"]
        required += ["method_id"] if cfg.booking_mode else ["booking_ref", "total_price"]
        known = (t["passengers"].select("passenger_id")
                 .join(r.select("passenger_id"), "passenger_id", "left_semi")
                 .distinct().withColumn("_pknown", F.lit(True)))
        wanted = r.select("flight_id", "_sn").filter(F.col("_sn").isNotNull())
        seats = (t["seats"].withColumn("_sn", F.upper(F.rtrim("seat_number")))
                 .join(wanted, ["flight_id", "_sn"], "left_semi"))
        lookup = seats.groupBy("flight_id", "_sn").agg(F.min("seat_id").alias("seat_id"))
        seat_attr = seats.select("seat_id", F.col("class_id").alias("seat_class"), "extra_price")
        out = (r.join(known, "passenger_id", "left")
               .join(lookup, ["flight_id", "_sn"], "left")
               .join(seat_attr, "seat_id", "left"))
        invalid = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required])
        invalid = invalid | F.col("_pknown").isNull()
        checks = []
        if cfg.ref_conflict:
            seat_key = F.struct("flight_id", "_sn")
            conflicts = (r.filter(F.col("ref").isNotNull())
                         .groupBy("ref").agg(F.count_distinct(seat_key).alias("_nseat"))
                         .filter("_nseat > 1").select("ref", F.lit(True).alias("_conflict")))
            out = out.join(conflicts, "ref", "left")
            checks.append((F.col("_conflict").isNotNull(), "ref_conflict"))
        checks += [(invalid, "invalid"), (F.col("seat_id").isNull(), "seat_not_found")]
        if cfg.departed_check:
            dep = (t["flights"].select("flight_id", "departure_time")
                   .join(r.select("flight_id"), "flight_id", "left_semi"))
            out = out.join(dep, "flight_id", "left")
            checks.append((F.col(cfg.time_col) >= F.col("departure_time"), "departed"))
        if cfg.booking_mode:
            checks.append((F.col("class_id").isNotNull()
                           & (F.col("class_id") != F.col("seat_class")), "class_mismatch"))
        outcome = F.when(checks[0][0], checks[0][1])
        for cond, name in checks[1:]:
            outcome = outcome.when(cond, name)
        if cfg.check_refs:
            used = (t["bookings"].select(F.lower("booking_ref").alias("ref"))
                    .join(r.select("ref"), "ref", "left_semi").distinct()
                    .withColumn("ref_used", F.lit(True)))
            out = out.join(used, "ref", "left")
        else:
            out = out.withColumn("ref_used", F.lit(None).cast("boolean"))
        return (out.withColumn("static_outcome", outcome)
                .withColumn("bkey", F.lit(None).cast("long"))
                .withColumn("paid", F.lit(None).cast("boolean")))

    def _static_booking(self, r: DataFrame, new_booking_seats: DataFrame | None) -> DataFrame:
        """Confirm and cancel requests resolved to their booking and seat."""
        t = self.t
        b = (t["bookings"].select(F.col("booking_id").alias("_bid"), F.col("seat_id").alias("_bseat"))
             .join(r.select(F.col("booking_id").alias("_bid")), "_bid", "left_semi"))
        paid = (t["payments"].filter(canon("payment_status") == "completed")
                .select("payment_id", F.col("booking_id").alias("_paid_id"))
                .join(r.select(F.col("booking_id").alias("_paid_id")), "_paid_id", "left_semi"))
        # A payment refunded in the batch counts only for the requests before the refund.
        if "first_refunds" in t:
            paid = paid.join(t["first_refunds"], "payment_id", "left")
        else:
            paid = paid.withColumn("refunded_o", F.lit(None).cast(r.schema["o"].dataType))
        paid = paid.groupBy("_paid_id").agg(F.max("refunded_o").alias("_paid_until"),
                                            F.max(F.col("refunded_o").isNull()).alias("_stays_paid"))
        out = r.join(b, F.col("booking_id") == F.col("_bid"), "left")
        seat = F.col("_bseat")
        bkey = F.col("_bid")
        if new_booking_seats is not None:
            nb = new_booking_seats.select(F.col("booking_id").alias("_nbid"),
                                          F.col("bkey").alias("_nbkey"),
                                          F.col("seat_id").alias("_nbseat"))
            out = out.join(nb, F.col("booking_id") == F.col("_nbid"), "left")
            seat = F.coalesce(seat, F.col("_nbseat"))
            bkey = F.coalesce(bkey, F.col("_nbkey"))
        out = out.withColumn("seat_id", seat).withColumn("bkey", bkey)
        # A payment may have been filed under an id before the batch creates the booking.
        out = (out.join(paid, F.col("booking_id") == F.col("_paid_id"), "left")
               .withColumn("paid", F.col("_stays_paid") | (F.col("o") < F.col("_paid_until")))
               .drop("_stays_paid", "_paid_until"))
        outcome = F.when(F.col("bkey").isNull(), "not_found")
        if self.cfg.departed_check:
            flight = (t["seats"].join(out.select("seat_id"), "seat_id", "left_semi")
                      .select("seat_id", F.col("flight_id").alias("_sflight")))
            leaves = t["flights"].select(F.col("flight_id").alias("_sflight"), F.col("departure_time").alias("_leaves"))
            out = out.join(flight.join(leaves, "_sflight").select("seat_id", "_leaves"), "seat_id", "left")
            outcome = outcome.when(F.col(self.cfg.time_col) >= F.col("_leaves"), "departed")
        return (out.withColumn("paid", F.coalesce("paid", F.lit(False)))
                .withColumn("static_outcome", outcome)
                .withColumn("ref", F.lit(None).cast("string"))
                .withColumn("ref_used", F.lit(None).cast("boolean")))

    # ------------------------------------------------------------ state

    def _initial_state(self, pending: DataFrame):
        t = self.t
        seats_involved = pending.select("seat_id").filter(F.col("seat_id").isNotNull()).distinct()
        # Every involved seat id gets a state row, also one that only bookings name.
        seats = seats_involved.join(
            t["seats"].join(seats_involved, "seat_id", "left_semi")
            .select("seat_id", canon("seat_status").alias("st")), "seat_id", "left")
        counts = (t["bookings"].join(seats_involved, "seat_id", "left_semi")
                  .groupBy("seat_id")
                  .agg(F.count_if(canon("booking_status") == "reserved").alias("n_res"),
                       F.count_if(canon("booking_status") == "confirmed").alias("n_conf"),
                       F.count_if(canon("booking_status") == "cancelled").alias("n_canc")))
        seat_state = (seats.join(counts, "seat_id", "left")
                      .select("seat_id", "st",
                              *[F.coalesce(c, F.lit(0)).alias(c)
                                for c in ("n_res", "n_conf", "n_canc")]))
        bk = pending.filter(F.col("bkey") > 0).select(F.col("bkey").alias("booking_id")).distinct()
        booking_state = (t["bookings"].join(bk, "booking_id", "left_semi")
                         .select(F.col("booking_id").alias("bkey"),
                                 canon("booking_status").alias("bst"),
                                 F.col("booking_status").alias("bst_stored")))
        refs = pending.sparkSession.createDataFrame([], "ref string, ref_o struct<t:timestamp_ntz,id:bigint>")
        return cut(seat_state), cut(booking_state), refs

    # ------------------------------------------------------------ evaluation

    def _would(self) -> F.Column:
        """What a pending request would do against the current state."""
        cfg = self.cfg
        kind = F.col("kind")
        ok_reserve = "booked" if cfg.booking_mode else "reserved"
        ref_taken = F.coalesce(F.col("ref_used"), F.lit(False)) | (
            F.col("ref_o").isNotNull() & (F.col("ref_o") < F.col("o")))
        reserve = F.when(F.col("st") != "available", "seat_unavailable")
        if cfg.check_refs:
            reserve = reserve.when(ref_taken, "duplicate_ref")
        reserve = reserve.when(F.col("n_res") > 0, "duplicate_key").otherwise(ok_reserve)
        confirm = (F.when(F.col("bst").isNull(), "not_found")
                   .when(F.col("bst") != "reserved", "refused")
                   .when(~F.col("paid"), "unpaid")
                   .when(F.col("n_conf") > 0, "duplicate_key")
                   .otherwise("confirmed"))
        cancel = (F.when(F.col("bst").isNull(), "not_found")
                  .when(F.col("bst").isin(TERMINAL), "refused")
                  .when(F.col("n_canc") > 0, "duplicate_key")
                  .otherwise("cancelled"))
        return (F.when(kind == "reserve", reserve).when(kind == "confirm", confirm)
                .otherwise(cancel))

    def _ref_dependent(self) -> F.Column:
        """Reserve requests whose outcome depends on references still in play."""
        return ((F.col("kind") == "reserve") & (F.col("st") == "available")
                & ~F.coalesce(F.col("ref_used"), F.lit(False)))

    def _shared_refs(self, pending: DataFrame) -> bool:
        """Whether any reference is named by pending reserves for different seats."""
        if not self.cfg.check_refs or self.cfg.ref_conflict:
            return False
        return not (pending.filter((F.col("kind") == "reserve") & F.col("ref").isNotNull())
                    .groupBy("ref").agg(F.count_distinct("seat_id").alias("n"))
                    .filter("n > 1").isEmpty())

    def _blocked(self, j: DataFrame, shared: bool) -> DataFrame:
        """Flag reserves whose reference is on an earlier pending request of another seat."""
        if not shared:
            return j.withColumn("blocked", F.lit(False))
        res = j.filter((F.col("kind") == "reserve") & F.col("ref").isNotNull())
        per_seat = res.groupBy("ref", "seat_id").agg(F.min("o").alias("so"))
        first = per_seat.groupBy("ref").agg(F.min(F.struct("so", "seat_id")).alias("f1"))
        second = (per_seat.join(first, "ref")
                  .filter(F.col("seat_id") != F.col("f1.seat_id"))
                  .groupBy("ref").agg(F.min("so").alias("o2")))
        firsts = first.join(second, "ref", "left").select(
            "ref", F.col("f1.so").alias("o1"), F.col("f1.seat_id").alias("seat1"), "o2")
        j = j.join(firsts, "ref", "left")
        other_min = F.when(F.col("seat_id") == F.col("seat1"), F.col("o2")).otherwise(F.col("o1"))
        blocked = F.coalesce(self._ref_dependent() & (other_min < F.col("o")), F.lit(False))
        return j.withColumn("blocked", blocked).drop("o1", "seat1", "o2")

    # ------------------------------------------------------------ rounds

    def run(self, new_booking_seats: DataFrame | None = None):
        static = cut(self._static(new_booking_seats))
        settled = [static.filter(F.col("static_outcome").isNotNull())
                   .withColumn("outcome", F.col("static_outcome"))]
        pending = static.filter(F.col("static_outcome").isNull()).drop("static_outcome")
        seat_state, booking_state, refs = self._initial_state(pending)
        accepted = []
        pending = cut(pending)
        # References shared across seats are the only link between seats; when
        # there is none, no request ever waits for another seat.
        shared = self._shared_refs(pending)
        success = ["reserved", "booked", "confirmed", "cancelled"]
        rounds = 0
        while True:
            rounds += 1
            # One pass always runs, so the accepted set has its columns even when empty.
            j = (pending.join(seat_state, "seat_id", "left")
                 .join(booking_state, "bkey", "left")
                 .join(refs, "ref", "left"))
            j = j.withColumn("would", self._would())
            j = self._blocked(j, shared)
            stop = F.col("would").isin(success) | F.col("blocked")
            frontier = (j.filter(stop).groupBy("seat_id").agg(F.min("o").alias("front")))
            j = cut(j.join(frontier, "seat_id", "left"))
            before = F.col("front").isNull() | (F.col("o") < F.col("front"))
            at = (F.col("o") == F.col("front")) & ~F.col("blocked")
            settled.append(j.filter(before).withColumn("outcome", F.col("would")))
            won = j.filter(at).withColumn("outcome", F.col("would"))
            accepted.append(won)
            seat_state, booking_state, refs = self._apply(won, seat_state, booking_state, refs)
            if rounds % STATE_CUT_EVERY == 0:
                # The state tables are small; materialize them now and then so
                # their plans stay short.
                seat_state, booking_state, refs = cut(seat_state), cut(booking_state), cut(refs)
            pending = j.filter(~before & ~at).select(*pending.columns)
            if pending.isEmpty():
                return settled, accepted

    def _apply(self, won: DataFrame, seat_state, booking_state, refs):
        """Move seat, booking and reference state past the accepted requests."""
        w = won.select("seat_id", "kind", "bkey", "request_id", "o", "ref", "bst")
        delta = w.select(
            "seat_id",
            F.when(F.col("kind") == "reserve", "reserved")
            .when(F.col("kind") == "confirm", "booked").otherwise("available").alias("new_st"),
            (F.when(F.col("kind") == "reserve", 1)
             .when((F.col("kind") == "confirm") | (F.col("bst") == "reserved"), -1)
             .otherwise(0)).alias("d_res"),
            (F.when(F.col("kind") == "confirm", 1)
             .when((F.col("kind") == "cancel") & (F.col("bst") == "confirmed"), -1)
             .otherwise(0)).alias("d_conf"),
            F.when(F.col("kind") == "cancel", 1).otherwise(0).alias("d_canc"))
        ss = seat_state.join(delta, "seat_id", "left").select(
            "seat_id", F.coalesce("new_st", "st").alias("st"),
            (F.col("n_res") + F.coalesce("d_res", F.lit(0))).alias("n_res"),
            (F.col("n_conf") + F.coalesce("d_conf", F.lit(0))).alias("n_conf"),
            (F.col("n_canc") + F.coalesce("d_canc", F.lit(0))).alias("n_canc"))
        changed = w.select(
            F.when(F.col("kind") == "reserve", -F.col("request_id")).otherwise(F.col("bkey"))
            .alias("bkey"),
            F.when(F.col("kind") == "reserve", "reserved")
            .when(F.col("kind") == "confirm", "confirmed").otherwise("cancelled").alias("new_bst"))
        bs = (booking_state.join(changed, "bkey", "full")
              .select("bkey", F.coalesce("new_bst", "bst").alias("bst"),
                      F.coalesce("new_bst", "bst_stored").alias("bst_stored")))
        new_refs = refs.unionByName(
            w.filter((F.col("kind") == "reserve") & F.col("ref").isNotNull())
            .select("ref", F.col("o").alias("ref_o")))
        return ss, bs, new_refs


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def replay(t: dict, requests: DataFrame, cfg: ReplayConfig) -> ReplayResult:
    """Replay a batch and derive every output from the one set of accepted requests.

    A confirm or cancel may name a booking that an earlier reserve of the same
    batch creates; its id is only known once the batch's accepted reserves are
    ranked.  Such references are resolved by replaying again with the ids of the
    previous pass until the set of in-batch references stops changing (one pass
    when no request names a new booking).
    """
    engine = Replay(t, requests, cfg)
    max_booking = t["bookings"].agg(F.coalesce(F.max("booking_id"), F.lit(0))).first()[0]
    named = (engine.requests.filter(F.col("kind").isin("confirm", "cancel")
                                    & F.col("booking_id").isNotNull())
             .select("booking_id").distinct()
             .join(t["bookings"].select("booking_id"), "booking_id", "left_anti"))
    mapping = None
    while True:
        settled, accepted = engine.run(mapping)
        acc = cut(_union(accepted))
        new = row_numbers(acc.filter(F.col("kind") == "reserve")
                          .select("request_id", "o", "seat_id"), ["o"], name="rank")
        new = cut(new.withColumn("booking_id", F.col("rank") + F.lit(max_booking)))
        out = cut(_union(settled + [acc]))
        refs_now = (new.join(named, "booking_id", "left_semi")
                    .select("booking_id", (-F.col("request_id")).alias("bkey"), "seat_id"))
        if mapping is None:
            if refs_now.isEmpty():
                break
        elif (refs_now.exceptAll(mapping).isEmpty() and mapping.exceptAll(refs_now).isEmpty()):
            break
        mapping = refs_now
    return _derive(t, cfg, out, acc, new)


def _derive(t: dict, cfg: ReplayConfig, out: DataFrame, acc: DataFrame, new: DataFrame
            ) -> ReplayResult:
    ids = new.select(F.col("request_id").alias("_rid"), F.col("booking_id").alias("_new_id"),
                     "rank")
    bkey_ids = new.select((-F.col("request_id")).alias("_bk"), F.col("booking_id").alias("_bk_id"))

    def resolve(df):
        df = df.join(ids, F.col("request_id") == F.col("_rid"), "left").drop("_rid")
        df = df.join(bkey_ids, F.col("bkey") == F.col("_bk"), "left").drop("_bk")
        bid = F.when(F.col("kind") == "reserve", F.col("_new_id")).otherwise(
            F.when(F.col("bkey") > 0, F.col("bkey")).otherwise(F.col("_bk_id")))
        return df.withColumn("result_booking_id", bid).drop("_new_id", "_bk_id")

    out = resolve(out)
    acc = cut(resolve(acc))
    won = F.col("outcome").isin("reserved", "booked", "confirmed", "cancelled")
    message = (F.when((F.col("kind") == "cancel") & (F.col("outcome") == "cancelled"), CANCEL_OK)
               .when((F.col("kind") == "cancel") & (F.col("outcome") == "refused"), CANCEL_REFUSED))
    if cfg.booking_mode:
        message = message.when(F.col("outcome") == "seat_unavailable",
                               F.concat(F.lit("seat is "), F.col("st")))
    outcomes = out.select("request_id", "kind", "outcome", "seat_id", "booking_id",
                          F.when(won, F.col("result_booking_id")).alias("result_booking_id"),
                          message.alias("message"))

    ts = F.col("ts")
    # Seats: the last accepted change of each seat decides its status.
    last_seat = acc.groupBy("seat_id").agg(F.max(F.struct("o", "kind", "ts")).alias("m"))
    seat_changes = last_seat.select(
        "seat_id",
        F.when(F.col("m.kind") == "reserve", "reserved").when(F.col("m.kind") == "confirm", "booked")
        .otherwise("available").alias("seat_status"),
        F.col("m.ts").alias("updated_at"))

    # Bookings changed by confirm / cancel (existing ones or ones created in the batch).
    ev = acc.filter(F.col("kind") != "reserve")
    booking_changes = ev.groupBy(F.col("result_booking_id").alias("booking_id")).agg(
        F.max(F.struct("o", "kind")).alias("last"),
        F.max(F.when(F.col("kind") == "confirm", ts)).alias("confirmed_at"),
        F.max(F.when(F.col("kind") == "cancel", ts)).alias("cancelled_at"),
        F.max(F.when(F.col("kind") == "cancel", F.struct("o", "reason"))).alias("c"),
        F.max(ts).alias("updated_at"))
    booking_changes = booking_changes.select(
        "booking_id",
        F.when(F.col("last.kind") == "confirm", "confirmed").otherwise("cancelled")
        .alias("booking_status"),
        "confirmed_at", "cancelled_at",
        F.col("c.reason").alias("cancellation_reason"),
        F.col("c").isNotNull().alias("cancel_seen"), "updated_at")

    res = acc.filter(F.col("kind") == "reserve")
    if cfg.booking_mode:
        fl = t["flights"].select("flight_id", "base_price")
        res = (res.join(fl, "flight_id", "left")
               .withColumn("total_price", (F.col("base_price") + F.col("extra_price"))
                           .cast("decimal(11,2)"))
               .withColumn("booking_ref", base36_ref("result_booking_id")))
    res = cut(res)
    created = res.select(
        F.col("result_booking_id").alias("booking_id"), "booking_ref", "passenger_id",
        "flight_id", "seat_id", F.col("seat_class").cast("smallint").alias("class_id"),
        F.lit("reserved").alias("booking_status"), F.col("total_price").cast("decimal(10,2)"),
        F.lit("USD").alias("currency"), ts.alias("reserved_at"),
        F.lit(None).cast("timestamp_ntz").alias("confirmed_at"),
        F.lit(None).cast("timestamp_ntz").alias("cancelled_at"),
        F.lit(None).cast("timestamp_ntz").alias("completed_at"),
        F.lit(None).cast("string").alias("cancellation_reason"),
        ts.alias("created_at"), ts.alias("updated_at"), "request_id")
    # A booking created and then confirmed or cancelled in the batch ends in its last state.
    nb = created.alias("nb").join(booking_changes.alias("bc"), "booking_id", "left")
    new_bookings = nb.select(
        "booking_id", "booking_ref", "passenger_id", "flight_id", "seat_id", "class_id",
        F.coalesce("bc.booking_status", "nb.booking_status").alias("booking_status"),
        "total_price", "currency", "reserved_at",
        F.coalesce("bc.confirmed_at", "nb.confirmed_at").alias("confirmed_at"),
        F.coalesce("bc.cancelled_at", "nb.cancelled_at").alias("cancelled_at"),
        "completed_at",
        F.when(F.col("bc.cancel_seen"), F.col("bc.cancellation_reason"))
        .otherwise(F.col("nb.cancellation_reason")).alias("cancellation_reason"),
        "created_at", F.coalesce("bc.updated_at", "nb.updated_at").alias("updated_at"))

    new_payments = None
    if cfg.booking_mode:
        max_pay = t["payments"].agg(F.coalesce(F.max("payment_id"), F.lit(0))).first()[0]
        new_payments = res.select(
            (F.col("rank") + F.lit(max_pay)).alias("payment_id"),
            F.col("result_booking_id").alias("booking_id"), F.col("method_id").cast("smallint"),
            F.col("total_price").cast("decimal(10,2)").alias("amount"),
            F.lit("USD").alias("currency"), F.lit("pending").alias("payment_status"),
            F.lit(None).cast("string").alias("transaction_ref"),
            F.lit(None).cast("string").alias("gateway_response_code"),
            F.lit(None).cast("timestamp_ntz").alias("payment_date"),
            F.lit(0).cast("decimal(10,2)").alias("refund_amount"),
            F.lit(None).cast("timestamp_ntz").alias("refunded_at"),
            ts.alias("created_at"), ts.alias("updated_at"))
        outcomes = outcomes.join(
            res.select("request_id", "booking_ref",
                       (F.col("rank") + F.lit(max_pay)).alias("payment_id"),
                       F.col("total_price").cast("decimal(11,2)").alias("total_price")),
            "request_id", "left")

    created_audit = booking_created_rows(created, keep=["request_id"])
    status_audit = ev.select(
        "request_id", F.lit("booking").alias("entity_type"),
        F.col("result_booking_id").alias("entity_id"),
        F.concat(F.lit("status_changed_to_"),
                 F.when(F.col("kind") == "confirm", "confirmed").otherwise("cancelled"))
        .alias("action"),
        json_object(("booking_status", F.col("bst_stored"))).alias("old_value"),
        json_object(("booking_status", F.when(F.col("kind") == "confirm", "confirmed")
                     .otherwise("cancelled"))).alias("new_value"),
        F.lit(None).cast("long").alias("user_id"), ts.alias("created_at"))
    audit = created_audit.unionByName(status_audit)
    return ReplayResult(outcomes, seat_changes, booking_changes, new_bookings.drop("request_id")
                        if "request_id" in new_bookings.columns else new_bookings,
                        new_payments, audit)


def apply_to_tables(t: dict, result: ReplayResult) -> dict:
    """The full seats, bookings and payments tables after a replay."""
    seats = t["seats"]
    sc = result.seat_changes.select("seat_id", F.col("seat_status").alias("_st"),
                                    F.col("updated_at").alias("_up"))
    new_seats = (seats.join(sc, "seat_id", "left")
                 .withColumn("seat_status", F.coalesce("_st", "seat_status"))
                 .withColumn("updated_at", F.coalesce("_up", "updated_at"))
                 .select(*seats.columns))
    b = t["bookings"]
    bc = result.booking_changes.select(
        "booking_id", *[F.col(c).alias("_" + c) for c in
                        ("booking_status", "confirmed_at", "cancelled_at", "cancellation_reason",
                         "cancel_seen", "updated_at")])
    changed = b.join(bc, "booking_id", "left")
    hit = F.col("_booking_status").isNotNull()
    new_b = changed.select(
        *[F.when(hit, F.col("_booking_status")).otherwise(F.col("booking_status"))
          .alias("booking_status") if c == "booking_status" else
          F.coalesce("_confirmed_at", "confirmed_at").alias("confirmed_at") if c == "confirmed_at"
          else F.coalesce("_cancelled_at", "cancelled_at").alias("cancelled_at")
          if c == "cancelled_at" else
          F.when(F.col("_cancel_seen"), F.col("_cancellation_reason"))
          .otherwise(F.col("cancellation_reason")).alias("cancellation_reason")
          if c == "cancellation_reason" else
          F.coalesce("_updated_at", "updated_at").alias("updated_at") if c == "updated_at"
          else F.col(c) for c in b.columns])
    out = {"seats": new_seats, "bookings": new_b.unionByName(result.new_bookings.select(*b.columns))}
    if result.new_payments is not None:
        out["payments"] = t["payments"].unionByName(
            result.new_payments.select(*t["payments"].columns))
    return out

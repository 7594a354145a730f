"""Keyed changes to flights and payments: fares, flight statuses and refunds.

Requests for one flight or payment are applied in (requested_at, request_id)
order, and each outcome depends only on the entity's value just before the
request.  That value is "the last accepted request's value, else the stored
one", a segmented scan computed with :func:`skyledger.plans.ranking.carry_last`,
which spreads a busy flight or payment over many tasks.  The final table takes
the last accepted request per key; audit and fare-history rows come from the
accepted requests themselves.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions import at_time, canon, json_object
from skyledger.model import ECONOMY_CLASS_ID, FLIGHT_STATUSES
from skyledger.operators import integrity
from skyledger.plans.ranking import carry_last

ORDER = ["requested_at", "request_id"]


@dataclass
class KeyedChange:
    outcomes: DataFrame
    table: DataFrame
    audit: DataFrame
    history: DataFrame | None = None


def _cols(order: list[str]) -> list[str]:
    return list(dict.fromkeys([*order, "requested_at", "request_id"]))


def _requests(requests: DataFrame, kind: str) -> DataFrame:
    return requests.filter(F.col("kind") == kind).dropDuplicates(["request_id"])


def _last_per_key(accepted: DataFrame, key: str, cols: list[str], order=ORDER) -> DataFrame:
    last = F.max_by(F.struct(*cols), F.struct(*order)).alias("_last")
    return accepted.groupBy(key).agg(last).select(key, *[F.col(f"_last.{c}").alias(c) for c in cols])


def apply_fare_changes(t: dict, requests: DataFrame, order: list[str] = ORDER) -> KeyedChange:
    """Reprice flights; every real change adds a fare-history and a price_updated row.

    Outcomes: not_found, invalid (null or negative price), unchanged (equal to the
    fare at that moment), changed.
    """
    flights = t["flights"]
    r = _requests(requests, "reprice").select(*_cols(order), "flight_id", "new_price",
                                              "class_id", "user_id")
    r = r.join(flights.select("flight_id", F.col("base_price").alias("_initial"),
                             F.lit(True).alias("_exists")), "flight_id", "left")
    valid = F.col("_exists").isNotNull() & F.col("new_price").isNotNull() & (F.col("new_price") >= 0)
    r = carry_last(r, F.when(valid, F.struct(F.col("new_price").alias("p"))), order, ["flight_id"],
                   "_prev")
    old = F.when(F.col("_prev").isNotNull(), F.col("_prev.p")).otherwise(F.col("_initial"))
    r = r.withColumn("old_price", F.when(F.col("_exists").isNotNull(), old))
    outcome = (F.when(F.col("_exists").isNull(), "not_found")
               .when(F.col("new_price").isNull() | (F.col("new_price") < 0), "invalid")
               .when(F.col("new_price") == F.col("old_price"), "unchanged")
               .otherwise("changed"))
    r = r.withColumn("outcome", outcome)
    changed = r.filter(F.col("outcome") == "changed")
    last = _last_per_key(changed, "flight_id", ["new_price", "requested_at"], order)
    table = (flights.join(last, "flight_id", "left")
             .withColumn("base_price", F.when(F.col("requested_at").isNotNull(), F.col("new_price"))
                         .otherwise(F.col("base_price")))
             .withColumn("updated_at", F.coalesce("requested_at", "updated_at"))
             .select(*flights.columns))
    history = changed.select(
        "request_id", "flight_id",
        F.coalesce("class_id", F.lit(ECONOMY_CLASS_ID)).cast("smallint").alias("class_id"),
        "old_price", "new_price", F.col("user_id").alias("changed_by"),
        F.col("requested_at").alias("changed_at"))
    audit = changed.select(
        "request_id", F.lit("flight").alias("entity_type"), F.col("flight_id").alias("entity_id"),
        F.lit("price_updated").alias("action"),
        json_object(("base_price", F.col("old_price"))).alias("old_value"),
        json_object(("base_price", F.col("new_price"))).alias("new_value"),
        "user_id", F.col("requested_at").alias("created_at"))
    outcomes = r.select("request_id", "flight_id", "outcome", "old_price", "new_price")
    return KeyedChange(outcomes, table, audit, history)


def apply_flight_status_changes(t: dict, requests: DataFrame, order: list[str] = ORDER) -> KeyedChange:
    """Change flight statuses; values outside the status set are invalid.

    Outcomes: not_found, invalid, unchanged (same status ignoring case and
    trailing spaces), changed.  Each change is logged as status_changed_to_<new>.
    """
    flights = t["flights"]
    r = _requests(requests, "flight_status").select(*_cols(order), "flight_id", "new_status",
                                                    "user_id")
    r = r.join(flights.select("flight_id", F.col("status").alias("_initial"),
                              F.lit(True).alias("_exists")), "flight_id", "left")
    new = canon("new_status")
    valid = F.col("_exists").isNotNull() & new.isin(FLIGHT_STATUSES)
    # The canonical status before a request is that of the last valid request before it.
    r = carry_last(r, F.when(valid, F.struct(new.alias("s"))), order, ["flight_id"], "_prev_valid")
    current = F.coalesce(F.col("_prev_valid.s"), canon("_initial"))
    outcome = (F.when(F.col("_exists").isNull(), "not_found")
               .when(~F.coalesce(new.isin(FLIGHT_STATUSES), F.lit(False)), "invalid")
               .when(new == current, "unchanged")
               .otherwise("changed"))
    r = r.withColumn("outcome", outcome)
    # The stored status before a request is that of the last change before it.
    r = carry_last(r, F.when(F.col("outcome") == "changed", F.struct(new.alias("s"))), order,
                   ["flight_id"], "_prev_changed")
    r = r.withColumn("old_status", F.when(F.col("_exists").isNotNull(),
                                          F.coalesce(F.col("_prev_changed.s"), F.col("_initial"))))
    r = r.withColumn("canon_new", F.when(F.col("outcome") != "invalid", new))
    changed = r.filter(F.col("outcome") == "changed")
    last = _last_per_key(changed, "flight_id", ["canon_new", "requested_at"], order)
    table = (flights.join(last, "flight_id", "left")
             .withColumn("status", F.coalesce("canon_new", "status"))
             .withColumn("updated_at", F.coalesce("requested_at", "updated_at"))
             .select(*flights.columns))
    audit = changed.select(
        "request_id", F.lit("flight").alias("entity_type"), F.col("flight_id").alias("entity_id"),
        F.concat(F.lit("status_changed_to_"), F.col("canon_new")).alias("action"),
        json_object(("status", F.col("old_status"))).alias("old_value"),
        json_object(("status", F.col("canon_new"))).alias("new_value"),
        "user_id", F.col("requested_at").alias("created_at"))
    outcomes = r.select("request_id", "flight_id", "outcome", "old_status",
                        F.col("canon_new").alias("new_status"))
    return KeyedChange(outcomes, table, audit)


def apply_refunds(t: dict, requests: DataFrame, order: list[str] = ORDER) -> KeyedChange:
    """Replace refund amounts; refunds above the paid amount are refused.

    Outcomes: not_found, invalid (null or negative), refused, applied.  An
    applied refund sets the status refunded (whole amount) or
    partially_refunded; a change of canonical status is logged.
    """
    payments = t["payments"]
    r = _requests(requests, "refund").select(*_cols(order), "payment_id", "refund_amount",
                                             "user_id")
    r = r.join(payments.select("payment_id", "amount", F.col("payment_status").alias("_initial"),
                               F.lit(True).alias("_exists")), "payment_id", "left")
    outcome = (F.when(F.col("_exists").isNull(), "not_found")
               .when(F.col("refund_amount").isNull() | (F.col("refund_amount") < 0), "invalid")
               .when(F.col("refund_amount") > F.col("amount"), "refused")
               .otherwise("applied"))
    new_status = F.when(F.col("refund_amount") == F.col("amount"), "refunded") \
        .otherwise("partially_refunded")
    r = r.withColumn("outcome", outcome) \
        .withColumn("new_status", F.when(F.col("outcome") == "applied", new_status))
    r = carry_last(r, F.when(F.col("outcome") == "applied", F.struct(F.col("new_status").alias("s"))),
                   order, ["payment_id"], "_prev")
    r = r.withColumn("old_status", F.coalesce(F.col("_prev.s"), F.col("_initial")))
    applied = r.filter(F.col("outcome") == "applied")
    last = _last_per_key(applied, "payment_id", ["refund_amount", "new_status", "requested_at"],
                         order)
    table = (payments.join(last.withColumnRenamed("refund_amount", "_refund"), "payment_id", "left")
             .withColumn("refund_amount", F.coalesce("_refund", "refund_amount"))
             .withColumn("payment_status", F.coalesce("new_status", "payment_status"))
             .withColumn("refunded_at", F.coalesce("requested_at", "refunded_at"))
             .withColumn("updated_at", F.coalesce("requested_at", "updated_at"))
             .select(*payments.columns))
    audit = (applied.filter(~canon("old_status").eqNullSafe(F.col("new_status")))
             .select("request_id", F.lit("payment").alias("entity_type"),
                     F.col("payment_id").alias("entity_id"),
                     F.concat(F.lit("status_changed_to_"), F.col("new_status")).alias("action"),
                     json_object(("payment_status", F.col("old_status"))).alias("old_value"),
                     json_object(("payment_status", F.col("new_status"))).alias("new_value"),
                     "user_id", F.col("requested_at").alias("created_at")))
    outcomes = r.select("request_id", "payment_id", "outcome", "new_status")
    return KeyedChange(outcomes, table, audit)


def first_refunds(refunds: KeyedChange, requests: DataFrame, order: list[str] = ORDER) -> DataFrame:
    """(payment_id, refunded_o): the place, in ``order``, of each payment's first applied refund.

    From there on the payment is no longer a completed one.
    """
    place = F.struct(F.col(order[0]).alias("t"), F.col(order[1]).alias("id"))
    return (refunds.outcomes.filter(F.col("outcome") == "applied").select("payment_id", "request_id")
            .join(requests.select(*order), "request_id")
            .groupBy("payment_id").agg(F.min(place).alias("refunded_o")))


def update_rows(table: DataFrame, key: str, updates: DataFrame, now=None,
                guard: F.Column | None = None, name: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Keyed update: set the columns ``updates`` carries on the rows with its keys.

    ``updates`` holds ``key`` and the new values (one row per key).  ``guard``
    is an optional condition on the current row (columns of ``table``) that
    must hold for the update to apply.  With the table's ``name``, an update is
    refused as a whole when its values or the updated row break a declared
    constraint (required, length, code range, JSON, enum, row rule).  A row counts as changed only when a
    value really differs (null-safe); changed rows get ``updated_at = now``
    when the table has that column.  Returns (new table, per-key flags with
    ``matched``, ``refused`` by a constraint, ``applied`` and ``changed``).
    """
    cols = [c for c in updates.columns if c != key]
    types = dict(table.dtypes)
    u = updates.select(key, *[F.col(c).cast(types[c]).alias(f"_new_{c}") for c in cols],
                       F.lit(True).alias("_matched"))
    allowed = F.col("_matched").isNotNull()
    if guard is not None:
        allowed = allowed & F.coalesce(guard, F.lit(False))
    # From here on a column holds the wanted value and _old_<column> the stored one.
    rows = (table.join(u, key, "left").withColumn("_allowed", allowed)
            .withColumns({f"_old_{c}": F.col(c) for c in cols}
                         | {c: F.when(F.col("_allowed"), F.col(f"_new_{c}")).otherwise(F.col(c)) for c in cols}))
    broken = integrity.breaks_rules(name, rows, cols) if name else F.lit(False)
    differs = reduce(lambda a, b: a | b, [~F.col(c).eqNullSafe(F.col(f"_old_{c}")) for c in cols], F.lit(False))
    rows = (rows.withColumns({"_refused": F.col("_allowed") & broken, "_differs": differs})
            .withColumn("_applied", F.col("_allowed") & ~F.col("_refused"))
            .withColumn("_changed", F.col("_applied") & F.col("_differs")))
    new = {c: F.when(F.col("_refused"), F.col(f"_old_{c}")).otherwise(F.col(c)) for c in cols}
    if now is not None and "updated_at" in table.columns and "updated_at" not in cols:
        new["updated_at"] = F.when(F.col("_changed"), at_time(now)).otherwise(F.col("updated_at"))
    found = rows.filter("_matched").select(key, "_matched", "_refused", "_applied", "_changed")
    flags = updates.select(key).join(found, key, "left").select(
        key, *[F.coalesce(f"_{c}", F.lit(False)).alias(c) for c in ("matched", "refused", "applied", "changed")])
    return rows.withColumns(new).select(*table.columns), flags

"""Applies a whole log of mixed change requests and gives one consistent new state.

Reservations, confirmations, cancellations, fares, flight statuses and refunds come in
one order, and each request sees every earlier change.  The kinds meet in two places
only, so each keeps its own parallel method and the meeting points are joined here:

* A confirmation needs a completed payment, and a refund ends one.  Refunds depend on
  no other kind, so they are applied first, and the replay of the bookings gets the
  place in the log from which each payment no longer counts.
* Fares and statuses change different columns of one flight, whose ``updated_at`` is
  that of the later change.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.model import REQUEST_FIELDS
from skyledger.operators import changes, integrity
from skyledger.operators.load import strict_append_check
from skyledger.plans.replay import ReplayConfig, apply_to_tables, replay
from skyledger.session import cut


@dataclass
class LogChange:
    """Everything that a log of requests leads to."""
    outcomes: DataFrame      # request_id, kind, outcome
    tables: dict             # the new flights, seats, bookings and payments
    audit: DataFrame         # one audit row for each change, with its request_id
    fare_history: DataFrame
    violations: DataFrame    # table_name, constraint_name, row_key of changed rows that break a constraint


def _changed_flights(flights: DataFrame, audits: list[DataFrame]) -> DataFrame:
    """``updated_at`` set to the time of each flight's last change of either kind."""
    last = (reduce(DataFrame.unionByName, audits).groupBy(F.col("entity_id").alias("flight_id"))
            .agg(F.max("created_at").alias("_last")))
    return (flights.join(last, "flight_id", "left").withColumn("updated_at", F.coalesce("_last", "updated_at"))
            .select(*flights.columns))


def _violations(t: dict, new: dict, audit: DataFrame, created: DataFrame) -> DataFrame:
    """Constraints that changed rows break: their own columns, and for new bookings also keys and parents."""
    changed = {}
    for table, entity, key in (("flights", "flight", "flight_id"), ("bookings", "booking", "booking_id"), ("payments", "payment", "payment_id")):
        ids = audit.where(F.col("entity_type") == entity).select(F.col("entity_id").alias(key))
        changed[table] = cut(new[table].join(ids, key, "left_semi"))
    own = [integrity.check_columns(changed), integrity.check_enums(changed).select(*integrity.VIOLATION_COLS), integrity.check_rules(changed)]
    others = new["bookings"].join(created, "booking_id", "left_anti")
    strict = strict_append_check(others, created, t).select(
        F.lit("bookings").alias("table_name"), F.lit("append").alias("constraint_name"), "row_key")
    return reduce(DataFrame.unionByName, [*own, strict]).distinct()


def apply_change_log(t: dict, requests: DataFrame) -> LogChange:
    """Apply requests of all kinds in (requested_at, request_id) order.

    Each request_id counts once.  Outcomes are those of the separate operators for
    each kind; a reserve request whose reference is used for different seats is a
    ref_conflict, and a kind that is none of the six is unknown_kind.
    """
    requests = cut(requests.dropDuplicates(["request_id"]))
    refunds = changes.apply_refunds(t, requests)
    fares = changes.apply_fare_changes(t, requests)
    statuses = changes.apply_flight_status_changes(dict(t, flights=fares.table), requests)
    seen = dict(t, first_refunds=cut(changes.first_refunds(refunds, requests)))
    booked = replay(seen, requests, ReplayConfig(ref_conflict=True))
    tables = apply_to_tables(t, booked)
    tables |= {"payments": refunds.table, "flights": _changed_flights(statuses.table, [fares.audit, statuses.audit])}
    audit = cut(reduce(DataFrame.unionByName, [booked.audit, refunds.audit, fares.audit, statuses.audit]))

    unknown = requests.where(~F.col("kind").isin(list(REQUEST_FIELDS))).withColumn("outcome", F.lit("unknown_kind"))
    outcomes = [booked.outcomes, unknown]
    for kind, change in (("refund", refunds), ("reprice", fares), ("flight_status", statuses)):
        outcomes.append(change.outcomes.withColumn("kind", F.lit(kind)))
    outcomes = reduce(DataFrame.unionByName, [o.select("request_id", "kind", "outcome") for o in outcomes])
    created = cut(booked.new_bookings)
    return LogChange(outcomes, tables, audit, fares.history, _violations(t, tables, audit, created))

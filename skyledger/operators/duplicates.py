"""Merges the records of passengers who are registered more than once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions import collated
from skyledger.operators.keys import rekey_rows
from skyledger.plans.components import components
from skyledger.session import cut

#: Columns that name a person; an equal value in one of them makes two records the same person.
IDENTITY = ("email", "passport_number")


def _same_value(passengers: DataFrame, column: str) -> DataFrame:
    """Links (a, b) from each record to the least id that has the same value.

    A value that n records share gives n - 1 links, not a link for each pair.  The values
    are stored before they are joined, so that one held by very many records can be split.
    """
    keyed = passengers.select("passenger_id", collated(column).alias("value")).where("value is not null")
    shared = cut(keyed.groupBy("value").agg(F.min("passenger_id").alias("first"), F.count("*").alias("n")).where("n > 1"))
    return keyed.join(shared, "value").where("passenger_id != first").select(F.col("passenger_id").alias("a"), F.col("first").alias("b"))


def _references(table: DataFrame, gone: DataFrame, name: str) -> DataFrame:
    return table.join(gone, "passenger_id", "left_semi").groupBy("passenger_id").agg(F.count("*").alias(name))


def merge_duplicate_passengers(t: dict) -> tuple[DataFrame, dict]:
    """Keep one record of each person and carry bookings and users over to it.

    Records with the same email or passport, ignoring case, accents and trailing spaces,
    are one person, also over chains of such records.  The record with the lowest id stays
    as it is.  Returns one row for each removed record (passenger_id, kept_passenger_id,
    bookings_moved, users_moved) and the new passengers, bookings and users.
    """
    links = reduce(DataFrame.unionByName, [_same_value(t["passengers"], c) for c in IDENTITY])
    merged = cut(components(links).where("node != root").select(F.col("node").alias("passenger_id"), F.col("root").alias("kept_passenger_id")).distinct())
    gone = merged.select("passenger_id")
    removed = merged
    for table in ("bookings", "users"):
        removed = removed.join(_references(t[table], gone, f"{table}_moved"), "passenger_id", "left")
    removed = removed.fillna(0, ["bookings_moved", "users_moved"])
    kept = t["passengers"].join(gone, "passenger_id", "left_anti")
    moved = rekey_rows({"passengers": kept, "bookings": t["bookings"], "users": t["users"]}, "passengers",
                       merged.select(F.col("passenger_id").alias("old_id"), F.col("kept_passenger_id").alias("new_id")))
    return removed, moved | {"passengers": kept}

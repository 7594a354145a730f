"""Change capture and audit-log queries.

Row triggers become functions of a before and an after image of a table: the
images are joined on the key and the rows that changed produce audit rows with
JSON old and new values.  The audit-log queries read the exported log, whose
repeated rows are exact copies, and keep each log id once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions import at_time, canon, json_fields, json_number, json_object, json_valid, left_join_spread
from skyledger.model import ECONOMY_CLASS_ID
from skyledger.plans.ranking import row_numbers


def booking_created_rows(bookings: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """A booking_created audit row for each booking row given (``keep`` columns carried)."""
    new_value = json_object(("booking_ref", F.col("booking_ref")),
                            ("passenger_id", F.col("passenger_id")),
                            ("flight_id", F.col("flight_id")), ("seat_id", F.col("seat_id")),
                            ("booking_status", F.col("booking_status")),
                            ("total_price", F.col("total_price")))
    return bookings.select(*(keep or []), F.lit("booking").alias("entity_type"),
                           F.col("booking_id").alias("entity_id"),
                           F.lit("booking_created").alias("action"),
                           F.lit(None).cast("string").alias("old_value"),
                           new_value.alias("new_value"),
                           F.lit(None).cast("long").alias("user_id"),
                           F.col("created_at"))


def audit_booking_inserts(before: DataFrame, after: DataFrame) -> DataFrame:
    """booking_created rows for bookings in ``after`` but not in ``before``."""
    new = after.join(before.select("booking_id"), "booking_id", "left_anti")
    return booking_created_rows(new)


def _status_changes(before: DataFrame, after: DataFrame, key: str, column: str,
                    entity_type: str) -> DataFrame:
    old = before.select(F.col(key), F.col(column).alias("_old"))
    df = after.select(key, column, "updated_at").join(old, key)
    df = df.filter(~canon(column).eqNullSafe(canon("_old")))
    return df.select(F.lit(entity_type).alias("entity_type"), F.col(key).alias("entity_id"),
                     F.concat(F.lit("status_changed_to_"), F.col(column)).alias("action"),
                     json_object((column, F.col("_old"))).alias("old_value"),
                     json_object((column, F.col(column))).alias("new_value"),
                     F.lit(None).cast("long").alias("user_id"),
                     F.col("updated_at").alias("created_at"))


def audit_booking_status(before: DataFrame, after: DataFrame) -> DataFrame:
    """status_changed_to_<new> rows for bookings whose status changed."""
    return _status_changes(before, after, "booking_id", "booking_status", "booking")


def audit_payment_status(before: DataFrame, after: DataFrame) -> DataFrame:
    """status_changed_to_<new> rows for payments whose status changed."""
    return _status_changes(before, after, "payment_id", "payment_status", "payment")


def audit_flight_status(before: DataFrame, after: DataFrame) -> DataFrame:
    """status_changed_to_<new> rows for flights whose status changed."""
    return _status_changes(before, after, "flight_id", "status", "flight")


def _price_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    old = before.select("flight_id", F.col("base_price").alias("old_price"))
    return (after.select("flight_id", F.col("base_price").alias("new_price"), "updated_at")
            .join(old, "flight_id")
            .filter(F.col("old_price").isNotNull() & F.col("new_price").isNotNull()
                    & (F.col("old_price") != F.col("new_price"))))


def capture_price_history(before: DataFrame, after: DataFrame,
                          class_id: int = ECONOMY_CLASS_ID) -> DataFrame:
    """A fare-history row for each flight whose base price changed between images."""
    return _price_changes(before, after).select(
        "flight_id", F.lit(class_id).cast("smallint").alias("class_id"), "old_price",
        "new_price", F.lit(None).cast("long").alias("changed_by"),
        F.col("updated_at").alias("changed_at"))


def audit_price_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """price_updated audit rows for flights whose base price changed."""
    return _price_changes(before, after).select(
        F.lit("flight").alias("entity_type"), F.col("flight_id").alias("entity_id"),
        F.lit("price_updated").alias("action"),
        json_object(("base_price", F.col("old_price"))).alias("old_value"),
        json_object(("base_price", F.col("new_price"))).alias("new_value"),
        F.lit(None).cast("long").alias("user_id"), F.col("updated_at").alias("created_at"))


# ---------------------------------------------------------------- log queries

def distinct_log(audit_logs: DataFrame) -> DataFrame:
    """Each log id once (repeated rows are exact copies).

    The rows are dealt out by id first; otherwise each task would sort a whole
    piece of the log to look for copies in it, and then sort again after the shuffle.
    """
    return audit_logs.repartition("log_id").dropDuplicates(["log_id"])


def audit_summary(t: dict) -> DataFrame:
    """Every audit row with the acting user's name; rows without a user are kept.

    Each task keeps its share of the users in memory and doesn't sort the log.
    """
    users = t["users"].select(F.col("user_id").alias("_uid"), "username").hint("shuffle_hash")
    log = t["audit_logs"]
    return (left_join_spread(log, users, "user_id", "_uid", "log_id")
            .select("log_id", "created_at", "user_id", "username", "action", "entity_type",
                    "entity_id"))


def audit_trail(t: dict, entity_type: str | None = None, entity_id: int | None = None,
                user_id: int | None = None, action: str | None = None,
                period: tuple | None = None) -> DataFrame:
    """Audit history by entity, user, action or period, newest first, JSON unpacked.

    Every given filter must match.  ``old_fields`` / ``new_fields`` map the
    top-level keys to their values as text; ``valid_json`` is false when a
    non-null value does not parse.
    """
    log = t["audit_logs"]
    conds = []
    if entity_type is not None:
        conds.append(F.col("entity_type") == entity_type)
    if entity_id is not None:
        conds.append(F.col("entity_id") == entity_id)
    if user_id is not None:
        conds.append(F.col("user_id") == user_id)
    if action is not None:
        conds.append(F.col("action") == action)
    if period is not None:
        lo, hi = period
        conds.append((F.col("created_at") >= at_time(lo))
                     & (F.col("created_at") < at_time(hi)))
    for c in conds:
        log = log.filter(c)
    ok = [json_valid(c) for c in ("old_value", "new_value")]
    return (distinct_log(log)
            .select("log_id", "created_at", "user_id", "action", "entity_type", "entity_id",
                    json_fields("old_value").alias("old_fields"),
                    json_fields("new_value").alias("new_fields"),
                    (ok[0] & ok[1]).alias("valid_json"))
            .orderBy(F.col("log_id").desc()))


def _local_top_ids(n: int):
    def top(batches):
        best = np.array([], dtype="int64")
        for pdf in batches:
            ids = pdf["log_id"].dropna().to_numpy(dtype="int64")
            best = np.unique(np.concatenate([best, ids]))[-n:]
        yield pd.DataFrame({"log_id": best})
    return top


def top_distinct_ids(df: DataFrame, n: int) -> DataFrame:
    """The ``n`` highest distinct log ids without shuffling the whole column.

    Each partition keeps only its own ``n`` highest distinct ids (copies of one
    row collapse locally), so at most ``n`` ids per partition move on.
    """
    local = df.select("log_id").mapInPandas(_local_top_ids(n), "log_id long")
    return local.distinct().orderBy(F.col("log_id").desc()).limit(n)


def latest_audit_rows(t: dict, n: int = 10) -> DataFrame:
    """The ``n`` highest log ids, each once, newest first (write order)."""
    log = t["audit_logs"]
    top = top_distinct_ids(log, n)
    # The smallest wanted id bounds the scan: log ids grow with write order, so
    # this filter lets Parquet skip nearly every row group of a large log.
    floor = top.agg(F.min("log_id")).first()[0]
    recent = log.filter(F.col("log_id") >= F.lit(floor if floor is not None else 0))
    return (distinct_log(recent.join(F.broadcast(top), "log_id", "left_semi"))
            .select("log_id", "user_id", "action", "entity_type", "entity_id", "old_value",
                    "new_value", "created_at")
            .orderBy(F.col("log_id").desc()))


def price_history_from_audit(t: dict) -> DataFrame:
    """Fare history per flight rebuilt from the price_updated audit rows.

    Rows whose values are not both JSON objects with a number as base_price are left out.
    ``seq`` numbers each flight's changes by (created_at, log_id) with the
    skew-safe ranking, so a flight with very many changes is still split.
    """
    log = t["audit_logs"].filter((F.col("action") == "price_updated")
                                 & (F.col("entity_type") == "flight"))
    base_price = json_number("base_price")
    rows = (distinct_log(log)
            .select("log_id", F.col("entity_id").alias("flight_id"),
                    F.lit(ECONOMY_CLASS_ID).cast("smallint").alias("class_id"),
                    base_price("old_value").try_cast("decimal(10,2)").alias("old_price"),
                    base_price("new_value").try_cast("decimal(10,2)").alias("new_price"),
                    F.col("user_id").alias("changed_by"), F.col("created_at").alias("changed_at"))
            .filter(F.col("old_price").isNotNull() & F.col("new_price").isNotNull()))
    ranked = row_numbers(rows, ["changed_at", "log_id"], ["flight_id"], name="seq")
    return ranked.select("log_id", "flight_id", "class_id", "old_price", "new_price", "changed_by",
                         "changed_at", F.col("seq").cast("int"))


def compact_audit_logs(t: dict) -> DataFrame:
    """The log with each log id once and its day, laid out for day and entity lookups."""
    return (distinct_log(t["audit_logs"])
            .withColumn("log_date", F.to_date("created_at")))


def write_compacted(df: DataFrame, path: str, partitions: int | None = None) -> None:
    """Write the compacted log partitioned by day, sorted by entity inside each file.

    Range partitioning on (day, entity) spreads a busy day over several tasks
    instead of sending each day to one.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (df.repartitionByRange(n, "log_date", "entity_type", "entity_id")
     .sortWithinPartitions("log_date", "entity_type", "entity_id", "log_id")
     .write.mode("overwrite").partitionBy("log_date").parquet(path))

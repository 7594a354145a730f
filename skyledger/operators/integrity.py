"""Constraint checks that Parquet tables cannot enforce, run as bulk jobs.

Every check returns violations as (table_name, constraint_name, row_key), where
row_key is the row's primary key column as text.  The checks are driven by the
constraint metadata in :mod:`skyledger.model`, so they work on any tables that
follow the model.  Each table is scanned once per check family: all column rules
of a table are evaluated in one projection and the failures exploded.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger import model
from skyledger.functions import canon, collated, json_valid

VIOLATION_COLS = ["table_name", "constraint_name", "row_key"]


def _row_key(table: str) -> F.Column:
    return F.col(model.first_column(table)).cast("string")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _explode_failures(df: DataFrame, table: str, rules: list[tuple[str, F.Column]]) -> DataFrame:
    """One output row per failed rule: a single pass over the table."""
    names = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])
    return (df.select(_row_key(table).alias("row_key"), names.alias("failed"))
            .select(F.lit(table).alias("table_name"),
                    F.explode(F.filter("failed", lambda x: x.isNotNull())).alias("constraint_name"),
                    "row_key")
            .select(*VIOLATION_COLS))


def _max_length(table: str, column: str) -> int | None:
    return model.MAX_LENGTH_BY_TABLE.get((table, column), model.MAX_LENGTH.get(column))


def column_rules(table: str, df: DataFrame) -> list[tuple[str, F.Column]]:
    """Not-null, length, small-integer range and JSON rules of one table."""
    rules = []
    nullable = model.NULLABLE.get(table, set())
    for f in model.SCHEMAS[table].fields:
        if f.name not in df.columns:
            continue
        c = F.col(f.name)
        if f.name not in nullable:
            rules.append((f"{f.name}:not_null", c.isNull()))
        limit = _max_length(table, f.name)
        if limit is not None and f.dataType.typeName() == "string":
            rules.append((f"{f.name}:max_length", F.length(c) > limit))
        if f.name in model.TINY_COLUMNS:
            lo, hi = model.TINY_RANGE
            rules.append((f"{f.name}:range", ~c.between(lo, hi)))
    for col in model.JSON_COLUMNS.get(table, []):
        rules.append((f"{col}:json", ~json_valid(col)))
    return rules


def check_columns(t: dict, tables: list[str] | None = None) -> DataFrame:
    """Nulls in required columns, overlong strings, out-of-range codes, bad JSON."""
    tables = [x for x in (tables or model.DATA_TABLES) if x in t]
    out = _union([_explode_failures(t[x], x, column_rules(x, t[x])) for x in tables])
    return out.distinct()


def check_enums(t: dict) -> DataFrame:
    """Status values outside their allowed sets (case and trailing spaces ignored)."""
    frames = []
    for (table, column), allowed in model.ENUMS.items():
        if table not in t:
            continue
        frames.append(t[table]
                      .filter(F.col(column).isNotNull() & ~canon(column).isin(allowed))
                      .select(F.lit(table).alias("table_name"),
                              F.lit(f"{column}:enum").alias("constraint_name"),
                              _row_key(table).alias("row_key"),
                              F.col(column).alias("value")))
    return _union(frames)


def row_rules() -> list[tuple[str, str, F.Column]]:
    """Row rules: (table, constraint name, condition that must hold)."""
    return [
        ("flights", "arrival_after_departure", F.col("arrival_time") > F.col("departure_time")),
        ("payments", "refund_not_above_amount", F.col("refund_amount") <= F.col("amount")),
    ]


def check_rules(t: dict, rules=None) -> DataFrame:
    """Rows for which a row rule is false (unknown passes, as in SQL CHECK)."""
    frames = []
    for table, name, cond in rules or row_rules():
        if table in t:
            frames.append(t[table].filter(~F.coalesce(cond, F.lit(True)))
                          .select(F.lit(table).alias("table_name"),
                                  F.lit(name).alias("constraint_name"),
                                  _row_key(table).alias("row_key")))
    return _union(frames)


def breaks_rules(table: str, df: DataFrame, columns: list[str]) -> F.Column:
    """True for the rows of ``df`` that break a rule of these columns or a row rule of the table."""
    broken = [cond for name, cond in column_rules(table, df) if name.split(":")[0] in columns]
    broken += [~canon(c).isin(allowed) for (owner, c), allowed in model.ENUMS.items()
               if owner == table and c in columns]
    broken += [~cond for owner, _, cond in row_rules() if owner == table]
    return reduce(lambda a, b: a | b, [F.coalesce(c, F.lit(False)) for c in broken], F.lit(False))


def _key_cols(df: DataFrame, key: tuple[str, ...]) -> list[F.Column]:
    types = dict(df.dtypes)
    return [(collated(c) if types[c] == "string" else F.col(c)).alias(f"_k{i}")
            for i, c in enumerate(key)]


def duplicate_keys(df: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Rows of ``df`` whose key (under the collation) occurs more than once.

    Keys with a null column never collide.  Counting is a partial aggregate by
    key, and the duplicates are found with a semi join, so a key value held by
    a large share of the rows does not gather in one task.  The join keeps only the
    repeated keys in memory and doesn't sort the rows.
    """
    keyed = df.select("*", *_key_cols(df, key))
    kcols = [f"_k{i}" for i in range(len(key))]
    keyed = keyed.filter(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in kcols]))
    dup = keyed.groupBy(*kcols).count().filter("count > 1").select(*kcols).hint("shuffle_hash")
    return keyed.join(dup, kcols, "left_semi").drop(*kcols)


def rows_sharing_key(df: DataFrame, others: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Rows of ``df`` whose key (under the collation) also occurs in ``others``."""
    kcols = [f"_k{i}" for i in range(len(key))]
    wanted = others.select(*_key_cols(others, key)).distinct()
    return df.select("*", *_key_cols(df, key)).join(wanted, kcols, "left_semi").drop(*kcols)


def check_unique(t: dict) -> DataFrame:
    """Every row that shares a primary or unique key value with another row."""
    frames = []
    for table, keys in model.UNIQUE_KEYS.items():
        if table not in t:
            continue
        for key in keys:
            frames.append(duplicate_keys(t[table], key)
                          .select(F.lit(table).alias("table_name"),
                                  F.lit("+".join(key) + ":unique").alias("constraint_name"),
                                  _row_key(table).alias("row_key")))
    return _union(frames).distinct()


def missing_parents(t: dict, ref: model.Reference) -> DataFrame:
    """Child rows whose non-null reference has no parent row (anti join).

    The parents are dealt out by key.  Keys compress so well that Spark takes a column with
    millions of them for small, and would gather it in the driver to copy it to every executor.
    """
    parent = t[ref.parent].select(F.col(ref.parent_column).alias(ref.column)).hint("shuffle_hash")
    return t[ref.child].filter(F.col(ref.column).isNotNull()).join(parent, ref.column, "left_anti")


def check_foreign_keys(t: dict) -> DataFrame:
    """Orphans for every reference among the tables and the fixed code sets."""
    frames = []
    for ref in model.REFERENCES:
        if ref.child in t and ref.parent in t:
            frames.append(missing_parents(t, ref)
                          .select(F.lit(ref.child).alias("table_name"),
                                  F.lit(f"{ref.column}:fk").alias("constraint_name"),
                                  _row_key(ref.child).alias("row_key")))
    for cs in model.CODE_SETS:
        if cs.table in t:
            c = F.col(cs.column)
            frames.append(t[cs.table].filter(c.isNotNull() & ~c.between(cs.low, cs.high))
                          .select(F.lit(cs.table).alias("table_name"),
                                  F.lit(f"{cs.column}:fk").alias("constraint_name"),
                                  _row_key(cs.table).alias("row_key")))
    return _union(frames)


def reconcile_seats(t: dict) -> DataFrame:
    """Faults the declared constraints miss, one row per (seat, fault).

    multiple_live: more than one non-cancelled booking on a seat;
    live_on_free_seat: an available seat with a live booking;
    held_without_booking: a reserved or booked seat without a live booking;
    booking_mismatch: a booking whose flight or class differs from its seat's.
    """
    seats = t["seats"].select("seat_id", F.col("flight_id").alias("s_flight"),
                              F.col("class_id").alias("s_class"),
                              canon("seat_status").alias("st"))
    b = t["bookings"].select("seat_id", "flight_id", "class_id",
                             (canon("booking_status") != "cancelled").alias("live"))
    per_seat = (b.join(seats.select("seat_id", "s_flight", "s_class"), "seat_id")
                .groupBy("seat_id")
                .agg(F.count_if("live").alias("live_bookings"),
                     F.max(~F.col("flight_id").eqNullSafe(F.col("s_flight"))
                           | ~F.col("class_id").eqNullSafe(F.col("s_class"))).alias("mismatch")))
    df = seats.join(per_seat, "seat_id", "left").select(
        "seat_id", "st", F.coalesce("live_bookings", F.lit(0)).alias("live_bookings"),
        F.coalesce("mismatch", F.lit(False)).alias("mismatch"))
    faults = F.array(
        F.when(F.col("live_bookings") > 1, F.lit("multiple_live")),
        F.when((F.col("st") == "available") & (F.col("live_bookings") > 0),
               F.lit("live_on_free_seat")),
        F.when(F.col("st").isin("reserved", "booked") & (F.col("live_bookings") == 0),
               F.lit("held_without_booking")),
        F.when(F.col("mismatch"), F.lit("booking_mismatch")))
    return (df.select("seat_id", F.explode(F.filter(faults, lambda x: x.isNotNull())).alias("fault"),
                      F.col("live_bookings").cast("long").alias("live_bookings")))


def all_violations(t: dict) -> DataFrame:
    """Every violation of every check, as (table_name, constraint_name, row_key)."""
    return _union([check_columns(t), check_enums(t).select(*VIOLATION_COLS), check_rules(t),
                   check_unique(t), check_foreign_keys(t)])

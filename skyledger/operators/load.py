"""Table creation, typed loads, inserts with key rules, defaults and surrogate ids."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import model
from skyledger.functions import at_time, canon, collated
from skyledger.operators import integrity
from skyledger.plans.ranking import row_numbers
from skyledger.session import cut


def create_tables(spark: SparkSession, database: str, location: str,
                  tables: list[str] | None = None) -> DataFrame:
    """Create the namespace and every typed table if absent; existing ones stay untouched.

    Returns one row per table: its name, whether it existed, and its column count.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    existing = {r.tableName for r in spark.sql(f"SHOW TABLES IN {database}").collect()
                if not r.isTemporary}
    rows = []
    for name in tables or list(model.SCHEMAS):
        schema = model.SCHEMAS[name]
        if name not in existing:
            cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
            spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name} ({cols}) USING parquet "
                      f"LOCATION '{os.path.join(location, name)}'")
        rows.append((name, name in existing, len(schema.fields)))
    return spark.createDataFrame(rows, "table_name string, existed boolean, columns int")


def table_summary(t: dict) -> DataFrame:
    """Per table read with its declared schema: row count and schema text."""
    frames = []
    for name, df in t.items():
        frames.append(df.agg(F.count("*").alias("rows"))
                      .select(F.lit(name).alias("table_name"), "rows",
                              F.lit(df.schema.simpleString()).alias("schema")))
    return reduce(lambda a, b: a.unionByName(b), frames)


def apply_defaults(df: DataFrame, defaults: dict, now) -> DataFrame:
    """Fill omitted columns with their declared defaults; explicit nulls stay null.

    ``defaults`` maps a column to a constant, ``"now"`` or None.
    """
    types = {f.name: f.dataType for f in model.SCHEMAS["bookings"].fields}
    now_lit = at_time(now)
    add = {}
    for col, value in defaults.items():
        if col in df.columns:
            continue
        expr = now_lit if value == "now" else F.lit(value)
        add[col] = expr.cast(types[col]) if col in types else expr
    return df.withColumns(add)


def assign_ids(df: DataFrame, existing_ids: DataFrame, order_cols: list[str],
               name: str = "booking_id") -> DataFrame:
    """Increasing, gap-free surrogate keys above the current maximum, in ``order_cols`` order.

    The numbering runs in parallel (range partitions plus offsets), so it does
    not gather the rows in one task and does not depend on the partitioning.
    """
    top = existing_ids.agg(F.coalesce(F.max(existing_ids.columns[0]), F.lit(0))).first()[0]
    ranked = row_numbers(df, order_cols, name="_rank")
    return ranked.withColumn(name, F.col("_rank") + F.lit(top)).drop("_rank")


def _key_exprs(df: DataFrame, key: str) -> F.Column:
    t = dict(df.dtypes)[key]
    return collated(key) if t == "string" else F.col(key)


def _by_known_key(rows: DataFrame, key: str, join) -> DataFrame:
    """``join`` applied to the rows that have this key; the others match nothing and skip its shuffle."""
    return (join(rows.filter(F.col(key).isNotNull()))
            .unionByName(rows.filter(F.col(key).isNull()), allowMissingColumns=True))


def insert_ignore(df: DataFrame, keys: list[str], order_cols: list[str]) -> DataFrame:
    """Insert rows one at a time in order, skipping any that collides with an inserted row.

    Strings collide under the schema collation; a null key never collides.
    Skipped rows do not block later ones, so the result is the greedy choice in
    order.  It is computed in rounds: a row that comes first on every key among
    the undecided rows is inserted; undecided rows sharing a key with it are
    skipped; repeat.  Each round settles at least the earliest undecided row.

    Returns the input rows with ``outcome`` (inserted or skipped) and
    ``conflict``, the first key (in ``keys`` order) shared with an earlier
    inserted row.
    """
    kcols = [f"_k{i}" for i in range(len(keys))]
    # The row id only breaks ties between exact copies; the rows are materialized
    # right away, so it stays fixed for the whole computation.
    rows = cut(df.select("*", *[_key_exprs(df, k).alias(c) for k, c in zip(keys, kcols)],
                         F.struct(*order_cols, F.monotonically_increasing_id().alias("_row"))
                         .alias("_o")))
    undecided = rows.select("_o", *kcols)
    inserted = []
    while not undecided.isEmpty():
        first = undecided
        for c in kcols:
            mins = undecided.filter(F.col(c).isNotNull()).groupBy(c).agg(F.min("_o").alias("_o"))
            first = _by_known_key(first, c, lambda known: known.join(mins, [c, "_o"], "left_semi"))
        won = cut(first)
        inserted.append(won)
        rest = undecided.join(won.select("_o"), "_o", "left_anti")
        for c in kcols:
            taken = won.filter(F.col(c).isNotNull()).select(c)
            rest = _by_known_key(rest, c, lambda known: known.join(taken, c, "left_anti"))
        undecided = cut(rest)
    ins = cut(reduce(lambda a, b: a.unionByName(b), inserted, rows.select("_o", *kcols).limit(0)))
    out = rows.join(ins.select("_o", F.lit(True).alias("_ins")), "_o", "left")
    conflict = None
    for k, c in zip(keys, kcols):
        holder = ins.filter(F.col(c).isNotNull()).select(c, F.col("_o").alias(f"_h{c}"))
        out = _by_known_key(out, c, lambda known: known.join(holder, c, "left"))
        hit = F.col(f"_h{c}").isNotNull() & (F.col(f"_h{c}") < F.col("_o"))
        conflict = (F.when(hit, k) if conflict is None else conflict.when(hit, k))
    return (out.withColumn("outcome", F.when(F.col("_ins"), "inserted").otherwise("skipped"))
            .withColumn("conflict", F.when(~F.col("outcome").eqNullSafe(F.lit("inserted")), conflict))
            .drop("_ins", "_o", *kcols, *[f"_h{c}" for c in kcols]))


def strict_append_check(existing: DataFrame, batch: DataFrame, t: dict) -> DataFrame:
    """Batch rows of bookings that fail any constraint against existing + batch rows.

    Checks: required columns, lengths, enum values, the unique keys (under the
    collation) and the parents of passenger_id, flight_id and seat_id.
    """
    b = batch.withColumn("_batch", F.lit(True))
    bad = [integrity._explode_failures(batch, "bookings", integrity.column_rules("bookings", batch))
           .select("row_key")]
    allowed = model.ENUMS[("bookings", "booking_status")]
    bad.append(batch.filter(F.col("booking_status").isNotNull()
                            & ~canon("booking_status").isin(allowed))
               .select(F.col("booking_id").cast("string").alias("row_key")))
    for key in model.UNIQUE_KEYS["bookings"]:
        # Only existing rows that share a key with the batch matter.
        near = integrity.rows_sharing_key(existing, batch, key).withColumn("_batch", F.lit(False))
        bad.append(integrity.duplicate_keys(near.unionByName(b), key).filter("_batch")
                   .select(F.col("booking_id").cast("string").alias("row_key")))
    tt = dict(t, bookings=batch)
    for ref in model.REFERENCES:
        if ref.child == "bookings":
            bad.append(integrity.missing_parents(tt, ref)
                       .select(F.col("booking_id").cast("string").alias("row_key")))
    return reduce(lambda a, c: a.unionByName(c), bad).distinct()


"""Deletes and key changes that follow the declared reference actions.

A delete of a parent row is blocked by restricting children, removes
cascading children and sets null in set-null children.  A key change carries
the new key to every referencing column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger import model
from skyledger.functions import at_time, canon


def delete_flights(t: dict, targets: DataFrame) -> tuple[DataFrame, dict]:
    """Delete target flights with their seats unless bookings block them.

    A target is blocked when a booking names it by flight_id or names one of
    its seats by seat_id (bookings restrict on both); otherwise the flight and
    all its seat rows go.  Returns (flight_id, outcome, seats_removed) and the
    new flights and seats tables.
    """
    tgt = targets.select("flight_id").distinct()
    seats = t["seats"]
    tseats = seats.join(tgt, "flight_id", "left_semi").select("seat_id", "flight_id")
    by_flight = t["bookings"].select("flight_id").join(tgt, "flight_id", "left_semi")
    by_seat = (t["bookings"].select("seat_id").join(tseats, "seat_id").select("flight_id"))
    blocked = by_flight.unionByName(by_seat).distinct().withColumn("_blocked", F.lit(True))
    counts = tseats.groupBy("flight_id").agg(F.count("*").alias("_n"))
    res = (tgt.join(blocked, "flight_id", "left").join(counts, "flight_id", "left")
           .select("flight_id",
                   F.when(F.col("_blocked"), "blocked").otherwise("deleted").alias("outcome"),
                   F.when(F.col("_blocked"), 0).otherwise(F.coalesce("_n", F.lit(0)))
                   .cast("long").alias("seats_removed")))
    gone = res.filter(F.col("outcome") == "deleted").select("flight_id")
    new = {"flights": t["flights"].join(gone, "flight_id", "left_anti"),
           "seats": seats.join(gone, "flight_id", "left_anti")}
    return res, new


def old_cancelled_flights(flights: DataFrame, before) -> DataFrame:
    """Cancelled flights that departed before a moment."""
    return flights.filter((canon("status") == "cancelled")
                          & (F.col("departure_time") < at_time(before)))


def delete_passengers(t: dict, targets: DataFrame) -> tuple[DataFrame, dict]:
    """Delete target passengers unless bookings block them; unlink their users.

    Returns (passenger_id, outcome, users_unlinked) and the new passengers and
    users tables.
    """
    tgt = targets.select("passenger_id").distinct()
    blocked = (t["bookings"].select("passenger_id").join(tgt, "passenger_id", "left_semi")
               .distinct().withColumn("_blocked", F.lit(True)))
    users = t["users"]
    linked = users.join(tgt, "passenger_id", "left_semi").groupBy("passenger_id") \
        .agg(F.count("*").alias("_n"))
    res = (tgt.join(blocked, "passenger_id", "left").join(linked, "passenger_id", "left")
           .select("passenger_id",
                   F.when(F.col("_blocked"), "blocked").otherwise("deleted").alias("outcome"),
                   F.when(F.col("_blocked"), 0).otherwise(F.coalesce("_n", F.lit(0)))
                   .cast("long").alias("users_unlinked")))
    gone = res.filter(F.col("outcome") == "deleted").select(
        F.col("passenger_id").alias("_gone"), F.lit(True).alias("_g"))
    new_users = (users.join(gone, users["passenger_id"] == gone["_gone"], "left")
                 .withColumn("passenger_id", F.when(F.col("_g"), F.lit(None).cast("long"))
                             .otherwise(F.col("passenger_id")))
                 .select(*users.columns))
    new = {"passengers": t["passengers"].join(gone.select(F.col("_gone").alias("passenger_id")),
                                              "passenger_id", "left_anti"),
           "users": new_users}
    return res, new


def rekey_rows(t: dict, table: str, mapping: DataFrame) -> dict:
    """Change the primary keys of ``table`` and carry them to every referencing column.

    ``mapping`` has columns (old_id, new_id); keys not in it stay as they are.
    Every reference of the model whose parent is ``table`` is followed, so
    each child column that names an old key gets the new one.  Returns the
    changed tables.
    """
    key = model.first_column(table)
    m = mapping.select("old_id", "new_id")
    parent = t[table]
    out = {table: (parent.join(m, parent[key] == m["old_id"], "left")
                   .withColumn(key, F.coalesce("new_id", key)).select(*parent.columns))}
    for ref in model.REFERENCES:
        if ref.parent != table or ref.child not in t:
            continue
        child = out.get(ref.child, t[ref.child])
        mm = m.select(F.col("old_id").alias("_old"), F.col("new_id").alias("_new"))
        out[ref.child] = (child.join(mm, child[ref.column] == mm["_old"], "left")
                          .withColumn(ref.column, F.coalesce("_new", ref.column))
                          .select(*child.columns))
    return out


def rekey_airports(t: dict, mapping: DataFrame) -> dict:
    """Give airports new ids and carry them to flights' origin and destination.

    ``mapping`` has columns (old_id, new_id); ids not in it stay as they are.
    """
    return rekey_rows(t, "airports", mapping)


def delete_rows(t: dict, table: str, keys: DataFrame) -> dict:
    """Delete rows of ``table`` by primary key, following every reference action.

    Starting from the target rows, cascading children are gathered level by
    level (each carrying the target it descends from); a restricting child
    anywhere below blocks its target, and set-null children of deleted rows
    lose the reference.  Returns a dict with ``outcomes`` (target key,
    ``blocked``), ``removed`` (table_name, target key, rows removed), and the
    new tables under their own names.
    """
    pk = model.first_column(table)
    roots = keys.select(F.col(pk).alias("_root")).distinct()
    level = {table: t[table].join(roots, t[table][pk] == roots["_root"])}
    found = dict(level)
    blockers, nulls = [], []
    while level:
        nxt = {}
        for parent, rows in level.items():
            ppk = model.first_column(parent)
            reached = rows.select(F.col(ppk).alias("_pk"), "_root")
            for ref in model.REFERENCES:
                if ref.parent != parent or ref.child not in t:
                    continue
                child = t[ref.child]
                hit = child.join(reached, child[ref.column] == reached["_pk"]).drop("_pk")
                if ref.on_delete == "cascade":
                    nxt[ref.child] = hit if ref.child not in nxt else nxt[ref.child].unionByName(hit)
                elif ref.on_delete == "restrict":
                    blockers.append(hit.select("_root").distinct())
                else:
                    nulls.append((ref, hit.select(F.col(model.first_column(ref.child)).alias("_ck"),
                                                  "_root")))
        for name, rows in nxt.items():
            found[name] = rows if name not in found else found[name].unionByName(rows)
        level = nxt
    blocked = (reduce(lambda a, b: a.unionByName(b), blockers).distinct()
               if blockers else roots.limit(0))
    outcomes = roots.join(blocked.withColumn("blocked", F.lit(True)), "_root", "left") \
        .select(F.col("_root").alias(pk), F.coalesce("blocked", F.lit(False)).alias("blocked"))
    live = outcomes.filter(~F.col("blocked")).select(F.col(pk).alias("_root"))
    out = {"outcomes": outcomes}
    removed = []
    for name, rows in found.items():
        gone = rows.join(live, "_root", "left_semi")
        key = model.first_column(name)
        removed.append(gone.groupBy("_root").agg(F.count("*").alias("rows"))
                       .select(F.lit(name).alias("table_name"), F.col("_root").alias(pk), "rows"))
        out[name] = t[name].join(gone.select(F.col(key).alias("_gone")),
                                 t[name][key] == F.col("_gone"), "left_anti")
    for ref, hit in nulls:
        cut_rows = hit.join(live, "_root", "left_semi").select("_ck").distinct() \
            .withColumn("_unlink", F.lit(True))
        base = out.get(ref.child, t[ref.child])
        ck = model.first_column(ref.child)
        out[ref.child] = (base.join(cut_rows, base[ck] == cut_rows["_ck"], "left")
                          .withColumn(ref.column, F.when(F.col("_unlink"), F.lit(None)
                                                         .cast(dict(base.dtypes)[ref.column]))
                                      .otherwise(F.col(ref.column)))
                          .select(*base.columns))
        removed.append(cut_rows.join(hit, "_ck").groupBy("_root").agg(F.count("*").alias("rows"))
                       .select(F.lit(f"{ref.child}.{ref.column}:set_null").alias("table_name"),
                               F.col("_root").alias(pk), "rows"))
    out["removed"] = reduce(lambda a, b: a.unionByName(b), removed)
    return out

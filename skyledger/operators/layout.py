"""Physical layouts: facts split by shard key and tables clustered for lookups.

The schema's secondary indexes become data layout: date partitions that prune,
range-clustered files whose min/max statistics let Parquet skip row groups, and
bucketed tables that join without a shuffle.  Range partitioning spreads a hot
key over several writers instead of one.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bookings_by_origin_region(t: dict) -> DataFrame:
    """Bookings with the region of their flight's origin airport (null when unknown)."""
    fl = t["flights"].select("flight_id", "origin_airport_id")
    ap = t["airports"].select(F.col("airport_id").alias("origin_airport_id"), "region_id")
    return (t["bookings"].join(fl, "flight_id", "left").join(ap, "origin_airport_id", "left")
            .drop("origin_airport_id"))


def write_partitioned(df: DataFrame, path: str, by: str, cluster: list[str],
                      partitions: int | None = None) -> None:
    """Write ``df`` partitioned by ``by``, each partition's files clustered on ``cluster``."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (df.repartitionByRange(n, by, *cluster).sortWithinPartitions(by, *cluster)
     .write.mode("overwrite").partitionBy(by).parquet(path))


def write_clustered(t: dict, location: str, buckets: int | None = None) -> DataFrame:
    """Lay out the large tables for the lookups the schema's indexes serve.

    flights: partitioned by departure date, sorted by route and time;
    seats: range-clustered by (flight, status); bookings: clustered by passenger
    and reservation time; payments: clustered by booking; audit_logs:
    partitioned by day, sorted by entity; user_sessions: sorted by token hash.
    Returns one row per table with its row count as written.
    """
    spark = next(iter(t.values())).sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    specs = {
        "flights": (["departure_date"], ["origin_airport_id", "dest_airport_id", "departure_time"]),
        "seats": ([], ["flight_id", "seat_status", "seat_id"]),
        "bookings": ([], ["passenger_id", "reserved_at", "booking_id"]),
        "payments": ([], ["booking_id", "payment_id"]),
        "audit_logs": (["log_date"], ["entity_type", "entity_id", "log_id"]),
        "user_sessions": ([], ["token_hash"]),
    }
    derived = {"flights": ("departure_date", F.to_date("departure_time")),
               "audit_logs": ("log_date", F.to_date("created_at"))}
    rows = []
    for name, (part, cluster) in specs.items():
        if name not in t:
            continue
        df = t[name]
        if name in derived:
            col, expr = derived[name]
            df = df.withColumn(col, expr)
        path = os.path.join(location, name)
        out = df.repartitionByRange(n, *part, *cluster).sortWithinPartitions(*part, *cluster)
        w = out.write.mode("overwrite")
        if part:
            w = w.partitionBy(*part)
        w.parquet(path)
        rows.append(spark.read.parquet(path).agg(F.count("*").alias("rows"))
                    .select(F.lit(name).alias("table_name"), "rows",
                            F.lit(",".join(part)).alias("partitioned_by"),
                            F.lit(",".join(cluster)).alias("clustered_by")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def write_bucketed(t: dict, database: str, location: str, buckets: int) -> DataFrame:
    """Save bookings and payments as catalog tables bucketed and sorted by booking_id.

    Both tables use the same bucket count on the join key, so joining payments
    to bookings (revenue, history) reads matching buckets side by side with no
    shuffle.  Returns one row per table with its row count.
    """
    spark = next(iter(t.values())).sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    rows = []
    for name in ("bookings", "payments"):
        # Dealt out like the buckets, so that each bucket is one file of one task.
        (t[name].repartition(buckets, "booking_id").write.mode("overwrite").bucketBy(buckets, "booking_id").sortBy("booking_id")
         .option("path", os.path.join(location, f"{name}_by_booking"))
         .saveAsTable(f"{database}.{name}_by_booking"))
        rows.append(spark.table(f"{database}.{name}_by_booking").agg(F.count("*").alias("rows"))
                    .select(F.lit(f"{name}_by_booking").alias("table_name"), "rows",
                            F.lit("").alias("partitioned_by"),
                            F.lit(f"bucketed:{buckets}:booking_id").alias("clustered_by")))
    return rows[0].unionByName(rows[1])


def airline_shards(t: dict) -> dict:
    """Flights, seats, bookings and payments with the airline whose shard they belong to.

    ``shard_airline_id`` is the airline of the row's flight, which payments reach through
    their booking; ``booking_year`` is the year of the booking.  Both are null where the
    flight or booking is missing.  The rows themselves stay as they are.
    """
    airline = t["flights"].select(F.col("flight_id").alias("_flight"), F.col("airline_id").alias("shard_airline_id"))
    of_flight = lambda rows: rows.join(airline, F.col("flight_id") == F.col("_flight"), "left").drop("_flight")
    bookings = of_flight(t["bookings"]).withColumn("booking_year", F.year("reserved_at"))
    place = bookings.select(F.col("booking_id").alias("_booking"), "shard_airline_id", "booking_year")
    payments = t["payments"].join(place, F.col("booking_id") == F.col("_booking"), "left").drop("_booking")
    return {"flights": t["flights"].withColumn("shard_airline_id", F.col("airline_id")), "seats": of_flight(t["seats"]),
            "bookings": bookings, "payments": payments}


def write_airline_shards(t: dict, location: str) -> DataFrame:
    """Write each table in folders by airline, bookings and payments also by year; count the rows of each.

    A shard is complete in itself: a flight's seats, bookings and payments lie in the same
    airline's folders.  Rows are dealt to the writers by ranges of (airline, year, key), so a
    large airline has several writers and a small one few files.
    """
    spark = t["flights"].sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = []
    for name, rows in airline_shards(t).items():
        by = [c for c in ("shard_airline_id", "booking_year") if c in rows.columns]
        key = rows.columns[0]
        path = os.path.join(location, name)
        (rows.repartitionByRange(n, *by, key).sortWithinPartitions(*by, key)
         .write.mode("overwrite").partitionBy(*by).parquet(path))
        year = F.col("booking_year").cast("int") if "booking_year" in by else F.lit(None).cast("int")
        counts.append(spark.read.schema(rows.schema).parquet(path)
                      .groupBy(F.lit(name).alias("table_name"), F.col("shard_airline_id").alias("airline_id"), year.alias("booking_year"))
                      .agg(F.count("*").alias("rows")))
    return reduce(DataFrame.unionByName, counts)

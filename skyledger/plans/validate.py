"""Validation of an unchecked bulk load: quarantine bad rows parents first.

All checks run once over the raw tables and their violations are materialized.
Quarantine then flows down the reference graph in topological order: a row is
quarantined when a check reports it or when a row it references is quarantined.
Clean rows, quarantined rows (with their constraint names) and the counts per
constraint are written as separate datasets.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import model
from skyledger.operators.integrity import VIOLATION_COLS, all_violations
from skyledger.session import cut

# Parents come before children.
LOAD_ORDER = ["airlines", "airports", "flights", "seats", "passengers", "bookings", "payments",
              "users", "user_sessions", "audit_logs"]


def quarantine(t: dict) -> DataFrame:
    """All (table_name, constraint_name, row_key) reasons, parent propagation included."""
    direct = cut(all_violations(t).distinct())
    reasons = [direct]
    quarantined: dict[str, DataFrame] = {}
    for table in LOAD_ORDER:
        if table not in t:
            continue
        own = direct.filter(F.col("table_name") == table).select("row_key")
        inherited = []
        for ref in model.REFERENCES:
            if ref.child != table or ref.parent not in quarantined:
                continue
            key_type = t[table].schema[ref.column].dataType
            bad_parent = (quarantined[ref.parent].select(F.col("row_key").cast(key_type).alias("_pk"))
                          .hint("shuffle_hash"))
            # Stored, as both the keys and the reasons are made from it.
            inherited.append(cut(
                t[table].join(bad_parent, F.col(ref.column) == F.col("_pk"),
                              "left_semi")
                .select(F.lit(table).alias("table_name"),
                        F.lit("parent_quarantined").alias("constraint_name"),
                        F.col(model.first_column(table)).cast("string").alias("row_key"))))
        keys = own
        for inh in inherited:
            reasons.append(inh)
            keys = keys.unionByName(inh.select("row_key"))
        quarantined[table] = cut(keys.distinct())
    out = reasons[0]
    for r in reasons[1:]:
        out = out.unionByName(r)
    return out.distinct()


def validate_load(spark: SparkSession, t: dict, out_dir: str) -> DataFrame:
    """Write every table's rows, split into clean and quarantined ones, and the violation counts.

    A table lies below ``out_dir/rows``, partitioned by ``result`` (valid or
    quarantined); quarantined rows name the constraints they break in ``constraint_names``.
    """
    reasons = cut(quarantine(t))
    for table in LOAD_ORDER:
        if table not in t:
            continue
        key = F.col(model.first_column(table)).cast("string")
        mine = (reasons.filter(F.col("table_name") == table)
                .groupBy("row_key").agg(F.sort_array(F.collect_set("constraint_name"))
                                        .alias("constraint_names")))
        (t[table].join(mine, key == F.col("row_key"), "left").drop("row_key")
         .withColumn("result", F.when(F.col("constraint_names").isNull(), "valid").otherwise("quarantined"))
         .write.mode("overwrite").partitionBy("result").parquet(os.path.join(out_dir, "rows", table)))
    counts = (reasons.groupBy("table_name", "constraint_name")
              .agg(F.count_distinct("row_key").alias("violations")))
    counts.write.mode("overwrite").parquet(os.path.join(out_dir, "counts"))
    return spark.read.parquet(os.path.join(out_dir, "counts")).select(
        "table_name", "constraint_name", F.col("violations").cast("long"))


__all__ = ["quarantine", "validate_load", "VIOLATION_COLS"]

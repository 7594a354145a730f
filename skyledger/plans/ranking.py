"""Row numbers that stay parallel when one group holds most of the rows.

``Window.partitionBy(g).orderBy(o)`` puts every row of a group in one task, and
a global ``row_number`` puts the whole table in one task.  Instead the rows are
range-partitioned on (group, order), so a large group is spread over many
partitions; each partition numbers its rows locally, and a small table of
per-(partition, group) counts turns the local numbers into global ones.  The
numbers are consecutive and do not depend on how the input was partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.session import cut


def row_numbers(df: DataFrame, order_cols: list[str], group_cols: list[str] | None = None,
                name: str = "rn", partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1, 2, ... within each group in ``order_cols`` order.

    ``order_cols`` (with the group columns) must identify rows uniquely for the
    numbering to be deterministic.
    """
    group_cols = list(group_cols or [])
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *group_cols, *order_cols)
    ranged = cut(ranged.withColumn("_pid", F.spark_partition_id()))
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_pid", *group_cols)
                                      .orderBy(*order_cols)))
    counts = ranged.groupBy("_pid", *group_cols).agg(F.count("*").alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1)
    if not group_cols:
        # One row per partition: few rows, so a single ordered pass is cheap.
        before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))) \
        .drop("_n")
    return (_join_on_keys(local, offsets, ["_pid", *group_cols])
            .withColumn(name, (F.col("_local") + F.col("_off")).cast("long"))
            .drop("_pid", "_local", "_off"))


def _join_on_keys(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on ``keys`` where null equals null (group keys may be null)."""
    r = right.select(*[F.col(k).alias(f"_r{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(r[f"_r{k}"]) for k in keys]
    return left.join(r, cond).drop(*[f"_r{k}" for k in keys])


def carry_last(df: DataFrame, value: F.Column, order_cols: list[str], group_cols: list[str],
               name: str, partitions: int | None = None) -> DataFrame:
    """Add ``name``: the last non-null ``value`` of an earlier row of the same group.

    "Earlier" is strictly before in ``order_cols`` order.  Like
    :func:`row_numbers`, a group may span many range partitions: each partition
    carries values locally and a small per-(partition, group) summary supplies
    the value carried in from the partitions before it.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.withColumn("_v", value).repartitionByRange(n, *group_cols, *order_cols)
    ranged = cut(ranged.withColumn("_pid", F.spark_partition_id()))
    before = (Window.partitionBy("_pid", *group_cols).orderBy(*order_cols)
              .rowsBetween(Window.unboundedPreceding, -1))
    local = ranged.withColumn("_local", F.last("_v", ignorenulls=True).over(before))
    summary = (ranged.groupBy("_pid", *group_cols)
               .agg(F.max_by("_v", F.when(F.col("_v").isNotNull(),
                                          F.struct(*order_cols))).alias("_last")))
    prior = (Window.partitionBy(*group_cols).orderBy("_pid")
             .rowsBetween(Window.unboundedPreceding, -1))
    carry = summary.withColumn("_in", F.last("_last", ignorenulls=True).over(prior)).drop("_last")
    return (_join_on_keys(local, carry, ["_pid", *group_cols])
            .withColumn(name, F.coalesce("_local", "_in"))
            .drop("_pid", "_local", "_in", "_v"))

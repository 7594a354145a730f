from pyspark.sql import Window
from pyspark.sql import functions as F

from skyledger.plans.ranking import carry_last, row_numbers


def _skewed(spark):
    # One hot group holding most rows, a few small groups, a null group.
    hot = spark.range(0, 6000).select(F.lit(1).alias("g"), F.col("id").alias("o"),
                                      F.when(F.col("id") % 7 == 0, F.col("id")).alias("v"))
    small = spark.range(0, 300).select((F.col("id") % 5 + 2).alias("g"), F.col("id").alias("o"),
                                       F.when(F.col("id") % 3 == 0, F.col("id")).alias("v"))
    none = spark.range(0, 20).select(F.lit(None).cast("long").alias("g"), F.col("id").alias("o"),
                                     F.col("id").alias("v"))
    return hot.unionByName(small).unionByName(none).repartition(13)


def test_row_numbers_equal_window_numbering(spark):
    df = _skewed(spark)
    got = {(r.g, r.o): r.rn for r in row_numbers(df, ["o"], ["g"], partitions=16).collect()}
    w = Window.partitionBy("g").orderBy("o")
    want = {(r.g, r.o): r.rn for r in df.withColumn("rn", F.row_number().over(w)).collect()}
    assert got == want


def test_global_row_numbers_are_consecutive(spark):
    df = _skewed(spark)
    got = sorted(r.rn for r in row_numbers(df, ["g", "o"], partitions=16).collect())
    assert got == list(range(1, df.count() + 1))


def test_carry_last_equals_window_last_non_null(spark):
    df = _skewed(spark)
    got = {(r.g, r.o): r.prev for r in carry_last(df, F.col("v"), ["o"], ["g"], "prev",
                                                   partitions=16).collect()}
    w = Window.partitionBy("g").orderBy("o").rowsBetween(Window.unboundedPreceding, -1)
    want = {(r.g, r.o): r.prev for r in
            df.withColumn("prev", F.last("v", ignorenulls=True).over(w)).collect()}
    assert got == want

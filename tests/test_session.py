import os

import pytest
from pyspark.sql import functions as F

from skyledger import jobs
from skyledger.session import append_files, checkpoint_root, copy_only_small, cut, scratch


def _stages(spark):
    folder = os.path.join(checkpoint_root(spark).removeprefix("file:"), "skyledger", "stages")
    return set(os.listdir(folder)) if os.path.isdir(folder) else set()


def test_scratch_keeps_only_what_it_is_told_to(spark):
    before = _stages(spark)
    with scratch(spark) as outer:
        with scratch(spark) as keep:
            inner = keep(cut(spark.range(5)).where("id > 1"))
        assert inner.count() == 3 and len(_stages(spark) - before) == 1
        result = outer(inner.where("id > 2"))
    assert result.count() == 2 and len(_stages(spark) - before) == 1
    with pytest.raises(ValueError), scratch(spark):
        cut(spark.range(3))
        raise ValueError("made up")
    assert len(_stages(spark) - before) == 1


def test_jobs_leave_no_intermediate_tables(spark, sf):
    before = _stages(spark)
    assert jobs.apply_refunds(spark, sf).count() > 0 and jobs.replay_requests(spark, sf).count() > 0
    assert _stages(spark) == before


def test_stored_table_leaves_no_shuffle_files(spark, tmp_path):
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    manager = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files = lambda: {f for f in (str(x) for x in manager.getAllFiles().mkString("|").split("|")) if "shuffle_" in f}
    try:
        spark.conf.set(name, "false")
        old = files()
        spark.range(1000).repartition(3).write.parquet(str(tmp_path / "plain"))
        plain = files()
        assert plain - old
        stored = cut(spark.range(1000).repartition(3))
        assert not files() - plain and stored.count() == 1000
        assert spark.conf.get(name) == "false"
    finally:
        spark.conf.set(name, before)


def test_appended_rows_leave_the_files_alone(spark, tmp_path):
    table = str(tmp_path / "table")
    spark.range(10).write.parquet(table + "/batch=first")
    files = lambda: {p: p.stat().st_mtime_ns for p in tmp_path.rglob("*") if p.is_file()}
    old = files()
    with pytest.raises(Exception, match="made up"):
        append_files(spark.range(10).select(F.raise_error(F.lit("made up")).cast("long").alias("id")), table)
    assert files() == old
    append_files(spark.range(10, 15), table)
    assert old.items() <= files().items()
    assert sorted(r.id for r in spark.read.parquet(table).collect()) == list(range(15))


def test_only_small_tables_are_copied_inside_the_block(spark):
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    large, small = cut(spark.range(1_000_000)), cut(spark.range(10))
    copied = lambda keys: "BroadcastExchange" in large.join(keys, "id")._jdf.queryExecution().executedPlan().toString()
    assert copied(large) and copied(small)
    with copy_only_small(spark):
        assert not copied(large) and copied(small)
    assert spark.conf.get(name) == before
    try:
        spark.conf.set(name, "-1")
        with pytest.raises(ValueError), copy_only_small(spark):
            assert not copied(small)
            raise ValueError("made up")
        assert spark.conf.get(name) == "-1"
    finally:
        spark.conf.set(name, before)

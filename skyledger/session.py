"""Session helpers: the shared work folder and lineage cuts."""

from __future__ import annotations

import os
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession



class _Open(threading.local):
    """The tables that cut() has stored in this thread since each open scratch() began, innermost last."""

    def __init__(self):
        self.blocks: list[list[str]] = []


_open = _Open()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Intermediate results and job outputs live below it, so they survive the
    loss of an executor.  When the session names no checkpoint folder, the
    cluster's warehouse folder (``spark.sql.warehouse.dir``, shared storage on a
    cluster) holds them instead; a machine-local temporary folder is never used.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_skyledger_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of a job, below the shared root."""
    return os.path.join(checkpoint_root(spark), "skyledger", job, uuid.uuid4().hex)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Give a setting of the session another value inside the block."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def cut(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a table in the shared folder and read it back.

    This drops the lineage (a lost executor never recomputes earlier stages)
    and also the plan's accumulated constraints, which an iterative job would
    otherwise carry from round to round until planning itself gets slow.  The
    shuffle files of the stored table go at once, as nothing reads them again.
    """
    spark = df.sparkSession
    path = os.path.join(checkpoint_root(spark), "skyledger", "stages", uuid.uuid4().hex)
    if _open.blocks:
        _open.blocks[-1].append(path)
    with setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"):
        df.write.parquet(path)
    return spark.read.parquet(path)


def _place(spark: SparkSession, path: str):
    """A path and the file system that it lies in, as Spark sees them."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at the path."""
    place, files = _place(spark, path)
    return files.exists(place)


def _remove(spark: SparkSession, path: str) -> None:
    place, files = _place(spark, path)
    files.delete(place, True)


def append_files(df: DataFrame, location: str) -> None:
    """Add the rows to the Parquet table at ``location`` as one new folder, all at once.

    They are first written to a hidden folder of the table, which readers skip, and one
    rename makes them visible.  Existing files are not touched, and a failed write
    leaves nothing behind.  The rename is atomic on HDFS and on local disks.
    """
    spark, name = df.sparkSession, uuid.uuid4().hex
    hidden = os.path.join(location, f"_writing-{name}")
    try:
        df.write.parquet(hidden)
        place, files = _place(spark, hidden)
        if not files.rename(place, _place(spark, os.path.join(location, f"batch={name}"))[0]):
            raise OSError(f"could not add the new rows to {location}")
    except BaseException:
        _remove(spark, hidden)
        raise


#: What Spark may take a table's size for, in bytes, if joins inside copy_only_small() copy the table.
SMALL_TABLE = 1 << 20


@contextmanager
def copy_only_small(spark: SparkSession) -> Iterator[None]:
    """Joins inside the block copy only small tables to every executor; larger ones are dealt out by key.

    A copied table passes through the driver and stays there for a while.  Keys compress
    so well that Spark takes a million of them for a few megabytes, and a job with a
    hundred joins would keep gigabytes of them.  A lower limit of the session stays.
    """
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    if not before.startswith("-"):
        limit = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(before)
        spark.conf.set(name, str(min(limit, SMALL_TABLE)))
    try:
        yield
    finally:
        spark.conf.set(name, before)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Remove at the end what :func:`cut` has stored inside the block, also after a failure.

    No DataFrame that still reads such a table may leave the block.  A job writes its
    results first; other code stores a result with the function that the block gets,
    and that table stays (until an outer block ends)::

        with scratch(spark) as keep:
            return keep(result)
    """
    kept = []

    def keep(df: DataFrame) -> DataFrame:
        stored = cut(df)
        kept.append(_open.blocks[-1].pop())
        return stored

    _open.blocks.append([])
    try:
        yield keep
    finally:
        for path in _open.blocks.pop():
            _remove(spark, path)
        if _open.blocks:
            _open.blocks[-1].extend(kept)


def recommended_settings(executor_cores_total: int) -> dict[str, str]:
    """Session settings suited to these jobs on a cluster with the given total cores.

    Adaptive execution re-plans joins with runtime sizes (broadcast only when a
    side turns out small), coalesces small shuffle partitions and splits skewed
    ones, which is what keeps hot flights, passengers and users from piling up
    in one task.  Pass them to ``SparkSession.builder.config``.
    """
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
        "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
        "spark.sql.shuffle.partitions": str(max(200, executor_cores_total * 3)),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }

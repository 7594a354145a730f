"""Typed scans of the reservation tables (one Parquet dataset per table)."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from skyledger.model import NULLABLE, REQUEST_TABLES, SCHEMAS


def table_path(location: str, name: str) -> str:
    """Path of a table's Parquet data (a file or a folder) below a location folder."""
    return os.path.join(location, f"{name}.parquet")


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Scan one table with its declared schema.

    The types are the declared ones, whatever else a file holds.  The stored
    column names are looked up once: an absent nullable column reads as null, an
    absent required one is an error.
    """
    schema, path = SCHEMAS[name], table_path(location, name)
    absent = set(schema.names) - set(spark.read.parquet(path).columns) - NULLABLE.get(name, set())
    if absent and name not in REQUEST_TABLES:
        raise ValueError(f"{path} lacks required columns: {', '.join(sorted(absent))}")
    return spark.read.schema(schema).parquet(path)


def read_typed_tables(spark: SparkSession, location: str,
                      names: list[str] | None = None) -> dict[str, DataFrame]:
    """Read the named tables (default: every model table present) with their schemas."""
    out = {}
    for name in names or list(SCHEMAS):
        try:
            out[name] = read_table(spark, location, name)
        except AnalysisException:
            if names is not None:
                raise
    return out


def load_tables(spark: SparkSession, location: str, *names: str) -> dict[str, DataFrame]:
    """Typed scans of the named tables as a name -> DataFrame mapping."""
    return {n: read_table(spark, location, n) for n in names}

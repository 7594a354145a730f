"""skyledger: airline reservation analytics and bulk booking changes on Spark.

The package is a set of functions from DataFrames to DataFrames.  ``model``
declares the schema and its constraints; ``sources`` reads and creates tables;
``operators`` holds the reports, integrity checks, booking changes, audit capture
and access analysis; ``plans`` holds the multi-stage engines (ordered request
replay, distributed id ranking); ``streaming`` runs the same logic on
Structured Streaming; ``jobs`` wires them to table folders.
"""

__all__ = ["model"]

"""Joins against a set of keys, next to the connected components that the text operators share with the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.plans.components import components

__all__ = ["components", "drop_keys", "keep_keys"]

#: A key set of at most this many 8-byte keys is broadcast; a larger one is joined by a shuffle.
BROADCAST_KEYS = 2_000_000


def keep_keys(rows: DataFrame, keys: DataFrame, key: str, limit: int = BROADCAST_KEYS) -> DataFrame:
    """The rows whose ``key`` is among ``keys`` (a stored table of 8-byte keys).

    The key set is counted first.  Up to ``limit`` keys are broadcast, which
    spares ``rows`` a shuffle; beyond it both sides are shuffled.
    """
    return _by_keys(rows, keys, key, "left_semi", limit)


def drop_keys(rows: DataFrame, keys: DataFrame, key: str, limit: int = BROADCAST_KEYS) -> DataFrame:
    """The rows whose ``key`` is null or not among ``keys``, joined as in keep_keys."""
    return _by_keys(rows, keys, key, "left_anti", limit)


def _by_keys(rows: DataFrame, keys: DataFrame, key: str, how: str, limit: int) -> DataFrame:
    keys = keys.select(key).distinct()
    small = keys.count() <= limit
    return rows.join(F.broadcast(keys) if small else keys, key, how)

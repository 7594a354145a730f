"""Exact deduplication against an index of known digests.

The index is a minimal perfect hash: a function that sends each of n known
digests to its own slot among n.  A slot holds the full digest and where the copy
to keep is, so a looked-up digest is known only if it equals the slot's, byte by
byte.  The index is cut into shards of bounded size.  A lookup sends each shard
to the tasks that hold rows for it; rows of one digest are spread over SPREAD
tasks, so a digest that fills a third of the table is no bottleneck.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.words import mix
from skyledger.session import cut

#: Known digests of a shard, on average.
SHARD = 20_000
#: Tasks that the rows of one shard are spread over.
SPREAD = 32

_INDEX = "shard int, levels array<binary>, slots binary, winners array<long>, copies array<long>"


def _digest(batches):
    for b in batches:
        # bytes.lower() changes A-Z only
        found = [hashlib.sha256((t or "").encode("utf-8", "replace").lower()).digest() for t in b.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([b.column(0), pa.array(found, pa.binary())], ["doc_id", "digest"])


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, digest): the SHA-256 of each text with A-Z in lower case; a null text counts as empty."""
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(_digest, "doc_id long, digest binary")


def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """Where a level of the hash puts each digest, given as four 64-bit words."""
    h = np.full(len(keys), level, np.uint64)
    for i in range(4):
        h = mix(h + keys[:, i])
    return (h % np.uint64(size)).astype(np.int64)


def _words(digests) -> np.ndarray:
    return np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 4)


def build_levels(keys: np.ndarray) -> list[np.ndarray]:
    """Bit arrays of a minimal perfect hash over distinct digests.

    Each level marks the places that exactly one remaining digest falls on; the
    digests that collide go on to the next level.  A digest's slot is the number
    of marks before its own.
    """
    levels: list[np.ndarray] = []
    while len(keys):
        at = _place(keys, len(levels), 2 * len(keys))
        alone = np.bincount(at, minlength=2 * len(keys)) == 1
        levels.append(alone)
        keys = keys[~alone[at]]
    return levels


def find_slots(keys: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """The slot of each digest, or -1; a digest that was not indexed may get any slot."""
    slots, left, before = np.full(len(keys), -1), np.arange(len(keys)), 0
    for k, marks in enumerate(levels):
        at = _place(keys[left], k, len(marks))
        hit = marks[at]
        slots[left[hit]] = before + np.cumsum(marks)[at[hit]] - 1
        before += int(marks.sum())
        left = left[~hit]
    return slots


def _build(f: pd.DataFrame) -> pd.DataFrame:
    keys = _words(f["digest"])
    levels = build_levels(keys)
    order = np.argsort(find_slots(keys, levels))
    return pd.DataFrame([{
        "shard": f["shard"].iloc[0], "levels": [np.packbits(x).tobytes() + bytes([len(x) % 8]) for x in levels],
        "slots": keys[order].tobytes(), "winners": f["winner"].to_numpy()[order], "copies": f["copies"].to_numpy()[order]}])


def build_index(known: DataFrame) -> tuple[DataFrame, int]:
    """The index of (digest, winner, copies) rows with distinct digests, and its number of shards."""
    known = cut(known)
    shards = max(1, known.count() // SHARD)
    rows = known.withColumn("shard", F.pmod(F.xxhash64("digest"), F.lit(shards)).cast("int"))
    return rows.groupBy("shard").applyInPandas(_build, _INDEX), shards


def _load(row: dict) -> tuple[int, list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    levels = [np.unpackbits(np.frombuffer(x[:-1], np.uint8))[:(len(x) - 1) * 8 - (-x[-1] % 8)].astype(bool) for x in row["levels"]]
    return row["shard"], levels, np.frombuffer(row["slots"], np.uint64).reshape(-1, 4), np.array(row["winners"]), np.array(row["copies"])


def _lookup(batches):
    """Look up rows in the shard that comes before them; a shard without known digests doesn't come."""
    index = None
    for b in batches:
        shards, heads = b.column("shard").to_numpy(), b.column("slots").is_valid().to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(heads | np.concatenate([[True], shards[1:] != shards[:-1]]))
        for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(shards)]):
            if heads[start]:
                index = _load(b.slice(start, 1).to_pylist()[0])
                start += 1
            if start == end:
                continue
            part = b.slice(start, end - start)
            same, winner, copies = np.zeros((3, end - start), np.int64)
            if index and index[0] == shards[start]:
                _, levels, slots, winners, sizes = index
                keys = _words(part.column("digest").to_pylist())
                at = find_slots(keys, levels)
                same = (at >= 0) & (slots[at] == keys).all(1)
                winner, copies = winners[at], sizes[at]
            new = ~same.astype(bool)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("digest"), pa.array(winner, mask=new), pa.array(copies, mask=new)],
                ["doc_id", "digest", "winner", "copies"])


def look_up(digests: DataFrame, index: DataFrame, shards: int) -> DataFrame:
    """(doc_id, digest, winner, copies) for each (doc_id, digest); the last two are null for unknown digests."""
    rows = digests.select(F.pmod(F.xxhash64("digest"), F.lit(shards)).cast("int").alias("shard"),
                          F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD)).cast("int").alias("part"), "doc_id", "digest")
    known = index.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    both = (rows.unionByName(known, allowMissingColumns=True).repartition("shard", "part")
            .sortWithinPartitions("shard", "part", F.col("slots").isNull()))
    return both.mapInArrow(_lookup, "doc_id long, digest binary, winner long, copies long")


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which documents are copies of another, one row per document.

    Texts are equal when they are the same after lower-casing A-Z; null counts
    as empty.  Of equal texts the row with the largest doc_id stays.  Digests seen
    more than once are indexed, and every row is looked up in the index; rows
    that it does not know are grouped by themselves.  Returns doc_id, keep_id,
    group_size, kept and text_sha256.  Rows that repeat a doc_id are all returned
    and counted.  A null doc_id stays only if no copy has an id.
    """
    digests = cut(text_digests(docs, id_col, text_col))
    groups = digests.groupBy("digest").agg(F.max("doc_id").alias("winner"), F.count("*").alias("copies"))
    index, shards = build_index(groups.where("copies > 1 and winner is not null"))
    found = cut(look_up(digests, index, shards))
    new = found.where("copies is null").select("doc_id", "digest")
    alone = new.groupBy("digest").agg(F.max("doc_id").alias("winner"), F.count("*").alias("copies"))
    return (found.where("copies is not null").unionByName(new.join(alone, "digest"))
            .select("doc_id", F.col("winner").alias("keep_id"), F.col("copies").alias("group_size"),
                    F.col("doc_id").eqNullSafe(F.col("winner")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256")))

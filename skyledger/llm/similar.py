"""Exact similarity join of documents on word shingles, with adaptive multi-match prefixes.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold.  If all sets are sorted by one global order, two linked sets share
at least ``m`` of their first ``n - ceil(t * n) + m`` shingles, for every m.  The
join uses this twice:

1. In the order of the hash values, a document whose prefix holds too few
   shingles that any other document has can't link; it is done.  This costs one
   grouping of about a quarter of all shingles.
2. The documents left are ordered by frequency, rarest shingle first.  Each one
   lengthens its prefix while that lowers its estimated number of candidates,
   and then needs as many more shared shingles before a pair is verified.

Documents that share prefix shingles form small clusters.  Each cluster is
verified exactly, in blocks of a fixed number of documents, and only the links
that join something leave the task: never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.graph import components, keep_keys
from skyledger.llm.words import mix, shingle_hashes, word_hashes
from skyledger.session import cut

#: Documents of a block; a task verifies two blocks at a time.
BLOCK = 1000
#: Share of a document's shingles by which the first prefix is longer than the shortest one.
EXTRA = 0.05


def _sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of every text."""
    words, first = word_hashes(texts)
    for i in range(len(texts)):
        s = np.sort(shingle_hashes(words[first[i]:first[i + 1]], size))
        yield s[np.flatnonzero(np.concatenate([[True], s[1:] != s[:-1]]))] if len(s) else s


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    flat = np.concatenate(arrays) if arrays else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.view(np.int64)))


def _need(n, percent: int):
    """The least overlap that a linked document with n shingles has: ceil(n * percent / 100)."""
    return -(-n * percent // 100)


def _matches(n, percent: int):
    """Matches that the first prefix of a document with n shingles is made for."""
    return np.minimum(np.ceil(n * EXTRA).astype(np.int64) + 1, _need(n, percent))


def _class_of(sets: list[np.ndarray]) -> pa.Array:
    """A hash of each whole set: documents with equal sets are one class."""
    total = [mix(s).sum(dtype=np.uint64) + np.uint64(len(s)) for s in sets]
    return pa.array(mix(np.array(total, np.uint64)).view(np.int64))


def _sketch(size: int, percent: int):
    def run(batches):
        for b in batches:
            sets = list(_sets(b.column(1), size))
            n = np.array([len(s) for s in sets], np.int64)
            least = _need(n, percent)  # a linked document has as many shingles at least
            long = n - least + _matches(n, percent)
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array(n), _class_of(sets), pa.array(_matches(least, percent)),
                 _lists([s[:k] for s, k in zip(sets, long)])], ["doc_id", "n", "same", "need", "prefix"])
    return run


def _full(size: int):
    def run(batches):
        for b in batches:
            sets = list(_sets(b.column(0), size))
            yield pa.RecordBatch.from_arrays([_class_of(sets), _lists(sets)], ["same", "shingles"])
    return run


def adaptive_prefix(n: int, seen: np.ndarray, percent: int) -> tuple[int, int]:
    """How many of the shared shingles, rarest first, to use as prefix, and how many of them must match.

    ``seen`` has the document frequency of each shingle that another document
    has; the document's other n - len(seen) shingles come before them.  With
    ``m`` required matches a candidate turns up under m shingles, so the estimate
    is the sum of the frequencies over m.
    """
    alone, best = n - len(seen), None
    for m in (1, 2, 4, 8, 16):
        if m > _need(n, percent):
            break
        k = n - _need(n, percent) + m - alone
        if k < m:  # a linked document would have m of these
            return 0, 0
        cost = seen[:k].sum() / m
        if best is None or cost < 0.8 * best[0]:
            best = cost, (k, m)
    return best[1]


def _prefixes(percent: int):
    def run(frames):
        for f in frames:
            out = []
            for same, n, shared in zip(f["same"], f["n"], f["shared"]):
                seen = np.array([x["df"] for x in shared], np.int64)
                k, m = adaptive_prefix(n, seen, percent)
                if k:
                    out.append((same, m, [x["shingle"] for x in shared[:k]]))
            yield pd.DataFrame(out, columns=["same", "need", "prefix"])
    return run


def _incidence(sets: list[np.ndarray], others: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """0/1 matrices of sets and others over the shingles that both sides have, some columns at a time."""
    def flat(x):
        return np.concatenate(x), np.repeat(np.arange(len(x)), [len(s) for s in x])
    (a, i), (b, j) = flat(sets), flat(others)
    both = np.intersect1d(a, b)
    for k in range(0, len(both), 4096):
        part = both[k:k + 4096]
        pair = []
        for v, row, count in ((a, i, len(sets)), (b, j, len(others))):
            at = np.minimum(np.searchsorted(part, v), len(part) - 1)
            hit = part[at] == v
            m = np.zeros((count, len(part)), np.float32)
            m[row[hit], at[hit]] = 1
            pair.append(m)
        yield pair[0], pair[1]


def _overlaps(sets: list[np.ndarray], others: list[np.ndarray]) -> np.ndarray:
    total = np.zeros((len(sets), len(others)), np.float32)
    for a, b in _incidence(sets, others):
        total += a @ b.T
    return total


def _links(percent: int):
    """Links of one pair of blocks that join documents not yet joined there."""
    def run(f: pd.DataFrame) -> pd.DataFrame:
        mine, other = f[f["left"]], f[~f["left"]]
        if not len(other):
            other = mine
        if not len(mine):
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        shared = _overlaps(list(mine["prefix"]), list(other["prefix"]))
        ok = shared >= np.minimum.outer(mine["need"].to_numpy(), other["need"].to_numpy())
        n, k = mine["n"].to_numpy(), other["n"].to_numpy()
        ok &= 100 * np.minimum.outer(n, k) >= percent * np.maximum.outer(n, k)
        rows, cols = ok.any(1), ok.any(0)
        mine, other, n, k = mine[rows], other[cols], n[rows], k[cols]
        if not len(mine):
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        common = _overlaps(list(mine["shingles"]), list(other["shingles"]))
        ok = ok[np.ix_(rows, cols)] & (100 * common >= percent * (np.add.outer(n, k) - common))
        a, b = mine["same"].to_numpy(), other["same"].to_numpy()
        up: dict[int, int] = {}

        def root(x: int) -> int:
            while up.get(x, x) != x:
                up[x] = x = up.get(up[x], up[x])
            return x

        out = []
        for i, j in zip(*np.nonzero(ok)):
            x, y = root(int(a[i])), root(int(b[j]))
            if x != y:
                up[max(x, y)] = min(x, y)
                out.append((int(a[i]), int(b[j])))
        return pd.DataFrame(out, columns=["a", "b"]).astype("int64")
    return run


def _cluster_links(ready: DataFrame, clusters: DataFrame, percent: int) -> DataFrame:
    """Exact links within clusters, verified in blocks of about BLOCK documents."""
    sizes = clusters.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    rows = (ready.join(clusters.withColumnRenamed("node", "same"), "same").join(sizes, "root")
            .withColumn("block", F.pmod(F.xxhash64("same"), F.col("blocks")).cast("int"))
            .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    rows = rows.select("same", "n", "need", "prefix", "shingles", "root",
                       F.least("block", "with").alias("i"), F.greatest("block", "with").alias("j"),
                       (F.col("block") <= F.col("with")).alias("left"))
    return rows.groupBy("root", "i", "j").applyInPandas(_links(percent), "a long, b long")


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Classes of documents linked by shingle similarity, one row per document.

    Two documents link when ``100 * intersection >= percent * union`` holds for
    their sets of ``size``-word shingles.  Returns doc_id, n_shingles and
    component_id, the least doc_id reachable over links.

    A text with fewer words is one shingle; a null, empty or blank text has no
    shingle and links with nothing.  Repeated rows are kept and share their class.
    A document without an id keeps its row; it never names a class that has
    another id.  Other columns are ignored.  Shingles are compared by 64-bit hashes.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    sketches = cut(docs.mapInArrow(_sketch(size, percent),
                                   "doc_id long, n long, same long, need long, prefix array<long>"))
    lonely = (sketches.select("same", F.explode("prefix").alias("shingle"))
              .groupBy("shingle").agg(F.min("same").alias("same"), F.max("same").alias("other"))
              .where("same = other").groupBy("same").agg(F.count("*").alias("alone")))
    classes = sketches.where("n > 0").groupBy("same").agg(
        F.min("doc_id").alias("first_id"), F.max("n").alias("n"), F.max("need").alias("need"),
        F.max(F.size("prefix")).alias("long"))
    left = cut(classes.join(lonely, "same", "left")
               .where(F.col("long") - F.coalesce("alone", F.lit(0)) >= F.col("need"))
               .select("same", "n", F.col("first_id").alias("doc_id")).where("doc_id is not null"))
    sets = keep_keys(docs, left, "doc_id").select("text").mapInArrow(_full(size), "same long, shingles array<long>")
    full = cut(keep_keys(sets, left, "same").dropDuplicates(["same"]))

    each = full.select("same", F.explode("shingles").alias("shingle"))
    often = each.groupBy("shingle").agg(F.count("*").alias("df")).where("df > 1")
    shared = (each.join(often, "shingle").groupBy("same")
              .agg(F.sort_array(F.collect_list(F.struct("df", "shingle"))).alias("shared")))
    prefixes = cut(shared.join(full.select("same", F.size("shingles").cast("long").alias("n")), "same")
                   .select("same", "n", "shared")
                   .mapInPandas(_prefixes(percent), "same long, need long, prefix array<long>"))
    posts = prefixes.select("same", F.explode("prefix").alias("shingle"))
    hubs = posts.groupBy("shingle").agg(F.min("same").alias("hub"), F.max("same").alias("last")).where("hub < last")
    clusters = components(posts.join(hubs, "shingle").select(F.col("same").alias("a"), F.col("hub").alias("b")))
    ready = prefixes.join(full.withColumn("n", F.size("shingles").cast("long")), "same")
    linked = components(cut(_cluster_links(ready, clusters, percent)))

    least = (linked.join(classes.select(F.col("same").alias("node"), "first_id"), "node")
             .groupBy("root").agg(F.min("first_id").alias("component_id")))
    names = (classes.join(linked.join(least, "root").withColumnRenamed("node", "same"), "same", "left")
             .select("same", F.coalesce("component_id", "first_id").alias("component_id")))
    return (sketches.select("doc_id", "n", "same").join(cut(names), "same", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")))

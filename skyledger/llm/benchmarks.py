"""Finds benchmark passages in documents by spaced-seed hashing.

A spaced seed is a fixed mask over neighbouring words that ignores some of them,
so a replaced word between two others doesn't hide a match.  Hashes of masked
benchmark words are joined to those of the documents.  Around each hit the two
texts are compared word by word; a stretch with enough equal words is a leak.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.llm.words import SYMBOLS, HashIndex, mix, word_hashes

#: Masks of five words each; 1 reads a word, 0 ignores it.
MASKS = ("1101011", "11001101", "1110101")
#: A leak has this many aligned words, or the whole benchmark text if that is shorter.
STRETCH = 15
#: Characters of benchmark text that tasks hold at a time; a larger benchmark is searched in several passes.
BLOCK_CHARS = 50_000_000


def _seeds(words: np.ndarray, mask: str) -> np.ndarray:
    """The masked hash at each position that has a whole mask after it."""
    n = len(words) - len(mask) + 1
    h = np.full(max(n, 0), len(mask), np.uint64)
    for i, c in enumerate(mask):
        if c == "1" and n > 0:
            h = mix(h + words[i:i + n])
    return h


class _Passages:
    """The benchmark texts of one pass, indexed by masked hashes."""

    def __init__(self, texts: list[str]):
        self.words, self.first = word_hashes(pa.array(texts, pa.string()), SYMBOLS)
        item = np.repeat(np.arange(len(texts)), np.diff(self.first))
        self.seeds = []
        for mask in MASKS:
            h = _seeds(self.words, mask)
            inside = np.flatnonzero(item[:len(h)] == item[len(mask) - 1:])
            order = inside[np.argsort(h[inside], kind="stable")]
            self.seeds.append((mask, HashIndex(h[order]), order, item[order]))
        # texts too short for a mask are found by their first word and compared whole
        short = np.flatnonzero((np.diff(self.first) > 0) & (np.diff(self.first) < max(map(len, MASKS))))
        order = short[np.argsort(self.words[self.first[short]], kind="stable")]
        self.seeds.append(("1", HashIndex(self.words[self.first[order]]), self.first[order], order))

    def alignments(self, words: np.ndarray) -> np.ndarray:
        """Distinct (item, shift) rows: word i of the benchmark meets word i + shift of the documents."""
        found = [np.zeros((0, 3), np.int64)]
        for mask, index, at, item in self.seeds:
            hit, place = index.find(_seeds(words, mask) if mask != "1" else words)
            count = np.searchsorted(index.hashes, index.hashes[place], "right") - place
            each = np.repeat(place - np.cumsum(count) + count, count) + np.arange(count.sum())
            found.append(np.stack([item[each], np.repeat(hit, count) - at[each], np.repeat(hit, count)], 1))
        return np.concatenate(found)


def _leaks(texts: pa.Array, passages: _Passages, percent: int) -> list[dict[int, int]]:
    """For each text, the benchmark texts that it holds a part of, with the number of equal words."""
    words, first = word_hashes(texts, SYMBOLS)
    out: list[dict[int, int]] = [{} for _ in range(len(texts))]
    rows = passages.alignments(words)
    doc = np.searchsorted(first, rows[:, 2], "right") - 1
    for d, item, shift in np.unique(np.column_stack([doc, rows[:, :2]]), axis=0).tolist():
        a = max(passages.first[item], first[d] - shift)
        z = min(passages.first[item + 1], first[d + 1] - shift)
        need = min(STRETCH, passages.first[item + 1] - passages.first[item])
        if z - a < need:
            continue
        same = np.concatenate([[0], np.cumsum(passages.words[a:z] == words[a + shift:z + shift])])
        if 100 * (same[need:] - same[:-need]).max() >= percent * need:
            out[d][item] = max(out[d].get(item, 0), int(same[-1]))
    return out


def _search(ids: list[int], texts: list[str], percent: int):
    def run(batches):
        passages = _Passages(texts)
        for b in batches:
            found = _leaks(b.column(b.num_columns - 2).cast(pa.string()), passages, percent)
            old = b.column(b.num_columns - 1).to_pylist()
            items = [(o or []) + [{"item_id": ids[i], "words": n} for i, n in sorted(x.items())] for o, x in zip(old, found)]
            yield pa.RecordBatch.from_arrays([*b.columns[:-1], pa.array(items, b.schema.types[-1])], b.schema.names)
    return run


def mark_leaks(docs: DataFrame, benchmark: DataFrame, percent: int = 80, text_col: str = "text", leaks_col: str = "leaks") -> DataFrame:
    """``docs`` with a column that lists the benchmark texts found in each text, as (item_id, words).

    A text leaks a benchmark text if, with the two aligned at a shared seed, some
    STRETCH successive words are equal to ``percent``; shorter benchmark texts
    count whole.  Case of A-Z and punctuation don't matter.  Texts that are null
    or have no word leak nothing, nor do such benchmark rows; an empty benchmark
    gives empty lists.  Each pass over the documents holds BLOCK_CHARS of the
    benchmark; nothing is shuffled.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).where("text is not null")
    passes = 1 + int((items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS)
    others = [c for c in docs.columns if c not in (text_col, leaks_col)]
    out = docs.select(*others, F.col(text_col).cast("string"), F.array().cast("array<struct<item_id:long,words:long>>").alias(leaks_col))
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == k).orderBy("item_id", "text").collect()
        out = out.mapInArrow(_search([r.item_id for r in part], [r.text for r in part], percent), StructType(out.schema.fields))
    return out.select(*[c for c in docs.columns if c != leaks_col], leaks_col)

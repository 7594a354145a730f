"""Groups the spelling variants of a corpus's words with a bit-sliced position index.

Two words are near when one inserted, deleted or replaced letter tells them apart.
For a block of the vocabulary the index holds, for each position and letter, the set
of words that have the letter there, as one bit a word.  A query walks through its
letters once and keeps three such sets: words equal so far, words with one letter
replaced, and words with one letter more, which are read one position further on.
A step is a few operations on whole machine words, for all queries of a block at once.

Blocks hold words that can be near.  The shorter word of a near pair is cut into three
parts, and the difference lies in one of them, so the words agree in all that stands
before and after that part.  Each word is dealt out under these six keys (three for
each length that its partner may have).
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.session import cut

WORD = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

#: Small groups share a block of about this many words, fewer if the words are so long that they have more letters than this.
BLOCK = 1024
LETTERS = 4_000_000

#: The number of parts that the shorter word of a pair is cut into.
PARTS = 3


def _count(batches):
    """The words of some texts and how often each occurs, a part of the table at a time."""
    for batch in batches:
        found = Counter()
        for text in batch.column(0):
            found.update(WORD.findall(text.as_py() or ""))
            if len(found) > 500_000:
                yield _counts(found)
                found = Counter()
        yield _counts(found)


def _counts(found: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([w.translate(LOWER) for w in found], pa.string()), pa.array(found.values(), pa.int64())],
                                      names=["word", "n"])


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(word, n): how often each word occurs in all texts; only A-Z count as a-z.

    Words are the longest runs of the letters A-Z, a-z and U+00C0 to U+00FF.  A null text has none.
    """
    return (docs.select(text_col).mapInArrow(_count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def near_pairs(asked: np.ndarray, words: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places (a, b) of near words: ``asked[a]`` has ``size`` letters, ``words[b]`` as many or one more."""
    spell = lambda some: np.array(some, f"U{size + 1}").view(np.uint32).reshape(len(some), size + 1)
    queries, letters = spell(asked), spell(words)
    width = -(-len(words) // 64) * 8

    def bits(flags: np.ndarray) -> np.ndarray:
        packed = np.packbits(flags, axis=1)
        return np.pad(packed, [(0, 0), (0, width - packed.shape[1])]).view(np.uint64)

    def having(place: int) -> tuple[np.ndarray, np.ndarray]:
        """The letters of the words at a place, and for each the set of words that have it; last, an empty set."""
        known = np.unique(letters[:, place])
        return known, np.vstack([bits(letters[:, place] == known[:, None]), np.zeros((1, width // 8), np.uint64)])

    def matching(index: tuple, wanted: np.ndarray) -> np.ndarray:
        known, sets = index
        at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
        return sets[np.where(known[at] == wanted, at, len(known))]

    equal = np.full((len(asked), width // 8), ~np.uint64(0))
    other, more = np.zeros_like(equal), np.zeros_like(equal)
    here = having(0)
    for place in range(size):
        wanted, after = queries[:, place], having(place + 1)
        same = matching(here, wanted)
        more = (more | equal) & matching(after, wanted)
        other = (other & same) | equal
        equal = equal & same
        here = after
    longer = letters[:, size] != 0
    found = (other & ~equal & bits(~longer[None])) | ((more | equal) & bits(longer[None]))
    return np.nonzero(np.unpackbits(found.view(np.uint8), axis=1, count=len(words)))


def _whole_groups(batches):
    """The rows of a sorted partition, cut only where the key changes."""
    rest = None
    for rows in batches:
        rows = rows if rest is None else pd.concat([rest, rows], ignore_index=True)
        last = (rows.key == rows.key.iloc[-1]).to_numpy() if len(rows) else np.zeros(0, bool)
        rest = rows[last]
        yield rows[~last]
    if rest is not None:
        yield rest


def _near(batches):
    """The near pairs of each block of a partition that is sorted by size and key."""
    for groups in _whole_groups(batches):
        for size, rows in groups.groupby("size"):
            limit = max(1, min(BLOCK, LETTERS // size))
            starts = np.flatnonzero((rows.key != rows.key.shift()).to_numpy())
            block = np.repeat(starts // limit, np.diff(starts, append=len(rows)))
            for _, some in rows.groupby(block):
                yield from _pairs_of(some.drop_duplicates("word"), int(size), limit)


def _pairs_of(rows: pd.DataFrame, size: int, limit: int):
    """The near pairs of a block; one with a large group is compared piece by piece."""
    asked = rows[rows.word.str.len() == size]
    for i in range(0, len(asked), 2 * limit):
        for j in range(0, len(rows), 2 * limit):
            mine, others = asked.iloc[i:i + 2 * limit], rows.iloc[j:j + 2 * limit]
            a, b = near_pairs(mine.word.to_numpy(), others.word.to_numpy(), size)
            yield pd.DataFrame({"word": mine.word.to_numpy()[a], "n": mine.n.to_numpy()[a],
                                "near": others.word.to_numpy()[b], "near_n": others.n.to_numpy()[b]})


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n): each word of ``words`` (word, n) with each word near to it."""
    keys = []
    for fewer in (0, 1):
        size = F.length("word") - fewer
        for part in range(PARTS):
            before, after = F.floor(size * part / PARTS), size - F.floor(size * (part + 1) / PARTS)
            ends = [F.substring("word", F.lit(1), before.cast("int")), F.right("word", after.cast("int"))]
            keys.append(F.struct(size.alias("size"), F.concat_ws(" ", size, F.lit(part), *ends).alias("key")))
    dealt = (words.select("word", "n", F.explode(F.array(*keys)).alias("at")).where("at.size > 0")
             .select("at.size", "at.key", "word", "n"))
    pairs = dealt.repartition("key").sortWithinPartitions("size", "key").mapInPandas(_near, "word string, n long, near string, near_n long")
    back = pairs.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.unionByName(back).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for (word, form): the last word reached from each by following forms.

    Each round doubles the steps taken, so a chain of k forms takes log k rounds.
    """
    now = cut(forms.select("word", F.col("form").alias("root")))
    while True:
        further = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        now = cut(now.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if now.where("moved").isEmpty():
            return now.drop("moved")
        now = now.drop("moved")


def group_spellings(counts: DataFrame, letters: int = 5, times: int = 3, factor: int = 2) -> DataFrame:
    """Each word's more usual form and the root that its forms lead to.

    ``counts`` has one row a word (word, n), as from ``count_words``.  Words of fewer
    than ``letters`` letters or ``times`` occurrences are left out.  A word's form is the
    near word that occurs most, if that is at least ``factor`` times as often as the word
    itself; of equally frequent ones the first by code points.  ``n_near`` counts the
    near words and ``form_n`` is the form's n.  ``root`` is the word itself if it has no
    form.  Null words and counts are left out, and an empty table gives an empty one.
    ``factor`` must be above 1, or forms could lead in a circle.
    """
    words = cut(counts.select("word", "n").where((F.length("word") >= max(letters, 1)) & (F.col("n") >= times)))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = cut(near_words(words).groupBy("word", "n").agg(F.count("*").alias("n_near"), best))
    forms = near.where(-F.col("best.less") >= factor * F.col("n")).select("word", F.col("best.near").alias("form"), (-F.col("best.less")).alias("form_n"))
    forms = cut(forms)
    return (words.join(near.select("word", "n_near"), "word", "left").join(forms, "word", "left").join(_roots(forms), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n"))

"""Language identification by rank-order n-gram profiles.

A profile lists a language's most frequent runs of one to three characters, most
frequent first.  A document gets the same list, and each profile's distance is
the sum of the places by which its n-grams are out of order.  The nearest
profile names the language.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: N-grams of a profile, and of a document's list.
PROFILE = 300
#: Returned for texts without a letter.
UNKNOWN = "und"


def text_grams(text: str, letters: dict[int, bool]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct 1- to 3-grams of a text and their counts.

    Letters count in lower case; whatever lies between two words is one space.
    An n-gram is packed into one integer, 21 bits a character.  ``letters``
    remembers which characters are letters.
    """
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    flags = np.zeros(int(codes.max()) + 1 if len(codes) else 0, bool)
    flags[codes] = True
    for c in np.flatnonzero(flags).tolist():
        if c not in letters:
            letters[c] = chr(c).isalpha()
        flags[c] = letters[c]
    c = np.concatenate([[0], np.where(flags[codes], codes, 0), [0]]).astype(np.int64)
    c = c[np.concatenate([[True], (c[1:] > 0) | (c[:-1] > 0)])]
    two = (c[:-1] << 21) | c[1:]
    grams = np.sort(np.concatenate([c[c > 0], two, (two[:-1] << 21) | c[2:]])) if len(c) > 1 else c[:0]
    starts = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]])) if len(grams) else grams
    return grams[starts], np.diff(starts, append=len(grams))


def _counts(frames):
    """Partial n-gram counts by language."""
    letters: dict[int, bool] = {}
    for f in frames:
        for lang, texts in f.groupby("lang")["text"]:
            held, size = [], 0
            for k, text in enumerate(texts, 1):
                held.append(text_grams(text, letters))
                size += len(held[-1][0])
                if size > 2_000_000 or k == len(texts):
                    grams, at = np.unique(np.concatenate([g for g, _ in held]), return_inverse=True)
                    n = np.bincount(at, np.concatenate([c for _, c in held]), len(grams)).astype(np.int64)
                    yield pd.DataFrame({"lang": lang, "gram": grams, "n": n})
                    held, size = [], 0


def learn_profiles(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, list[int]]:
    """Each language's profile, from every row that has a text and a language.

    Counting is spread over all tasks; only the finished profiles, PROFILE
    numbers a language, come to the driver.  N-grams of equal count are in
    character order.
    """
    rows = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    counts = (rows.mapInPandas(_counts, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    profiles: dict[str, list[int]] = {}
    for r in counts.withColumn("place", place).where(F.col("place") <= PROFILE).orderBy("lang", "place").toLocalIterator():
        profiles.setdefault(r.lang, []).append(r.gram)
    return profiles


def _predict(profiles: dict[str, list[int]]):
    langs = sorted(profiles)
    known = np.unique(np.concatenate([np.array(profiles[x]) for x in langs])) if langs else np.zeros(0, np.int64)
    places = np.full((len(known) + 1, len(langs)), -1)
    for k, lang in enumerate(langs):
        places[np.searchsorted(known, profiles[lang]), k] = np.arange(len(profiles[lang]))

    def one(text: str | None, letters: dict[int, bool]) -> tuple[str, float]:
        if not text or not langs:
            return UNKNOWN, 0.0
        grams, n = text_grams(text, letters)
        if not len(grams) or not grams.max():
            return UNKNOWN, 0.0
        top = grams[np.argsort(-n, kind="stable")[:PROFILE]]
        at = np.searchsorted(known, top)
        at[known[np.minimum(at, len(known) - 1)] != top] = len(known)
        there = places[at]
        out = np.where(there < 0, PROFILE, np.abs(there - np.arange(len(top))[:, None])).sum(0)
        best = int(out.argmin())
        return langs[best], 1 - float(out[best]) / (PROFILE * len(top))

    def run(batches):
        letters: dict[int, bool] = {}
        for b in batches:
            found = [one(t, letters) for t in b.column(b.num_columns - 1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*b.columns[:-1], pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())],
                [*b.schema.names[:-1], "lang_pred", "score"])
    return run


def predict_languages(docs: DataFrame, profiles: dict[str, list[int]], keep: list[str], text_col: str = "text") -> DataFrame:
    """The ``keep`` columns with lang_pred and score (0 to 1, 1 for a text in the profile's exact order).

    A text that is null or has no letter gets ``und`` and 0, as does every text
    when there are no profiles.  Of equally near languages the first by name wins.
    """
    rows = docs.select(*keep, F.col(text_col).cast("string").alias("text to tell the language of"))
    kept = StructType(rows.schema.fields[:-1])
    return rows.mapInArrow(_predict(profiles), kept.add("lang_pred", "string").add("score", "double"))

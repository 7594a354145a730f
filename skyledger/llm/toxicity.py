"""Toxicity by a classifier chain of linear models.

The chain predicts one category after another.  Each model sees which words a
text holds and the probabilities of the categories before its own.  In training
those are out-of-fold: a row's earlier probabilities come from models that did
not see the row, as they will for new texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.words import SYMBOLS, HashIndex, word_hashes

#: Labelled rows that the models are fitted on, at most about.
SAMPLE = 12_000
#: Words that a model looks at.
WORDS = 600
FOLDS = 3


def _distinct_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row, word) of each distinct word of each text."""
    words, first = word_hashes(texts, SYMBOLS)
    rows = np.repeat(np.arange(len(texts)), np.diff(first))
    order = np.lexsort((words, rows))
    rows, words = rows[order], words[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (words[1:] != words[:-1])
    return rows[new], words[new]


def _features(batches):
    for b in batches:
        rows, words = _distinct_words(b.column(0))
        ends = np.searchsorted(rows, np.arange(b.num_rows + 1)).astype(np.int32)
        yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(ends), pa.array(words.view(np.int64))), *b.columns[1:]],
                                         ["words", *b.schema.names[1:]])


def _fit(x: np.ndarray, y: np.ndarray, rounds: int = 30, ridge: float = 0.1) -> np.ndarray:
    """Logistic regression with a ridge penalty, by Newton steps; the last weight is the intercept."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w, penalty = np.zeros(x.shape[1]), np.full(x.shape[1], ridge)
    penalty[-1] = 1e-6
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(penalty), x.T @ (p - y) + penalty * w)
        w -= step
        if np.abs(step).max() < 1e-4:
            break
    return w


def _chance(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ w[:-1] + w[-1], -30, 30)))


def _telling_words(rows: np.ndarray, words: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The words whose presence differs most between the two classes (chi-square), in five texts at least."""
    known, at = np.unique(words, return_inverse=True)
    n, hits = np.bincount(at), np.bincount(at, y[rows])
    share = y.mean()
    value = np.where(n >= 5, (hits - n * share) ** 2 / (n * share * (1 - share) + 1e-9), -1)
    best = np.argsort(-value, kind="stable")[:WORDS]
    return np.sort(known[best[value[best] > 0]])


def fit_chain(docs: DataFrame, labels: DataFrame, categories: list[str], text_col: str = "text", id_col: str = "doc_id",
              sample: int = SAMPLE) -> list[tuple[str, np.ndarray, np.ndarray]]:
    """One (category, words, weights) model per 0/1 column in ``categories``, in that order.

    About ``sample`` labelled rows, drawn by a hash of their id, are fitted on;
    all of them when there are fewer.  Rows with a null label are left out.
    """
    labels = labels.select(F.col(id_col).alias("id"), *[F.col(c).cast("double") for c in categories]).dropna()
    total = labels.count()
    if total > sample:
        labels = labels.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(1e6 * sample / total))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(labels), "id")
    schema = "words array<long>, id string, " + ", ".join(f"`{c}` double" for c in categories)
    got = rows.select("text", F.col("id").cast("string").alias("id"), *categories).mapInArrow(_features, schema).toArrow()
    got = got.sort_by("id")
    held = got.column("words").combine_chunks()
    word = held.flatten().to_numpy().view(np.uint64)
    row = np.repeat(np.arange(len(held)), np.diff(held.offsets.to_numpy()))
    fold, before, models = np.arange(len(held)) % FOLDS, np.zeros((len(held), 0)), []
    for c in categories:
        y = got.column(c).to_numpy()
        if len(set(y)) < 2:  # nothing to tell apart: always the one label seen, or 0
            models.append((c, np.zeros(0, np.uint64), np.append(np.zeros(before.shape[1]), 30 if y.any() else -30)))
            before = np.hstack([before, np.full((len(held), 1), float(y.any()))])
            continue
        chosen = _telling_words(row, word, y)
        at, place = HashIndex(chosen).find(word)
        x = np.zeros((len(held), len(chosen)))
        x[row[at], place] = 1
        x = np.hstack([x, before])
        out = np.zeros(len(held))
        for k in range(FOLDS):
            out[fold == k] = _chance(x[fold == k], _fit(x[fold != k], y[fold != k]))
        models.append((c, chosen, _fit(x, y)))
        before = np.hstack([before, out[:, None]])
    return models


def _predict(models):
    def run(batches):
        indexes = [HashIndex(words) for _, words, _ in models]
        for b in batches:
            rows, words = _distinct_words(b.column(1))
            before: list[np.ndarray] = []
            for (_, chosen, w), index in zip(models, indexes):
                at, place = index.find(words)
                z = w[-1] + np.bincount(rows[at], w[place], b.num_rows)
                for p, v in zip(before, w[len(chosen):-1]):
                    z += p * v
                before.append(1 / (1 + np.exp(-np.clip(z, -30, 30))))
            yield pa.RecordBatch.from_arrays([b.column(0), *map(pa.array, before)], ["doc_id", *(f"p_{c}" for c, _, _ in models)])
    return run


def predict_chain(docs: DataFrame, models, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and each category's probability, p_<category>, for every whole text.

    A null or empty text holds no words and gets the models' base rates.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(_predict(models), "doc_id long, " + ", ".join(f"`p_{c}` double" for c, _, _ in models))

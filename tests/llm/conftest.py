"""Small tables for the text operators; every text in them is made up for the tests."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, same string, root long, key long"


def sentence(seed: int, words: int = 40) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choice("bdfklmnprst") + r.choice("aeiou") for _ in range(r.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="session")
def make(spark):
    """Documents from (doc_id, text) pairs, with columns whose names the operators use themselves."""
    def of(rows):
        return spark.createDataFrame([(i, t, "en", "x", 1, 2) for i, t in rows], SCHEMA)
    return of


@pytest.fixture(scope="session")
def odd(make):
    """Null, empty, blank and long texts, a repeated row and ids beyond 2**53."""
    long = sentence(1, 30_000)
    return make([(1, None), (2, ""), (3, " \t\n "), (4, "Hello"), (4, "Hello"), (5, "hello"), (6, long), (7, long + " end"),
                 (2**60 + 1, "Übergrößenträger ²³ 🎉 a\u0301\n\n"), (None, "Hello"), (8, "?!")])

import random
import re
from collections import Counter

import pytest

from skyledger.llm import spellings
from skyledger.llm.spellings import count_words, group_spellings


def near(a, b):
    """Whether one inserted, deleted or replaced letter tells the words apart."""
    a, b = sorted((a, b), key=len)
    if a == b or len(b) - len(a) > 1:
        return False
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[k + 1:] == b[k + 1:] if len(a) == len(b) else a[k:] == b[k + 1:]


def grouped(counts, letters=5, times=3):
    """Every word compared with every other."""
    counts = {w: n for w, n in counts.items() if w and n and len(w) >= letters and n >= times}
    form, others = {}, {}
    for w, n in counts.items():
        found = sorted((-m, v) for v, m in counts.items() if near(w, v))
        others[w] = len(found)
        form[w] = found[0][1] if found and -found[0][0] >= 2 * n else None
    root = lambda w: root(form[w]) if form[w] else w
    return sorted((w, form[w], root(w), n, others[w], counts.get(form[w])) for w, n in counts.items())


@pytest.mark.parametrize("block", [1024, 5])
def test_equals_comparing_all_words(spark, monkeypatch, block):
    """Few letters make dense neighbourhoods; small blocks cut groups of one key into pieces."""
    monkeypatch.setattr(spellings, "BLOCK", block)
    r = random.Random(1)
    counts = {"".join(r.choice("abé") for _ in range(r.randint(4, 9))): r.choice([2, 3, 4, 6, 8, 50, 999]) for _ in range(500)}
    counts |= {"x" * 3000: 9, "x" * 2999 + "y": 20, "x" * 3001: 3}
    table = spark.createDataFrame([*counts.items(), (None, 5), ("empty", None)], "word string, n long")
    assert sorted(map(tuple, group_spellings(table).collect())) == grouped(counts)


def test_short_words_when_asked_for(spark):
    counts = {w: n for n, w in enumerate("a b ab abc bc c abcd é".split(), 1)}
    got = group_spellings(spark.createDataFrame(list(counts.items()), "word string, n long"), letters=1, times=1)
    assert sorted(map(tuple, got.collect())) == grouped(counts, 1, 1)


def test_counted_words(make, odd):
    docs = odd.unionByName(make([(20, "Été ÉTÉ étÉ-x1y_zĀa × ß" * 3)]))
    lower = lambda w: re.sub("[A-Z]", lambda m: m[0].lower(), w)
    want = Counter(lower(w) for r in docs.collect() for w in re.findall("[A-Za-zÀ-ÿ]+", r.text or ""))
    assert dict(map(tuple, count_words(docs).collect())) == want


def test_no_words(make):
    assert group_spellings(count_words(make([]))).count() == 0

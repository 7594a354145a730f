import random
import re

import pytest

from skyledger.llm import similar
from skyledger.llm.graph import components
from tests.llm.conftest import sentence


def families(rows, size, percent):
    """Every pair compared, for tables small enough."""
    sets = []
    for _, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        k = min(size, len(w))
        sets.append({tuple(w[i:i + k]) for i in range(len(w) - k + 1)} if w else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = {}
    for (i, _), g in zip(rows, group):
        if i is not None:
            least[g] = min(i, least.get(g, i))
    return sorted(((i, len(s), least.get(g)) for (i, _), s, g in zip(rows, sets, group)), key=str)


def test_odd_rows(odd):
    rows = [(r.doc_id, r.text) for r in odd.collect()]
    assert sorted(map(tuple, similar.similar_documents(odd, 4, 85).collect()), key=str) == families(rows, 4, 85)


def test_empty_table(make):
    assert similar.similar_documents(make([])).count() == 0


@pytest.mark.parametrize("block", [1000, 7])
def test_chains_of_near_copies(make, monkeypatch, block):
    """Copies of copies drift apart, so links form chains; small blocks cut each cluster into many."""
    monkeypatch.setattr(similar, "BLOCK", block)
    r, rows = random.Random(3), []
    for family in range(6):
        words = sentence(family, 120).split()
        for _ in range(12):
            words[r.randrange(120)] = sentence(r.random(), 1)
            rows.append((r.randrange(10**9), " ".join(words)))
    got = sorted(map(tuple, similar.similar_documents(make(rows), 4, 85).collect()), key=str)
    assert got == families(rows, 4, 85)


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(1, i) for i in range(2, 40)] + [(7, 7), (3, None)]
    found = dict(map(tuple, components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {i: 100 for i in range(100, 161)} | {i: 1 for i in range(1, 40)}

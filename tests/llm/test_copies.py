import hashlib
import re
from collections import defaultdict

import numpy as np

from skyledger.llm.seen import build_index, build_levels, exact_copies, find_slots, look_up, text_digests
from tests.llm.conftest import sentence


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_odd_rows(odd):
    rows = [(r.doc_id, r.text) for r in odd.collect()]
    groups = defaultdict(list)
    for i, t in rows:
        groups[lowered(t)].append(i)
    want = []
    for i, t in rows:
        ids = groups[lowered(t)]
        keep = max((x for x in ids if x is not None), default=None)
        want.append((i, keep, len(ids), i == keep, hashlib.sha256(lowered(t).encode()).hexdigest()))
    assert sorted(map(tuple, exact_copies(odd).collect()), key=str) == sorted(want, key=str)


def test_empty_table(make):
    assert exact_copies(make([])).count() == 0


def test_each_digest_has_its_own_slot():
    keys = np.frombuffer(b"".join(hashlib.sha256(bytes([i % 256, i // 256])).digest() for i in range(5000)), np.uint64).reshape(-1, 4)
    assert sorted(find_slots(keys, build_levels(keys))) == list(range(5000))


def test_unknown_digests_are_not_members(make):
    known = text_digests(make([(i, sentence(i)) for i in range(200)])).selectExpr("digest", "doc_id as winner", "2L as copies")
    index, shards = build_index(known)
    found = look_up(text_digests(make([(i + 1000, sentence(i)) for i in range(150, 300)])), index, shards).collect()
    assert {r.doc_id: r.winner for r in found} == {i + 1000: i if i < 200 else None for i in range(150, 300)}

"""All conversations are made up for the tests."""

import hashlib
import heapq
import random
import re

from skyledger.llm.turns import cheapest_edits, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, cost long, key string"


def cheapest(turns):
    """(cost, edits) by taking the least of all open paths, each one a full (cost, edits) pair."""
    follow = {"": "su", "s": "u", "u": "a", "a": "u"}
    heap, done = [(0, "", 0, "")], set()
    while True:
        cost, edits, at, last = heapq.heappop(heap)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(turns) and last in ("", "a"):
            return cost, edits
        new = follow[last][-1]
        heapq.heappush(heap, (cost + 2, edits + "I", at, new))
        if at < len(turns):
            turn = turns[at]
            heapq.heappush(heap, (cost + 3, edits + "D", at + 1, last))
            if turn != "-":
                extra = turn in "SUA!"
                heapq.heappush(heap, (cost + 2 + extra, edits + "R", at + 1, new))
                if turn.lower() in follow[last]:
                    heapq.heappush(heap, (cost + extra, edits + "K", at + 1, turn.lower()))


def test_search_equals_a_best_first_search():
    r = random.Random(2)
    for size in [*range(7)] * 60 + [25, 40, 60, 100]:
        turns = "".join(r.choice("uaua" + "suaSUA-?!") for _ in range(size))
        assert cheapest_edits(turns) == cheapest(turns), turns


def test_a_very_long_conversation():
    turns = "uaUa-uua?" * 3000
    cost, edits = cheapest_edits(turns)
    assert len(edits.replace("I", "")) == len(turns) and cost > 0


def repaired(rows):
    """One conversation repaired by following the edits turn by turn."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda q: (q[0] is not None, q[0] or 0, q[1], q[2]))
    seen, letters, faults = set(), "", {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in rows:
        visible = re.findall(r"[^\x20\x09-\x0D]", text)
        fault = "blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        letter = role[:1] if role[:1] and role[:1] in "sua" else "?"
        letters += "-" if fault in ("blank", "duplicate") else letter if not fault else "!" if letter == "?" else letter.upper()
    cost, edits = cheapest(letters)
    out, left = [], list(rows)
    for edit in edits:
        role = "user" if not out or out[-1][0][0] in "sa" else "assistant"
        if edit == "I":
            out.append((role, ""))
        else:
            _, own, text = left.pop(0)
            if edit != "D":
                out.append((own if edit == "K" else role, text))
    times = {t for t, _, _ in rows if t is not None}
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (max(times) - min(times) + 1 - len(times) if times else 0, *faults.values(), illegal, cost, edits,
            hashlib.sha256("\n".join(f"{r}:{x}" for r, x in out).encode()).hexdigest())


def test_conversations_equal_the_plain_repair(spark):
    r = random.Random(4)
    texts = ["Yes.", "Why?\n", "Go on", " \t\n", "", None, "Été !", "no.\x0b", "a "]
    chats = {i: [(r.choice([None, *range(9)]), r.choice(["system", "user", "user", "assistant", "assistant", "tool", None, ""]), r.choice(texts))
                 for _ in range(r.randrange(1, 9))] for i in [None, *range(150)]}
    rows = [(i, *turn, 7, "k") for i, chat in chats.items() for turn in chat]
    r.shuffle(rows)
    table = spark.createDataFrame(rows, SCHEMA)
    ids = spark.createDataFrame([(1,), (1,), (999,)], "conv_id long")
    got = {row[0]: tuple(row)[1:] for row in repair_conversations(table, ids).collect()}
    assert got.pop(999) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert got == {i: repaired(chat) for i, chat in chats.items()}


def test_no_conversations(spark):
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0

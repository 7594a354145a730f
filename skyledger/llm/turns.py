"""Repairs the turn structure of conversations by iterative-deepening A*.

A sound conversation is an optional system turn and then user and assistant in
turn, ending with the assistant; an empty one is sound too.  Faulty ones are mended
by the cheapest edits of whole turns: D(elete), I(nsert), K(eep) and R(ename the
role).  Blank and repeated turns have to go.

The search for the edits sees a conversation as a short string, one letter for each
turn.  It goes depth first, in the alphabetical order of the edits, and gives up
where the cost so far and the least cost still to come exceed the bound; then the
bound grows.  A table remembers for each failed state how much the rest must cost at
least, over all bounds.  So the first path found costs least and is the first in
alphabetical order.
"""

from __future__ import annotations

import hashlib
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.session import cut

_SPACE = " \t\n\x0b\x0c\r"
DELETE, INSERT, RENAME, TRUNCATED = 3, 2, 2, 1

#: The last role so far (nothing, system, user, assistant), and the roles that may follow it.
_NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
_ROLES = {"u": "user", "a": "assistant"}

#: Long conversations are first searched from their end in steps of so many turns.  This fills the
#: table with exact costs, so that the time grows with the length and not with its square.
STEP = 16

#: A task keeps the edits of at most so many different conversations.
REMEMBERED = 20_000


def _edits(turns: str, at: int, last: str):
    """(edit, cost, next place, next role) in alphabetical order.

    A turn is written as the initial of its role, in upper case if it is cut short,
    as ``-`` if it must go, and as ``?`` or ``!`` (cut short) if its role is another.
    """
    role = _NEXT[last][-1]
    turn = turns[at:at + 1]
    if turn:
        yield "D", DELETE, at + 1, last
    yield "I", INSERT, at, role
    if turn and turn != "-":
        extra = TRUNCATED if turn in "SUA!" else 0
        if turn.lower() in _NEXT[last]:
            yield "K", extra, at + 1, turn.lower()
        yield "R", RENAME + extra, at + 1, role


def _least(turns: str) -> list[int]:
    """What the turns from each place on cost at least, whatever stands before them."""
    out = [0]
    for turn in reversed(turns):
        out.append(out[-1] + {"-": DELETE, "?": RENAME, "!": min(DELETE, RENAME + TRUNCATED)}.get(turn, TRUNCATED if turn.isupper() else 0))
    return out[::-1]


def _search(turns: str, start: int, role: str, bound: int, rest: list[int], failed: dict, settled: set) -> str | None:
    """The first path from a state to a sound end, or to a settled state, within the bound; failures go into the table."""
    floor = lambda at, last: failed.get((at, last), rest[at])
    path = [[start, role, bound, "", _edits(turns, start, role), []]]
    while path:
        at, last, left, _, edits, tried = path[-1]
        if at == len(turns) and last in ("", "a") or (at, last) in settled:
            return "".join(step[3] for step in path)
        for edit, cost, to, new in edits:
            tried.append((cost, to, new))
            if cost + floor(to, new) <= left:
                path.append([to, new, left - cost, edit, _edits(turns, to, new), []])
                break
        else:
            failed[at, last] = min(cost + floor(to, new) for cost, to, new in tried)
            path.pop()
    return None


def cheapest_edits(turns: str) -> tuple[int, str]:
    """(cost, edits) of the cheapest repair; of several, the first in alphabetical order."""
    least = _least(turns)
    rest, failed = list(least), {}

    def deepen(at: int, last: str, settled: set) -> tuple[int, str]:
        found = None
        while found is None:
            bound = failed.get((at, last), rest[at])
            found = _search(turns, at, last, bound, rest, failed, settled)
        return bound, found

    later = set()
    for at in range(len(turns) - STEP, 0, -STEP):
        for last in _NEXT:
            failed[at, last], _ = deepen(at, last, later)
        settled = min(failed[at, last] for last in _NEXT)
        for i in range(max(at - STEP, 0), at):
            rest[i] = least[i] - least[at] + settled
        later = {(at, last) for last in _NEXT}
    return deepen(0, "", set())


_COUNTS = ["blank", "duplicate", "truncated", "illegal", "cost"]


def _audit(batches):
    """One row for each conversation of a sorted partition: its faults, and the cost and edits of its repair."""
    rows = (row for batch in batches for row in batch.itertuples(index=False, name=None))
    out, known = [], {}
    for key, turns in groupby(rows, key=lambda row: row[0]):
        seen, letters, initials, faults = set(), [], [], [0, 0, 0]
        for _, role, digest, end in turns:
            fault = 0 if not end else 1 if digest in seen else 2 if end not in ".!?" else None
            seen.add(digest)
            if fault is not None:
                faults[fault] += 1
            initials.append(role)
            letter = role if role and role in "sua" else "?"
            letters.append("-" if fault in (0, 1) else letter if fault is None else "!" if letter == "?" else letter.upper())
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        text = "".join(letters)
        if text not in known:
            # Most conversations are short and look alike to the search.
            known = known if len(known) < REMEMBERED else {}
            known[text] = cheapest_edits(text)
        out.append((key, *faults, illegal, *known[text]))
        if len(out) == 10_000:
            yield pd.DataFrame(out, columns=["key", *_COUNTS, "audit"])
            out = []
    yield pd.DataFrame(out, columns=["key", *_COUNTS, "audit"])


def _mended(rows):
    """(role, text) of each turn of the mended conversation; the first row holds the edits, the others the turns."""
    edits, last = iter(next(rows)[2]), ""
    for _, _, _, role, text in rows:
        for edit in edits:
            if edit != "I":
                break
            last = _NEXT[last][-1]
            yield _ROLES[last], ""
        if edit == "R":
            last = _NEXT[last][-1]
            yield _ROLES[last], text
        elif edit == "K":
            last = role[0]
            yield role, text
    for _ in edits:
        last = _NEXT[last][-1]
        yield _ROLES[last], ""


def _digest(batches):
    """The SHA-256 of each mended conversation of a sorted partition, one turn in memory at a time."""
    rows = (row for batch in batches for row in batch.itertuples(index=False, name=None))
    out = []
    for key, turns in groupby(rows, key=lambda row: row[0]):
        digest, between = hashlib.sha256(), b""
        for role, text in _mended(turns):
            digest.update(between + f"{role}:{text}".encode())
            between = b"\n"
        out.append((key, digest.hexdigest()))
        if len(out) == 10_000:
            yield pd.DataFrame(out, columns=["key", "repaired_sha256"])
            out = []
    yield pd.DataFrame(out, columns=["key", "repaired_sha256"])


def repair_conversations(rows: DataFrame, ids: DataFrame | None = None, id_col: str = "conv_id") -> DataFrame:
    """The faults of each conversation and its cheapest repair.

    ``rows`` has one turn a row: the id, ``turn``, ``role`` and ``text``.  Turns are in
    the order of ``turn``, nulls first; equal ones in that of role and text.  ``ids``
    names conversations to report although they may have no rows; their counts are 0.

    A turn is blank without a visible character (a null text is blank), else duplicate
    if the conversation has the same role and text before it, else truncated if its last
    visible character is not one of ``.!?``.  ``gaps`` counts missing turn numbers
    and ``illegal`` the neighbours whose roles may not follow each other.  ``cost`` and
    ``audit`` are those of the cheapest edits, ``repaired_sha256`` is that of the mended
    turns, written as ``role:text`` lines.  A null id counts as an id, and a null role as
    an empty one.  Other columns play no part, whatever their names.

    A conversation is searched as one short string, and its text is hashed as it
    streams by, so a very long one needs a few bytes of memory for each turn.
    """
    key = F.to_json(F.struct(F.col(id_col).alias("id"))).alias("key")
    turns = rows.select(key, "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    named = rows.select(id_col, "turn")
    if ids is not None:
        named = named.unionByName(ids.select(id_col), allowMissingColumns=True)
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    named = named.groupBy(id_col).agg(F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps")).withColumn("key", key)
    order = ["key", F.col("turn").asc_nulls_first(), "role", "text"]
    audits = cut(turns.repartition("key").sortWithinPartitions(*order)
                 .select("key", F.left("role", F.lit(1)).alias("role"), F.md5(F.concat(F.length("role"), F.lit(":"), "role", "text")).alias("digest"),
                         F.right(F.rtrim("text", F.lit(_SPACE)), F.lit(1)).alias("end"))
                 .mapInPandas(_audit, f"key string, {', '.join(f'{c} long' for c in _COUNTS)}, audit string"))
    edits = audits.select("key", F.lit(0).alias("place"), "audit")
    mended = (turns.withColumn("place", F.lit(1)).unionByName(edits, allowMissingColumns=True)
              .repartition("key").sortWithinPartitions("key", "place", *order[1:])
              .select("key", "place", "audit", "role", "text").mapInPandas(_digest, "key string, repaired_sha256 string"))
    nothing = F.sha2(F.lit(""), 256)
    return (named.join(audits, "key", "left").join(mended, "key", "left")
            .select(id_col, "gaps", *[F.coalesce(c, F.lit(0)).alias(c) for c in _COUNTS], F.coalesce("audit", F.lit("")).alias("audit"),
                    F.coalesce("repaired_sha256", nothing).alias("repaired_sha256")))

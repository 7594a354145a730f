"""Token counts of a document's sections, from one encoding of the whole document.

Encoding sections one by one would cut tokens at their borders and give other
counts than training sees.  Here the whole text is encoded once, each token's
place in the text is known from the lengths of the tokens before it, and the
token is counted for the section that its place falls in.
"""

from __future__ import annotations

import base64
import re

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How a text is split before pairs are merged; part of the vocabulary's definition.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Runs of the pattern's white space that are longer than its matcher should have to step back through.
_LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")
_COLUMNS = ["doc_id", "section", "start", "end", "n_tokens"]


def section_counts(text: str, ids: np.ndarray, lengths: np.ndarray, starts: np.ndarray | None, rule: str):
    """(start, end, tokens) arrays of the sections that begin at the characters ``starts``; of the lines if None.

    ``lengths`` has each token's bytes.  A token that crosses a border goes to the
    section of its first byte under the rule "first", of its last under "last".
    """
    data = np.frombuffer(text.encode(), np.uint8)
    character = np.flatnonzero((data & 0xC0) != 0x80)  # the byte at which each character begins
    if starts is None:
        starts = np.searchsorted(character, np.concatenate([[0], np.flatnonzero(data == 10) + 1]))
        starts = starts[(starts < len(character)) | (starts == 0)]
    borders = np.append(character, len(data))[starts]
    ends = np.cumsum(lengths[ids])
    at = ends - lengths[ids] if rule == "first" else ends - 1
    place = np.searchsorted(borders, at, "right") - 1
    return starts, np.append(starts[1:], len(character)), np.bincount(place[place >= 0], minlength=len(starts))


def encode_text(text: str, encoder: tiktoken.Encoding, whole: tiktoken.Encoding) -> list[int]:
    """The tokens of a text, with very long runs of white space taken out of the pattern's hands.

    The pattern makes such a run one piece, but leaves its last character to what
    follows.  ``whole`` encodes that piece; it has the same vocabulary and takes
    any white space as one piece.
    """
    ids, at = [], 0
    for m in _LONG_SPACE.finditer(text):
        end = m.end() - (m.end() < len(text))
        ids += encoder.encode_ordinary(text[at:m.start()]) + whole.encode_ordinary(text[m.start():end])
        at = end
    return ids + encoder.encode_ordinary(text[at:])


def _count(ranks: dict[bytes, int], rule: str):
    def run(batches):
        encoder = tiktoken.Encoding("sections", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        whole = tiktoken.Encoding("white space", pat_str=r"\s+", mergeable_ranks=ranks, special_tokens={})
        lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        lengths[list(ranks.values())] = [len(t) for t in ranks]
        for b in batches:
            found, rows = [], []
            for k, (text, given) in enumerate(zip(b.column(1).to_pylist(), b.column(2).to_pylist())):
                starts = None if given is None else np.unique([s for s in given if s is not None and 0 <= s <= len(text or "")]).astype(np.int64)
                ids = np.array(encode_text(text or "", encoder, whole), np.int64)
                found.append(section_counts(text or "", ids, lengths, starts, rule))
                rows.append(np.full(len(found[-1][0]), k))
            if found:
                start, end, n = (np.concatenate(x).astype(np.int64) for x in zip(*found))
                section = np.concatenate([np.arange(len(x)) for x in rows])
                yield pa.RecordBatch.from_arrays([b.column(0).take(pa.array(np.concatenate(rows).astype(np.int64))), *map(pa.array, (section, start, end, n))], _COLUMNS)
    return run


def section_tokens(docs: DataFrame, vocabulary: str, rule: str = "first", id_col: str = "doc_id", text_col: str = "text",
                   starts_col: str | None = None) -> DataFrame:
    """(doc_id, section, start, end, n_tokens) for each section of each document.

    Sections begin at the characters that ``starts_col`` lists, or at each line if
    it is None or null; a line feed belongs to the line that it ends.  Text before
    the first listed start is counted nowhere.  A null or empty text has one empty
    section.  ``vocabulary`` is the path of a rank file (base64 token and rank on
    each line); the driver reads it and sends it along.
    """
    if rule not in ("first", "last"):
        raise ValueError("rule is 'first' or 'last'")
    with open(vocabulary, "rb") as f:
        ranks = {base64.b64decode(t): int(r) for t, r in (line.split() for line in f if line.strip())}
    starts = F.col(starts_col).cast("array<long>") if starts_col else F.lit(None).cast("array<long>")
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"), starts.alias("starts"))
    return rows.mapInArrow(_count(ranks, rule), "doc_id long, section long, start long, end long, n_tokens long")

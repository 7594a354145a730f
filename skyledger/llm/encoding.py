"""Byte-pair encoding and decoding of whole texts, sharing the work on common prefixes.

In a byte-pair encoding the last token of each prefix of a word is fixed: it is
the one suffix token that can stand next to the last token of what precedes it.
So a word is encoded from left to right, and words with a common prefix share
its last-token states.  The distinct words form a trie, walked depth first.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters of text whose distinct words are encoded together, and encoded words that a task remembers.
TOGETHER = 3_000_000
REMEMBERED = 250_000


def _byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte: itself, or the next free one from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordEncoder:
    """Encodes words with a vocabulary whose last token of a word carries a suffix."""

    def __init__(self, spec: dict):
        model = spec["model"]
        self.end = model["end_of_word_suffix"]
        self.ids = model["vocab"]
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        self.rank = {pair: i for i, pair in enumerate(merges)}
        self.parts = {a + b: (a, b) for a, b in reversed(merges)}
        self.packed = {t: i.to_bytes(4, "little") for t, i in self.ids.items()}
        texts = {t.removesuffix(self.end) for t in self.ids}
        self.starts = {t[:n] for t in texts for n in range(1, len(t) + 1)}
        self.tails: tuple[dict[str, list[str]], dict[str, list[str]]] = {}, {}
        self.letters = _byte_letters()
        self.edges: dict[tuple[str, str], list] = {}
        self.fits: dict[tuple[str, str], bool] = {}
        self.whole: dict[str, bool] = {}

    def _edge(self, token: str, side: int) -> list[tuple[str, float]]:
        """The tokens that stand at one edge while ``token`` is built, each with the rank of the merge that ends it."""
        key = token, side
        if key not in self.edges:
            out, until = [], float("inf")
            while True:
                out.append((token, until))
                if token not in self.parts:
                    break
                pair = self.parts[token]
                until, token = self.rank[pair], pair[side]
            self.edges[key] = out
        return self.edges[key]

    def _apart(self, left: str, right: str, before: float) -> bool:
        """Whether no merge of a rank under ``before`` joins the two tokens while they are built."""
        for a, a_until in self._edge(left, 1):
            for b, b_until in self._edge(right, 0):
                r = self.rank.get((a, b))
                # of two equal merges the left one comes first
                if r is not None and r < a_until and r <= b_until and r < before:
                    return False
        return True

    def _token(self, t: str) -> bool:
        """Whether ``t`` is a token that its own text is encoded to."""
        if t not in self.whole:
            pair = self.parts.get(t)
            self.whole[t] = t in self.ids and (pair is None and len(t.removesuffix(self.end)) == 1 or pair is not None and
                                               self._token(pair[0]) and self._token(pair[1]) and self._apart(*pair, self.rank[pair]))
        return self.whole[t]

    def _tails(self, seen: str, last: bool) -> list[str]:
        """The tokens that ``seen`` ends with, longest first; ``last`` asks for those that end a word."""
        found = self.tails[last].get(seen)
        if found is None:
            ends = [seen[k:] + self.end * last for k in range(len(seen))]
            found = self.tails[last][seen] = [t for t in ends if t in self.ids and self._token(t)]
        return found

    def encode_words(self, words) -> dict[str, bytes]:
        """Each word's token ids, as little-endian 32-bit integers.

        In sorted order a word's branch leaves the one before it where their common
        prefix ends, so walking the words in order is a depth-first walk of the trie.
        For each prefix the walk keeps its last token, and the longest text that
        it ends with and some token starts with: all tokens it can end with are in there.
        """
        starts, tails, fits, packed = self.starts, self.tails, self.fits, self.packed
        lasts, seen, before, out, end = [""], [""], "", {}, len(self.end)
        for word in sorted(words):
            text = word if word.isalpha() and word.isascii() else "".join(map(self.letters.__getitem__, word.encode("utf-8", "replace")))
            size = len(text)
            k, most = 0, min(len(before), size, len(lasts)) - 1
            while k < most and before[k] == text[k]:
                k += 1
            del lasts[k + 1:], seen[k + 1:]
            for n in range(k + 1, size + 1):
                ending = n == size
                s = seen[n - 1] + text[n - 1]
                while s not in starts:
                    s = s[1:]
                for t in tails[ending].get(s) or self._tails(s, ending):
                    left = lasts[n - len(t) + end * ending]
                    if not left:
                        break
                    fit = fits.get((left, t))
                    if fit is None:
                        fit = fits[left, t] = self._apart(left, t, float("inf"))
                    if fit:
                        break
                else:
                    raise ValueError(f"no token ends {text[:n]!r}")
                lasts.append(t)
                seen.append(s)
            ids, n = packed[t], size - len(t) + end
            while n:
                t = lasts[n]
                ids = packed[t] + ids
                n -= len(t)
            out[word] = ids
            del lasts[size:], seen[size:]
            before = text
        return out


def _encode(spec: dict):
    def run(batches):
        encoder = WordEncoder(spec)
        words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        special = {t["content"]: t["id"].to_bytes(4, "little") for t in spec["added_tokens"]}
        marks = regex.compile("|".join(f"({regex.escape(s)})" for s in special) or r"(?!)")
        names = {i: t for t, i in [*encoder.ids.items(), *((t["content"], t["id"]) for t in spec["added_tokens"])]}
        known, spelt = dict(special), {w: decode(ids, names) for w, ids in special.items()}

        def split(text: str) -> list[str]:
            """The words of a text; special tokens are found before anything else."""
            if marks.search(text):
                return [w for part in marks.split(text) if part for w in ([part] if part in special else split(part))]
            # character by character, a capital sigma always becomes the same small one
            return words.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

        for b in batches:
            texts, start = b.column(1).to_pylist(), 0
            while start < len(texts):
                end, size = start, 0
                while end < len(texts) and size < TOGETHER:
                    size += len(texts[end] or "")
                    end += 1
                parts = [split(t) if t else [] for t in texts[start:end]]
                present = set().union(*parts)
                new = present.difference(known)
                if len(known) + len(new) > REMEMBERED:
                    present.update(special)
                    known = {w: ids for w, ids in known.items() if w in present}
                    spelt = {w: spelt[w] for w in known}
                encoded = encoder.encode_words(new)
                known |= encoded
                spelt |= {w: decode(ids, names) for w, ids in encoded.items()}
                rows = []
                for p in parts:
                    ids = b"".join(map(known.__getitem__, p))
                    rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), ids, " ".join(map(spelt.__getitem__, p))))
                n, sha, ids, decoded = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [b.column(0).slice(start, end - start), pa.array(n, pa.int64()), pa.array(sha, pa.string()),
                     pa.array(ids, pa.binary()), pa.array(decoded, pa.string())],
                    ["doc_id", "n_tokens", "ids_sha256", "ids", "decoded"])
                start = end
    return run


def decode(ids: bytes, names: dict[int, str]) -> str:
    """The tokens of little-endian 32-bit ids, with a space between two."""
    return " ".join(map(names.__getitem__, memoryview(ids).cast("I").tolist()))


def encode_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every whole text's tokens and the text decoded from them, one row per document.

    ``vocabulary`` is the path of a tokenizer file of the kind "BPE with an
    end-of-word suffix" over lower-case words; the driver reads it and sends it
    along.  Returns doc_id, n_tokens, ids (little-endian 32-bit integers),
    ids_sha256 and decoded.  A null text counts as empty and has no token.
    """
    with open(vocabulary, encoding="utf-8") as f:
        spec = json.load(f)
    if spec["model"]["type"] != "BPE" or not spec["model"].get("end_of_word_suffix"):
        raise ValueError(f"{vocabulary} is not a BPE vocabulary with an end-of-word suffix")
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(_encode(spec), "doc_id long, n_tokens long, ids_sha256 string, ids binary, decoded string")

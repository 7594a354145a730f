"""Personal data in text: patterns propose spans, checksums confirm them, nearby words adjust the score."""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which spans are listed.  The first four are the base kinds.
KINDS = ("email", "ip", "card", "phone", "iban")
BASE = KINDS[:4]

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The look-behinds only skip starts inside a run of digits, where a match would have begun earlier.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}")
_ALNUM = re.compile(r"[A-Za-z0-9]")

#: Characters of an account number, without spaces, by country.
IBAN_LENGTHS = {x[:2]: int(x[2:]) for x in (
    "AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BI27 BR29 BY28 CH21 CR22 CY28 CZ24 DE22 DJ27 DK18 DO28 EE20 EG29 "
    "ES24 FI18 FK18 FO18 FR27 GB22 GE22 GI23 GL18 GR27 GT28 HR21 HU28 IE22 IL23 IQ23 IS26 IT27 JO30 KW30 KZ20 LB28 "
    "LC32 LI21 LT20 LU20 LV21 LY25 MC27 MD24 ME22 MK19 MN20 MR27 MT31 MU30 NI28 NL18 NO15 OM23 PK24 PL28 PS29 PT25 "
    "QA29 RO24 RS22 RU33 SA24 SC31 SD18 SE24 SI19 SK24 SM27 SO23 ST25 SV28 TL23 TN24 TR26 UA29 VA22 VG24 XK20 YE30").split()}

#: Words that speak for a kind when they stand close to a span.
CONTEXT = {
    "email": ("mail", "contact", "write", "kontakt", "correo", "courriel"),
    "ip": ("ip", "address", "host", "server", "login"),
    "card": ("card", "visa", "credit", "payment", "karte", "tarjeta", "carte"),
    "phone": ("phone", "call", "tel", "mobile", "fax", "telefon"),
    "iban": ("iban", "bank", "account", "transfer", "konto", "cuenta", "compte"),
}
#: Characters on either side of a span in which those words count.
NEAR = 40
#: Score of a pattern match, and what a passed checksum and a context word add.
PATTERN, CHECKED, NAMED = 0.5, 0.3, 0.2


def luhn(digits: str) -> bool:
    """Whether a card number's last digit is its check digit."""
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def mod97(iban: str) -> bool:
    """Whether an account number, without spaces, leaves 1 when divided by 97."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def _emails(text: str):
    """Addresses from left to right: each @ with the longest name before it, so no start is tried twice."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and _LOCAL.match(text, start - 1):
            start -= 1
        m = _DOMAIN.match(text, at) if start < at else None
        if m:
            yield start, m.end()
        free = m.end() if m else at + 1
        at = text.find("@", free)


def _ibans(text: str):
    """Account numbers from left to right.

    A number may be followed by upper-case words or digits that look like more of
    it.  Its country says where it ends; for other countries the longest end that
    the checksum confirms counts.
    """
    at = 0
    while m := _IBAN.search(text, at):
        at = m.start() + 4
        for end in range(m.end(), m.start() + 14, -1):
            if text[end - 1] == " " or _ALNUM.match(text, end):
                continue
            number = text[m.start():end].replace(" ", "")
            if len(number) == IBAN_LENGTHS.get(number[:2], max(len(number), 15)) and mod97(number):
                yield m.start(), end
                at = end
                break


def _digits(s: str) -> str:
    return "".join(c for c in s if "0" <= c <= "9")


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) by kind, then start; characters are counted, end is exclusive."""
    out = [("email", a, b) for a, b in _emails(text)]
    out += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    out += [("card", *m.span()) for m in _CARD.finditer(text) if 16 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    out += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    out += [("iban", *s) for s in _ibans(text)]
    return out


def score(text: str, kind: str, start: int, end: int) -> float:
    """How sure a span is: its pattern, its checksum if the kind has one, and context words nearby."""
    around = (text[max(0, start - NEAR):start] + " " + text[end:end + NEAR]).lower()
    named = any(re.search(rf"\b{w}", around) for w in CONTEXT[kind])
    return round(PATTERN + CHECKED * (kind in ("card", "iban")) + NAMED * named, 2)


def _find(batches):
    for b in batches:
        rows = []
        for text in b.column(1).to_pylist():
            text = text or ""
            spans = find_spans(text)
            said = [f"{k}:{a}:{z}" for k, a, z in spans]
            base = ",".join(s for s, (k, _, _) in zip(said, spans) if k in BASE)
            rows.append([*(sum(k == kind for k, _, _ in spans) for kind in KINDS), hashlib.sha256(base.encode()).hexdigest(),
                         ",".join(said), [score(text, *s) for s in spans]])
        types = [pa.int64()] * len(KINDS) + [pa.string(), pa.string(), pa.list_(pa.float64())]
        found = [pa.array(list(c), t) for c, t in zip(zip(*rows), types)]
        if rows:
            yield pa.RecordBatch.from_arrays([b.column(0), *found], ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans", "scores"])


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of personal data in every text, one row per document.

    Returns doc_id, the number of spans of each kind, the SHA-256 of the base
    kinds' spans, all spans as kind:start:end, and their scores in the same
    order.  A null or empty text has none.  Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    counts = ", ".join(f"n_{k} long" for k in KINDS)
    return rows.mapInArrow(_find, f"doc_id long, {counts}, base_sha256 string, spans string, scores array<double>")

"""Finds personal data in texts, and masks it.

Patterns propose spans, checks such as the Luhn sum of card numbers or the remainder by 97 of bank
accounts confirm them, and words nearby raise or lower the score of what remains.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.text import free_name, text_function

# Kinds that are always reported, then those that need a score of LEAST_SCORE.
ALWAYS = ("email", "ip", "card", "phone")
KINDS = (*ALWAYS, "iban", "national_id")
LEAST_SCORE = 0.6
# What a text must hold for a kind to be worth a search.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]+\.[0-9]+\.[0-9]", "card": "[0-9]([ -]?[0-9]){11}", "phone": r"\+[0-9]",
         "iban": "[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}", "national_id": "[0-9]{3}-[0-9]{2}-[0-9]{4}"}
SCORES = {"email": 0.9, "ip": 0.6, "card": 0.9, "phone": 0.7, "iban": 0.9, "national_id": 0.4}
# Words within NEAR characters that speak for a kind, and words that speak against any.
NEAR = 40
FOR = {"email": "mail contact", "ip": "ip address host server login", "card": "card visa credit pay account", "phone": "phone call tel mobile fax",
       "iban": "iban bank account transfer", "national_id": "ssn social security national taxpayer"}
AGAINST = "version release order invoice part serial isbn example"

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number's first part starts where a run of digits does, so that long runs are read once.
ADDRESS = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
ACCOUNT = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
NATIONAL_ID = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")


def digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def luhn(number: str) -> bool:
    """Whether a number's digits, every second one from the right doubled, add up to a multiple of ten."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in number[-2::-2])
    return (sum(map(int, number[::-2])) + sum(doubled)) % 10 == 0


def mod97(account: str) -> bool:
    """Whether a bank account's check digits are right."""
    plain = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right: for each @, the run of permitted characters before it and a domain after it."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = done + len(text[done:at].rstrip(LOCAL_PART))
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            yield start, domain.end()
            done = domain.end()
        else:
            done = at + 1
        at = text.find("@", done)


def matches(pattern: re.Pattern, fits) -> callable:
    return lambda text: (m.span() for m in pattern.finditer(text) if fits(m[0]))


FINDERS = {
    "email": emails,
    "ip": matches(ADDRESS, lambda t: all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in t.split("."))),
    "card": matches(CARD, lambda t: 12 <= len(n := digits(t)) <= 19 and luhn(n)),
    "phone": matches(PHONE, lambda t: 9 <= len(digits(t)) <= 15),
    "iban": matches(ACCOUNT, mod97),
    "national_id": matches(NATIONAL_ID, lambda t: t[:3] not in ("000", "666") and t[0] != "9"),
}


def score(kind: str, text: str, start: int, end: int) -> float:
    """The kind's own score, higher if words near the span speak for it and lower if they speak against it."""
    near = set(re.findall("[a-z]+", f"{text[max(0, start - NEAR) : start]} {text[end : end + NEAR]}".lower()))
    change = 0.3 * bool(near & set(FOR[kind].split())) - 0.2 * bool(near & set(AGAINST.split()))
    return round(min(1.0, SCORES[kind] + change), 2)


def scan(texts: pa.Array):
    """One list of spans for each text; Arrow's search first sets aside the texts without any hint of a kind."""
    found: list[list[dict]] = [[] for _ in range(len(texts))]
    for kind, find in FINDERS.items():
        rows = pc.indices_nonzero(pc.fill_null(pc.match_substring_regex(texts, HINTS[kind]), False))
        for row, text in zip(rows.to_pylist(), texts.take(rows).to_pylist()):
            for start, end in find(text):
                if (points := score(kind, text, start, end)) >= LEAST_SCORE or kind in ALWAYS:
                    found[row].append({"kind": kind, "start": start, "end": end, "score": points})
    return ([sorted(spans, key=lambda s: (s["start"], KINDS.index(s["kind"]))) for spans in found],)


def find_personal_data(documents: DataFrame, text: str = "text", into: str = "personal") -> DataFrame:
    """Adds the struct ``into`` with ``spans``: kind, start, end (code points, end exclusive) and score of each
    piece of personal data in the whole ``text``, by start.

    E-mail addresses, IP addresses, card numbers and phone numbers are always reported; bank accounts and
    national ids need a score of ``LEAST_SCORE``. Spans of different kinds may overlap. A missing or empty
    text has none. All rows and columns stay; a column already named ``into`` is replaced.
    """
    return documents.withColumn(into, text_function(lambda: scan, "spans array<struct<kind:string,start:int,end:int,score:double>>")(text))


def masked(text: str | None, spans: list[dict]) -> str | None:
    """The text with each span, or each group of overlapping ones, replaced by its first kind in angle brackets."""
    out, at = [], 0
    for span in spans:
        if span["start"] >= at:
            out += [text[at : span["start"]], f"<{span['kind'].upper()}>"]
        at = max(at, span["end"])
    return "".join(out) + text[at:] if spans else text


def mask_personal_data(documents: DataFrame, text: str = "text") -> DataFrame:
    """The documents with personal data in ``text`` masked; all else, missing texts included, stays as it is."""
    into = free_name(documents)

    def work(texts: pa.Array):
        (spans,) = scan(texts)
        return ([masked(t, s) for t, s in zip(texts.to_pylist(), spans)],)

    return documents.withColumn(into, text_function(lambda: work, "text string")(text)).withColumn(text, F.col(f"{into}.text")).drop(into)

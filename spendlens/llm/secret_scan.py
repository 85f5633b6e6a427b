"""Finds secrets such as passwords, access keys and random tokens in texts.

Fixed patterns find secrets that are named or have a known form. Two Markov models of characters, one of
random strings and one of ordinary identifiers, find the others: a string is reported if the first model
explains it much better than the second.
"""

from __future__ import annotations

import random
import re
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.text import text_function

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")
HINTS = {"assign": "(?i)password|passwd|secret|token|api_?key", "access": "AKIA[A-Z0-9]{12}", "hex": "[0-9a-f]{32}"}
ASSIGNED = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS_KEY = re.compile("AKIA[A-Z0-9]{12,}")
HEX = re.compile("[0-9a-f]{32,}")

# Strings that the models judge: runs of these characters of a least length, with letters and digits.
LEAST_LENGTH = 20
CANDIDATE_HINT = f"[A-Za-z0-9+/_=-]{{{LEAST_LENGTH}}}"
CANDIDATE = re.compile(CANDIDATE_HINT.replace("}", ",}"))
LETTER_AND_DIGIT = re.compile("(?=.*[0-9]).*[A-Za-z]")
# The least log-likelihood ratio, in nats, and the least for each character.
LEAST_RATIO, LEAST_RATIO_EACH = 12.0, 0.4
# Labelled samples of random strings: this many of each alphabet, drawn with a fixed seed.
RANDOM_STRINGS = 2000
ALPHABETS = ("0123456789abcdef", "0123456789ABCDEF", string.ascii_letters + string.digits, string.ascii_letters + string.digits + "+/", string.ascii_lowercase + string.digits)

SYMBOLS = np.zeros(256, np.intp)  # 0 ends a string
for _n, _c in enumerate((string.ascii_letters + string.digits + "+/_=-").encode(), 1):
    SYMBOLS[_c] = _n
N_SYMBOLS = int(SYMBOLS.max()) + 1


def pattern_spans(kind: str, text: str):
    """What the fixed pattern of a kind finds, from left to right without overlap."""
    if kind == "assign":
        return (m.span() for m in ASSIGNED.finditer(text) if len(m[1]) >= 8)
    return (m.span() for m in (ACCESS_KEY if kind == "access" else HEX).finditer(text))


def scan_patterns(texts: pa.Array) -> list[list[dict]]:
    found: list[list[dict]] = [[] for _ in range(len(texts))]
    for kind, hint in HINTS.items():
        rows = pc.indices_nonzero(pc.fill_null(pc.match_substring_regex(texts, hint), False))
        for row, text in zip(rows.to_pylist(), texts.take(rows).to_pylist()):
            found[row] += ({"kind": kind, "start": start, "end": end} for start, end in pattern_spans(kind, text))
    return found


def steps(text: bytes) -> np.ndarray:
    """Each character with the one before it, as one number."""
    symbols = SYMBOLS[np.frombuffer(b" " + text, np.uint8)]
    return symbols[:-1] * N_SYMBOLS + symbols[1:]


def log_chances(counts: np.ndarray) -> np.ndarray:
    """The log probability of each next character by the counts of steps, held near that of the character alone."""
    table = counts.reshape(N_SYMBOLS, N_SYMBOLS)[:, 1:]
    alone = table.sum(axis=0) + 0.5
    table = table + 10 * alone / alone.sum()
    return np.hstack([np.zeros((N_SYMBOLS, 1)), np.log(table / table.sum(axis=1, keepdims=True))]).ravel()


def count_ordinary(batches):
    """Steps of the identifiers in a task's texts, without what the patterns find."""
    total = np.zeros(N_SYMBOLS**2, np.int64)
    for batch in batches:
        texts = batch.column(0)
        for text, spans in zip(texts.to_pylist(), scan_patterns(texts)):
            for span in sorted(spans, key=lambda s: -s["start"]):
                text = f"{text[: span['start']]} {text[span['end'] :]}"
            total += np.bincount(steps((text or "").encode()), minlength=len(total))
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(total[seen], pa.int64())], names=["step", "n"])


def train_ratio(documents: DataFrame, text: str = "text") -> np.ndarray:
    """For each step between characters, how much likelier it is in random strings than in identifiers (log).

    The labelled samples are random strings drawn here and all words of ``documents`` outside the patterns'
    findings. The result has one number for each pair of characters, whatever the size of the input.
    """
    ordinary = np.zeros(N_SYMBOLS**2)
    counted = documents.select(text).mapInArrow(count_ordinary, "step int, n long").groupBy("step").agg(F.sum("n").alias("n"))
    for row in counted.collect():
        ordinary[row.step] = row.n
    draw = random.Random(7)
    drawn = " ".join("".join(draw.choices(alphabet, k=32)) for alphabet in ALPHABETS for _ in range(RANDOM_STRINGS))
    return log_chances(np.bincount(steps(drawn.encode()), minlength=len(ordinary))) - log_chances(ordinary)


def looks_random(text: str, ratio: np.ndarray) -> bool:
    total = float(ratio[steps(text.encode())].sum())
    return total >= LEAST_RATIO and total >= LEAST_RATIO_EACH * len(text)


def find_secrets(documents: DataFrame, text: str = "text", into: str = "secrets", ratio: np.ndarray | None = None) -> DataFrame:
    """Adds the struct ``into`` with ``spans``: kind, start and end (code points, end exclusive) of each secret in
    the whole ``text``, by start.

    Kinds: ``assign`` (a named value), ``access`` and ``hex`` by pattern, and ``random`` for strings that the
    Markov models call random and no pattern has found. ``ratio`` is what ``train_ratio`` returns; by default
    it is trained on ``documents``. A missing or empty text has no secrets. All rows and columns stay; a column
    already named ``into`` is replaced.
    """
    ratio = train_ratio(documents, text) if ratio is None else ratio

    def work(texts: pa.Array):
        found = scan_patterns(texts)
        rows = pc.indices_nonzero(pc.fill_null(pc.match_substring_regex(texts, CANDIDATE_HINT), False))
        for row, whole in zip(rows.to_pylist(), texts.take(rows).to_pylist()):
            known = [(s["start"], s["end"]) for s in found[row]]
            for m in CANDIDATE.finditer(whole):
                apart = all(m.end() <= start or end <= m.start() for start, end in known)
                if apart and LETTER_AND_DIGIT.match(m[0]) and looks_random(m[0], ratio):
                    found[row].append({"kind": "random", "start": m.start(), "end": m.end()})
        return ([sorted(spans, key=lambda s: (s["start"], KINDS.index(s["kind"]))) for spans in found],)

    return documents.withColumn(into, text_function(lambda: work, "spans array<struct<kind:string,start:int,end:int>>")(text))

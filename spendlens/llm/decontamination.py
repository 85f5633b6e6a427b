"""Finds benchmark passages in documents, and removes them or the documents that hold them.

Every item's windows of consecutive words form a hash set that is sent to the workers. A document's words
are numbered by the benchmark's vocabulary; only where as many known words as a window has follow each
other is the window looked up, by its exact numbers.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.text import free_name, plain_words, text_function, utf8

WINDOW_WORDS = 13
# Benchmark text that is sent to the workers at once, in bytes; a larger benchmark takes several passes.
BLOCK_BYTES = 16_000_000
WORD_TEXT = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FOUND = "n_words long, hits array<struct<start:int,end:int>>, items array<string>"


class Passages:
    """The windows of some benchmark items, by the numbers of their words."""

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        self.numbers: dict[bytes, int] = {}
        self.windows: dict[int, dict[bytes, set[str]]] = {}
        for item, text in items:
            ids = np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in plain_words(text)], np.int32)
            length = min(window, len(ids))
            for start in range(len(ids) - length + 1) if length else ():
                self.windows.setdefault(length, {}).setdefault(ids[start : start + length].tobytes(), set()).add(item)

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """The (start, end) of every window that occurs in ``words``, and the items they come from."""
        get = self.numbers.get
        ids = np.fromiter((get(w, 0) for w in words), np.int32, len(words))
        known = np.concatenate(([0], np.cumsum(ids > 0)))
        spans, items = [], set()
        for length, windows in self.windows.items():
            for start in np.flatnonzero(known[length:] - known[:-length] == length).tolist():
                if found := windows.get(ids[start : start + length].tobytes()):
                    spans.append((start, start + length))
                    items |= found
        return spans, items


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching spans as one, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def find_passages(documents: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                  item_text: str = "text", window: int = WINDOW_WORDS, into: str = "passages",
                  block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Adds the struct ``into``: n_words, hits (spans of word positions inside an occurring window, merged)
    and items (ids, as sorted strings, of the benchmark items with such windows) for each row.

    A window is ``window`` consecutive words of an item; an item with fewer words, but not none, is one
    window. Missing texts have no words. A missing item id counts as an empty one; rows with the same item
    id are one item. All rows and columns of ``documents`` stay; a column already named ``into`` is replaced.

    The benchmark is read in blocks of about ``block_bytes``, each sent to the workers in turn.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.coalesce(F.col(item).cast("string"), F.lit("")).alias("item"), F.col(item_text).cast("binary").alias("text")).where("text is not null")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    part = F.pmod(F.xxhash64("item", "text"), F.lit(blocks))
    documents = documents.withColumn(into, F.lit(None).cast(f"struct<{FOUND}>"))
    for block in range(blocks):
        rows = [(r.item, bytes(r.text)) for r in items.where(part == block).collect()]
        sent = spark.sparkContext.broadcast(rows)
        documents = documents.withColumn(into, text_function(lambda sent=sent: finder(Passages(sent.value, window)), FOUND)(text, into))
    return documents


def finder(passages: Passages):
    """The work of one pass: adds what these passages hit to what earlier passes have found."""

    def work(texts: pa.Array, before: pa.Array):
        counts, hits, items = [], [], []
        for text, found in zip(utf8(texts), before.to_pylist()):
            words = plain_words(text)
            spans, own = passages.find(words)
            if found:
                spans += [(h["start"], h["end"]) for h in found["hits"]]
                own |= set(found["items"])
            counts.append(len(words))
            hits.append([{"start": s, "end": e} for s, e in merged(spans)])
            items.append(sorted(own))
        return counts, hits, items

    return work


def hit_words(passages: str = "passages"):
    """How many of a document's words lie inside a found passage."""
    return F.aggregate(f"{passages}.hits", F.lit(0).cast("long"), lambda n, h: n + h["end"] - h["start"])


def is_contaminated(passages: str = "passages", share: float = 0.05):
    """Whether passages make up at least ``share`` of a document's words."""
    return (hit_words(passages) > 0) & (hit_words(passages) >= F.lit(share) * F.col(f"{passages}.n_words"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, share: float = 0.05, **names) -> DataFrame:
    """The documents of which passages make up less than ``share``, unchanged."""
    into = free_name(documents)
    return find_passages(documents, benchmark, into=into, **names).where(~is_contaminated(into, share)).drop(into)


def cut_passages(documents: DataFrame, benchmark: DataFrame, text: str = "text", **names) -> DataFrame:
    """The documents with every found passage cut out of ``text``, from its first word to its last."""
    into = free_name(documents)

    def work(texts: pa.Array, found: pa.Array):
        return ([without(t, f["hits"]) for t, f in zip(texts.to_pylist(), found.to_pylist())],)

    marked = find_passages(documents, benchmark, text=text, into=into, **names)
    return marked.withColumn(into, text_function(lambda: work, "text string")(text, into)).withColumn(text, F.col(f"{into}.text")).drop(into)


def without(text: str | None, hits: list[dict]) -> str | None:
    if not hits:
        return text
    places = [m.span() for m in WORD_TEXT.finditer(text)]
    kept, at = [], 0
    for hit in hits:
        kept.append(text[at : places[hit["start"]][0]])
        at = places[hit["end"] - 1][1]
    return "".join(kept) + text[at:]

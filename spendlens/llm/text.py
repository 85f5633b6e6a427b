"""Helpers that the text operators share: words, Arrow functions of a text column, spans."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType


def words(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text: runs without ASCII white space, with A-Z in lower case."""
    return text.lower().split()


# Digits, letters and everything beyond ASCII are parts of words; A-Z become lower case, the rest spaces.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def plain_words(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text without its punctuation."""
    return text.translate(WORD_BYTES).split()


def utf8(texts: pa.Array) -> list[bytes]:
    """The texts of an Arrow column as UTF-8 bytes; a missing text is empty."""
    return [t or b"" for t in texts.cast(pa.binary()).to_pylist()]


def each_utf8(texts: pa.Array) -> Iterator[bytes]:
    """As ``utf8``, one text at a time, so that a batch isn't held twice."""
    return (t.as_py() or b"" for t in texts.cast(pa.binary()))


def text_function(prepare: Callable[[], Callable], returns: str) -> Callable[..., Column]:
    """A column function that computes one struct per row from Arrow arrays.

    ``prepare`` runs once per task and returns the function that turns the argument arrays of a batch
    into one list (or array) per field of ``returns``. The result is marked non-deterministic, so that
    Spark computes it once even where several of its fields are used.
    """
    kind = to_arrow_type(StructType.fromDDL(returns))

    def build(work: Callable, arrays: tuple) -> pa.StructArray:
        columns = work(*arrays)
        return pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, kind)], fields=list(kind))

    def one(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        work = prepare()
        for array in batches:
            yield build(work, (array,))

    def several(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        work = prepare()
        for arrays in batches:
            yield build(work, arrays)

    def call(*columns) -> Column:
        run = one if len(columns) == 1 else several
        return F.arrow_udf(run, returns).asNondeterministic()(*columns)

    return call


def span_text(kinds: tuple[str, ...], spans: Column) -> Column:
    """Spans as ``kind:start:end`` joined by commas, ordered by start and then by place in ``kinds``."""
    order = F.array(*map(F.lit, kinds))
    keyed = F.transform(spans, lambda s: F.struct(s["start"], F.array_position(order, s["kind"]), s["end"], s["kind"]))
    return F.array_join(F.transform(F.array_sort(keyed), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def free_name(frame: DataFrame, name: str = "result") -> str:
    """A column name that the frame doesn't have yet, whatever its case."""
    taken = {c.lower() for c in frame.columns}
    while name in taken:
        name += "_"
    return name

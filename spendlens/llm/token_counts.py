"""Token counts of whole texts, as a public tokenizer's library gives them.

A byte-level vocabulary never joins what stands on both sides of a single space between two other
characters, so texts are cut there and each distinct piece is encoded once per worker. Pieces go to
the library in batches of a bounded number of bytes, and only their lengths are kept.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from spendlens.llm.text import text_function

BATCH_BYTES = 2_000_000
KNOWN_PIECES = 600_000
# A single space with no white space beside it.
SAFE_CUT = re.compile(r" (?=\S)(?<=\S )")


def count_tokens(documents: DataFrame, tokenizer_file: str, text: str = "text", into: str = "tokens") -> DataFrame:
    """Adds the struct ``into`` (n_bytes, n_tokens) for each row's whole ``text``.

    ``tokenizer_file`` is a ``.json`` file of the ``tokenizers`` library or a ``.model`` file of
    ``sentencepiece``, readable by the driver; its content is sent to the workers. No begin, end or other
    special token is added, and nothing is cut or padded. A missing text counts as empty (0 bytes, 0
    tokens). All rows and columns stay; a column already named ``into`` is replaced.
    """
    spark = SparkSession.getActiveSession() or documents.sparkSession
    with open(tokenizer_file, "rb") as file:
        content = spark.sparkContext.broadcast(file.read())
    load = json_counter if tokenizer_file.endswith(".json") else piece_counter

    def prepare():
        count = load(content.value)

        def work(texts: pa.Array):
            texts = [t or "" for t in texts.to_pylist()]
            return [len(t.encode()) for t in texts], count(texts)

        return work

    return documents.withColumn(into, text_function(prepare, "n_bytes long, n_tokens long")(text))


def byte_batches(texts: list[str]):
    """The texts in order, in lists of about ``BATCH_BYTES``."""
    batch, size = [], 0
    for text in texts:
        batch.append(text)
        size += len(text)
        if size >= BATCH_BYTES:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def cuts_at_spaces(settings: dict) -> bool:
    """Whether tokens of this ``tokenizers`` file never cross a single space between other characters."""
    split = settings.get("pre_tokenizer") or {}
    plain = not settings.get("normalizer") and not settings.get("post_processor")
    added = all(" " not in t["content"] and not t["lstrip"] and not t["rstrip"] for t in settings.get("added_tokens", []))
    return plain and added and split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")


@lru_cache(maxsize=1)
def json_counter(content: bytes):
    """A function from texts to token counts; it stays with the worker, as does what it has learned."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    settings = json.loads(content)
    settings.update(truncation=None, padding=None)
    tokenizer = Tokenizer.from_str(json.dumps(settings))

    def encoded(texts: list[str]) -> list[int]:
        return [len(e) for batch in byte_batches(texts) for e in tokenizer.encode_batch_fast(batch, add_special_tokens=False)]

    if not cuts_at_spaces(settings):
        return encoded
    known: dict[str, int] = {}

    def count(texts: list[str]) -> list[int]:
        counts = []
        for batch in byte_batches(texts):
            cut = [SAFE_CUT.split(text) for text in batch]
            # Every piece but a text's first starts with the space of its cut.
            first, later = {p[0] for p in cut}, set().union(*(p[1:] for p in cut))
            if len(known) > KNOWN_PIECES:
                known.clear()
            new = list(later.difference(known))
            known.update(zip(new, encoded([" " + piece for piece in new])))
            heads = dict(zip(first, encoded(list(first))))
            counts += [heads[p[0]] + sum(map(known.__getitem__, p[1:])) for p in cut]
        return counts

    return count


@lru_cache(maxsize=1)
def piece_counter(content: bytes):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_proto=content)
    return lambda texts: [len(ids) for batch in byte_batches(texts) for ids in model.encode(batch, num_threads=1)]

"""How the tokens of two vocabularies line up on the same texts, and how common each pair of overlapping tokens is.

Both token rows of a text are cut into groups where a token of each ends at the same byte; tokens whose bytes overlap
are linked. A map from each id of the first vocabulary to the id with the same bytes in the second settles most links:
each task counts them in one vector as long as the vocabulary. Only other pairs of ids are counted one by one.

The first vocabulary is byte-level (a ``.json`` file of the ``tokenizers`` library), the second one of pieces (a
``.model`` file of ``sentencepiece``, which puts a space before each text; the first gets one too). Special tokens are
not added, and their strings inside texts are plain text.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.byte_level import LETTERS, load_tokenizer, piece_ids, token_bytes
from spendlens.llm.text import text_function
from spendlens.llm.token_counts import SAFE_CUT
from spendlens.session import materialize, work_dir

KNOWN_PIECES = 600_000
# Pairs whose counts are sent to every worker (24 bytes each); rarer ones are looked up by a join.
SENT_PAIRS = 1_000_000
PAIRS = "first int, second int, documents long"
RESULT = ("n_first long, n_second long, n_groups long, n_links long, groups string, n_best long, documents long, "
          "rare array<struct<first:int,second:int,links:long>>")


class Links(NamedTuple):
    """A text's token ids in both vocabularies, where tokens and groups end, and the ids at both ends of each link."""

    first: np.ndarray
    second: np.ndarray
    first_ends: np.ndarray
    second_ends: np.ndarray
    group_ends: np.ndarray
    link_first: np.ndarray
    link_second: np.ndarray


class Vocabularies:
    """Both vocabularies; they stay with the worker, as do the pieces of text that they have encoded."""

    def __init__(self, first: bytes, second: bytes):
        from sentencepiece import SentencePieceProcessor

        tokenizer, self.model = load_tokenizer(first), SentencePieceProcessor(model_proto=second)
        tokenizer.encode_special_tokens = True
        self.first_ids = piece_ids(tokenizer, b" " + LETTERS)
        special = tokenizer.get_added_tokens_decoder()
        self.first_bytes = [b"" if i in special else token_bytes(tokenizer.id_to_token(i)) for i in range(tokenizer.get_vocab_size())]
        self.second_bytes = [self.piece_bytes(i) for i in range(self.model.get_piece_size())]
        # Where a piece has the same byte as a byte's own id, the piece is the counterpart.
        by_bytes = {self.second_bytes[i]: i for i in sorted(range(len(self.second_bytes)), key=self.model.is_byte, reverse=True)}
        self.same_bytes = np.array([by_bytes.get(b, -1) if b else -1 for b in self.first_bytes])
        self.first_sizes, self.second_sizes = (np.array([*map(len, table)]) for table in (self.first_bytes, self.second_bytes))
        # Each id as text, followed by what separates it from the next: inside a group, then at its end.
        parts = [f"{i}{mark}" for ids, end in ((self.first_bytes, "|"), (self.second_bytes, ";")) for i in range(len(ids)) for mark in (",", end)]
        self.id_texts = np.array(parts, object)
        # Two bytes hold an id of most vocabularies.
        self.kind = "H" if max(len(self.first_bytes), len(self.second_bytes)) <= 1 << 16 else "I"
        self.known: dict[str, tuple[bytes, bytes] | None] = {}
        if len({b for b in self.first_bytes if len(b) == 1}) < 256:
            raise ValueError("the first vocabulary must have an id for every byte")

    def piece_bytes(self, i: int) -> bytes:
        """The bytes that an id of the second vocabulary stands for."""
        if self.model.is_byte(i):
            return bytes([int(self.model.id_to_piece(i)[1:-1], 16)])
        return b"" if self.model.is_control(i) or self.model.is_unknown(i) else self.model.id_to_piece(i).replace("▁", " ").encode()

    def encode(self, text: str) -> tuple[bytes, bytes]:
        """Both vocabularies' ids of a text, as bytes; none if they stand for other bytes than a space and the text."""
        if not text:
            return b"", b""
        # Neither vocabulary has a token across a single space between two other characters.
        pieces = SAFE_CUT.split(text)
        if len(self.known) > KNOWN_PIECES:
            self.known.clear()
        new = [*{p for p in pieces if p not in self.known}]
        for piece, second in zip(new, self.model.encode(new, num_threads=1)):
            plain = b" " + piece.encode()
            same = b"".join(map(self.second_bytes.__getitem__, second)) == plain
            self.known[piece] = (array(self.kind, self.first_ids(plain)).tobytes(), array(self.kind, second).tobytes()) if same else None
        found = [*map(self.known.__getitem__, pieces)]
        if None in found:
            return b"", b""
        first, second = zip(*found)
        return b"".join(first), b"".join(second)

    def links(self, first: bytes, second: bytes) -> Links:
        a, b = (np.frombuffer(ids, self.kind).astype(np.int64) for ids in (first, second))
        a_ends, b_ends = np.cumsum(self.first_sizes[a]), np.cumsum(self.second_sizes[b])
        # Each place where a token ends closes one link: that of the two tokens that hold the byte before it.
        ends = np.sort(np.concatenate((a_ends, b_ends)), kind="stable")
        again = ends[1:] == ends[:-1]
        group_ends, ends = ends[1:][again], ends[np.append(~again, True)[: len(ends)]]
        return Links(a, b, a_ends, b_ends, group_ends, a[np.searchsorted(a_ends, ends)], b[np.searchsorted(b_ends, ends)])

    def groups(self, links: Links) -> str:
        """The groups as text: the ids of both sides, such as ``1,2|7;3|8,9``."""
        a_group, b_group = np.searchsorted(links.group_ends, links.first_ends), np.searchsorted(links.group_ends, links.second_ends)
        order = np.empty(len(a_group) + len(b_group), np.int64)
        order[np.arange(len(a_group)) + np.searchsorted(b_group, a_group)] = 2 * links.first + (links.group_ends[a_group] == links.first_ends)
        order[np.arange(len(b_group)) + np.searchsorted(a_group, b_group, "right")] = (
            2 * (len(self.first_bytes) + links.second) + (links.group_ends[b_group] == links.second_ends))
        return "".join(self.id_texts[order].tolist())[:-1]

    def codes(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """One number for each pair of ids."""
        return first * len(self.second_bytes) + second

    def ids(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.divmod(codes, len(self.second_bytes))


@lru_cache(maxsize=1)
def load(first: bytes, second: bytes) -> Vocabularies:
    return Vocabularies(first, second)


def encode_texts(documents: DataFrame, models, keys: list[str], text: str) -> DataFrame:
    """Each row's ``keys``, a row number, and its ids in both vocabularies, from a written table, so that texts are encoded once."""
    def prepare():
        encode = load(*models.value).encode
        return lambda texts: zip(*(encode(t or "") for t in texts.to_pylist()))

    path = f'{work_dir(documents.sparkSession, "both-tokens")}/ids'
    both = text_function(prepare, "first binary, second binary")(text)
    kept = documents.select(F.struct(*keys).alias("keys"), F.monotonically_increasing_id().alias("row"), both.alias("ids"))
    kept.write.option("compression", "zstd").parquet(path)
    return documents.sparkSession.read.parquet(path)


def count_pairs(encoded: DataFrame, models) -> DataFrame:
    """How many rows hold each pair of overlapping tokens: first, second (their ids), documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = load(*models.value)
        both.known.clear()  # all texts are encoded by now
        same = np.zeros(len(both.first_bytes), np.int64)

        def rows(codes: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
            first, second = both.ids(codes)
            return pa.record_batch([pa.array(first, pa.int32()), pa.array(second, pa.int32()), pa.array(counts, pa.int64())], ["first", "second", "documents"])

        for batch in batches:
            other = [np.empty(0, np.int64)]
            for ids in zip(*(column.to_pylist() for column in batch.columns)):
                links = both.links(*ids)
                alike = both.same_bytes[links.link_first] == links.link_second
                same[links.link_first[alike]] += 1  # once an id, however often it is linked
                other.append(np.unique(both.codes(links.link_first[~alike], links.link_second[~alike])))
            yield rows(*np.unique(np.concatenate(other), return_counts=True))
        met = np.flatnonzero(same)
        yield rows(both.codes(met, both.same_bytes[met]), same[met])

    counts = encoded.select("ids.first", "ids.second").mapInArrow(count, PAIRS)
    return counts.groupBy("first", "second").agg(F.sum("documents").alias("documents"))


def align_tokens(documents: DataFrame, first_file: str, second_file: str, keys: list[str], text: str = "text", sent_pairs: int = SENT_PAIRS) -> DataFrame:
    """Lines up the tokens of each row's whole ``text``; returns the columns ``keys`` and the struct ``alignment``.

    Its fields: n_first and n_second, the numbers of tokens; n_groups; n_links; groups, as text; n_best, the links whose
    pair is in as many documents as any pair of its first id; documents, how many documents hold a link's pair, summed
    over links. A missing or empty text has no tokens, nor has one whose tokens stand for other bytes than a space and the
    text: zeros and ''. Repeated rows stay, and all count as documents.
    """
    spark, contents = documents.sparkSession, []
    for name in (first_file, second_file):
        with open(name, "rb") as file:
            contents.append(file.read())
    models = spark.sparkContext.broadcast(tuple(contents))
    encoded = encode_texts(documents, models, keys, text)
    pairs = materialize(count_pairs(encoded, models))
    most = pairs.groupBy("first").agg(F.max("documents").alias("most"))  # one row an id of the vocabulary, at most
    common = pairs.orderBy(F.desc("documents"), "first", "second").limit(sent_pairs)
    counts = spark.sparkContext.broadcast([frame.toPandas().to_numpy(np.int64) for frame in (most, common)])

    def prepare():
        both, (most, common) = load(*models.value), counts.value
        best = np.zeros(len(both.first_bytes), np.int64)
        best[most[:, 0]] = most[:, 1]
        codes = both.codes(common[:, 0], common[:, 1])
        order = np.argsort(codes)
        # Ends with a code above all others, so that a search always meets one.
        codes, documents = np.append(codes[order], np.iinfo(np.int64).max), np.append(common[order, 2], 0)

        def row(first: bytes, second: bytes) -> tuple:
            links = both.links(first, second)
            own = both.codes(links.link_first, links.link_second)
            place = np.searchsorted(codes, own)
            found = codes[place] == own
            n = documents[place[found]]
            rare, times = np.unique(own[~found], return_counts=True)
            rare = [{"first": a, "second": b, "links": t} for a, b, t in zip(*(x.tolist() for x in (*both.ids(rare), times)))]
            return (len(links.first), len(links.second), len(links.group_ends), len(own), both.groups(links),
                    int((n == best[links.link_first[found]]).sum()), int(n.sum()), rare)

        return lambda first, second: zip(*map(row, first.to_pylist(), second.to_pylist()))

    aligned = encoded.select("keys", "row", text_function(prepare, RESULT)("ids.first", "ids.second").alias("alignment"))
    if len(counts.value[1]) == sent_pairs:
        # What the links of rarer pairs add.
        rare = aligned.select("row", F.inline("alignment.rare")).join(pairs, ["first", "second"]).join(F.broadcast(most), "first")
        more = rare.groupBy("row").agg(F.sum(F.col("links") * F.col("documents")).alias("more"), F.sum(F.when(F.col("documents") == F.col("most"), F.col("links")).otherwise(0)).alias("more_best"))
        add = lambda field, more: F.col(f"alignment.{field}") + F.coalesce(more, F.lit(0))
        aligned = aligned.join(more, "row", "left").withColumn("alignment", F.col("alignment").withField("documents", add("documents", "more")).withField("n_best", add("n_best", "more_best")))
    return aligned.select("keys.*", F.col("alignment").dropFields("rare").alias("alignment"))

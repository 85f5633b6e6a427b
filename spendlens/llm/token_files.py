"""Token ids of a corpus in compressed files, from which single documents can be read.

A file is a row of independent Zstandard frames, each with a checksum, that hold token ids as little-endian unsigned
32-bit integers. Two skippable frames end it: an index of its documents, and the seek table of the Zstandard seekable
format, which gives every frame's sizes and checksum. Any Zstandard tool can decompress a file; a reader that wants a
few documents fetches the end of the file and the frames that hold them.

Tasks write files in the order of the documents' ids. A task that is run again writes new files; the manifest, a small
table beside them, names the ones that count.
"""

from __future__ import annotations

import json
import re
import struct
import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spendlens.llm.byte_level import SMALL_LETTERS, load_tokenizer, piece_ids
from spendlens.llm.text import utf8

FRAME_BYTES = 1 << 20
FILE_BYTES = 1 << 28
BATCH_BYTES = 1 << 23
KNOWN_WORDS = 1_000_000
ID_BYTES = 4

# The Zstandard seekable format: magic numbers, the descriptor of a table with checksums, and the layout of the end.
INDEX_MAGIC, TABLE_MAGIC, SEEKABLE_MAGIC, WITH_CHECKSUMS = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1, 0x80
HEADER, ENTRY, FOOTER = struct.Struct("<II"), struct.Struct("<III"), struct.Struct("<IBI")

# The split pattern of word tokenizers that leave white space out, and their normal form: white space alone parts words.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# A word up to its last letter, and the ASCII punctuation after it.
STEM = re.compile(rb"(.*[a-z])([^\sa-z0-9'\x80-\xff]+)", re.DOTALL)


def write_tokens(documents: DataFrame, folder: str, tokenizer_file: str, end_id: int | None = None, key: str = "doc_id", text: str = "text") -> None:
    """Encodes each row's whole ``text`` and writes the ids under ``folder``, in ascending order of ``key``.

    ``folder`` must be shared by all machines, and new. ``tokenizer_file`` is a ``.json`` file of the ``tokenizers``
    library. No special token is added but ``end_id`` after each document. Missing keys come first; rows of one key are
    ordered by a hash of their text. A missing text counts as empty. Other columns are ignored.
    """
    with open(tokenizer_file, "rb") as file:
        content = documents.sparkSession.sparkContext.broadcast(file.read())
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(text).alias("tie"))
    dealt = rows.repartitionByRange("key", "tie").sortWithinPartitions("key", "tie").select("key", "text")
    kind = dealt.schema["key"].dataType
    key_type = to_arrow_schema(dealt.schema).field("key").type
    manifest = StructType.fromDDL(f"part int, number int, file string, documents long, tokens long, first {kind.simpleString()}, last {kind.simpleString()}")
    end = b"" if end_id is None else struct.pack("<I", end_id)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, file = word_encoder(content.value), TaskContext.get().partitionId(), None
        done = []
        for batch in batches:
            for document, ids in zip(batch.column("key"), map(encode, utf8(batch.column("text")))):
                file = file or TokenFile(folder, key_type)
                file.add(document, ids + end)
                if file.bytes >= FILE_BYTES:
                    done, file = [*done, file.close()], None
        if file:
            done.append(file.close())
        if done:
            yield pa.RecordBatch.from_pylist([{"part": part, "number": i} | row for i, row in enumerate(done)], to_arrow_schema(manifest))

    dealt.mapInArrow(write, manifest).write.parquet(f"{folder}/manifest")


@lru_cache(maxsize=1)
def word_encoder(content: bytes) -> Callable[[bytes], bytes]:
    """A function from a UTF-8 text to its ids as bytes; it stays with the worker, as do the words it has met."""
    tokenizer = load_tokenizer(content)
    ids = piece_ids(tokenizer, SMALL_LETTERS)
    pack = lambda numbers: struct.pack(f"<{len(numbers)}I", *numbers)
    if not parts_at_white_space(tokenizer):
        return lambda text: pack(tokenizer.encode(text.decode(), add_special_tokens=False).ids)

    class Words(dict):
        def __missing__(self, word: bytes) -> bytes:
            ended = STEM.fullmatch(word)
            found = self[ended[1]] + self[ended[2]] if ended and b"<|" not in word else pack(ids(word))
            self[word] = found
            return found

    known = Words()

    def encode(text: bytes) -> bytes:
        if len(known) > KNOWN_WORDS:
            known.clear()
        # Letter case stays where it can matter: in special tokens, and before combining accents.
        plain = b"<|" not in text and b"\xcc" not in text
        return b"".join(map(known.__getitem__, (text.lower() if plain else text).split()))

    return encode


def parts_at_white_space(tokenizer) -> bool:
    """Whether a text's ids are those of its words, one after the other."""
    settings = json.loads(tokenizer.to_str())
    steps = (settings["pre_tokenizer"] or {}).get("pretokenizers", [{}])
    normal = [n["type"] for n in (settings["normalizer"] or {}).get("normalizers", [])]
    added = all(not (t["lstrip"] or t["rstrip"] or t["normalized"] or t["single_word"]) and t["content"].startswith("<|") and not set(t["content"]) & set(" \t\n\r\v\f")
                for t in settings["added_tokens"])
    return steps[0].get("pattern") == {"Regex": WORD_PATTERN} and normal == ["NFC", "Replace", "Lowercase"] and added and not settings["post_processor"]


def open_store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system that a folder lies in, and its path there."""
    return fs.FileSystem.from_uri(folder) if re.match(r"\w+:", folder) else (fs.LocalFileSystem(), folder)


class TokenFile:
    """A file being written: ids gather until they fill a frame."""

    def __init__(self, folder: str, key_type: pa.DataType):
        store, path = open_store(folder)
        self.name = f"tokens-{uuid.uuid4().hex}.zst"
        self.out = store.open_output_stream(f"{path}/{self.name}", compression=None)
        self.compressor = zstandard.ZstdCompressor(level=3, write_checksum=True, write_content_size=True)
        self.key_type, self.keys, self.sizes = key_type, [], []
        self.waiting, self.waiting_bytes, self.bytes, self.table = [], 0, 0, []

    def add(self, key: pa.Scalar, ids: bytes) -> None:
        self.keys.append(key.as_py())
        self.sizes.append(len(ids) // ID_BYTES)
        self.bytes += len(ids)
        self.waiting.append(ids)
        self.waiting_bytes += len(ids)
        if self.waiting_bytes >= FRAME_BYTES:
            self.flush()

    def flush(self) -> None:
        """Writes what waits, in frames of a bounded size; a long document takes several."""
        ids = b"".join(self.waiting)
        for start in range(0, len(ids), FRAME_BYTES):
            part = ids[start : start + FRAME_BYTES]
            frame = self.compressor.compress(part)
            self.out.write(frame)
            self.table.append((len(frame), len(part), xxhash.xxh64_intdigest(part) & 0xFFFFFFFF))
        self.waiting, self.waiting_bytes = [], 0

    def close(self) -> dict:
        self.flush()
        index = pa.table({"key": pa.array(self.keys, self.key_type), "tokens": pa.array(self.sizes, pa.int64())})
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, index.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
            writer.write_table(index)
        frame = sink.getvalue().to_pybytes()
        self.out.write(HEADER.pack(INDEX_MAGIC, len(frame)) + frame)
        self.table.append((HEADER.size + len(frame), 0, xxhash.xxh64_intdigest(b"") & 0xFFFFFFFF))
        table = b"".join(ENTRY.pack(*entry) for entry in self.table) + FOOTER.pack(len(self.table), WITH_CHECKSUMS, SEEKABLE_MAGIC)
        self.out.write(HEADER.pack(TABLE_MAGIC, len(table)) + table)
        self.out.close()
        known = [k for k in self.keys if k is not None]
        return {"file": self.name, "documents": len(self.keys), "tokens": sum(self.sizes), "first": known[0] if known else None, "last": known[-1] if known else None}


class TokenReader:
    """A written file: its documents' keys and sizes, and the ids of any of them.

    ``decompressed`` counts the frames that were needed. A frame that doesn't match its checksum is an error.
    """

    def __init__(self, folder: str, name: str):
        store, path = open_store(folder)
        self.file = store.open_input_file(f"{path}/{name}")
        size = self.file.size()
        frames, _, magic = FOOTER.unpack(self.file.read_at(FOOTER.size, size - FOOTER.size))
        if magic != SEEKABLE_MAGIC:
            raise ValueError(f"{name} has no seek table")
        at = size - FOOTER.size - frames * ENTRY.size
        table = list(ENTRY.iter_unpack(self.file.read_at(frames * ENTRY.size, at)))
        at -= HEADER.size + table[-1][0]
        index = pa.ipc.open_stream(self.file.read_at(table[-1][0], at)[HEADER.size :]).read_all()
        self.keys, self.sizes = index.column("key"), index.column("tokens").to_pylist()
        self.frames, start, position = [], 0, 0
        for packed, plain, checksum in table[:-1]:
            self.frames.append((start, start + plain, position, packed, checksum))
            start, position = start + plain, position + packed
        self.decompressed, self.number, self.content = 0, None, b""

    def frame(self, number: int) -> bytes:
        if number != self.number:
            start, end, position, packed, checksum = self.frames[number]
            content = zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, position))
            if len(content) != end - start or xxhash.xxh64_intdigest(content) & 0xFFFFFFFF != checksum:
                raise ValueError(f"frame {number} doesn't match its checksum")
            self.decompressed, self.number, self.content = self.decompressed + 1, number, content
        return self.content

    def ids(self, start: int, tokens: int) -> bytes:
        """The ids of ``tokens`` tokens from the one numbered ``start`` on, as bytes."""
        first, last, parts = start * ID_BYTES, (start + tokens) * ID_BYTES, []
        while first < last:
            number = self.find(first)
            begin, end = self.frames[number][:2]
            parts.append(self.frame(number)[first - begin : last - begin])
            first = end
        return b"".join(parts)

    def find(self, byte: int) -> int:
        """The number of the frame that holds a byte."""
        low, high = 0, len(self.frames) - 1
        while low < high:
            middle = (low + high) // 2
            low, high = (low, middle) if byte < self.frames[middle][1] else (middle + 1, high)
        return low


def read_tokens(spark: SparkSession, folder: str, keys: list | None = None, into: str = "doc_id") -> DataFrame:
    """The documents written under ``folder``: their key, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the number of ids before the document in the whole corpus; ``ids`` are little-endian unsigned 32-bit
    integers, as bytes. With ``keys``, only these documents are returned, and only the frames that hold them are read.
    A corpus without documents gives no rows.
    """
    manifest = spark.read.parquet(f"{folder}/manifest")
    # One row a file, so one task can number them.
    before = F.sum("tokens").over(Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1))
    files = manifest.withColumn("start", F.coalesce(before, F.lit(0)).cast("long"))
    if keys is not None:
        files = files.where(F.exists(F.array(*map(F.lit, keys)), lambda k: k.between(F.col("first"), F.col("last"))) if keys else F.lit(False))
    wanted = None if keys is None else set(keys)
    result = StructType().add(into, manifest.schema["first"].dataType).add("start", "long").add("n_tokens", "long").add("ids", "binary")
    schema = to_arrow_schema(result)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                reader = TokenReader(folder, row["file"])
                rows, size, place = [], 0, 0
                for key, tokens in zip(reader.keys.to_pylist(), reader.sizes):
                    if wanted is None or key in wanted:
                        rows.append((key, row["start"] + place, tokens, reader.ids(place, tokens)))
                        size += len(rows[-1][3]) + 64
                    place += tokens
                    if size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    tasks = max(1, manifest.count())
    return files.select("file", "start").repartitionByRange(tasks, "file").mapInArrow(read, result)

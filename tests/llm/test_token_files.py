"""Token files against the tokenizer's own library, and their frames against the Zstandard tools' view of them."""

import os
import struct
from itertools import accumulate

import pytest
import zstandard
from tokenizers import Tokenizer

from spendlens.llm import token_files
from spendlens.session import work_dir

END = 7
TEXTS = ["Plain words, twice: plain words.", "don't STOP Été H̱ naïve café", None, "", " \t\n ", "a<|endoftext|>b <|ENDOFTEXT|>", "x" * 50_000,
         "12,5 %%% ... (odd) ßss 你好 \U0001f600", "line\x1cone\x85two three", "word " * 400_000]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def written(spark, tokenizer_file):
    """Documents in no order, with a missing id and a repeated row, and where their ids were written."""
    rows = [(3 * i % 10, text, "a", "b") for i, text in enumerate(TEXTS)] + [(None, "no id", "a", "b"), (4, "same", "a", "b"), (4, "same", "a", "b")]
    folder = work_dir(spark, "token-files")
    documents = spark.createDataFrame(rows, "doc_id long, text string, key string, tie string").repartition(4)
    token_files.write_tokens(documents, folder, tokenizer_file, END)
    return rows, folder


def expected(rows, tokenizer_file):
    encode = Tokenizer.from_file(tokenizer_file).encode
    return [(key, [*encode(text or "", add_special_tokens=False).ids, END]) for key, text, *_ in rows]


def test_files_hold_the_ids_that_the_library_gives(spark, written, tokenizer_file):
    rows, folder = written
    found = sorted(token_files.read_tokens(spark, folder).collect(), key=lambda r: r.start)
    assert [r.start for r in found] == [0, *accumulate(r.n_tokens for r in found)][:-1]
    assert [r.doc_id for r in found] == [None, *sorted(key for key, *_ in rows if key is not None)]
    ids = lambda r: (r.doc_id, list(struct.unpack(f"<{r.n_tokens}I", r.ids)))
    order = lambda pair: (pair[0] is not None, pair[0] or 0, pair[1])
    assert sorted(map(ids, found), key=order) == sorted(expected(rows, tokenizer_file), key=order)


def test_one_document_needs_only_its_frames(spark, written):
    rows, folder = written
    assert [r.doc_id for r in token_files.read_tokens(spark, folder, keys=[5, 77]).collect()] == [5]
    assert token_files.read_tokens(spark, folder, keys=[]).count() == 0
    file = max(spark.read.parquet(f"{folder}/manifest").collect(), key=lambda r: r.tokens).file
    reader = token_files.TokenReader(folder, file)
    assert len(reader.frames) > 1 and reader.decompressed == 0
    reader.ids(0, 1)
    assert reader.decompressed == 1


def test_a_file_is_a_row_of_zstandard_frames(spark, written):
    _, folder = written
    store, path = token_files.open_store(folder)
    for row in spark.read.parquet(f"{folder}/manifest").collect():
        with store.open_input_file(f"{path}/{row.file}") as file:
            plain = zstandard.ZstdDecompressor().stream_reader(file.read(), read_across_frames=True).read()
        assert len(plain) == row.tokens * token_files.ID_BYTES


def test_a_damaged_frame_is_an_error(spark, tokenizer_file):
    folder = work_dir(spark, "damaged")
    token_files.write_tokens(spark.createDataFrame([(1, "some words")], "doc_id long, text string"), folder, tokenizer_file)
    name = spark.read.parquet(f"{folder}/manifest").first().file
    store, path = token_files.open_store(folder)
    with store.open_input_file(f"{path}/{name}") as file:
        content = bytearray(file.read())
    content[12] ^= 1  # deliberately corrupted for this test
    with store.open_output_stream(f"{path}/{name}", compression=None) as file:
        file.write(bytes(content))
    with pytest.raises(Exception):
        token_files.TokenReader(folder, name).ids(0, 1)


def test_no_documents_give_no_rows(spark, tokenizer_file):
    folder = work_dir(spark, "no-tokens")
    token_files.write_tokens(spark.createDataFrame([], "doc_id long, text string"), folder, tokenizer_file)
    assert token_files.read_tokens(spark, folder).count() == 0

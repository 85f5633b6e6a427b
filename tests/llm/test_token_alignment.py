"""Aligned tokens against a plain version that compares every pair of tokens of whole encoded texts."""

import os
from collections import defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from spendlens.llm import token_alignment

WORDS = "Haanth entionand über café's the of, \"quoted\" 12,50 Ünïcödé 你好 \U0001f600 x\x1cy".split(" ")
TEXTS = [None, "", " ", "\n", "a", " two  spaces ", "tab\tand\n\nlines\n end ", "<|endoftext|> is text, </s> too", "has ▁ its own mark", "nul\x00 and \x7f", "z" * 3000,
         "the same row", "the same row"] + [" ".join(WORDS[i % 7 :] + WORDS[: i % 5]) for i in range(12)] + ["very long " * 20_000]


def plain_version(texts, files):
    """n_a, n_b, n_groups, n_links, groups, n_best and the summed counts of each text, by the definition."""
    first, second = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in visible)}
    rows, holders = [], defaultdict(set)
    for number, text in enumerate(texts):
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids
        b = second.encode(text or "")
        a_bytes = [bytes(byte_of[c] for c in first.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(p[1:-1], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, map(second.id_to_piece, b))]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            a = b = a_bytes = b_bytes = []
        # The tokens that hold each byte, as places in both rows.
        held = [*zip(*([i for i, token in enumerate(tokens) for _ in token] for tokens in (a_bytes, b_bytes)))]
        places = [*dict.fromkeys(held)]
        links = [(a[i], b[j]) for i, j in places]
        groups, start = [], 0
        for k in range(1, len(places) + 1):
            if k == len(places) or places[k][0] != places[k - 1][0] and places[k][1] != places[k - 1][1]:
                own = [dict.fromkeys(side) for side in zip(*places[start:k])]
                groups.append("|".join(",".join(str(ids[i]) for i in side) for ids, side in zip((a, b), own)))
                start = k
        for pair in links:
            holders[pair].add(number)
        rows.append((len(a), len(b), len(groups), ";".join(groups), links))
    best = defaultdict(int)
    for (a, _), held in holders.items():
        best[a] = max(best[a], len(held))
    return [(n_a, n_b, n_groups, len(links), groups, sum(len(holders[p]) == best[p[0]] for p in links), sum(len(holders[p]) for p in links))
            for n_a, n_b, n_groups, groups, links in rows]


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.mark.parametrize("sent_pairs", [1_000_000, 20])
def test_alignment_equals_the_plain_version(spark, files, sent_pairs):
    documents = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(TEXTS)], "doc_id long, text string, first string, row string").repartition(3)
    aligned = token_alignment.align_tokens(documents, *files, keys=["doc_id", "first", "row"], sent_pairs=sent_pairs).orderBy("doc_id").collect()
    expected = plain_version(TEXTS, files)
    assert len(aligned) == len(expected)
    for row, own in zip(aligned, expected):
        assert tuple(row.alignment) == own, TEXTS[row.doc_id][:50]


def test_no_documents(spark, files):
    assert token_alignment.align_tokens(spark.createDataFrame([], "doc_id long, text string"), *files, keys=["doc_id"]).count() == 0

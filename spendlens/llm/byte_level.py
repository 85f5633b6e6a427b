"""The characters that byte-level vocabularies write for bytes, and a short way to encode plain words with them."""

from __future__ import annotations

import os
import re
from collections.abc import Callable

# Visible bytes stand for themselves, all others for the characters from U+0100 on, in order.
_VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_HIDDEN = [b for b in range(256) if b not in _VISIBLE]
BYTE_CHARS = {b: b for b in _VISIBLE} | {b: 256 + i for i, b in enumerate(_HIDDEN)}
CHAR_BYTES = {chr(c): b for b, c in BYTE_CHARS.items()}

# Latin letters, plain or accented, in UTF-8. No normal form changes the small ones, nor does a change to lower case.
SMALL_LETTERS = rb"(?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf])+"
LETTERS = rb"(?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+"
# ASCII punctuation but the apostrophe, which some split patterns keep with letters.
MARKS = rb"[!-&(-/:-@\[-`{-~]+"


def token_bytes(token: str) -> bytes:
    """The bytes that a token of a byte-level vocabulary stands for."""
    return bytes(map(CHAR_BYTES.__getitem__, token))


def load_tokenizer(content: bytes):
    """The tokenizer in a ``.json`` file's content, on one thread, without cutting or padding."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(content.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def piece_ids(tokenizer, word: bytes) -> Callable[[bytes], list[int]]:
    """A function from a piece of UTF-8 text to its token ids.

    ``word`` is a pattern of words that the tokenizer neither changes nor splits before it merges. They, and ASCII marks
    after them, go straight to the vocabulary's merges, which takes less than half the time; all else takes the
    library's whole way.
    """
    simple, tokenize = re.compile(b"(" + word + b")(" + MARKS + b")?"), tokenizer.model.tokenize

    def ids(piece: bytes) -> list[int]:
        if found := simple.fullmatch(piece):
            return [t.id for part in found.groups(b"") if part for t in tokenize(part.decode("latin-1").translate(BYTE_CHARS))]
        return tokenizer.encode(piece.decode(), add_special_tokens=False).ids

    return ids

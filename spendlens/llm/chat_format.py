"""Formats conversations for training: typed content parts, turn markers, a loss mask.

A visitor flattens the parts of a turn in order: text is escaped, an image, audio clip or document becomes a
placeholder with a reference to the attachment and the number of tokens it will take. Markers can't be
forged: where a text holds one, an escape sign is put into it, and reading removes the sign again.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, BODY, END = "<|turn|>", "<|body|>", "<|end|>"
PLACEHOLDERS = {"image": "<|image|>", "audio": "<|audio|>", "document": "<|document|>"}
# Strings that other chat templates give a meaning; they are escaped as well.
FOREIGN = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|im_start|>", "<|im_end|>", "<|endoftext|>")
CONTROL = re.compile("|".join(map(re.escape, (TURN, BODY, END, *PLACEHOLDERS.values(), *FOREIGN))))
ESCAPE = "\\"
TURNS = re.compile(f"{re.escape(TURN)}(.*?){re.escape(BODY)}(.*?){re.escape(END)}", re.S)
# Tokens an attachment takes: by image patch, by second of audio, by page.
PATCH_PIXELS, TOKENS_A_SECOND, TOKENS_A_PAGE = 28, 25, 800
# A conversation is given out in pieces of about this many characters, each of whole turns.
PIECE_CHARS = 1_000_000

PART = "type string, text string, ref string, width int, height int, seconds double, pages int"
FORMATTED = """piece int, formatted string, loss array<struct<start:int,end:int>>,
    attachments array<struct<turn:long,type:string,ref:string,at:int,n_tokens:long>>"""


def escape(text: str) -> str:
    """The text with its escape signs doubled and one sign inside each control string, after the first character."""
    return CONTROL.sub(lambda m: m[0][0] + ESCAPE + m[0][1:], text.replace(ESCAPE, ESCAPE * 2))


def unescape(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)


class Flattener:
    """Visits the parts of a turn; ``out`` is the turn's text and ``attachments`` what it refers to."""

    def __init__(self, turn: int):
        self.turn, self.out, self.attachments = turn, "", []

    def visit(self, part: dict) -> None:
        getattr(self, f"visit_{part['type']}", self.visit_text)(part)

    def visit_text(self, part: dict) -> None:
        self.out += escape(part["text"] or "")

    def visit_image(self, part: dict) -> None:
        self.attach(part, math.ceil(known(part["width"]) / PATCH_PIXELS) * math.ceil(known(part["height"]) / PATCH_PIXELS))

    def visit_audio(self, part: dict) -> None:
        self.attach(part, math.ceil(known(part["seconds"]) * TOKENS_A_SECOND))

    def visit_document(self, part: dict) -> None:
        self.attach(part, int(known(part["pages"])) * TOKENS_A_PAGE)

    def attach(self, part: dict, n_tokens: int) -> None:
        self.attachments.append({"turn": self.turn, "type": part["type"], "ref": part["ref"], "at": len(self.out), "n_tokens": n_tokens})
        self.out += PLACEHOLDERS[part["type"]]


def known(size: float | None) -> float:
    return 0 if size is None or pd.isna(size) else size


def text_part(text: str) -> Column:
    """A text column as the ``parts`` of a turn."""
    empty = [F.lit(None).cast(kind).alias(name) for name, kind in (field.split() for field in PART.split(", ")[2:])]
    return F.array(F.struct(F.lit("text").alias("type"), F.col(text).alias("text"), *empty))


def format_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         parts: str | Column = "parts", learn_from: str = "assistant") -> DataFrame:
    """One row per piece of a conversation: conversation (the id), piece (from 0), the ``formatted`` text, ``loss``
    (spans of what the role ``learn_from`` says) and ``attachments``.

    ``parts`` is an array of structs as in ``PART``, or ``text_part`` of a text column. Turns come in the order
    of ``turn``, missing numbers first; repeated ones stay, ordered by role and content. A missing role, text,
    id, size or list of parts counts as empty; a part of unknown type counts as text. Other columns are ignored.

    Spark sorts the turns by conversation, and each task reads them one after the other, so that a conversation
    of any length takes bounded memory.
    """
    rows = turns.select(
        F.col(conversation).alias("conversation"), F.col(turn).cast("long").alias("turn"),
        F.coalesce(role, F.lit("")).alias("role"), (F.col(parts) if isinstance(parts, str) else parts).alias("parts"))
    kind = rows.schema["conversation"].dataType.simpleString()
    order = F.to_json("parts")
    rows = rows.repartition("conversation").sortWithinPartitions("conversation", "turn", "role", order)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, piece, text, loss, attachments = None, 0, "", [], []
        started = False

        def given() -> pd.DataFrame:
            return pd.DataFrame({"conversation": pd.Series([now], dtype=object), "piece": [piece], "formatted": [text], "loss": [loss], "attachments": [attachments]})

        for batch in batches:
            for own, number, who, content in zip(batch["conversation"].astype(object), batch["turn"], batch["role"], batch["parts"]):
                own = None if pd.isna(own) else own
                if started and (own != now or len(text) >= PIECE_CHARS):
                    yield given()
                    piece, text, loss, attachments = piece + 1 if own == now else 0, "", [], []
                now, started = own, True
                visitor = Flattener(0 if pd.isna(number) else int(number))
                for part in content if content is not None else ():
                    visitor.visit(part)
                text += f"{TURN}{escape(who)}{BODY}"
                attachments += ({**a, "at": a["at"] + len(text)} for a in visitor.attachments)
                if who == learn_from:
                    loss.append({"start": len(text), "end": len(text) + len(visitor.out)})
                text += visitor.out + END
        if started:
            yield given()

    return rows.mapInPandas(run, f"conversation {kind}, {FORMATTED}")


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) pairs that a formatted text was made of; placeholders stay as they are."""
    return [(unescape(role), unescape(text)) for role, text in TURNS.findall(formatted)]

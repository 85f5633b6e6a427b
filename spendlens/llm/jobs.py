"""Jobs over a folder of text tables: each applies one operator to a whole table and returns a digest of it."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm import chat_format, context_mixing, hard_negatives, mixing, pii, secret_scan, simhash, spot_signatures, token_alignment, token_counts, token_files, toxicity
from spendlens.llm.decontamination import find_passages, hit_words, is_contaminated
from spendlens.llm.text import span_text
from spendlens.session import work_dir

TOKENIZER = "byte_bpe_50k.json"
# A text with more tokens doesn't fit the context of the small models it is meant for.
MOST_TOKENS = 512
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
# The id that ends a document in token files.
END_ID = 1


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def span_columns(spans: str, kinds: tuple[str, ...], base: tuple[str, ...]) -> list[Column]:
    """The number of spans of each base kind, a hash of the base spans, and all spans as text."""
    of = lambda *kinds: F.filter(spans, lambda s: s["kind"].isin(*kinds))
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in base]
    return [*counts, F.sha2(span_text(kinds, of(*base)), 256).alias("base_sha256"), span_text(kinds, F.col(spans)).alias("spans")]


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources to target weights takes."""
    mix = mixing.plan_mix(read(spark, data_dir, "documents"))
    sources = spark.createDataFrame([(i, s.size, s.target) for i, s in enumerate(mix.sources)], "source_number int, source_size long, target double")
    return mixing.taken_words(mix).join(F.broadcast(sources), "source_number").select("doc_id", "size", "source_size", "target", "taken")


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets in each document, as counts, a hash of those found by pattern, and all spans."""
    found = secret_scan.find_secrets(read(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", *span_columns("secrets.spans", secret_scan.KINDS, secret_scan.PATTERN_KINDS))


def part_of(parts: int) -> Column:
    """A number from 0 to ``parts`` - 1 for each document, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's probability by a language model that learns from nine tenths of the documents."""
    scored = context_mixing.score_texts(read(spark, data_dir, "documents"), part_of(10) != 0)
    return scored.withColumn("learned", ~F.col("learned")).withColumnRenamed("learned", "held_out")


def toxic_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's toxicity, by a grammar that learns from four fifths of the labelled documents."""
    documents = read(spark, data_dir, "documents")
    model = toxicity.train(documents, read(spark, data_dir, "labels").where(part_of(5) != 0))
    scored = toxicity.score_toxicity(documents.select("doc_id", "text"), model)
    score = F.col("toxicity.score")
    return scored.select("doc_id", F.coalesce(part_of(5) == 0, F.lit(False)).alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data in each document, as counts, a hash of the kinds always reported, and all spans."""
    found = pii.find_personal_data(read(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", *span_columns("personal.spans", pii.KINDS, pii.ALWAYS))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands in a benchmark, and in which items."""
    found = find_passages(read(spark, data_dir, "documents").select("doc_id", "text"), read(spark, data_dir, "benchmark"))
    items = F.col("passages.items")
    return found.select("doc_id", "passages.n_words", hit_words().alias("n_hit"), F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), is_contaminated().alias("contaminated"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint, and the smallest id of its group of near-duplicates."""
    grouped = simhash.group_documents(read(spark, data_dir, "documents"))
    return grouped.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_tokens(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Each document's number of tokens, and whether it is too long; ``tokenizers`` defaults to TOKENIZER_DIR."""
    file = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER)
    counted = token_counts.count_tokens(read(spark, data_dir, "documents").select("doc_id", "text"), file)
    return counted.select("doc_id", "tokens.*", (F.col("tokens.n_tokens") > MOST_TOKENS).alias("over_limit"))


def tokenized_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Writes all documents as token ids, and reads back where each one starts, its length and its checksum."""
    folder = work_dir(spark, "tokens")
    token_files.write_tokens(read(spark, data_dir, "documents"), folder, os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], WORD_TOKENIZER), END_ID)
    return token_files.read_tokens(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def aligned_tokens(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How each document's tokens in two vocabularies line up, and how common its pairs of overlapping tokens are."""
    files = [os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name) for name in (TOKENIZER, PIECE_TOKENIZER)]
    aligned = token_alignment.align_tokens(read(spark, data_dir, "documents"), *files, keys=["doc_id"])
    groups = F.col("alignment.groups")
    return aligned.select("doc_id", F.col("alignment.n_first").alias("n_a"), F.col("alignment.n_second").alias("n_b"), "alignment.n_groups", "alignment.n_links",
                          "alignment.n_best", F.col("alignment.documents").alias("count_sum"), F.when(groups == "", "").otherwise(F.sha2(groups, 256)).alias("groups_sha256"))


def nearest_negatives(embeddings: DataFrame) -> DataFrame:
    """Hard negatives for one row in a hundred, as whole numbers of 256ths."""
    return hard_negatives.mine_hard_negatives(embeddings, F.col("vec_id") % 100 == 0, "vec_id", "label", "embedding")


def conversation_digest(turns: DataFrame) -> DataFrame:
    """Formats conversations and reads them back: turns and loss text as counts and hashes, one row per conversation."""
    formatted = chat_format.format_conversations(turns, parts=chat_format.text_part("text"))
    kind = formatted.schema["conversation"].dataType.simpleString()
    pieces = formatted.repartition("conversation").sortWithinPartitions("conversation", "piece")
    fields = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        digest = None
        for batch in batches:
            for piece in batch.itertuples(index=False):
                if piece.piece == 0:
                    if digest:
                        yield digest.row()
                    digest = Digest(piece.conversation)
                digest.add(piece.formatted, piece.loss)
        if digest:
            yield digest.row()

    return pieces.mapInPandas(run, f"conv_id {kind}, {fields}")


class Digest:
    """Counts and hashes of one conversation's formatted pieces."""

    def __init__(self, conversation):
        self.conversation, self.turns, self.loss_chars, self.chars = conversation, 0, 0, 0
        self.turns_hash, self.loss_hash = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, loss: list[dict]) -> None:
        for role, text in chat_format.read_turns(formatted):
            self.turns += 1
            self.turns_hash.update(f"{role}\n{text}\n".encode())
        for span in loss:
            text = chat_format.unescape(formatted[span["start"] : span["end"]])
            self.loss_chars += len(text)
            self.loss_hash.update(text.encode())
        self.chars += len(formatted)

    def row(self) -> pd.DataFrame:
        own = pd.Series([None if pd.isna(self.conversation) else self.conversation], dtype=object)
        return pd.DataFrame({"conv_id": own, "n_turns": self.turns, "turns_sha256": self.turns_hash.hexdigest(), "loss_chars": self.loss_chars,
                             "loss_sha256": self.loss_hash.hexdigest(), "formatted_chars": self.chars})


def edited_likeness(documents: DataFrame, columns: list[str], versions: Callable[..., Sequence[bytes]]) -> DataFrame:
    """How alike the fingerprints of each text are to those of its edited version and of another text; ``versions``
    makes the three from the values in ``columns``."""
    own, edited, other = (F.col("versions")[i] for i in range(3))
    return spot_signatures.compare_texts(documents, columns, versions).select(
        "doc_id", own["n_chars"].alias("n_chars"), edited["sha256"].alias("edited_sha256"), own["fingerprint"].alias("fingerprint"),
        edited["fingerprint"].alias("edited_fingerprint"), edited["likeness"].alias("near_edited"), other["likeness"].alias("near_next"))

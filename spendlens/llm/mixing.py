"""Mixes sources of documents to target weights, as shards of fixed-length blocks.

The words of each source are packed into blocks of equal length, numbered from 0. For every output shard the
number of blocks from each source is drawn from a multinomial distribution over what is still due. A slot's
rank within its source then goes through a pseudorandom permutation of the source's block numbers, a new one
for each pass, and slots and blocks are joined by number. So no document is used more often than its source,
and every shard can be drawn anew by any task.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.session import checkpoint_root

WEIGHTS = (1, 2, 3)
MOST_PASSES = 3
BLOCK_WORDS = 128
SHARD_BLOCKS = 4096
# About how many words are packed one after the other.
CHUNK_WORDS = 2_000_000
WORD = r"[^\x20\x09-\x0D]+"
WORD_AND_SPACE = r"[\x20\x09-\x0D]*" + WORD


@dataclass
class Source:
    """A source of the mix: its words and blocks, the words wanted from it and the blocks to take."""

    name: str | None
    size: int
    blocks: int
    target: float = 0.0
    quota: int = 0


@dataclass
class Mix:
    """A planned mix. ``pieces``: the part of each document in each block; ``slots``: the blocks of each shard.

    Spark takes ``slots`` for as small as the list of shards, so joins with it ask for a merge, not a broadcast.
    """

    sources: list[Source]
    pieces: DataFrame
    slots: DataFrame


def set_targets(sources: list[Source], weights: tuple[float, ...] = WEIGHTS, most: float = MOST_PASSES) -> None:
    """Shares all words by weight (repeating over the sources in order); what is over ``most`` times a
    source's size is shared out again among the others."""
    left, open_ = float(sum(s.size for s in sources)), dict(zip(range(len(sources)), weights * len(sources)))
    while open_:
        share = left / sum(open_.values())
        full = [i for i, weight in open_.items() if share * weight > most * sources[i].size]
        for i in full or open_:
            sources[i].target = float(most * sources[i].size) if full else share * open_[i]
        left -= sum(sources[i].target for i in full)
        open_ = {i: weight for i, weight in open_.items() if i not in full} if full else {}
    for s in sources:
        s.quota = min(round(s.target / s.size * s.blocks), most * s.blocks) if s.size else 0


def draw(due: np.ndarray, slots: int, random: np.random.Generator) -> np.ndarray:
    """Blocks from each source for some slots: a multinomial draw over what is due, and again for what went beyond."""
    counts = np.zeros_like(due)
    while (missing := slots - int(counts.sum())) > 0:
        left = due - counts
        counts += np.minimum(random.multinomial(missing, left / left.sum()), left)
    return counts


def shard_counts(due: np.ndarray, shard: int, shards: int, slots: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The blocks that a shard takes from each source, and those that earlier shards take.

    Shards are halved again and again, each half with its own draw, so that a shard follows from a few draws.
    """
    low, high, before = 0, shards, np.zeros_like(due)
    while high - low > 1:
        middle = (low + high) // 2
        first = draw(due, (middle - low) * slots, np.random.default_rng((seed, low, high)))
        if shard < middle:
            due, high = first, middle
        else:
            due, before, low = due - first, before + first, middle
    return due, before


def permuted(ranks: np.ndarray, size: int, key: int) -> np.ndarray:
    """A pseudorandom permutation of 0 to ``size`` - 1, by a Feistel network that goes on until it is in range."""
    half = np.uint64(max(1, (int(size - 1).bit_length() + 1) // 2))
    low = np.uint64((1 << int(half)) - 1)
    out, open_ = ranks.astype(np.uint64), np.arange(len(ranks))
    while len(open_):
        left, right = out[open_] >> half, out[open_] & low
        for turn in range(4):
            mixed = (right + np.uint64(zlib.crc32(f"{key} {turn}".encode()))) * np.uint64(0x9E3779B97F4A7C15)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(29))) >> np.uint64(17) & low)
        out[open_] = left << half | right
        open_ = open_[out[open_] >= size]
    return out.astype(np.int64)


def draw_slots(sources: list[Source], shard_blocks: int, seed: int):
    """A function for ``mapInPandas`` that turns shard numbers into the shards' slots."""
    quotas, blocks = (np.array([getattr(s, f) for s in sources], np.int64) for f in ("quota", "blocks"))
    shards = -(-int(quotas.sum()) // shard_blocks)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for shard in (int(s) for batch in batches for s in batch["id"]):
            # The last shard is as long as what is left.
            full = np.append(quotas, shards * shard_blocks - quotas.sum())
            counts, before = shard_counts(full, shard, shards, shard_blocks, seed)
            source = np.repeat(np.arange(len(sources)), counts[:-1])
            block = np.zeros(len(source), np.int64)
            for i in np.flatnonzero(counts[:-1]).tolist():
                ranks = before[i] + np.arange(counts[i])
                for turn in np.unique(ranks // blocks[i]).tolist():
                    own = ranks // blocks[i] == turn
                    block[np.flatnonzero(source == i)[own]] = permuted(ranks[own] % blocks[i], int(blocks[i]), hash((seed, i, turn)))
            order = np.random.default_rng((seed, shard)).permutation(len(source))
            yield pd.DataFrame({"shard": shard, "slot": np.arange(len(source)), "source_number": source[order], "block": block[order]})

    return run, shards


def plan_mix(documents: DataFrame, doc_id: str = "doc_id", source: str = "source", text: str = "text", weights: tuple[float, ...] = WEIGHTS,
             with_text: bool = False, block_words: int = BLOCK_WORDS, shard_blocks: int = SHARD_BLOCKS, seed: int = 1) -> Mix:
    """Plans the mix of all documents.

    Sources, in order of their names and the missing name last, weigh ``weights``, repeating, and share as many
    words as there are; none gives more than ``MOST_PASSES`` times its own. Missing texts have no words: such
    documents have one empty piece and enter no block. Repeated rows count as often as they occur. The same
    rows and seed give the same mix. The list of sources is held by the driver, as a mix's weights are.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), F.col(text).alias("text"))
    hashed = F.xxhash64("text").alias("text_hash")
    sized = rows.select("doc_id", "source", hashed, F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")).checkpoint()
    chunks = (sized.agg(F.sum("size")).first()[0] or 0) // CHUNK_WORDS + 1
    chunk = F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(chunks)).alias("chunk")
    packed = sized.groupBy("source", chunk).agg(F.sum("size").alias("size")).withColumn("blocks", F.ceil(F.col("size") / block_words)).checkpoint()
    found = packed.groupBy("source").agg(F.sum("size").alias("size"), F.sum("blocks").alias("blocks")).collect()
    sources = [Source(*r) for r in sorted(found, key=lambda r: (r.source is None, r.source or ""))]
    set_targets(sources, weights)

    numbers = spark.createDataFrame([(i, s.name) for i, s in enumerate(sources)], "source_number int, name string")
    earlier = Window.partitionBy("source").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    first = packed.withColumn("first_block", F.coalesce(F.sum("blocks").over(earlier), F.lit(0)))
    first = first.join(F.broadcast(numbers), F.col("source").eqNullSafe(F.col("name"))).select("source_number", F.col("source").alias("name"), F.col("chunk").alias("own"), "first_block")

    if with_text:
        tokens = F.coalesce(F.regexp_extract_all("text", F.lit(WORD_AND_SPACE), F.lit(0)), F.array())
        documents = rows.select("doc_id", "source", hashed, F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"), "text")
    else:
        tokens, documents = F.lit(None).cast("array<string>"), sized.withColumn("text", F.lit(None).cast("string"))
    order = Window.partitionBy("source", "chunk").orderBy("doc_id", "text_hash")
    placed = documents.withColumn("chunk", chunk).withColumn("place", F.row_number().over(order))
    placed = placed.withColumn("start", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")).withColumn("tokens", tokens)
    begin = lambda b: F.greatest(b * block_words - F.col("start"), F.lit(0))
    end = lambda b: F.least((b + 1) * block_words - F.col("start"), F.col("size"))
    last = F.floor((F.col("start") + F.greatest("size", F.lit(1)) - 1) / block_words)
    parts = F.transform(F.sequence(F.floor(F.col("start") / block_words), last), lambda b: F.struct(
        b.alias("local"), begin(b).alias("first_word"), (end(b) - begin(b)).alias("n_words"),
        F.array_join(F.slice("tokens", (begin(b) + 1).cast("int"), (end(b) - begin(b)).cast("int")), "").alias("text")))
    pieces = placed.select("doc_id", "source", "chunk", "place", "size", F.explode(parts).alias("part")).select("*", "part.*").drop("part")
    pieces = pieces.join(first, pieces["source"].eqNullSafe(first["name"]) & (F.col("chunk") == F.col("own")))
    pieces = pieces.withColumn("block", F.col("local") + F.col("first_block")).drop("local", "name", "own", "first_block")

    run, shards = draw_slots(sources, shard_blocks, seed)
    slots = spark.range(shards).repartition(max(1, min(shards, spark.sparkContext.defaultParallelism * 4))).mapInPandas(run, "shard long, slot long, source_number int, block long")
    return Mix(sources, pieces, slots)


def taken_words(mix: Mix) -> DataFrame:
    """One row per document: doc_id, source, size and taken, the words that the mix has of it, repeats counted."""
    times = mix.slots.groupBy("source_number", "block").agg(F.count("*").alias("times"))
    joined = mix.pieces.join(times.hint("merge"), ["source_number", "block"], "left")
    taken = F.sum(F.col("n_words") * F.coalesce("times", F.lit(0)))
    return joined.groupBy("source_number", "source", "chunk", "place", "doc_id", "size").agg(taken.alias("taken")).drop("chunk", "place")


def mix_documents(documents: DataFrame, **settings) -> DataFrame:
    """The mixed corpus, one row per block: shard, slot, source, doc_ids, n_words and text.

    The settings are those of ``plan_mix``. Parts of different documents in a block are set apart by an empty line.
    """
    mix = plan_mix(documents, with_text=True, **settings)
    parts = F.array_sort(F.collect_list(F.struct("place", "doc_id", "n_words", "text")))
    blocks = mix.pieces.where("n_words > 0").groupBy("source", "chunk", "source_number", "block").agg(parts.alias("parts"))
    return mix.slots.hint("merge").join(blocks, ["source_number", "block"]).select(
        "shard", "slot", "source", F.col("parts.doc_id").alias("doc_ids"),
        F.aggregate("parts", F.lit(0).cast("long"), lambda n, p: n + p["n_words"]).alias("n_words"), F.array_join("parts.text", "\n\n").alias("text"))

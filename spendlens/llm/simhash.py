"""Near-duplicate documents by SimHash fingerprints.

Distinct fingerprints are looked up in a hierarchical index. Its upper nodes are the bit patterns that
fingerprints share under a mask: a fingerprint is cut into six blocks, and two that differ in at most four
bits agree in at least two blocks, so that they meet under one of the fifteen masks. Below such a node,
fingerprints lie in Gray order in small groups; the bits in which two groups differ throughout are counted
first, and pairs of groups over the limit are skipped as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from spendlens.llm.components import connected_components
from spendlens.llm.text import free_name, text_function, utf8, words
from spendlens.session import checkpoint_root

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
# Shingles whose bits are added up at once.
HASHES_AT_ONCE = 65_536
GROUP = 32
# A node with more fingerprints is dealt out as pairs of parts of this size.
PART_SIZE = 4096


def fingerprint(text: bytes, shingle: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles: a bit is 1 if it is set in over half of their hashes.

    Repeated shingles count each time; fewer words make one shingle; a text without words has fingerprint 0.
    """
    parts = words(text)
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts])
    starts = np.concatenate(([0], ends[:-1]))
    length = min(shingle, len(parts))
    places = list(zip(starts[: len(parts) - length + 1].tolist(), (ends[length - 1 :] - 1).tolist()))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(places), HASHES_AT_ONCE):
        hashes = np.array([xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in places[at : at + HASHES_AT_ONCE]], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(places)).tobytes(), "big")


def add_fingerprint(documents: DataFrame, text: str = "text", into: str = "simhash", shingle: int = SHINGLE_WORDS) -> DataFrame:
    """Adds the struct ``into`` with ``bits``, the fingerprint of the whole ``text`` as a signed long."""
    def work(texts: pa.Array):
        return (np.array([fingerprint(t, shingle) for t in utf8(texts)], np.uint64).view(np.int64),)

    return documents.withColumn(into, text_function(lambda: work, "bits long")(text))


def masks(distance: int) -> list[int]:
    """Masks of two of ``distance`` + 2 blocks: fingerprints within the distance agree under at least one."""
    edges = np.linspace(0, 64, distance + 3).round().astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [a | b for a, b in combinations(blocks, 2)]


def gray_rank(bits: np.ndarray) -> np.ndarray:
    """The place of each pattern in the Gray code, where neighbours differ in one bit."""
    rank = bits.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def near_blocks(left: np.ndarray, right: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of positions in ``left`` and ``right`` (both in Gray order), with which of their pairs are near."""
    if len(left) * len(right) <= GROUP**2:
        yield np.arange(len(left)), np.arange(len(right)), np.bitwise_count(left[:, None] ^ right) <= distance
        return
    starts = np.arange(0, len(right), GROUP)
    every, some = np.bitwise_and.reduceat(right, starts), np.bitwise_or.reduceat(right, starts)
    for at in range(0, len(left), GROUP):
        own = left[at : at + GROUP]
        # Bits that are 1 throughout one group and 0 throughout the other differ in all of their pairs.
        apart = np.bitwise_count((np.bitwise_and.reduce(own) & ~some) | (every & ~np.bitwise_or.reduce(own)))
        places = (starts[apart <= distance][:, None] + np.arange(GROUP)).ravel()
        places = places[places < len(right)]
        if len(places):
            yield np.arange(at, at + len(own)), places, np.bitwise_count(own[:, None] ^ right[places]) <= distance


def node_links(bits: np.ndarray, side: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect whatever is connected among a node's fingerprints: each to the first of its group.

    If they come from two parts, only pairs between the parts are looked at.
    """
    order = np.argsort(gray_rank(bits), kind="stable")
    bits, side = bits[order], side[order]
    left, right = np.flatnonzero(side == side.min()), np.flatnonzero(side == side.max())
    itself = int(side.min() == side.max())
    first = np.arange(len(bits))
    for a, b, near in near_blocks(bits[left], bits[right], distance):
        for i in np.flatnonzero(near.sum(axis=1) > itself).tolist():
            groups = first[np.append(right[b[near[i]]], left[a[i]])]
            lowest = groups.min()
            if (groups != lowest).any():
                first[np.isin(first, groups)] = lowest
    linked = np.flatnonzero(first != np.arange(len(bits)))
    return bits[linked], bits[first[linked]]


def link_fingerprints(fingerprints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) between distinct fingerprints (column bits) that connect all within ``distance`` bits.

    Within a node of the index a spanning forest stands for all links. A node with over ``PART_SIZE``
    fingerprints is dealt out as pairs of parts, so that no task has to take a whole large node.
    """
    patterns = F.array(*(F.col("bits").bitwiseAND(F.lit(m - (m >> 63 << 64))) for m in masks(distance)))
    nodes = fingerprints.select("bits", F.posexplode(patterns).alias("mask", "pattern"))
    large = nodes.groupBy("mask", "pattern").count().where(F.col("count") > PART_SIZE)
    unit = ["mask", "pattern", "low", "high"]
    dealt = (
        nodes.join(large, ["mask", "pattern"], "left")
        .withColumn("parts", F.coalesce(F.ceil(F.col("count") / PART_SIZE), F.lit(1)))
        .withColumn("side", F.pmod(F.xxhash64("bits"), F.col("parts")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        .select("mask", "pattern", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"), "side", "bits")
        .repartition(*unit).sortWithinPartitions(*unit)
    )

    def links(rows: np.ndarray) -> pa.RecordBatch:
        """The links of whole units; ``rows`` has one line for each column."""
        edges = np.concatenate(([0], np.flatnonzero((rows[:4, 1:] != rows[:4, :-1]).any(axis=0)) + 1, [rows.shape[1]]))
        several = np.flatnonzero(np.diff(edges) > 1)
        found = [node_links(rows[5, a:b].view(np.uint64), rows[4, a:b], distance) for a, b in zip(edges[several].tolist(), edges[several + 1].tolist())]
        ends = [np.concatenate([np.zeros(0, np.uint64), *(f[end] for f in found)]).view(np.int64) for end in (0, 1)]
        return pa.RecordBatch.from_arrays([pa.array(e) for e in ends], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((6, 0), np.int64)
        for batch in batches:
            held = np.hstack([held, [np.asarray(c, np.int64) for c in batch.columns]])
            if batch.num_rows:  # the last unit may go on in the next batch
                last = int(np.argmax((held[:4] == held[:4, -1:]).all(axis=0)))
                yield links(held[:, :last])
                held = held[:, last:]
        yield links(held)

    return dealt.mapInArrow(run, "a long, b long").distinct()


def fingerprint_groups(documents: DataFrame, doc_id: str, text: str, shingle: int, distance: int) -> DataFrame:
    """For each document its id, a hash of its text, its fingerprint and the group of fingerprints it belongs to."""
    checkpoint_root(documents.sparkSession)
    base = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    prints = add_fingerprint(base, shingle=shingle).select("doc_id", F.xxhash64("text").alias("text_hash"), F.col("simhash.bits").alias("bits")).checkpoint()
    groups = connected_components(link_fingerprints(prints.select("bits").distinct(), distance))
    return prints.join(groups.withColumnRenamed("node", "bits"), "bits", "left").withColumn("component", F.coalesce("component", "bits"))


def group_documents(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE_WORDS,
                    distance: int = MAX_DISTANCE) -> DataFrame:
    """One row per document: doc_id, fingerprint (signed long) and component_id, the smallest id among the
    documents that links of at most ``distance`` differing bits lead to, itself included.

    Missing and empty texts have fingerprint 0 and are linked like others. Missing ids are passed over: a
    component_id is missing only where a whole group has no id. Repeated rows stay.
    """
    grouped = fingerprint_groups(documents, doc_id, text, shingle, distance)
    smallest = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(smallest, "component").select("doc_id", F.col("bits").alias("fingerprint"), "component_id")


def drop_near_duplicates(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE_WORDS,
                         distance: int = MAX_DISTANCE) -> DataFrame:
    """One document of each group of near-duplicates, unchanged: the one with the smallest id.

    Documents without an id come after all others. Where the same id and text occur in several rows, one stays.
    """
    own_id, own_hash = free_name(documents, "kept_id"), free_name(documents, "kept_hash")
    order = F.struct(F.isnull("doc_id").alias("none"), "doc_id", "text_hash")
    kept = fingerprint_groups(documents, doc_id, text, shingle, distance).groupBy("component", "doc_id", "text_hash").agg(F.count("*").alias("rows"))
    kept = kept.groupBy("component").agg(F.min_by(F.struct("doc_id", "text_hash", "rows"), order).alias("kept")).select("kept.*").checkpoint()
    kept = kept.withColumnsRenamed({"doc_id": own_id, "text_hash": own_hash})
    same = F.col(doc_id).eqNullSafe(F.col(own_id)) & (F.xxhash64(text) == F.col(own_hash))
    out = documents.join(kept.where("rows = 1"), same, "left_semi")
    repeated = kept.where("rows > 1")
    if repeated.isEmpty():
        return out
    several = documents.join(repeated, same, "left_semi").withColumn(own_hash, F.xxhash64(text))
    return out.unionByName(several.dropDuplicates([doc_id, own_hash]).drop(own_hash))

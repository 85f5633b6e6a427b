"""Document fingerprints from spot signatures, and near-duplicates by them.

A spot signature starts at a very common word (an anchor) and takes the next words that aren't common.
Such chains mark running prose and survive changes elsewhere. A document's fingerprint is the set of its
signatures. Sets are compared by their Jaccard likeness, and only those of similar length can be alike.

Near-duplicates among all documents are found by a join. Equal sets count as one. Sets are dealt out by length, and
two alike ones share a signature among the first few of each, in an order that puts frequent signatures last. Only
sets that meet in this way are compared. Where many meet, such as edited copies of one text, they are first dealt out
again by how they differ from what most of them have.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_hexdigest

from spendlens.llm.components import connected_components
from spendlens.llm.text import each_utf8, plain_words, text_function
from spendlens.session import checkpoint, checkpoint_root

CHAIN_WORDS = 3
# The least Jaccard likeness of near-duplicates.
LEAST_LIKENESS = 0.8
# Signatures are ordered by how often one in so many documents has them; this many frequent ones are told apart. The
# order only decides how many sets meet, not which ones are found to be alike.
ORDER_SAMPLE, FREQUENT_SIGNATURES = 16, 100_000
# The numbers of up to this many sets (16 MB) are sent to all executors; more are joined by a shuffle.
BROADCAST_SETS = 2_000_000
# Up to this many sets that meet at a key are compared pair by pair, by their sketches first.
FEW_SETS = 128
# 64-bit words in a set's sketch. Unlike sets differ in too many bits to be alike, unless they have thousands of members.
SKETCH_WORDS = 16
# Very common words of four languages; a chain starts after each and passes over all of them.
ANCHORS = """
    the a an of to in and is are was were be been it that this for on with as by at from or
    der die das ein eine und ist sind war zu von mit im den dem des auf nicht sich
    le la les un une des du de et est sont dans que qui pour par sur avec pas en au
    el los las una y es son que del al se con por para su no lo
"""
COMMON = np.unique(np.array([xxh3_64_intdigest(word) for word in ANCHORS.encode().split()], np.uint64))


def signatures(text: bytes, chain: int = CHAIN_WORDS) -> np.ndarray:
    """The sorted, distinct hashes of a text's spot signatures.

    A text with words but no chain of full length is one signature of all of its words; a text without words has none.
    """
    parts = plain_words(text)
    hashes = np.fromiter(map(xxh3_64_intdigest, parts), np.uint64, len(parts))
    common = COMMON[np.searchsorted(COMMON, hashes) % len(COMMON)] == hashes
    content = np.flatnonzero(~common)
    # For each anchor, the number of the first content word after it.
    after = np.searchsorted(content, np.flatnonzero(common))
    after = after[after + chain <= len(content)]
    if not len(after):
        return np.array([xxh3_64_intdigest(b" ".join(parts))] if parts else [], np.uint64)
    kept, total = hashes[content], np.zeros(len(after), np.uint64)
    for step in range(chain):
        total = (total ^ kept[after + step]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return np.unique(total)


def fingerprint(found: np.ndarray) -> str:
    """32 hexadecimal digits for a set of signatures; equal sets, and so equal texts, have equal ones."""
    return xxh3_128_hexdigest(found.tobytes())


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """The Jaccard likeness of two sets of signatures, from 0 to 1; two empty sets are alike."""
    if not len(one) or not len(other):
        return float(len(one) == len(other))
    both = len(np.intersect1d(one, other, assume_unique=True))
    return both / (len(one) + len(other) - both)


def add_signatures(documents: DataFrame, text: str = "text", into: str = "spots", chain: int = CHAIN_WORDS) -> DataFrame:
    """Adds the struct ``into``: ``fingerprint`` and ``signatures`` (sorted longs) of each row's whole ``text``.

    A missing text counts as empty. All rows and columns stay; a column named ``into`` is replaced.
    """
    def work(texts: pa.Array):
        found = [signatures(t, chain) for t in each_utf8(texts)]
        return [fingerprint(f) for f in found], [f.view(np.int64) for f in found]

    return documents.withColumn(into, text_function(lambda: work, "fingerprint string, signatures array<long>")(text))


def compare_texts(documents: DataFrame, columns: list[str], versions: Callable[..., Sequence[bytes]] = lambda *texts: texts, into: str = "versions") -> DataFrame:
    """Adds the array ``into`` with a struct for each version of a row's text: ``n_chars``, ``sha256``, ``fingerprint``
    and ``likeness``, that of its signatures to those of the first version.

    ``versions`` makes the UTF-8 texts from the bytes in ``columns``, one row at a time, so that long texts can stay
    compressed until they are compared. By default the columns are the texts. Missing values count as empty.
    """
    def compare(*values: bytes) -> list[dict]:
        texts = versions(*values)
        found = [signatures(text) for text in texts]
        return [{"n_chars": len(text.decode(errors="replace")), "sha256": hashlib.sha256(text).hexdigest(), "fingerprint": fingerprint(spots), "likeness": likeness(found[0], spots)}
                for text, spots in zip(texts, found)]

    def work(*arrays: pa.Array):
        return [[compare(*row) for row in zip(*map(each_utf8, arrays))]]

    kind = "array<struct<n_chars: long, sha256: string, fingerprint: string, likeness: double>>"
    return documents.withColumn(into, text_function(lambda: work, f"made {kind}")(*columns)["made"])


def meeting_keys(found: np.ndarray, rank: np.ndarray, least: float) -> np.ndarray:
    """Numbers of which two sets of at least this likeness share one, from a set and how frequent its members are.

    Each stands for one of the set's rarest members and a band of lengths. A set goes to its own band and to the one
    above, where it only meets larger sets and has to share more with them.
    """
    size = len(found)
    if not size:
        return found
    # The small amounts keep rounding from making the shared part too long.
    rarest = lambda shared: found[np.lexsort((found, rank))[: size - math.ceil(shared * size - 1e-9) + 1]]
    band = math.floor(math.log(size) / -math.log(least) + 1e-9)
    mixed = [(rarest(shared) ^ np.uint64(place + 1)) * np.uint64(0xD6E8FEB86659FD93) for shared, place in ((least, band), (2 * least / (1 + least), band + 1))]
    return np.concatenate(mixed)


def frequent_signatures(documents: DataFrame, text: str, chain: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent signatures, sorted, and their counts in a sample of texts."""
    sample = documents.where(F.pmod(F.xxhash64(text), F.lit(ORDER_SAMPLE)) == 0)
    spots = add_signatures(sample.select(text), text, chain=chain).select(F.explode("spots.signatures").alias("spot"))
    often = spots.groupBy("spot").count().where("count > 2").orderBy(F.desc("count"), "spot").limit(FREQUENT_SIGNATURES).toArrow()
    names, counts = often["spot"].to_numpy().view(np.uint64), often["count"].to_numpy()
    order = np.argsort(names)
    return np.append(names[order], np.uint64(2**64 - 1)), np.append(counts[order], 0)


def distinct_sets(documents: DataFrame, least: float, chain: int) -> DataFrame:
    """One row per distinct set of signatures among documents (doc_id, text): number, keys, first_id, copies."""
    frequent = documents.sparkSession.sparkContext.broadcast(frequent_signatures(documents, "text", chain))

    def prepare():
        names, counts = frequent.value

        def work(texts: pa.Array):
            prints, keys = [], []
            for text in each_utf8(texts):
                found = signatures(text, chain)
                places = np.searchsorted(names, found)
                rank = np.where(names[places] == found, counts[places], 0)
                prints.append(fingerprint(found))
                keys.append(meeting_keys(found, rank, least).view(np.int64))
            return prints, keys

        return work

    made = documents.select("doc_id", text_function(prepare, "fingerprint string, keys array<long>")("text").alias("made"))
    return made.groupBy(set_number("made.fingerprint").alias("number")).agg(F.first("made.keys").alias("keys"), F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))


def set_number(fingerprint: str | Column) -> Column:
    """The 64-bit number by which a fingerprint is joined."""
    return F.xxhash64(fingerprint)


def alike(pairs: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """Those of the pairs (a, b) whose sets have at least this Jaccard likeness."""
    of = lambda end: sets.select(F.col("number").alias(end), F.col("signatures").alias(f"{end}_spots"))
    size = lambda end: F.size(f"{end}_spots")
    both = F.size(F.array_intersect("a_spots", "b_spots"))
    near = F.least(size("a"), size("b")) >= least * F.greatest(size("a"), size("b")) - 1e-9
    return pairs.join(of("a"), "a").join(of("b"), "b").where(near & (both >= least * (size("a") + size("b") - both) - 1e-9)).select("a", "b")


def add_sketch(sets: DataFrame) -> DataFrame:
    """The columns number, size and sketch of sets: their members' last bits name the bits that are 1 in the sketch."""
    def work(found: pa.Array):
        bits = np.zeros((len(found), 64 * SKETCH_WORDS), bool)
        sizes = found.value_lengths().to_numpy()
        bits[np.repeat(np.arange(len(found)), sizes), found.flatten().to_numpy() % (64 * SKETCH_WORDS)] = True
        return sizes, list(np.packbits(bits, axis=1).view(np.int64))

    made = text_function(lambda: work, "size int, sketch array<long>")("signatures")
    return sets.select("number", made.alias("made")).select("number", "made.*")


def may_be_alike(least: float) -> Column:
    """Whether two sets, by the columns size and sketch of ``a`` and ``b``, can have at least this Jaccard likeness.

    Sketches differ in no more bits than the sets have members that the other lacks, so alike sets always pass.
    """
    bits = sum((F.bit_count(F.col("a.sketch")[i].bitwiseXOR(F.col("b.sketch")[i])) for i in range(SKETCH_WORDS)), F.lit(0))
    size_a, size_b = F.col("a.size"), F.col("b.size")
    most = (size_a + size_b) * ((1 - least) / (1 + least)) + 1e-6
    return (F.abs(size_a - size_b) <= most) & (bits <= most)


def still_apart(rows: DataFrame) -> DataFrame:
    """The rows (key, number, component) of keys at which several components meet, and how many sets do: ``met``."""
    several = rows.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("met"))
    return rows.join(several.where("low < high").select("key", "met"), "key")


def deal_out(crowded: DataFrame, sets: DataFrame, least: float) -> tuple[DataFrame, DataFrame]:
    """Links (a, b) between alike sets of crowded keys, and new keys for sets that may be alike but aren't linked so.

    Takes rows of ``still_apart``. What most sets of a key have is its middle, and each set has some differences from
    it. Sets with few differences are alike, whichever these are, and are linked to the set with the fewest. Any other
    alike pair shares differences, at least one of them among the rarest of each: these are the new keys. At most half
    of a key's sets share a difference, so that doing this again and again soon leaves no crowded keys.
    """
    rows = crowded.join(sets, "number")
    counts = rows.select("key", "met", F.explode("signatures").alias("spot")).groupBy("key", "met", "spot").count()
    middles = counts.where("2 * count > met").groupBy("key").agg(F.collect_list("spot").alias("middle"))
    middle = F.coalesce("middle", F.array().cast("array<long>"))
    differences = F.concat(F.array_except("signatures", middle), F.array_except(middle, "signatures"))
    rows = rows.join(middles, "key", "left").select("key", "number", "component", F.size("signatures").alias("size"), differences.alias("differences"))
    # Two sets are alike if they differ in no more members than this share of both sizes. What a set's own differences
    # exceed its part by is its excess.
    share = (1 - least) / (1 + least)
    rows = checkpoint(rows.withColumn("excess", F.size("differences") - share * F.col("size")))
    nearest = rows.groupBy("key").agg(F.min(F.struct("excess", "number", "component")).alias("nearest"))
    excess, lowest = F.col("excess"), F.col("nearest.excess")
    rows = rows.join(nearest, "key").withColumn("near", excess + lowest <= 1e-9)
    links = rows.where("near and component <> nearest.component").select(F.col("nearest.number").alias("a"), F.col("number").alias("b"))
    # The fewest differences shared with an alike set. Near sets are linked already and only look for others.
    shared = F.when(F.col("near"), F.floor((excess - lowest) / 2 + 1e-9) + 1).otherwise(F.ceil((excess + lowest) / 2 - 1e-9))
    shared = F.greatest(F.lit(1), shared, F.ceil(F.size("differences") - (1 / least - 1) * F.col("size") - 1e-9))
    component = F.when(F.col("near"), F.col("nearest.component")).otherwise(F.col("component"))
    each = rows.select("key", "number", component.alias("component"), (F.size("differences") - shared + 1).alias("rarest"), F.explode("differences").alias("spot")).where("rarest > 0")
    each = each.join(each.groupBy("key", "spot").count(), ["key", "spot"])
    place = F.row_number().over(Window.partitionBy("key", "number").orderBy("count", "spot"))
    return links, each.withColumn("place", place).where("place <= rarest").select(F.xxhash64("key", "spot").alias("key"), "number", "component")


def near_duplicates(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", least: float = LEAST_LIKENESS, chain: int = CHAIN_WORDS) -> DataFrame:
    """Groups of two or more documents that links of at least the likeness ``least`` (above 0 and below 1) tie together.

    Returns one row per distinct set of signatures in such a group: number, as ``set_number`` of its fingerprint gives
    it, and component_id, the group's smallest id. Texts without words are alike. Missing ids are passed over: a
    component_id is missing only where a whole group has no id.

    Sets of signatures are larger than what they meet by, so they are not kept: those of texts that meet any other are
    taken from the texts again.
    """
    checkpoint_root(documents.sparkSession)
    base = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    found = checkpoint(distinct_sets(base, least, chain))
    rows = found.select(F.explode("keys").alias("key"), "number").repartition("key")
    first = rows.groupBy("key").agg(F.min("number").alias("first"), F.max("number").alias("last")).where("first < last").select("key", "first")
    meeting = checkpoint(rows.join(first, "key"))
    found = checkpoint(found.drop("keys"))
    sets = add_signatures(base.select("text"), chain=chain).select(set_number("spots.fingerprint").alias("number"), F.col("spots.signatures").alias("signatures"))
    wanted = checkpoint(meeting.select("number").distinct())
    if wanted.count() <= BROADCAST_SETS:
        wanted = F.broadcast(wanted)
    sets = checkpoint(sets.join(wanted, "number", "left_semi").dropDuplicates(["number"]))
    # Each set is compared with the first that it meets at a key. Then only sets that are not linked yet need to be
    # compared with each other, so that a large group of near-duplicates doesn't take all of its pairs.
    links = checkpoint(alike(meeting.where("number > first").select(F.col("first").alias("a"), F.col("number").alias("b")).distinct(), sets, least))
    groups = connected_components(links)
    linked = meeting.join(groups.withColumnRenamed("node", "number"), "number", "left").withColumn("component", F.coalesce("component", "number"))
    open_ = checkpoint(still_apart(linked.select("key", "number", "component")))
    few, links = open_.where(F.col("met") <= FEW_SETS), groups.toDF("a", "b")
    while rows := (crowded := open_.where(F.col("met") > FEW_SETS)).count():
        if rows <= BROADCAST_SETS // 4:  # as many bytes: they have four columns
            crowded = F.broadcast(crowded)
        near, dealt = deal_out(crowded, sets, least)
        open_ = checkpoint(still_apart(dealt))
        few, links = few.union(open_.where(F.col("met") <= FEW_SETS)), links.union(near)
    few = checkpoint(few.select("key", "number", "component").join(add_sketch(sets), "number"))
    # Their sketches leave few pairs, whose sets are then looked up.
    met = (F.col("a.key") == F.col("b.key")) & (F.col("a.component") < F.col("b.component")) & may_be_alike(least)
    pairs = few.alias("a").join(few.alias("b"), met).select(F.col("a.number").alias("a"), F.col("b.number").alias("b")).distinct()
    groups = connected_components(links.union(checkpoint(alike(pairs, sets, least))))
    grouped = found.join(groups.withColumnRenamed("node", "number"), "number", "left").withColumn("component", F.coalesce("component", "number"))
    several = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"), F.sum("copies").alias("documents")).where("documents > 1")
    return grouped.join(several, "component").select("number", "component_id")


def add_groups(documents: DataFrame, groups: DataFrame, doc_id: str = "doc_id", fingerprint: str = "fingerprint") -> DataFrame:
    """Adds component_id to documents with fingerprints: that of ``near_duplicates``, or their own id if they have none."""
    groups = groups.select(F.col("number").alias("_number"), F.struct("component_id").alias("_group"))
    joined = documents.join(groups, set_number(fingerprint) == F.col("_number"), "left")
    own = F.when(F.col("_group").isNull(), F.col(doc_id)).otherwise(F.col("_group.component_id"))
    return joined.withColumn("component_id", own).drop("_number", "_group")

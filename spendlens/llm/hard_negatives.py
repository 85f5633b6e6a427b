"""Hard negatives: for an anchor and each of its positives, the rows of other labels that are nearly as close.

All rows are indexed by a multiway tree. Each node has a few split points; a row belongs to the nearest one, so planes
halfway between split points bound the subtrees. Each split point also knows its least and greatest distance to the rows
of every sibling subtree. A search wants rows in an annulus around its anchor, so a sibling whose distances cannot meet
that annulus is passed over with all its rows. What is left is compared exactly, in blocks of rows.

Split points come from a bounded sample; rows, distances and searches cover all data. Searches run twice: first in the
anchor's own leaf, which gives a least score to reach, then in every leaf that may hold a better one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.session import materialize, work_dir

# Rows that the split points are chosen from, and the split points of a node.
SAMPLE_ROWS = 20_000
FAN_OUT = 8
# A leaf is to hold about this many rows, and a block no more. Searches travel in groups.
BLOCK_ROWS = 4096
GROUP_SEARCHES = 512
SEARCH = "anchor long, positive long, positive_score double, label long, same boolean, low double, high double, vector binary"
FOUND = "anchor long, positive long, positive_score double, id long, score double"


@dataclass
class Node:
    """Split points and, for each, its child: a node, or the number of a leaf.

    ``near[i, j]`` and ``far[i, j]`` are the least and greatest distance from split point i to the rows under child j;
    ``small[j]`` and ``large[j]`` are the least and greatest squared length of those rows.
    """

    points: np.ndarray
    children: list[Node | int]
    number: int
    near: np.ndarray = field(init=False)
    far: np.ndarray = field(init=False)
    small: np.ndarray = field(init=False)
    large: np.ndarray = field(init=False)

    def __post_init__(self):
        shape = len(self.points), len(self.points)
        self.near, self.far = np.full(shape, np.inf), np.full(shape, -np.inf)
        self.small, self.large = np.full(shape[0], np.inf), np.full(shape[0], -np.inf)


def distances(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    squares = (vectors**2).sum(1)[:, None] + (points**2).sum(1) - 2 * vectors @ points.T
    return np.sqrt(np.maximum(squares, 0))


def plant(sample: np.ndarray, rows: float) -> Node:
    """A tree over a sample in which each row stands for ``rows`` rows. Leaves are numbered from 0 on."""
    leaves, nodes = count(), count()

    def split(part: np.ndarray) -> np.ndarray:
        """Split points of a node: the first row, then always the one farthest from those before it."""
        points, gap = part[:1], distances(part, part[:1])[:, 0]
        while len(points) < FAN_OUT and gap.max() > 0:
            points = np.vstack((points, part[gap.argmax()]))
            gap = np.minimum(gap, distances(part, points[-1:])[:, 0])
        return points

    def grow(part: np.ndarray) -> Node | int:
        points = split(part) if len(part) * rows > BLOCK_ROWS else part[:1]
        if len(points) < 2:
            return next(leaves)
        nearest = distances(part, points).argmin(1)
        return Node(points, [grow(part[nearest == i]) for i in range(len(points))], next(nodes))

    root = grow(sample)
    return root if isinstance(root, Node) else Node(sample[:1] if len(sample) else np.zeros((1, sample.shape[1])), [root], next(nodes))


def paths(node: Node, before: tuple = ()) -> Iterator[tuple[int, tuple]]:
    """Each leaf, with the nodes and children that lead to it."""
    for i, child in enumerate(node.children):
        way = (*before, (node, i))
        if isinstance(child, Node):
            yield from paths(child, way)
        else:
            yield child, way


def all_nodes(node: Node) -> Iterator[Node]:
    yield node
    for child in node.children:
        if isinstance(child, Node):
            yield from all_nodes(child)


def home_leaves(tree: Node, vectors: np.ndarray) -> np.ndarray:
    """The leaf that each vector belongs to."""
    leaves = np.empty(len(vectors), np.int64)

    def descend(node: Node, own: np.ndarray) -> None:
        nearest = distances(vectors[own], node.points).argmin(1)
        for i, child in enumerate(node.children):
            part = own[nearest == i]
            if len(part) and isinstance(child, Node):
                descend(child, part)
            else:
                leaves[part] = -1 if isinstance(child, Node) else child

    descend(tree, np.arange(len(vectors)))
    return leaves


def reachable_leaves(tree: Node, vectors: np.ndarray, low: np.ndarray, high: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each leaf that may hold rows whose inner product with a vector is from ``low`` to ``high``, with those vectors' places."""
    lengths = (vectors**2).sum(1)

    def visit(node: Node, own: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        away = distances(vectors[own], node.points)
        for j, child in enumerate(node.children):
            if node.small[j] > node.large[j]:
                continue  # no rows
            # The annulus: squared distance = both squared lengths - twice the inner product.
            outer = lengths[own] + node.large[j] - 2 * low[own]
            inner = np.sqrt(np.maximum(lengths[own] + node.small[j] - 2 * high[own], 0))[:, None]
            reach = np.sqrt(np.maximum(outer, 0))[:, None]
            slack = 1e-6 * (1 + away + node.far[:, j])
            meets = (node.near[:, j] <= away + reach + slack) & (node.far[:, j] >= away - reach - slack) & (away + node.far[:, j] + slack >= inner)
            part = own[meets.all(1) & (outer >= -1e-6 * (1 + lengths[own]))]
            if len(part):
                yield from visit(child, part) if isinstance(child, Node) else [(child, part)]

    yield from visit(tree, np.arange(len(vectors)))


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors kept as bytes, as rows of a matrix."""
    return np.frombuffer(b"".join(vectors.to_pylist()), np.float64).reshape(-1, width)


@dataclass
class Index:
    """All rows in blocks, each with those of one leaf, and the tree above them."""

    tree: object  # the tree and each leaf's first block and number of blocks, sent to all workers
    blocks: DataFrame
    width: int

    def search(self, searches: DataFrame, most: int) -> DataFrame:
        """The ``most`` best rows of each search (see ``SEARCH``): higher scores first, ties by smaller id."""
        first = self.compare(searches, most, at_home=True)
        enough = first.groupBy("anchor", "positive").agg(F.when(F.count("*") >= most, F.min("score")).alias("least"))
        raised = searches.join(enough, ["anchor", "positive"], "left").withColumn("low", F.greatest("low", "least"))
        return self.compare(raised.select(searches.columns), most, at_home=False)

    def compare(self, searches: DataFrame, most: int, at_home: bool) -> DataFrame:
        tree, width = self.tree, self.width

        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            root, leaf_blocks = tree.value
            for batch in (batch.slice(i, GROUP_SEARCHES) for batch in batches for i in range(0, batch.num_rows, GROUP_SEARCHES)):
                vectors = matrix(batch.column("vector"), width)
                if at_home:
                    leaves = home_leaves(root, vectors)
                    visits = ((leaf, np.flatnonzero(leaves == leaf)) for leaf in np.unique(leaves))
                else:
                    visits = reachable_leaves(root, vectors, batch.column("low").to_numpy(), batch.column("high").to_numpy())
                for leaf, own in visits:
                    first, number = leaf_blocks.get(int(leaf), (0, 0))
                    sink = pa.BufferOutputStream()
                    with pa.ipc.new_stream(sink, batch.schema) as writer:
                        writer.write_batch(batch.take(pa.array(own)))
                    group = sink.getvalue().to_pybytes()
                    for block in range(first, first + (min(number, 1) if at_home else number)):
                        yield pa.record_batch([pa.array([block], pa.int64()), pa.array([group], pa.binary())], ["block", "searches"])

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows, group in zip(batch.column("rows"), batch.column("searches")):
                    ids, labels = (rows.values.field(name).to_numpy() for name in ("id", "label"))
                    vectors = matrix(rows.values.field("vector"), width)
                    group = pa.ipc.open_stream(group.as_py()).read_next_batch()
                    column = lambda name: group.column(name).to_numpy(zero_copy_only=False)[:, None]
                    scores = matrix(group.column("vector"), width) @ vectors.T
                    fits = ((column("label") == labels) == column("same")) & (ids != column("anchor")) & (scores >= column("low")) & (scores <= column("high"))
                    scores[~fits] = -np.inf
                    places = np.arange(len(scores))
                    for _ in range(min(most, len(ids))):
                        best = scores.argmax(1)  # ids ascend, so the first of equal scores has the smallest
                        score = scores[places, best]
                        hit = np.flatnonzero(score > -np.inf)
                        if not len(hit):
                            break
                        own = group.take(pa.array(hit))
                        yield pa.record_batch([own.column("anchor"), own.column("positive"), own.column("positive_score"), pa.array(ids[best[hit]]), pa.array(score[hit])],
                                              ["anchor", "positive", "positive_score", "id", "score"])
                        scores[places, best] = -np.inf

        visits = searches.mapInArrow(route, "block long, searches binary")
        found = visits.join(self.blocks, "block").select("searches", "rows").mapInArrow(scan, FOUND)
        order = Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def build_index(rows: DataFrame, width: int) -> Index:
    """Indexes rows of id, label and vector (``width`` numbers, as bytes)."""
    spark = rows.sparkSession
    total = rows.count()
    # The rows of the smallest hashes. Others are left out before the sort, which ends in one task.
    likely = F.xxhash64("id") <= min(int(2**64 * 2 * SAMPLE_ROWS / max(total, 1)), 2**64 - 1) - 2**63
    sample = rows.where(likely).orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("vector").toArrow().column(0)
    root = plant(matrix(sample, width), total / max(len(sample), 1))
    planted = spark.sparkContext.broadcast(root)

    def assign(vectors: pa.Array) -> pa.Array:
        return pa.array(home_leaves(planted.value, matrix(vectors, width)), pa.int64())

    placed = materialize(rows.withColumn("leaf", F.arrow_udf(assign, "long")("vector")))
    # A few numbers a leaf; there are fewer leaves than rows in the sample.
    leaf_blocks, blocks = {}, 0
    for leaf, size in placed.groupBy("leaf").count().orderBy("leaf").collect():
        leaf_blocks[leaf] = blocks, -(-size // BLOCK_ROWS)
        blocks += leaf_blocks[leaf][1]
    starts = F.broadcast(spark.createDataFrame([(leaf, *own) for leaf, own in leaf_blocks.items()], "leaf long, start long, parts long"))
    block = (F.col("start") + F.pmod(F.xxhash64("id"), "parts")).alias("block")
    path = f"{work_dir(spark, 'vector-blocks')}/blocks"
    packed = placed.join(starts, "leaf").groupBy("leaf", block).agg(F.sort_array(F.collect_list(F.struct("id", "label", "vector"))).alias("rows"))
    packed.write.parquet(path)
    packed = spark.read.parquet(path)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ways = dict(paths(planted.value))
        for batch in batches:
            for leaf, rows in zip(batch.column("leaf").to_pylist(), batch.column("rows")):
                vectors = matrix(rows.values.field("vector"), width)
                lengths = (vectors**2).sum(1)[:, None]
                for node, child in ways[leaf]:
                    away = np.hstack((lengths, distances(vectors, node.points)))
                    places = np.arange(away.shape[1])
                    yield pa.record_batch([pa.array(np.full_like(places, node.number)), pa.array(np.full_like(places, child)), pa.array(places), pa.array(away.min(0)), pa.array(away.max(0))],
                                          ["node", "child", "place", "least", "most"])

    # Summed up by node, not by leaf, so that the driver gets a few numbers for each pair of split points.
    ranges = packed.mapInArrow(measure, "node long, child long, place long, least double, most double").groupBy("node", "child", "place")
    ranges = ranges.agg(F.min("least").alias("least"), F.max("most").alias("most")).toArrow()
    nodes = {node.number: node for node in all_nodes(root)}
    least, most = np.full((2, len(nodes), FAN_OUT + 1, FAN_OUT), np.inf) * np.array([1, -1]).reshape(2, 1, 1, 1)
    own = tuple(ranges[name].to_numpy() for name in ("node", "place", "child"))
    least[own], most[own] = ranges["least"].to_numpy(), ranges["most"].to_numpy()
    for number, node in nodes.items():
        size = len(node.points)
        node.small, node.large = least[number, 0, :size], most[number, 0, :size]
        node.near, node.far = least[number, 1 : size + 1, :size], most[number, 1 : size + 1, :size]
    return Index(spark.sparkContext.broadcast((root, leaf_blocks)), packed.select("block", "rows"), width)


def mine_hard_negatives(rows: DataFrame, anchors: Column, key: str = "id", label: str = "label", vector: str = "vector", scale: float = 256,
                        positives: int = 5, negatives: int = 5, least_share: float = 0.8) -> DataFrame:
    """For each anchor and positive, the closest rows of other labels: anchor_id, positive_id, rank, negative_id and both scores.

    Each component x counts as floor(scale * x), and a score is the inner product with the anchor. An anchor's positives
    are its ``positives`` best other rows of the same label. Negatives score at most as much as the positive, and at
    least ``least_share`` of it. Higher scores come first, ties by smaller id; where fewer rows fit, all are returned.

    Ids and labels are whole numbers. Rows with a missing id, label, vector or component take no part, nor do those with
    a component that is not finite. Of rows with one id, the one with the smallest label and vector counts. Shorter
    vectors continue with zeros. Scores beyond 2^53 are rounded. Without anchors or rows there are no negatives.
    """
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double") * scale) < float("inf"), F.lit(False)))
    fit = rows.where(F.col(key).isNotNull() & F.col(label).isNotNull() & finite)
    own = F.struct(F.col(label).cast("long").alias("label"), F.col(vector).alias("vector"), F.coalesce(anchors, F.lit(False)).alias("anchor"))
    fit = fit.groupBy(F.col(key).cast("long").alias("id")).agg(F.min(own).alias("own")).select("id", "own.*")
    width = fit.agg(F.max(F.size("vector"))).first()[0] or 1

    def pack(vectors: pa.Array) -> pa.Array:
        packed = []
        for row in vectors:
            numbers = np.zeros(width)
            own = row.values.to_numpy(zero_copy_only=False)
            numbers[: len(own)] = np.floor(own.astype(np.float64) * scale)
            packed.append(numbers.tobytes())
        return pa.array(packed, pa.binary())

    fit = materialize(fit.withColumn("vector", F.arrow_udf(pack, "binary")("vector")))
    index = build_index(fit.drop("anchor"), width)
    own = fit.where("anchor").select(F.col("id").alias("anchor"), "label", "vector")
    no_limit = [F.lit(-float("inf")).alias("low"), F.lit(float("inf")).alias("high")]
    same = own.select("anchor", F.col("anchor").alias("positive"), F.lit(0.0).alias("positive_score"), "label", F.lit(True).alias("same"), *no_limit, "vector")
    near = materialize(index.search(same, positives).select("anchor", F.col("id").alias("positive"), F.col("score").alias("positive_score")))
    other = near.join(own, "anchor").select("anchor", "positive", "positive_score", "label", F.lit(False).alias("same"),
                                            (F.col("positive_score") * least_share).alias("low"), F.col("positive_score").alias("high"), "vector")
    found = index.search(other, negatives)
    return found.select(F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"),
                        F.col("positive_score").cast("long").alias("positive_score"), F.col("score").cast("long").alias("negative_score"))

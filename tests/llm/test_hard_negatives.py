"""Hard negatives against a plain search that compares every anchor with every row."""

import math
import random

import pytest
from pyspark.sql import functions as F

from spendlens.llm import hard_negatives

SCHEMA = "id long, label int, vector array<float>, anchor string, block string"


def plain_version(rows):
    kept = {}
    for key, label, vector, *_ in rows:
        if key is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            kept.setdefault(key, []).append((label, vector))
    kept = {key: min(own) for key, own in kept.items()}
    whole = {key: [math.floor(256 * x) for x in vector] for key, (_, vector) in kept.items()}
    found = []
    for anchor in kept:
        if anchor % 10:
            continue
        scores = sorted((-sum(a * b for a, b in zip(whole[anchor], whole[key])), key) for key in kept if key != anchor)
        label = kept[anchor][0]
        for p, positive in [(-s, key) for s, key in scores if kept[key][0] == label][:5]:
            fits = [(-s, key) for s, key in scores if kept[key][0] != label and 80 * p <= -100 * s <= 100 * p][:5]
            found += [(anchor, positive, rank, key, p, s) for rank, (s, key) in enumerate(fits, 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    """Vectors around a few centres, many of them equal, and odd rows."""
    draw = random.Random(5)
    centres = [[draw.gauss(0, 0.4) for _ in range(6)] for _ in range(6)]
    near = lambda centre: [round(x + draw.gauss(0, 0.05), 2) for x in centre]
    rows = [(i, draw.randrange(3), near(draw.choice(centres)), "x", "y") for i in range(700)]
    rows += [(1000 + i, i % 3, [0.5, 0.25, 0.0, 0.0, 0.0, 0.0], "x", "y") for i in range(300)]
    rows += [(2000, 1, None, "", ""), (2010, None, [1.0] * 6, "", ""), (2020, 1, [1.0, None], "", ""), (2030, 1, [math.nan] * 6, "", ""), (2040, 1, [math.inf] * 6, "", ""),
             (None, 1, [1.0] * 6, "", ""), (2050, 1, [0.5], "", ""), (2060, 2, [], "", ""), (10, 0, [0.5] * 6, "", ""), rows[20], rows[20], (-10, 1, [-0.5] * 6, "", "")]
    # Components that floats hold exactly, so that both versions see the same numbers.
    exact = lambda v: v and [x if x is None or not math.isfinite(x) else round(x * 64) / 64 for x in v]
    return [(key, label, exact(vector), a, b) for key, label, vector, a, b in rows]


@pytest.mark.parametrize("block_rows", [4096, 40])
def test_negatives_equal_the_plain_version(spark, rows, block_rows, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block_rows)
    frame = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = hard_negatives.mine_hard_negatives(frame, F.col("id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == plain_version(rows)


def test_distant_subtrees_are_passed_over(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 10)
    import numpy as np

    draw = np.random.default_rng(1)
    vectors = np.concatenate([draw.normal(centre, 1.0, (50, 8)) for centre in (-100, 0, 100)])
    rows = spark.createDataFrame([(i, 0, v.tobytes()) for i, v in enumerate(vectors)], "id long, label long, vector binary")
    root, leaf_blocks = hard_negatives.build_index(rows, 8).tree.value
    query = vectors[:1]
    scores = vectors @ query[0]
    reached = [leaf for leaf, _ in hard_negatives.reachable_leaves(root, query, np.array([np.sort(scores)[-5]]), np.array([np.inf]))]
    assert 0 < len(reached) < len(leaf_blocks) / 2


def test_no_rows(spark):
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("id") % 10 == 0).count() == 0


def test_the_tree_is_measured_with_few_numbers_per_node(spark, monkeypatch):
    import numpy as np

    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 2)
    vectors = np.random.default_rng(2).normal(0, 9, (800, 4))
    rows, sizes = spark.createDataFrame([(i, 0, v.tobytes()) for i, v in enumerate(vectors)], "id long, label long, vector binary"), []
    for name in ("toArrow", "toPandas"):
        fetch = getattr(type(rows), name)
        monkeypatch.setattr(type(rows), name, lambda frame, fetch=fetch: sizes.append(len(found := fetch(frame))) or found)
    leaf_blocks = hard_negatives.build_index(rows, 4).tree.value[1]
    # The sample, then the distances: a leaf adds at most a column of its node's, whatever lies above it.
    assert len(sizes) == 2 and sizes[1] < 2 * (hard_negatives.FAN_OUT + 1) * len(leaf_blocks)

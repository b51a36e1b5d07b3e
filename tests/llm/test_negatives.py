"""Hard negatives against a comparison of every anchor with every vector."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from kilowatch.llm import negatives

SCHEMA = "vec_id bigint, label int, embedding array<float>, leaf string, score int"


def expected(rows, is_anchor, floor=80):
    good = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v in rows
            if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)}

    def best(anchor, fits):
        score = {i: sum(a * b for a, b in zip(good[anchor][1], v)) for i, (_, v) in good.items() if i != anchor}
        return sorted(((-s, i) for i, s in score.items() if fits(good[i][0], s)))[:5]

    found = []
    for anchor in filter(is_anchor, good):
        label = good[anchor][0]
        for p_score, positive in best(anchor, lambda other, _: other == label):
            near = best(anchor, lambda other, s: other != label and -floor * p_score <= 100 * s <= -100 * p_score)
            found += [(anchor, positive, n, i, -p_score, -s) for n, (s, i) in enumerate(near, 1)]
    return found


@pytest.fixture(scope="module")
def rows():
    """Clusters, one very common vector, and rows that take no part."""
    rng = np.random.default_rng(4)
    centers = rng.normal(size=(12, 8))
    rows = []
    for i in range(900):
        v = centers[i % 12] + rng.normal(size=8) * (0 if i % 3 == 0 and i % 12 < 6 else 0.5)
        rows.append((i, int(rng.integers(4)), np.float32(v / np.linalg.norm(v)).tolist()))
    nan, inf = float("nan"), float("inf")
    return rows + [(1000, None, [1.0]), (1001, 1, None), (1002, 1, [1.0, None]), (1003, 1, [nan]), (1004, 2, [inf]),
                   (1005, 1, []), (1006, 1, [0.5, 0.25]), (1007, 2, [3000.0] * 9), (1010, 2, [2000.0] * 9), (None, 1, [1.0])]


@pytest.mark.parametrize("block", [8192, 30])
def test_all_negatives_are_found(spark, rows, block):
    vectors = spark.createDataFrame([(*r, "x", 1) for r in rows + rows[:40]], SCHEMA).repartition(5)
    found = negatives.hard_negatives(vectors, F.col("vec_id") % 10 == 0, block=block)
    assert sorted(map(tuple, found.collect())) == sorted(expected(rows, lambda i: i % 10 == 0))


def test_leaves_are_passed_over(rows):
    """The ranges rule out some leaves, and never one with a row in the ring."""
    good = np.array([v for _, _, v in rows[:900]]) * 256 // 1
    tree = negatives.Tree(good[:300], degree=6)
    leaves = tree.leaves(good)
    for leaf in np.unique(leaves):
        d = tree.distances(good[leaves == leaf], leaf // 6)
        tree.low[leaf], tree.high[leaf] = d.min(0), d.max(0)
    least, most = np.full(50, 45_000), np.full(50, 60_000)
    passed = 0
    for leaf in np.unique(leaves):
        scores = good[:50] @ good[leaves == leaf].T
        inside = ((scores >= 45_000) & (scores <= 60_000)).any(1)
        touched = tree.touched(leaf, tree.distances(good[:50], leaf // 6), least, most)
        assert (touched | ~inside).all()
        passed += (~touched).sum()
    assert passed > 500


def test_tables_without_anchors(spark, rows):
    vectors = spark.createDataFrame([(*r, "x", 1) for r in rows[:50]], SCHEMA)
    assert negatives.hard_negatives(vectors, F.col("vec_id") < 0).count() == 0
    assert negatives.hard_negatives(vectors.limit(0), F.col("vec_id") >= 0).count() == 0

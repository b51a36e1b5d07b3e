"""Hard negatives for contrastive training, by a tree of vectors.

A negative is hard if it is nearly as close to an anchor as one of the anchor's
positives, but has another label. All vectors are hung below split points,
each under the nearest one and, within its part, the nearest again. For each leaf
the tree knows how far its vectors are from the split points of both levels. An
anchor's scores of interest form a ring around it; a leaf whose distance ranges
show that it cannot touch the ring is passed over, and the others are searched
exactly.

Anchors are taken in blocks of bounded size, which each task searches its leaves
for; only the best rows of each task are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kilowatch.llm.saved import saved

SCALE = 256
KEEP = 5
#: Split points of a node, and vectors that they are chosen from.
DEGREE = 16
SAMPLE = 4096
#: Anchors that are searched for at once, and scores that are compared at once.
BLOCK = 8192
SCORES = 1 << 21

FOUND = "anchor_id bigint, place int, score bigint, vec_id bigint"
NEVER = 1 << 62


class Rows(NamedTuple):
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    leaves: np.ndarray | None = None


def _rows(batch: pa.RecordBatch | pa.Table) -> Rows:
    """``vec_id``, ``label``, ``embedding`` and any ``leaf`` as arrays; components
    are whole numbers, and short vectors are filled up with zeros."""
    columns = {n: batch.column(n) for n in batch.schema.names}
    columns = {n: c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for n, c in columns.items()}
    embedding = columns.pop("embedding")
    lengths = pc.list_value_length(embedding).to_numpy(zero_copy_only=False)
    vectors = np.zeros((len(embedding), max(lengths.max(initial=0), 1)))
    vectors[np.arange(vectors.shape[1]) < lengths[:, None]] = np.floor(SCALE * embedding.flatten().to_numpy())
    ids, labels, *leaves = (columns[n].to_numpy() for n in ("vec_id", "label", "leaf") if n in columns)
    return Rows(ids, labels, vectors, *leaves)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products: no partial sum exceeds the product of the norms."""
    width = min(a.shape[1], b.shape[1])
    limit = np.sqrt((a * a).sum(1).max(initial=0)) * np.sqrt((b * b).sum(1).max(initial=0))
    kind = np.float32 if limit < 1 << 24 else np.float64 if limit < 1 << 53 else np.int64
    return a[:, :width].astype(kind) @ b[:, :width].astype(kind).T


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a * a).sum(1)[:, None] + (b * b).sum(1) - 2.0 * _products(a, b)
    return np.sqrt(np.maximum(squares, 0))


def _split_points(vectors: np.ndarray, degree: int) -> np.ndarray:
    """Different vectors far from each other, each the farthest from those before."""
    chosen = [0]
    nearest = _distances(vectors, vectors[:1])[:, 0]
    while len(chosen) < degree and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, _distances(vectors, vectors[chosen[-1:]])[:, 0])
    return vectors[chosen]


class Tree:
    """Split points of two levels; leaf ``degree * i + j`` lies below split point
    ``j`` of part ``i``. ``low`` and ``high`` hold, for each leaf, the range of
    its vectors' distances from the ``degree`` upper and the ``degree`` lower split
    points, and last of their norms."""

    def __init__(self, sample: np.ndarray, degree: int = DEGREE):
        self.degree = degree
        self.upper = _split_points(sample, degree)
        part = _distances(sample, self.upper).argmin(1)
        self.lower = [_split_points(sample[part == i], degree) for i in range(len(self.upper))]
        self.low = np.full((degree * degree, 2 * degree + 1), np.inf)
        self.high = -self.low

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        part = _distances(vectors, self.upper).argmin(1)
        leaf = part * self.degree
        for i in np.unique(part):
            leaf[part == i] += _distances(vectors[part == i], self.lower[i]).argmin(1)
        return leaf

    def distances(self, vectors: np.ndarray, part: int) -> np.ndarray:
        """Distances from the split points that matter to a part's leaves, and norms,
        which also stand where a node has fewer split points."""
        found = np.repeat(np.sqrt((vectors * vectors).sum(1))[:, None], 2 * self.degree + 1, 1)
        found[:, :len(self.upper)] = _distances(vectors, self.upper)
        found[:, self.degree:self.degree + len(self.lower[part])] = _distances(vectors, self.lower[part])
        return found

    def touched(self, leaf: int, distances: np.ndarray, least: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Which anchors can have scores from ``least`` to ``most`` in a leaf, given
        their :meth:`distances`."""
        low, high, norm = self.low[leaf], self.high[leaf], distances[:, -1] ** 2
        outer = np.sqrt(np.maximum(norm + high[-1] ** 2 - 2.0 * least, 0))[:, None] + 1e-3
        inner = np.sqrt(np.maximum(norm + low[-1] ** 2 - 2.0 * most, 0))[:, None] - 1e-3
        to, low, high = distances[:, :-1], low[:-1], high[:-1]
        return ((to - outer <= high) & (to + outer >= low) & (high >= inner - to)).all(1)


def _ranges(tree: Tree):
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _rows(batch)
            for leaf in np.unique(rows.leaves):
                found = tree.distances(rows.vectors[rows.leaves == leaf], leaf // tree.degree)
                n = found.shape[1]
                yield pa.RecordBatch.from_pydict({
                    "leaf": np.full(n, leaf, np.int64), "point": np.arange(n), "low": found.min(0), "high": found.max(0)})
    return measure


def grow(vectors: DataFrame, degree: int = DEGREE, sample: int = SAMPLE) -> tuple[Tree | None, DataFrame]:
    """Hang all vectors into a tree, whose split points come from a ``sample``
    spread evenly over the ids: the tree (none for an empty table) and the rows
    that take part, each once, with their ``leaf``."""
    rows = vectors.select("vec_id", F.col("label").cast("bigint"), F.col("embedding").cast("array<double>")).where(
        "label is not null and vec_id is not null and embedding is not null")
    rows = rows.where(F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))))
    first = _rows(rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).toArrow())
    if not len(first.ids):
        return None, rows.withColumn("leaf", F.lit(0).cast("bigint"))
    tree = Tree(first.vectors, degree)

    def hang(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("leaf", pa.array(tree.leaves(_rows(batch).vectors)))

    schema = "vec_id bigint, label bigint, embedding array<double>, leaf bigint"
    # A leaf with very many vectors is cut by id.
    placed = saved(rows.mapInArrow(hang, schema).repartitionByRange("leaf", "vec_id")
                   .dropDuplicates(["leaf", "vec_id"]).sortWithinPartitions("leaf", "vec_id"), "vector_tree")
    ranges = placed.mapInArrow(_ranges(tree), "leaf bigint, point bigint, low double, high double")
    for r in ranges.groupBy("leaf", "point").agg(F.min("low").alias("low"), F.max("high").alias("high")).collect():
        tree.low[r.leaf, r.point], tree.high[r.leaf, r.point] = r.low, r.high
    return tree, placed


class Best:
    """The ``keep`` best rows of each group: highest score, then smallest id."""

    def __init__(self, groups: int, keep: int):
        self.scores = np.full((groups, keep), np.iinfo(np.int64).min)
        self.ids = np.full((groups, keep), np.iinfo(np.int64).max)

    def add(self, groups: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        last, last_id = self.scores[groups, -1], self.ids[groups, -1]
        better = (scores > last) | ((scores == last) & (ids < last_id))
        groups, scores, ids = groups[better], scores[better], ids[better]
        if not len(groups):
            return
        touched, place = np.unique(groups, return_inverse=True)
        keep = self.scores.shape[1]
        place = np.concatenate((place, np.repeat(np.arange(len(touched)), keep)))
        scores = np.concatenate((scores.astype(np.int64), self.scores[touched].ravel()))
        ids = np.concatenate((ids, self.ids[touched].ravel()))
        order = np.lexsort((ids, ~scores, place))
        place, scores, ids = place[order], scores[order], ids[order]
        rank = np.arange(len(place)) - np.searchsorted(place, place)
        kept = rank < keep
        self.scores[touched[place[kept]], rank[kept]] = scores[kept]
        self.ids[touched[place[kept]], rank[kept]] = ids[kept]


def _search(search) -> Callable:
    """Find the best rows for each anchor and range of scores of a broadcast
    :class:`Search`, among the rows of a task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        s = search.value
        n, places = s.least.shape
        best, distances = Best(n * places, KEEP), {}
        least, most = s.least.ravel(), s.most.max(1)
        for rows in map(_rows, batches):
            for leaf in np.unique(rows.leaves):
                part = leaf // s.tree.degree
                if part not in distances:
                    distances[part] = s.tree.distances(s.anchors.vectors, part)
                here = np.flatnonzero(rows.leaves == leaf)
                for ids, labels, vectors in zip(*(np.array_split(x[here], -(-len(here) * n // SCORES)) for x in rows[:3])):
                    # Ranges shrink to scores that can still be among the best.
                    worth = np.maximum(least, best.scores[:, -1]).reshape(n, places)
                    near = np.flatnonzero(s.tree.touched(leaf, distances[part], worth.min(1), most))
                    scores = _products(s.anchors.vectors[near], vectors)
                    fits = ((scores >= worth[near].min(1)[:, None]) & (scores <= most[near][:, None])
                            & ((labels == s.anchors.labels[near][:, None]) == s.same_label)
                            & (ids != s.anchors.ids[near][:, None]))
                    a, row = np.nonzero(fits)
                    score, a = scores[a, row].astype(np.int64), near[a]
                    for place in range(places):
                        inside = (score >= worth[a, place]) & (score <= s.most[a, place])
                        best.add(a[inside] * places + place, score[inside], ids[row[inside]])
        group, rank = np.nonzero(best.ids != np.iinfo(np.int64).max)
        yield pa.RecordBatch.from_arrays(
            [pa.array(s.anchors.ids[group // places]), pa.array((group % places + 1).astype(np.int32)),
             pa.array(best.scores[group, rank]), pa.array(best.ids[group, rank])],
            ["anchor_id", "place", "score", "vec_id"])
    return run


class Search(NamedTuple):
    """Anchors, and the least and greatest scores wanted at each of their places."""

    tree: Tree
    anchors: Rows
    least: np.ndarray
    most: np.ndarray
    same_label: bool


def _best_rows(rows: DataFrame, search: Search, name: str) -> DataFrame:
    """The ``KEEP`` best rows for each anchor and place, with their ``rank``."""
    shared = rows.sparkSession.sparkContext.broadcast(search)
    best_first = Window.partitionBy("anchor_id", "place").orderBy(F.col("score").desc(), "vec_id")
    return saved(rows.mapInArrow(_search(shared), FOUND).withColumn("rank", F.row_number().over(best_first))
                 .where(F.col("rank") <= KEEP), name, narrow=True)


def _mine(tree: Tree, rows: DataFrame, anchors: Rows, floor: int) -> DataFrame:
    """Negatives of one block of anchors."""
    n = len(anchors.ids)
    found = _best_rows(rows, Search(tree, anchors, np.full((n, 1), -NEVER), np.full((n, 1), NEVER), True), "positives")
    positives = found.select("anchor_id", F.col("rank").alias("place"), F.col("vec_id").alias("positive_id"),
                             F.col("score").alias("positive_score"))
    table = positives.toArrow()
    anchor_id, place, _, score = (c.to_numpy() for c in table.columns)
    order = np.argsort(anchors.ids)
    at = order[np.searchsorted(anchors.ids, anchor_id, sorter=order)], place - 1
    least, most = np.full((n, KEEP), NEVER), np.full((n, KEEP), -NEVER)
    least[at], most[at] = -(-score * floor // 100), score
    found = _best_rows(rows, Search(tree, anchors, least, most, False), "negatives")
    return found.join(positives, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))


def hard_negatives(vectors: DataFrame, is_anchor: Column, floor: int = 80, block: int = BLOCK) -> DataFrame:
    """Mine hard negatives for the anchors among ``vectors``.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` is a
    condition on ``vec_id``. Components are taken times 256 and rounded down, and
    a row's score is its inner product with the anchor. An anchor's positives are
    the five best other rows of its label. For each of them, the five best rows of
    other labels that score from ``floor`` percent of the positive's score up to all
    of it are returned: ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score``, ``negative_score``. Of equal scores, the
    smallest id comes first. The search is exact.

    Rows without an id, label or vector, or with a component that is null or
    not finite, take no part; repeated rows count once. Vectors of
    different lengths are compared in the components that both have. Other
    columns are not read.
    """
    tree, rows = grow(vectors)
    schema = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
    found = [vectors.sparkSession.createDataFrame([], schema)]
    anchors = rows.where(is_anchor)
    blocks = -(-anchors.count() // block)
    for number in range(blocks):
        part = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number)
        found.append(_mine(tree, rows, _rows(part.select("vec_id", "label", "embedding").toArrow()), floor))
    return reduce(DataFrame.unionAll, found)

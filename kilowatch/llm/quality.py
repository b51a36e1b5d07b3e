"""A quality classifier: boosted trees over statistics of whole texts.

The statistics (length, kinds of characters, words and their repetition) are
computed for a slice of texts at once. The trees are grown on histograms of
binned statistics and stored as flat arrays, so that a batch goes down all
trees together, one level at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilowatch.llm.batches import U64, Texts, mix, text_slices, word_hashes
from kilowatch.llm.samples import labelled_sample

SAMPLE_PER_LABEL = 10_000
THRESHOLD = 0.3
BINS = 64

#: Characters counted together; bytes from 128 on belong to non-ASCII characters.
KINDS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\n\r", b".,;:'\"()-", b"!?", b"|",
         b"#$%&*+/<=>@[\\]^_`{}~", bytes(range(128, 256))]


def statistics(texts: Texts) -> np.ndarray:
    """One row of numbers per text."""
    n = len(texts.offsets) - 1
    length = np.diff(texts.offsets)
    kind = np.zeros(256, np.int64)
    for i, members in enumerate(KINDS, 1):
        kind[list(members)] = i
    kinds = kind[texts.data]
    row = np.repeat(np.arange(n), length)
    shares = np.bincount(row * (len(KINDS) + 1) + kinds, minlength=n * (len(KINDS) + 1)).reshape(n, -1)
    found = word_hashes(texts)
    words = np.diff(found.firsts)
    word_row = np.repeat(np.arange(n), words)
    columns = [np.log1p(length), np.log1p(words), shares[:, 1:].sum(axis=1) / np.maximum(words, 1),
               length / np.maximum(words, 1)]
    pair = found.hashes.copy()
    pair[1:] = mix(pair[1:] + found.hashes[:-1] * U64(31))
    for hashes in (found.hashes, pair):  # words and word pairs that occurred before
        different = np.zeros(n)
        for i in range(n):
            different[i] = len(np.unique(hashes[found.firsts[i]:found.firsts[i + 1]]))
        columns.append(different / np.maximum(words, 1))
    same = np.zeros(len(found.hashes), bool)
    same[1:] = (found.hashes[1:] == found.hashes[:-1]) & (word_row[1:] == word_row[:-1])
    columns.append(np.bincount(word_row, same, minlength=n) / np.maximum(words, 1))
    return np.column_stack([shares / np.maximum(length, 1)[:, None], *columns]).astype(np.float32)


class Trees(NamedTuple):
    """Complete trees of equal depth. Node ``i`` of a tree asks whether a
    statistic exceeds a threshold; its children are ``2 i + 1`` and ``2 i + 2``.
    ``leaves`` adds up to the log odds."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    base: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1."""
        n_trees, n_inner = self.features.shape
        tree = np.arange(n_trees)
        node = np.zeros((len(rows), n_trees), np.int64)
        for _ in range((n_inner + 1).bit_length() - 1):
            value = np.take_along_axis(rows, self.features[tree, node], axis=1)
            node = 2 * node + 1 + (value > self.thresholds[tree, node])
        odds = self.base + self.leaves[tree, node - n_inner].sum(axis=1)
        return 1 / (1 + np.exp(-odds))


def fit_trees(rows: np.ndarray, labels: np.ndarray, weights: np.ndarray, n_trees: int = 80, depth: int = 4,
              rate: float = 0.15, least: float = 1.0, ridge: float = 1.0) -> Trees:
    """Boost trees for the logistic loss on histograms of the binned columns."""
    n, width = rows.shape
    weights = weights * (n / weights.sum())
    edges = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
    binned = np.column_stack([np.searchsorted(e, rows[:, f], "left") for f, e in enumerate(edges)])
    cells = binned + np.arange(width) * BINS
    share = np.clip(np.average(labels, weights=weights), 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    inner = 2 ** depth - 1
    features, thresholds = np.zeros((n_trees, inner), np.int64), np.full((n_trees, inner), np.inf, np.float32)
    leaves = np.zeros((n_trees, inner + 1))
    odds = np.full(n, base)
    for t in range(n_trees):
        chance = 1 / (1 + np.exp(-odds))
        slope, bend = weights * (labels - chance), weights * chance * (1 - chance)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, count = 2 ** level - 1, 2 ** level
            at = ((node - first)[:, None] * width * BINS + cells).ravel()
            sums = [np.bincount(at, np.repeat(v, width), count * width * BINS).reshape(count, width, BINS).cumsum(axis=2)
                    for v in (slope, bend)]
            (left, left_bend), (total, total_bend) = sums, (s[:, :, -1:] for s in sums)
            right, right_bend = total - left, total_bend - left_bend
            gain = (left ** 2 / (left_bend + ridge) + right ** 2 / (right_bend + ridge)
                    - total ** 2 / (total_bend + ridge))
            gain[(left_bend < least) | (right_bend < least)] = 0
            gain = gain[:, :, :-1].reshape(count, -1)
            best = gain.argmax(axis=1)
            feature, cut = np.divmod(best, BINS - 1)
            splits = gain[np.arange(count), best] > 1e-6
            features[t, first:first + count] = feature
            thresholds[t, first:first + count] = np.where(splits, edges[feature, cut], np.inf)
            here = node - first
            above = splits[here] & (binned[np.arange(n), feature[here]] > cut[here])
            node = 2 * node + 1 + above
        leaf = node - inner
        leaves[t] = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + ridge)
        odds += leaves[t][leaf]
    return Trees(features, thresholds, leaves, base)


def train_quality(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> Trees:
    """Learn from the whole texts of at most ``per_label`` documents of each
    label (``labels``: ``doc_id``, ``label`` 0 or 1), weighted by how frequent
    the label is. Without any labels every text scores one half."""
    sample = labelled_sample(labels, per_label)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(0)):
                rows = statistics(part)
                values = pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), rows.shape[1])
                yield pa.RecordBatch.from_arrays(
                    [c.slice(part.first, len(rows)) for c in batch.columns[1:]] + [values.cast(pa.list_(pa.float32()))],
                    ["label", "weight", "statistics"])

    rows = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
            .select("text", F.col("label").cast("int"), "weight")
            .mapInArrow(measure, "label int, weight bigint, statistics array<float>").toArrow())
    if not rows.num_rows:
        return Trees(np.zeros((1, 0), np.int64), np.zeros((1, 0), np.float32), np.zeros((1, 1)), 0.0)
    order = np.lexsort([rows["weight"].to_numpy(), rows["label"].to_numpy()])
    values = np.array(rows["statistics"].combine_chunks().flatten()).reshape(rows.num_rows, -1)
    return fit_trees(values[order], rows["label"].to_numpy()[order], rows["weight"].to_numpy()[order].astype(float))


def _scores(model: Trees, texts: pa.Array) -> np.ndarray:
    return np.concatenate([np.zeros(0), *(model.score(statistics(part)) for part in text_slices(texts))])


def score_quality(docs: DataFrame, model: Trees) -> DataFrame:
    """Score every whole text: ``doc_id``, ``score`` (0 to 1, higher is better).

    A null text counts as empty, and an empty text is scored like any other.
    Repeated rows are scored each; other columns are not read.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(_scores(model, batch.column(1)))], ["doc_id", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {id_type}, score double")


def drop_low_quality(docs: DataFrame, model: Trees, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score at least ``threshold``, with all their columns."""
    place = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scores(model, batch.column(place)) >= threshold))

    return docs.mapInArrow(keep, docs.schema)

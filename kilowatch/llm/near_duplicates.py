"""Similarity join of documents on word n-grams, with a forest of MinHash tries.

Each document has one path of MinHash values per tree, and documents whose
paths begin alike meet at a node. Matched prefixes are shortened to the longest
length at which the trees find pairs at the threshold with the target recall.
Where that brings a crowd of loosely similar documents together (pages of one
template), they are matched by whole paths instead, in as many more trees as
the same recall then takes. What meets is compared exactly, by the whole sets
of n-grams. Texts with equal n-grams in equal order take part once. Crowded
nodes are cut into blocks that are compared pair by pair of blocks in separate
tasks, and a block gives back counts and a spanning forest, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilowatch.llm.batches import U64, Texts, mix, text_slices, word_hashes
from kilowatch.llm.components import components
from kilowatch.llm.rows import ROW, by_number, numbered, one_of_each
from kilowatch.llm.saved import saved

BLOCK = 256
SHIPPED_BYTES = 8 << 20


def prefix_length(threshold: float, trees: int, longest: int, recall: float) -> int:
    """The longest prefix at which documents of similarity ``threshold`` meet
    in one of the trees with probability ``recall``."""
    for length in range(longest, 1, -1):
        if 1 - (1 - threshold ** length) ** trees >= recall:
            return length
    return 1


def trees_for_whole_paths(threshold: float, trees: int, length: int, longest: int, recall: float) -> int:
    """How many trees find pairs by whole paths, so that what they and the
    short prefixes miss together stays within the target recall."""
    missed = (1 - threshold ** length) ** trees
    return ceil(log(max(1 - recall - missed, (1 - recall) / 10)) / log(1 - threshold ** longest))


def shingles(texts: Texts, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``words`` words, text by text, and where each text
    begins. A shorter text with words is one run."""
    found = word_hashes(texts)
    counts = np.diff(found.firsts)
    sizes = np.where(counts > 0, np.maximum(counts - words + 1, 1), 0)
    firsts = np.concatenate(([0], np.cumsum(sizes)))
    starts = np.arange(firsts[-1]) + np.repeat(found.firsts[:-1] - firsts[:-1], sizes)
    padded = np.concatenate((found.hashes, np.zeros(words, U64)))
    ends = np.repeat(found.firsts[1:], sizes)
    runs = np.zeros(len(starts), U64)
    for k in range(words):
        word = np.where(starts + k < ends, padded[starts + k], U64(0))
        runs = mix(runs * U64(31) + word)
    return runs, firsts


def _labels(runs: np.ndarray, firsts: np.ndarray, trees: int, length: int, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Two labels per text and tree: that of the node that the first ``length``
    MinHash values lead to, and that of the leaf at the end of the path. Texts
    without words have none."""
    full = firsts[:-1][np.diff(firsts) > 0]
    nodes, leaves = np.zeros((2, len(full), trees), U64)
    for tree in range(trees):
        for k in range(longest):
            seed = mix(np.array([tree * 1000 + k + 1], U64))[0]
            hashed = (runs ^ seed) * U64(0x9E3779B97F4A7C15)
            hashed ^= hashed >> U64(29)
            least = np.minimum.reduceat(hashed * U64(0xBF58476D1CE4E5B9), full) if len(full) else full
            leaves[:, tree] = mix(leaves[:, tree] * U64(31) + least.astype(U64))
            if k == length - 1:
                nodes[:, tree] = leaves[:, tree]
    return nodes, leaves


def sketch(docs: DataFrame, words: int, trees: int, length: int, longest: int) -> DataFrame:
    """``doc_id``, two hashes ``k1``, ``k2`` of the whole sequence of n-grams
    (null without words), and the ``nodes`` and ``leaves`` of the document, one
    per tree."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(1)):
                runs, firsts = shingles(part, words)
                filled = np.diff(firsts) > 0
                full, n = firsts[:-1][filled], len(filled)
                place = (np.arange(len(runs)) - np.repeat(firsts[:-1], np.diff(firsts))).astype(U64)
                keys = []
                for seed in (U64(0x9E3779B97F4A7C15), U64(0xC2B2AE3D27D4EB4F)):
                    values = np.zeros(n, np.int64)
                    if len(full):
                        values[filled] = np.add.reduceat(mix(runs + (place + U64(1)) * seed), full).view(np.int64)
                    keys.append(pa.array(values, mask=~filled))
                offsets = pa.array(np.concatenate(([0], np.cumsum(filled * trees))).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first, n), *keys,
                     *(pa.ListArray.from_arrays(offsets, pa.array(labels.view(np.int64).ravel()))
                       for labels in _labels(runs, firsts, trees, length, longest))],
                    ["doc_id", "k1", "k2", "nodes", "leaves"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        rows, f"doc_id {id_type}, k1 bigint, k2 bigint, nodes array<bigint>, leaves array<bigint>")


def _shipped(words: int, block: int):
    """Send the n-gram set of a document to each pair of blocks it is part of."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["node", "low", "high", "doc_id", "in_low", "copies", "nodes", "runs"]
        for batch in batches:
            types = [pa.int64(), pa.int32(), pa.int32(), batch.schema.field(0).type, pa.bool_(),
                     pa.int64(), pa.binary(), pa.binary()]

            def batch_of(columns: list[list]) -> pa.RecordBatch:
                return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

            for part in text_slices(batch.column(1)):
                runs, firsts = shingles(part, words)
                out, held = [[] for _ in names], 0
                for i in range(len(firsts) - 1):
                    row = part.first + i
                    own = np.unique(runs[firsts[i]:firsts[i + 1]]).tobytes()
                    doc_id, copies = batch.column(0)[row].as_py(), batch.column(2)[row].as_py()
                    crowds = batch.column(3)[row].as_py()
                    nodes = np.sort(np.array([c["node"] for c in crowds], np.int64)).tobytes()
                    for crowd in crowds:
                        blocks = -(-crowd["size"] // block)
                        mine = crc32(own) % blocks
                        for other in range(blocks):
                            row_out = (crowd["node"], min(mine, other), max(mine, other), doc_id,
                                       mine <= other, copies, nodes, own)
                            for column, value in zip(out, row_out):
                                column.append(value)
                            held += len(own)
                            if held > SHIPPED_BYTES:
                                yield batch_of(out)
                                out, held = [[] for _ in names], 0
                yield batch_of(out)
    return rows


def common(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two sets have in common."""
    n = len(sets)
    counts = np.zeros((n, n), np.float64)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    values = np.concatenate(sets)
    if n == 2:
        counts[0, 1] = counts[1, 0] = len(values) - len(np.unique(values))
        return counts
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    first = np.concatenate(([True], values[1:] != values[:-1]))
    column = np.cumsum(first) - 1
    shared = np.bincount(column)[column] > 1 if len(column) else np.zeros(0, bool)
    owner, column = owner[shared], column[shared]
    column = np.unique(column, return_inverse=True)[1]
    for start in range(0, int(column.max(initial=-1)) + 1, 4096):
        low, high = np.searchsorted(column, (start, start + 4096))
        member = np.zeros((n, 4096), np.float32)
        member[owner[low:high], column[low:high] - start] = 1
        counts += member @ member.T
    return counts


def _linked(threshold: float):
    """Compare the documents of each pair of blocks. Gives each document that
    has links their number and the first document it is connected to."""
    def compare(key: tuple, rows: list[tuple]) -> Iterator[tuple]:
        node, low, high = key
        if len(rows) < 2:
            return
        ids, in_low, copies, nodes, sets = zip(*rows)
        sets = [np.frombuffer(s, U64) for s in sets]
        sizes = np.array([len(s) for s in sets])
        both = common(sets)
        linked = both >= threshold * (sizes[:, None] + sizes - both) - 1e-9
        # Documents that also meet under a smaller node are compared there.
        earlier = [n[n < node] for n in (np.frombuffer(n, np.int64) for n in nodes)]
        if any(map(len, earlier)):
            linked &= common(earlier) == 0
        if low != high:
            linked &= np.not_equal.outer(in_low, in_low)
        np.fill_diagonal(linked, False)
        links = linked @ np.array(copies)
        root = np.arange(len(ids))
        while True:
            least = np.minimum(root, np.where(linked, root, len(ids)).min(axis=1))
            if (least == root).all():
                break
            root = least
        for i in np.flatnonzero(links):
            yield ids[i], int(links[i]), ids[root[i]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, rows = None, []
        for batch in batches:
            found: list[tuple] = []
            columns = [batch.column(c) for c in range(batch.num_columns)]
            for i, now in enumerate(zip(*(c.to_pylist() for c in columns[:3]))):
                if now != key:
                    if rows:
                        found += compare(key, rows)
                    key, rows = now, []
                row = tuple(c[i].as_py() for c in columns[3:])
                if not rows or rows[-1][0] != row[0]:  # a repeated row
                    rows.append(row)
            yield _links_batch(found, batch.schema.field(3).type)
        if rows:
            yield _links_batch(list(compare(key, rows)), columns[3].type)
    return run


def _links_batch(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    ids, links, roots = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, id_type), pa.array(links, pa.int64()), pa.array(roots, id_type)],
        ["doc_id", "links", "root"])


def _meetings(docs: DataFrame, texts: DataFrame, sketches: DataFrame, words: int, shape: tuple[int, int, int],
              more_trees: int, block: int) -> DataFrame:
    """``doc_id``, ``copies`` and each ``node`` at which the first document of
    a text is compared with others, with the node's ``size``."""
    trees, length, longest = shape
    firsts = texts.select(F.col("first_id").alias("doc_id"), "copies")
    paths = (sketches.join(firsts, "doc_id")
             .select("doc_id", "copies", F.explode(F.arrays_zip("nodes", "leaves")).alias("at"))
             .select("doc_id", "copies", F.col("at.nodes").alias("node"), F.col("at.leaves").alias("leaf")).distinct())
    members = paths.drop("leaf")

    size, alike = F.sum("size"), F.sum(F.col("size").cast("double") * F.col("size"))
    looser = (size > block) & (alike * more_trees < size.cast("double") * size * trees)
    loose = saved(paths.groupBy("node", "leaf").agg(F.count("*").alias("size"))
                  .groupBy("node").agg(looser.alias("loose")).where("loose").select("node"), "near_duplicates", narrow=True)
    if not loose.isEmpty():
        crowd = saved(members.join(loose, "node").select("doc_id", "copies").distinct(), "near_duplicates", narrow=True)
        whole = sketch(docs.join(crowd, "doc_id", "left_semi"), words, more_trees, longest, longest)
        whole = saved(whole.select("doc_id", F.explode("leaves").alias("node")).distinct(), "near_duplicates")
        members = members.join(loose, "node", "left_anti").unionByName(whole.join(crowd, "doc_id"))

    nodes = (members.groupBy("node")
             .agg(F.count("*").alias("size"), F.sum(F.xxhash64("doc_id").cast("decimal(20,0)")).alias("who"))
             .where("size > 1")
             # nodes with the same documents need one comparison
             .groupBy("size", "who").agg(F.min("node").alias("node")).select("node", "size"))
    return members.join(nodes, "node")


def near_duplicates(docs: DataFrame, words: int = 5, threshold: float = 0.8, trees: int = 10,
                    longest: int = 8, recall: float = 0.999, block: int = BLOCK) -> DataFrame:
    """Link documents whose sets of ``words``-word runs have a Jaccard
    similarity of at least ``threshold``.

    Returns one row per row of ``docs``: ``doc_id``, ``class_id`` (smallest
    ``doc_id`` that links lead to) and ``n_links`` (other documents it is
    linked to, copies counted each). Words are compared without regard to
    ASCII case and punctuation; a text with fewer words is one run. Null,
    empty and wordless texts have no links and are classes of their own. Rows
    without an id are left out of the comparison. Other columns are not read.
    """
    length = prefix_length(threshold, trees, longest, recall)
    more_trees = trees_for_whole_paths(threshold, trees, length, longest, recall)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    sketches = saved(sketch(docs, words, trees, length, longest), "near_duplicates")
    texts = saved(sketches.where("k1 is not null and doc_id is not null").groupBy("k1", "k2")
                  .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies")), "near_duplicates", narrow=True)

    placed = (_meetings(docs, texts, sketches, words, (trees, length, longest), more_trees, block)
              .groupBy("doc_id", "copies").agg(F.collect_list(F.struct("node", "size")).alias("crowds")))
    shipped = docs.select("doc_id", "text").join(placed, "doc_id").select("doc_id", "text", "copies", "crowds").mapInArrow(
        _shipped(words, block),
        f"node bigint, low int, high int, doc_id {id_type}, in_low boolean, copies bigint, nodes binary, runs binary")
    links = saved(shipped.repartition("node", "low", "high").sortWithinPartitions("node", "low", "high", "doc_id")
                  .mapInArrow(_linked(threshold), f"doc_id {id_type}, links bigint, root {id_type}"),
                  "near_duplicates")

    roots = components(links.select(F.col("doc_id").alias("a"), F.col("root").alias("b")))
    classes = (texts.join(links.groupBy(F.col("doc_id").alias("first_id")).agg(F.sum("links").alias("links")),
                          "first_id", "left")
               .join(roots.withColumnRenamed("node", "first_id"), "first_id", "left")
               .select("k1", "k2", F.coalesce("root", "first_id").alias("class_id"),
                       (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return sketches.join(classes, ["k1", "k2"], "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))


def drop_near_duplicates(docs: DataFrame, words: int = 5, threshold: float = 0.8) -> DataFrame:
    """Keep one row of each class, with all its columns: one with the smallest
    ``doc_id``. Ids may be missing, repeated or shared by different texts."""
    rows = numbered(docs, "near_duplicates")
    groups = near_duplicates(by_number(rows), words, threshold).where("n_links > 0").select(
        F.col("doc_id").alias(ROW), F.col("class_id").alias("group"))
    return one_of_each(rows, groups, F.min(F.struct(F.isnull("doc_id"), "doc_id", ROW)), "near_duplicates")

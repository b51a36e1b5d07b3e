"""Find benchmark passages in a training corpus with a positional index.

The corpus is indexed once: each shard (about a megabyte of text) keeps,
for every term, the sorted list of the positions where it stands. A benchmark
item is looked up by windows of consecutive words. In each shard a window
starts from its rarest term; the lists of the other terms, shifted by their
place in the window, are intersected with it from the next rarest on. Shards
are independent, so a passage that a third of all documents share costs no
more than any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilowatch.llm.batches import Texts, text_slices, word_hashes
from kilowatch.llm.rows import ROW, by_number, numbered, without
from kilowatch.llm.saved import saved

SHARD_BYTES = 1 << 20
BLOCK_BYTES = 4 << 20

_INDEX = "doc_ids array<{id}>, firsts binary, terms binary, list_firsts binary, positions binary"


def build_index(docs: DataFrame) -> DataFrame:
    """Positional index of every word of every text, one row per shard.

    ``doc_ids`` and ``firsts`` (int32) give the documents and where the words
    of each begin; the positions (int32) of ``terms[i]`` (64-bit hash of the
    word) are ``positions[list_firsts[i]:list_firsts[i + 1]]``. ``shard`` is a
    number of the shard's own: save the index before it is searched.
    """
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(1), SHARD_BYTES):
                words = word_hashes(part)
                order = np.argsort(words.hashes, kind="stable")
                terms, first = np.unique(words.hashes[order], return_index=True)
                blobs = [words.firsts, terms, np.append(first, len(order)), order]
                blobs = [b if b is terms else b.astype(np.int32) for b in blobs]
                ids = batch.column(0).slice(part.first, len(part.offsets) - 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                     *(pa.array([b.tobytes()], pa.binary()) for b in blobs)],
                    ["doc_ids", "firsts", "terms", "list_firsts", "positions"])

    schema = _INDEX.format(id=docs.schema["doc_id"].dataType.simpleString())
    return docs.select("doc_id", "text").mapInArrow(index, schema).withColumn("shard", F.monotonically_increasing_id())


class Windows(NamedTuple):
    """Windows of consecutive words: ``terms[i, :sizes[i]]`` belong to the
    item ``items[i]``."""

    terms: np.ndarray
    sizes: np.ndarray
    items: np.ndarray


def item_windows(texts: list[str | None], width: int) -> Windows:
    """All windows of ``width`` words; a shorter text with words is one."""
    data = [(t or "").encode() for t in texts]
    words = word_hashes(Texts(0, np.frombuffer(b"".join(data), np.uint8),
                              np.cumsum([0, *map(len, data)])))
    counts = np.diff(words.firsts)
    windows = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
    items = np.repeat(np.arange(len(texts)), windows)
    starts = words.firsts[items] + np.arange(len(items)) - np.repeat(np.cumsum(windows) - windows, windows)
    sizes = np.minimum(counts[items], width)
    places = np.minimum(starts[:, None] + np.arange(width), max(len(words.hashes) - 1, 0))
    terms = words.hashes[places] if len(items) else np.zeros((0, width), np.uint64)
    return Windows(terms, sizes, items)


class Shard:
    """The posting lists of one shard for the terms of some windows."""

    def __init__(self, firsts: bytes, terms: bytes, list_firsts: bytes, positions: bytes):
        self.firsts = np.frombuffer(firsts, np.int32)
        self.terms = np.frombuffer(terms, np.uint64)
        self.list_firsts = np.frombuffer(list_firsts, np.int32)
        self.positions = np.frombuffer(positions, np.int32)
        self.span = len(self.positions) + 1
        self.sorted = self.keys()

    def lists(self, terms: np.ndarray) -> np.ndarray:
        """The number of each term's list, or -1."""
        if not len(self.terms):
            return np.full(terms.shape, -1)
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        return np.where(self.terms[at] == terms, at, -1)

    def sizes(self, lists: np.ndarray) -> np.ndarray:
        return np.where(lists < 0, 0, self.list_firsts[lists + 1] - self.list_firsts[lists])

    def keys(self) -> np.ndarray:
        """All lists end to end, as increasing numbers (list, position), so that
        one search tells whether a list holds a position."""
        number = np.repeat(np.arange(len(self.terms), dtype=np.int64), np.diff(self.list_firsts))
        return number * self.span + self.positions

    def find(self, windows: Windows, reach: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Window numbers and first positions of all exact matches. With
        ``reach``: numbers and places of the windows whose words all stand
        within ``reach`` words of the rarest one, in any order."""
        lists = self.lists(windows.terms)
        used = np.arange(lists.shape[1]) < windows.sizes[:, None]
        sizes = np.where(used, self.sizes(lists), self.span)
        here = np.flatnonzero((sizes > 0).all(axis=1))
        lists, sizes, lengths = lists[here], sizes[here], windows.sizes[here]
        order = np.argsort(sizes, axis=1, kind="stable")  # rarest first, unused places last
        counts = np.take_along_axis(sizes, order[:, :1], axis=1)[:, 0]
        match = np.repeat(np.arange(len(here)), counts)
        steps = np.arange(len(match)) - np.repeat(np.cumsum(counts) - counts, counts)
        rarest = order[match, 0]
        place = self.positions[self.list_firsts[lists[match, rarest]] + steps].astype(np.int64)
        text = np.searchsorted(self.firsts, place, "right")
        low, high = self.firsts[text - 1], self.firsts[np.minimum(text, len(self.firsts) - 1)]
        if reach is None:
            place -= rarest
            keep = (place >= low) & (place + lengths[match] <= high)
            match, place = match[keep], place[keep]
        else:
            low, high = np.maximum(place - reach, low), np.minimum(place + reach + 1, high)
        for k in range(1, lists.shape[1]):
            term = order[match, k]
            base = lists[match, term] * self.span
            if reach is None:
                at = np.searchsorted(self.sorted, base + place + term)
                found = self.sorted[np.minimum(at, len(self.sorted) - 1)] == base + place + term
            else:
                found = np.searchsorted(self.sorted, base + low) < np.searchsorted(self.sorted, base + high)
                low, high = low[found | (term >= lengths[match])], high[found | (term >= lengths[match])]
            keep = found | (term >= lengths[match])
            match, place = match[keep], place[keep]
        return here[match], place

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Join overlapping matches: first and end word of each stretch within
        its text, and where the stretches of each text begin."""
        change = np.zeros(self.span + 1, np.int64)
        np.add.at(change, starts, 1)
        np.add.at(change, ends, -1)
        hit = np.concatenate(([0], (np.cumsum(change) > 0).view(np.int8)))
        borders = self.firsts[(self.firsts > 0) & (self.firsts < self.span)]
        cut = borders[(hit[borders] > 0) & (hit[borders + 1] > 0)]
        first = np.union1d(np.flatnonzero(np.diff(hit) > 0), cut)
        end = np.union1d(np.flatnonzero(np.diff(hit) < 0), cut)
        text = np.searchsorted(self.firsts, first, "right") - 1
        return (first - self.firsts[text], end - self.firsts[text],
                np.searchsorted(first, self.firsts))


def _lists(text: np.ndarray, item: np.ndarray, n_texts: int, names: np.ndarray) -> pa.ListArray:
    """The different items of each text."""
    pairs = np.unique(text.astype(np.int64) * len(names) + item)
    offsets = np.searchsorted(pairs, np.arange(n_texts + 1) * len(names))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                    pa.array(names[pairs % len(names)], pa.string()))


def _searcher(windows: Windows, names: np.ndarray, reach: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, *blobs, number = (batch.column(c)[row] for c in range(batch.num_columns))
                shard, n = Shard(*(b.as_py() for b in blobs)), len(ids.values)
                window, start = shard.find(windows)
                first, end, offsets = shard.spans(start, start + windows.sizes[window])
                text = np.searchsorted(shard.firsts, start, "right") - 1
                near, place = shard.find(windows, reach)
                near_text = np.searchsorted(shard.firsts, place, "right") - 1
                spans = pa.StructArray.from_arrays(
                    [pa.array(first, pa.int32()), pa.array(end, pa.int32())], ["first", "end"])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, number.as_py())), pa.array(np.arange(n, dtype=np.int32)), ids.values,
                     pa.array(np.diff(shard.firsts).astype(np.int64)),
                     pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans),
                     _lists(text, windows.items[window], n, names),
                     _lists(near_text, windows.items[near], n, names)],
                    ["shard", "row", "doc_id", "n_words", "spans", "item_ids", "near_ids"])
    return search


def search_index(index: DataFrame, items: DataFrame, width: int = 10, reach: int = 20,
                 block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Look up every item of ``items`` (``item_id``, ``text``) in an index.

    Returns one row per indexed document: ``doc_id``, ``n_words``, ``spans``
    (first and end word of the stretches covered by exact matches, by block),
    ``n_hit`` (words in them), ``item_ids`` (sorted strings: items with an
    exact match of ``width`` consecutive words) and ``near_ids`` (items with a
    window whose words all stand within ``reach`` words of its rarest one).

    The items are sent to the shards in blocks of at most ``block_bytes`` of
    text (one longer item is a block), one after the other, so their number is not
    limited.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 8
    total = items.agg(F.sum(size)).first()[0] or 0
    n_blocks = -(-int(1.25 * total) // block_bytes) or 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    id_type = index.schema["doc_ids"].dataType.elementType.simpleString()
    schema = (f"shard bigint, row int, doc_id {id_type}, n_words bigint, "
              "spans array<struct<first:int,end:int>>, item_ids array<string>, near_ids array<string>")
    parts = []
    for number in range(n_blocks):
        rows = items.where(block == number).select(F.col("item_id").cast("string"), "text").collect()
        windows = item_windows([r[1] for r in rows], width)
        names = np.array([r[0] or "" for r in rows] or [""], object)
        part = index.mapInArrow(_searcher(windows, names, reach), schema)
        if number:  # the first block has a row for every document
            part = part.where((F.size("item_ids") > 0) | (F.size("near_ids") > 0))
        # Only one block of items at a time is held by the driver.
        parts.append(saved(part, "benchmark_matches") if n_blocks > 1 else part)
    found = parts[0]
    for part in parts[1:]:
        found = found.union(part)
    if n_blocks > 1:
        found = found.groupBy("shard", "row", "doc_id", "n_words").agg(*(
            F.array_sort(F.flatten(F.collect_list(c))).alias(c) for c in ("spans", "item_ids", "near_ids")))

    def add(seen: Column, span: Column) -> Column:
        new = F.greatest(F.lit(0), span["end"] - F.greatest(span["first"], seen["end"]))
        return F.struct((seen["words"] + new).alias("words"), F.greatest(seen["end"], span["end"]).alias("end"))

    covered = F.aggregate("spans", F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")), add,
                          lambda seen: seen["words"].cast("bigint"))
    return found.select("doc_id", "n_words", "spans", covered.alias("n_hit"),
                        F.array_sort(F.array_distinct("item_ids")).alias("item_ids"),
                        F.array_sort(F.array_distinct("near_ids")).alias("near_ids"))


def find_contamination(docs: DataFrame, benchmark: DataFrame, width: int = 10, reach: int = 20) -> DataFrame:
    """Index ``docs`` and look up every benchmark item in it.

    Returns one row per document, see ``search_index``. Words are runs of
    ASCII letters (A-Z lower-cased), digits and non-ASCII characters. Null and
    empty texts have no words, neither as documents nor as items. Repeated
    rows are searched each; of repeated items each id is named once; other
    columns are not read.
    """
    return search_index(saved(build_index(docs), "word_index"), benchmark, width, reach)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """The documents that hold no window of a benchmark item, with all their
    columns. Ids may be missing, repeated or shared by different texts."""
    rows = numbered(docs, "word_index")
    hit = find_contamination(by_number(rows), benchmark, width).where("n_hit > 0")
    return without(rows, hit.select(F.col("doc_id").alias(ROW)))

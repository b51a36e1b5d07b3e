"""Text columns of Arrow batches as byte arrays, and their words.

Tasks work on slices of about a megabyte of text, so memory does not depend on
how many rows a batch holds. A single longer text makes a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
U64 = np.uint64


class Texts(NamedTuple):
    """Rows ``first`` to ``first + len(offsets) - 1`` of a column: their UTF-8
    bytes end to end, and where each text begins (and the last one ends)."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES, rows: int = 1 << 20) -> Iterator[Texts]:
    """Cut a string column into slices of whole texts, at most ``rows`` each;
    null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + slice_bytes, "right")) - 1
        last = min(max(last, first + 1), first + rows, len(column))
        yield Texts(first, data[offsets[first]:offsets[last]],
                    offsets[first:last + 1] - offsets[first])
        first = last


#: Lower-cased byte if it belongs to a word (digits, letters, any byte of a
#: non-ASCII character), else 0.
WORD_BYTES = np.array([b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 0
                       for b in range(256)], np.uint8)
_BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base modulo 2**64, and their inverses."""
    up, down = np.full(n, _BASE, U64), np.full(n, pow(_BASE, -1, 1 << 64), U64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=U64), np.cumprod(down, dtype=U64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = (x ^ (x >> U64(32))) * U64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> U64(32))) * U64(0xD6E8FEB86659FD93)
    return x ^ (x >> U64(32))


class Words(NamedTuple):
    """64-bit hashes of the lower-cased words of a slice in order; text ``i``
    has the words ``firsts[i]`` to ``firsts[i + 1] - 1``."""

    hashes: np.ndarray
    firsts: np.ndarray


def word_hashes(texts: Texts) -> Words:
    """Split texts into words: runs of ASCII letters (A-Z lower-cased), digits
    and non-ASCII characters. Equal words have equal hashes in every slice."""
    n = len(texts.data)
    if not n:
        return Words(np.zeros(0, U64), np.zeros(len(texts.offsets), np.int64))
    low = WORD_BYTES[texts.data]
    inside = low != 0
    cuts = texts.offsets[(texts.offsets > 0) & (texts.offsets < n)]
    joined = inside[1:] & inside[:-1]
    joined[cuts - 1] = False
    starts = np.flatnonzero(inside & ~np.concatenate(([False], joined)))
    ends = np.flatnonzero(inside & ~np.concatenate((joined, [False]))) + 1
    size = SLICE_BYTES if n <= SLICE_BYTES else 1 << (n - 1).bit_length()
    up, down = _powers(size)
    sums = np.zeros(n + 1, U64)
    np.cumsum(low * up[:n], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    return Words(hashes, np.searchsorted(starts, texts.offsets))

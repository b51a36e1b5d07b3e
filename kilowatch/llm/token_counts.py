"""Token counts by a compiled finite-state transducer.

A byte-pair vocabulary with word ends (a ``tokenizers`` JSON file) is compiled,
as the text calls for it, into a deterministic transducer over bytes whose
transitions carry the number of tokens they emit. A slice of text becomes one
stream of bytes, cut into chunks of equal length that are run side by side.
The map of a chunk leads from the state before it to the state after it and
the tokens between; maps are composed by a scan: each chunk takes the exit
state of the one before it until no entry state changes. A word end brings
every state back to the start, so nearly all maps are constant after a few
bytes and two passes are enough; only a word longer than a chunk takes more.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilowatch.llm.batches import text_slices
from kilowatch.llm.pieces import PieceAutomaton

CHUNK = 512
WORD_END = 256  # added to the last byte of a word
MAX_STATES = 400_000

_SPACE = r"\t-\r \x85\xa0  -     　"
_SHORT = "'s|'t|'re|'ve|'m|'ll|'d"
_ASCII_WORDS = re.compile(rf"{_SHORT}|[a-z]+|[0-9]|[^{_SPACE}a-z0-9]+")
_WORDS = regex.compile(rf"{_SHORT}|\p{{L}}+|\p{{N}}|[^{_SPACE}\p{{L}}\p{{N}}]+")


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class TokenCounter:
    """Counts the tokens of texts as the vocabulary's own library does,
    without begin, end or other added special tokens."""

    def __init__(self, vocabulary: bytes):
        spec = json.loads(vocabulary)
        model = spec["model"]
        if model["type"] != "BPE" or model.get("end_of_word_suffix") != "</w>":
            raise ValueError("the vocabulary must be a BPE with the word end </w>")
        specials = [t["content"] for t in spec["added_tokens"]]
        self.specials = re.compile("|".join(map(re.escape, specials))) if specials else None
        letters = _byte_letters()

        def symbols(piece: str) -> tuple[int, ...]:
            ended = len(piece) > 4 and piece.endswith("</w>")
            codes = [letters[c] for c in (piece[:-4] if ended else piece)]
            return (*codes[:-1], codes[-1] + WORD_END * ended)

        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        ranks = {(symbols(a), symbols(b)): i for i, (a, b) in enumerate(pairs)}
        pieces = {symbols(p): i for p, i in model["vocab"].items() if p not in specials}
        self.automaton = PieceAutomaton(pieces, lambda a, b: ranks.get((a, b)), counts=True)
        self.clear()

    def clear(self) -> None:
        """Forget the compiled part of the transducer."""
        self.states = [self.automaton.start]
        self.numbers = {self.automaton.start: 0}
        self.used = 0
        self.resize(1 << 18)

    def resize(self, size: int) -> None:
        """Transitions lie in a hash table: key (state * 512 + symbol), next
        state and tokens emitted."""
        old = getattr(self, "keys", np.zeros(0, np.int64)) if self.used else np.zeros(0, np.int64)
        kept = np.flatnonzero(old >= 0)
        moved = [(int(old[i]), int(self.next[i]), int(self.emits[i])) for i in kept]
        self.shift = np.uint64(64 - size.bit_length() + 1)
        self.keys = np.full(size, -1, np.int64)
        self.next = np.zeros(size, np.int32)
        self.emits = np.zeros(size, np.int16)
        self.used = 0
        for transition in moved:
            self.put(*transition)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def put(self, key: int, to: int, emits: int) -> None:
        slot = int(self.slots(np.array([key]))[0])
        while self.keys[slot] >= 0:
            slot = (slot + 1) % len(self.keys)
        self.keys[slot], self.next[slot], self.emits[slot] = key, to, emits
        self.used += 1

    def compile(self, key: int) -> None:
        """Add the transition of a state and symbol met for the first time."""
        state, symbol = divmod(key, 512)
        to, emits = self.automaton.step(self.states[state], symbol)
        if symbol >= WORD_END:
            emits += to[-1][2]
            to = self.automaton.start
        if (number := self.numbers.get(to)) is None:
            number = self.numbers[to] = len(self.states)
            self.states.append(to)
        if 3 * self.used > len(self.keys):
            self.resize(4 * len(self.keys))
        self.put(key, number, emits)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Table slots of transitions, compiled where they are missing."""
        slots = self.slots(keys)
        found = self.keys[slots]
        while (wrong := np.flatnonzero(found != keys)).size:
            if (missing := wrong[found[wrong] < 0]).size:
                for key in np.unique(keys[missing]).tolist():
                    self.compile(key)
                return self.find(keys)
            slots[wrong] = (slots[wrong] + 1) % len(self.keys)
            found[wrong] = self.keys[slots[wrong]]
        return slots

    def run(self, chunks: np.ndarray, entry: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run chunks (one per column, padded with -1) side by side from their
        entry states: the exit states and the tokens emitted by each byte."""
        state, emits = entry.astype(np.int64), np.zeros(chunks.shape, np.int16)
        for i, symbols in enumerate(chunks):
            if symbols[-1] < 0:  # only the last chunk is padded
                symbols = symbols[:-1]
            n = len(symbols)
            slots = self.find(state[:n] * 512 + symbols)
            state[:n], emits[i, :n] = self.next[slots], self.emits[slots]
        return state, emits

    def tokens(self, stream: np.ndarray) -> np.ndarray:
        """Tokens emitted by each byte of a stream of whole words."""
        if len(self.states) > MAX_STATES:
            self.clear()
        width = -(-len(stream) // CHUNK)
        padded = np.full(width * CHUNK, -1, np.int64)
        padded[:len(stream)] = stream
        chunks = np.ascontiguousarray(padded.reshape(width, CHUNK).T)
        entry = np.zeros(width, np.int64)
        exits, emits = self.run(chunks, entry)
        while True:
            entries = np.concatenate(([0], exits[:-1]))
            stale = np.flatnonzero(entries != entry)
            if not stale.size:
                return emits.T.reshape(-1)[:len(stream)]
            entry = entries
            exits[stale], emits[:, stale] = self.run(chunks[:, stale], entry[stale])

    def words(self, text: str) -> str:
        """The words that are encoded one by one, a line each."""
        if text.isascii():
            return "".join([w + "\n" for w in _ASCII_WORDS.findall(text.lower())])
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return "".join([w + "\n" for w in _WORDS.findall(text)])

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text."""
        totals, parts = np.zeros(len(texts), np.int64), []
        for i, text in enumerate(texts):
            if self.specials and "<" in text and (n := len(self.specials.findall(text))):
                totals[i] = n
                parts.append("".join(map(self.words, self.specials.split(text))).encode())
            else:
                parts.append(self.words(text).encode())
        data = np.frombuffer(b"".join(parts), np.uint8)
        if not len(data):
            return totals
        line_ends = data == 10
        keep = np.flatnonzero(~line_ends)
        emitted = self.tokens(data[keep] + WORD_END * line_ends[keep + 1].astype(np.int64))
        sums = np.concatenate(([0], np.cumsum(emitted, dtype=np.int64)))
        ends = np.searchsorted(keep, np.cumsum([len(p) for p in parts]))
        return totals + np.diff(sums[np.concatenate(([0], ends))])


@lru_cache(maxsize=1)
def _counter(vocabulary: bytes) -> TokenCounter:
    return TokenCounter(vocabulary)


def count_tokens(docs: DataFrame, vocabulary_path: str, limit: int = 2048) -> DataFrame:
    """Count the tokens of every whole text.

    Returns one row per document: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens``
    and ``over_limit`` (more than ``limit`` tokens). Null counts as empty and
    has no tokens; a special token's string inside a text counts as that one
    token. Repeated rows are counted each; other columns are not read.
    """
    with open(vocabulary_path, "rb") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(vocabulary.value)
        for batch in batches:
            texts = batch.column(1)
            for part in text_slices(texts):
                n = len(part.offsets) - 1
                values = ["" if t is None else t for t in texts.slice(part.first, n).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first, n), pa.array(np.diff(part.offsets)),
                     pa.array(counter.count(values))], ["doc_id", "n_bytes", "n_tokens"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", "text")
            .mapInArrow(count, f"doc_id {id_type}, n_bytes bigint, n_tokens bigint")
            .withColumn("over_limit", F.col("n_tokens") > limit))

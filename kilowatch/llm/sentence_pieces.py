"""SentencePiece encoding and decoding of whole texts.

The encoder reads a text once from left to right and keeps the best path to
each position from which a piece can still grow, a window no longer than the
longest piece. Whenever all surviving paths go through one boundary, the ids
before it are final and leave the window. For byte-pair models the path to a
position is unique (see ``pieces``), which gives exactly the ids of the
SentencePiece library.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilowatch.llm.batches import text_slices
from kilowatch.llm.pieces import PieceAutomaton

SPACE = "▁"
#: What a codec remembers at most; it lives as long as its Python worker.
MAX_WORDS, MAX_STATES = 200_000, 200_000
WINDOW = 64  # positions kept before paths are followed back
_WORDS = re.compile(r" *[^ ]+| +")


class PieceCodec:
    """Encoder and decoder for a byte-pair SentencePiece model with byte
    fallback and without text normalisation."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor
        library = SentencePieceProcessor(model_proto=model)
        if library.normalize("ﬁ  A") not in ("ﬁ  A", f"{SPACE}ﬁ{SPACE}{SPACE}A"):
            raise ValueError("models that normalise the text are not supported")
        names = [library.id_to_piece(i) for i in range(library.get_piece_size())]
        self.bytes = [i for i in range(len(names)) if library.is_byte(i)]
        if len(self.bytes) != 256:
            raise ValueError("the model must have byte fallback")
        plain = [i for i in range(len(names)) if not (
            library.is_byte(i) or library.is_control(i) or library.is_unknown(i) or library.is_unused(i))]
        scores = {tuple(names[i]): library.get_score(i) for i in plain}

        def rank(left: tuple, right: tuple) -> float | None:
            score = scores.get(left + right)
            return None if score is None else -score

        self.automaton = PieceAutomaton({tuple(names[i]): i for i in plain}, rank)
        #: No piece goes on after a word, so words can be encoded one by one.
        self.by_word = not any(SPACE in names[i].lstrip(SPACE) for i in plain)
        self.decoded = [b""] * len(names)
        for i in plain:
            self.decoded[i] = names[i].replace(SPACE, " ").encode()
        for b, i in enumerate(self.bytes):
            self.decoded[i] = bytes([b])
        self.lengths = {i: len(names[i]) for i in plain}
        self.depths = self.automaton.depths()
        self.known: dict[str, bytes] = {}  # ids of words met before
        self.clear()

    def clear(self) -> None:
        """Forget the states met so far."""
        self.states = [self.automaton.start]
        self.numbers = {self.automaton.start: 0}
        self.pieces = [-1]  # the piece that ends at the position
        self.steps: list[dict[str, int]] = [{}]

    def step(self, state: int, symbol: str) -> int:
        """The state after a symbol, or -1 if no piece covers it."""
        step = self.automaton.step(self.states[state], symbol)
        number = -1
        if step and (number := self.numbers.setdefault(step[0], len(self.states))) == len(self.states):
            self.states.append(step[0])
            self.pieces.append(step[0][-1][1])
            self.steps.append({})
        self.steps[state][symbol] = number
        return number

    def stream(self, text: Iterable[str]) -> Iterator[list[int]]:
        """Ids of a stream of characters, in runs, as soon as they are final."""
        steps, state, window = self.steps, 0, []
        for symbol in text:
            following = steps[state].get(symbol)
            if following is None:
                following = self.step(state, symbol)
            if following < 0:  # not in the vocabulary: its bytes, then start anew
                yield self.trace(window, len(window)) + [self.bytes[b] for b in symbol.encode()]
                state, window = 0, []
                continue
            state = following
            window.append(state)
            if len(window) > WINDOW:
                ends = {len(window) - self.depths[node] for node, _, _ in self.states[state]}
                while len(ends) > 1:  # follow the surviving paths back to where they meet
                    end = max(ends)
                    ends.remove(end)
                    ends.add(end - self.lengths[self.pieces[window[end - 1]]])
                met = ends.pop()
                yield self.trace(window, met)
                del window[:met]
        yield self.trace(window, len(window))

    def trace(self, window: list[int], end: int) -> list[int]:
        """The pieces on the path that leads to a position of the window."""
        ids, pieces, lengths = [], self.pieces, self.lengths
        while end:
            piece = pieces[window[end - 1]]
            ids.append(piece)
            end -= lengths[piece]
        return ids[::-1]

    def word(self, word: str) -> bytes:
        """Ids of a word with its leading spaces, as 32-bit integers."""
        ids = [i for run in self.stream(word.replace(" ", SPACE)) for i in run]
        return np.array(ids, np.int32).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text, without begin and end."""
        if not text:
            return np.zeros(0, np.int32)
        if len(self.states) > MAX_STATES:
            self.clear()
        text = (" " + text).replace(SPACE, " ")
        known, parts = self.known, []
        for word in _WORDS.findall(text) if self.by_word else [text]:
            ids = known.get(word)
            if ids is None:
                if len(known) >= MAX_WORDS:
                    known.clear()
                ids = self.word(word)
                if len(word) < 64:
                    known[word] = ids
            parts.append(ids)
        return np.frombuffer(b"".join(parts), np.int32)

    def decode(self, ids: list[int]) -> str:
        """The text of ids; bytes that are not valid UTF-8 become U+FFFD."""
        data = b"".join(map(self.decoded.__getitem__, ids))
        return data.removeprefix(b" ").decode(errors="replace")


@lru_cache(maxsize=1)
def _codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode every whole text and decode it again as a check.

    Returns one row per document: ``doc_id``, ``n_tokens``, ``ids`` (array of
    int) and ``round_trip``, whether decoding gives the text back. It is false
    only for texts that hold the character U+2581, which the model uses for
    the space. Null and empty texts have no ids and count as given back.
    Repeated rows are encoded each; other columns are not read.
    """
    model = docs.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model.value)
        for batch in batches:
            texts = batch.column(1)
            for part in text_slices(texts):
                n = len(part.offsets) - 1
                ids, same = [], []
                for text in texts.slice(part.first, n).to_pylist():
                    ids.append(codec.encode(text or ""))
                    same.append(codec.decode(ids[-1].tolist()) == (text or ""))
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first, n), pa.array(same),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))],
                    ["doc_id", "round_trip", "ids"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", "text")
            .mapInArrow(encode, f"doc_id {id_type}, round_trip boolean, ids array<int>")
            .select("doc_id", F.size("ids").alias("n_tokens"), "ids", "round_trip"))


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Turn the ``ids`` of encoded documents back into ``text``. Null ids give
    null; an id outside the vocabulary is an error."""
    model = encoded.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model.value)
        for batch in batches:
            for row in range(0, batch.num_rows, 256):
                part = batch.slice(row, 256)
                texts = [None if ids is None else codec.decode(ids) for ids in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(texts, pa.string())],
                                                 ["doc_id", "text"])

    id_type = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {id_type}, text string")

"""A left-to-right automaton for byte-pair encodings.

Byte-pair encoding merges the best pair anywhere in a word first, which looks
as if it needed the whole word. It does not: a split into pieces is the
encoding exactly if every two neighbouring pieces, encoded on their own, stay
apart. So each position of the text has one last piece, found from the last
pieces of the positions before it, and only positions from which a longer
piece can still start matter. Those positions are the automaton's state; their
number is bounded by the longest piece.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

Symbols = tuple[str, ...]
MAX_PAIRS = 250_000  # neighbours remembered as apart or not
Rank = Callable[[Symbols, Symbols], float | None]


def merge(symbols: Sequence[str], rank: Rank) -> list[Symbols]:
    """Plain byte-pair encoding of a short text: merge the neighbours of the
    lowest rank, the leftmost first, until no pair has a rank."""
    parts = [(s,) for s in symbols]
    while True:
        ranks = [(r, i) for i in range(len(parts) - 1)
                 if (r := rank(parts[i], parts[i + 1])) is not None]
        if not ranks:
            return parts
        i = min(ranks)[1]
        parts[i:i + 2] = [parts[i] + parts[i + 1]]


class PieceAutomaton:
    """States and transitions over the pieces of a vocabulary.

    ``pieces`` maps each piece, as a tuple of symbols, to its id. A state is a
    tuple of open positions ``(node, last piece, count)``: the trie node of
    the text read since the position, the piece that ends there, and how many
    pieces the path to it has that are not yet emitted (always 0 without
    ``counts``, for callers that read the pieces off the states). The current
    position comes last.
    """

    def __init__(self, pieces: dict[Symbols, int], rank: Rank, counts: bool = False):
        self.added = int(counts)
        self.rank = rank
        self.symbols = {i: p for p, i in pieces.items()}
        self.nodes: list[dict[str, int]] = [{}]
        self.piece_at: dict[int, int] = {}
        for piece, i in pieces.items():
            node = 0
            for symbol in piece:
                node = self.nodes[node].setdefault(symbol, len(self.nodes))
                if node == len(self.nodes):
                    self.nodes.append({})
            self.piece_at[node] = i
        self.start = ((0, -1, 0),)
        self._apart: dict[int, bool] = {}

    def depths(self) -> list[int]:
        """Symbols on the way to each trie node."""
        depths = [0] * len(self.nodes)
        for node, children in enumerate(self.nodes):  # children come after their parents
            for child in children.values():
                depths[child] = depths[node] + 1
        return depths

    def apart(self, left: int, right: int) -> bool:
        """Do these neighbours stay two pieces? ``left`` is -1 at the start."""
        key = left << 24 | right
        if (known := self._apart.get(key)) is None:
            if len(self._apart) > MAX_PAIRS:
                self._apart.clear()
            pair = [self.symbols[i] for i in (left, right) if i >= 0]
            known = merge([s for p in pair for s in p], self.rank) == pair
            self._apart[key] = known
        return known

    def step(self, state: tuple, symbol: str | int) -> tuple[tuple, int] | None:
        """The next state, and how many more pieces all paths to it have; None
        if no piece covers the symbol."""
        open_, here = [], None
        for node, last, count in state:
            node = self.nodes[node].get(symbol)
            if node is None:
                continue
            if self.nodes[node]:
                open_.append((node, last, count))
            piece = self.piece_at.get(node)
            if here is None and piece is not None and self.apart(last, piece):
                here = (0, piece, count + self.added)
        if here is None:
            return None
        open_.append(here)
        done = min(count for _, _, count in open_)
        return tuple((node, last, count - done) for node, last, count in open_), done

"""Language identification in two steps.

A text is first given to a family of languages, then to a language of that
family. In both steps linear support vector machines decide between each two
candidates, so closely related languages have machines of their own that look
only at what tells them apart. Texts are described by their letter pairs and
triples, hashed into a fixed number of columns.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilowatch.llm.batches import Texts, text_slices
from kilowatch.llm.samples import labelled_sample

COLUMNS = 1 << 12
SAMPLE_ROWS = 4_000
SLICE_ROWS = 512
UNKNOWN = "und"

#: Languages by family; any other code is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "uralic": "et fi hu",
    "turkic": "az kk ky tr tt uz",
    "indo-aryan": "bn gu hi mr ne pa si ur",
    "dravidian": "kn ml ta te",
    "semitic": "am ar he mt",
    "sinitic": "yue zh",
}
_FAMILY = {code: family for family, codes in FAMILIES.items() for code in codes.split()}

#: Lower-cased byte of a letter, or 0; bytes of non-ASCII characters count as letters.
LETTERS = np.array([b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 0
                    for b in range(256)], np.uint32)


def letter_runs(texts: Texts) -> np.ndarray:
    """One row per text: square roots of the shares of its letter pairs and
    triples (with one blank between words), so that rows have length 1 and
    one repeated word does not drown the rest."""
    n = len(texts.offsets) - 1
    row = np.repeat(np.arange(n), np.diff(texts.offsets))
    letters = LETTERS[texts.data]
    keep = letters > 0
    keep[1:] |= letters[:-1] > 0
    letters, row = letters[keep], row[keep]
    pair = letters[:-1] * np.uint32(256) + letters[1:]
    triple = pair[:-1] * np.uint32(256) + letters[2:] + np.uint32(1 << 24)
    cells = [row[k:] * COLUMNS + (runs * np.uint32(0x9E3779B1) >> np.uint32(20))
             for k, runs in ((1, pair), (2, triple))]
    same = [row[k:] == row[:-k] for k in (1, 2)]
    counts = np.bincount(np.concatenate([c[s] for c, s in zip(cells, same)]), minlength=n * COLUMNS)
    counts = counts.reshape(n, COLUMNS).astype(np.float32)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1), 1)[:, None])


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


class Machine(NamedTuple):
    """Decides for ``first`` (above 0) or ``second`` (below 0)."""

    first: str
    second: str
    weights: np.ndarray


class Languages(NamedTuple):
    """Machines between each two families, and between each two languages of a
    family; ``members`` names the learned languages of each family."""

    members: dict[str, list[str]]
    machines: list[Machine]

    def predict(self, texts: Texts) -> tuple[list[str], np.ndarray]:
        """Language and confidence of each text, letters or not."""
        n = len(texts.offsets) - 1
        rows = letter_runs(texts)
        margins = {(m.first, m.second): rows @ m.weights[:-1] + m.weights[-1] for m in self.machines}
        family, sure = _vote(list(self.members), margins, n)
        language, score = np.empty(n, object), np.zeros(n)
        for number, names in enumerate(self.members.values()):
            here = family == number
            best, within = _vote(names, margins, n)
            language[here] = np.array(names, object)[best[here]]
            score[here] = (sure * within)[here]
        return language.tolist(), score


def _vote(names: list[str], margins: dict, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The candidate that wins most duels (then: by the widest margins), and
    how sure its closest duel was."""
    wins, closest = np.zeros((n, len(names))), np.full((n, len(names)), np.inf)
    for i, j in combinations(range(len(names)), 2):
        margin = margins[names[i], names[j]]
        for k, own in ((i, margin), (j, -margin)):
            wins[:, k] += (own > 0) + 1e-3 * np.tanh(own)
            closest[:, k] = np.minimum(closest[:, k], own)
    best = wins.argmax(axis=1)
    return best, 1 / (1 + np.exp(-2 * closest[np.arange(n), best]))


def fit_machine(rows: np.ndarray, sides: np.ndarray, weights: np.ndarray, penalty: float = 10.0,
                rounds: int = 30) -> np.ndarray:
    """A linear support vector machine with squared hinge loss, by dual
    coordinate descent. ``rows`` end in a constant column; ``sides`` are +-1."""
    order = np.random.default_rng(0)
    slack = 1 / (2 * penalty * weights)
    norms = np.einsum("ij,ij->i", rows, rows) + slack
    alpha, w = np.zeros(len(rows)), np.zeros(rows.shape[1], np.float32)
    for _ in range(rounds):
        for i in order.permutation(len(rows)):
            slope = sides[i] * (rows[i] @ w) - 1 + slack[i] * alpha[i]
            new = max(alpha[i] - slope / norms[i], 0.0)
            if new != alpha[i]:
                w += np.float32((new - alpha[i]) * sides[i]) * rows[i]
                alpha[i] = new
    return w


def fit_languages(rows: np.ndarray, labels: list[str]) -> Languages:
    """Learn the machines from the ``letter_runs`` of labelled texts."""
    labels_ = np.array(labels, object)
    members: dict[str, list[str]] = {}
    for name in sorted(set(labels)):
        members.setdefault(_FAMILY.get(name, f"only {name}"), []).append(name)
    families = np.array([_FAMILY.get(name, f"only {name}") for name in labels], object)
    rows = np.column_stack((rows, np.ones(len(rows), np.float32)))
    machines = []
    for names, known in [(list(members), families), *((m, labels_) for m in members.values())]:
        for first, second in combinations(names, 2):
            used = np.flatnonzero((known == first) | (known == second))
            sides = np.where(known[used] == first, 1.0, -1.0)
            share = np.where(sides > 0, (sides > 0).mean(), (sides < 0).mean())
            machines.append(Machine(first, second, fit_machine(rows[used], sides, 0.5 / share)))
    return Languages(members, machines)


def train_languages(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Languages:
    """Learn from the whole texts of about ``sample_rows`` documents at most
    (``text`` and ``lang``; rows without ``lang`` are not used), the same
    number for each language."""
    labels = docs.select("doc_id", F.col("lang").alias("label"))
    n_labels = labels.where("label is not null").select("label").distinct().count()
    sample = labelled_sample(labels, max(sample_rows // max(n_labels, 1), 1)).select("doc_id", "label")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(0), rows=SLICE_ROWS):
                rows = [r.tobytes() for r in letter_runs(part).astype(np.float16)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1).slice(part.first, len(rows)), pa.array(rows, pa.binary())],
                    ["label", "runs"])

    found = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "label")
             .mapInArrow(measure, "label string, runs binary").toArrow())
    rows = sorted(zip(found["label"].to_pylist(), found["runs"].to_pylist()))
    values = np.frombuffer(b"".join(r[1] for r in rows), np.float16).reshape(len(rows), COLUMNS)
    return fit_languages(values.astype(np.float32), [r[0] for r in rows])


def identify_languages(docs: DataFrame, model: Languages) -> DataFrame:
    """Predict the language of every whole text: ``doc_id``, ``lang_pred``,
    ``score`` (0 to 1).

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text if no language was learned. Repeated rows are predicted each;
    other columns are not read.
    """
    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1)
            for part in text_slices(texts, rows=SLICE_ROWS):
                n = len(part.offsets) - 1
                if model.members:
                    names, scores = model.predict(part)
                else:
                    names, scores = [UNKNOWN] * n, np.zeros(n)
                ascii_ = np.isin(part.data | 32, np.arange(97, 123)) & (part.data < 128)
                letters = np.diff(np.concatenate(([0], np.cumsum(ascii_)))[part.offsets])
                for i in np.flatnonzero(letters == 0):
                    if not has_letter(texts[part.first + i].as_py() or ""):
                        names[i], scores[i] = UNKNOWN, 0.0
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first, n), pa.array(names, pa.string()), pa.array(scores)],
                    ["doc_id", "lang_pred", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(identify, f"doc_id {id_type}, lang_pred string, score double")

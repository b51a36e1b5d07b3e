"""Repair of conversations whose turns were lost, doubled or mislabelled.

A conversation fit for training is an optional system turn and then pairs of a
user and an assistant turn. The cheapest edits that lead there follow from a
dynamic program over the turns. Among equally cheap ones, the edits whose
letters (the audit) come first in ASCII order are taken: all places of the
program are ranked by the next 1, 2, 4, ... letters from there, each round from
the ranks of the last one, while pointers to the place after these letters
double their reach. The ranks choose how to begin, and the pointers give the path.

Long conversations are solved in segments, last one first, so memory holds a few
bytes for each turn and no texts. Texts are only hashed as they pass by.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructField, StructType

from kilowatch.llm.saved import saved

# What a place in the program expects next: a user turn (the conversation may
# also end), an assistant turn, the system turn, the first user turn after it.
EXPECTED = "uasu"
AFTER = (1, 0, 3, 1)
ROLES = {"u": "user", "a": "assistant"}

# A turn's code is the place of its role's initial here, plus 4 times its fault.
INITIALS = "sua"
SOUND, TRUNCATED, BLANK, DUPLICATE = range(4)

REROLE, DELETE, INSERT, UNFINISHED = 2, 3, 2, 1
FAR = 99
SEGMENT = 4096

FINDINGS = StructType([StructField(name, LongType()) for name in
                       ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")] + [StructField("audit", StringType())])


@lru_cache(maxsize=1 << 16)
def _before(code: int, after: tuple) -> tuple:
    """Costs before a turn from those after it (both less their smallest), the
    difference of the smallest, and each state's first edit and where it leads
    (0 to 3: a state before the turn, 4 to 7: one after it)."""
    fault, role = divmod(code, 4)
    role = INITIALS[role] if role < 3 else ""
    ways = []
    for state, expected in enumerate(EXPECTED):
        found = [(DELETE + after[state], "D", 4 + state)]
        if fault in (SOUND, TRUNCATED):
            then = after[AFTER[state]] + UNFINISHED * (fault == TRUNCATED)
            if role == expected:
                found.append((then, "K", 4 + AFTER[state]))
            if expected in ROLES:
                found.append((then + REROLE, "R", 4 + AFTER[state]))
        ways.append(found)
    costs = [min(found)[0] for found in ways]
    for state in (1, 0, 3):
        ways[state].append((INSERT + costs[AFTER[state]], "I", AFTER[state]))
        costs[state] = min(costs[state], ways[state][-1][0])
    best = [min(way[1:] for way in found if way[0] == cost) for found, cost in zip(ways, costs)]
    least = min(costs)
    return (tuple(min(c - least, FAR) for c in costs), least, "".join(letter for letter, _ in best).encode(),
            bytes(head for _, head in best))


def _segment(codes: bytes, costs: tuple, ranks: np.ndarray) -> tuple:
    """Solve the turns ``codes``, given the costs and ranks of the audits of the
    four states after them: costs before them with their offset, ranks, and for
    each state before them its audit and the state that it ends in."""
    offset, letters, heads = 0, [], []
    for code in reversed(codes):
        costs, more, letter, head = _before(code, costs)
        offset += more
        letters.append(letter)
        heads.append(head)
    end = 4 * len(codes)
    letter = np.frombuffer(b"".join(reversed(letters)), np.uint8)
    head = np.frombuffer(b"".join(reversed(heads)), np.uint8) + np.arange(end) // 4 * 4
    pointers = [np.concatenate((head, np.arange(end, end + 4)))]
    rank = np.concatenate((letter.astype(np.int64), ranks))
    while True:
        reached = pointers[-1]
        rank = np.unique(rank * (len(rank) + 256) + rank[reached], return_inverse=True)[1]
        if (reached[:4] >= end).all():
            break
        pointers.append(reached[reached])
    path = np.arange(4)[:, None]
    for pointer in reversed(pointers):
        path = np.stack((path, pointer[path]), -1).reshape(4, -1)
    audits = [letter[p[p < end]].tobytes() for p in path]
    return costs, offset, rank[:4], audits, reached[:4] - end


def least_edits(codes: bytes, segment: int = SEGMENT) -> tuple[int, str]:
    """Cost and audit of the cheapest edits of a conversation."""
    # At the end, an open pair is completed by inserts; a system turn cannot be.
    solved = [((0, INSERT, FAR, 2 * INSERT), 0, np.array([0, 1, 3, 2]), [b"", b"I", b"", b"II"], None)]
    for first in reversed(range(0, len(codes), segment)):
        solved.append(_segment(codes[first:first + segment], *solved[-1][::2][:2]))
    costs, _, ranks, _, _ = solved[-1]
    state = min((0, 2), key=lambda s: (costs[s], ranks[s]))
    cost, audit = costs[state] + sum(s[1] for s in solved), []
    for _, _, _, audits, ends in reversed(solved):
        audit.append(audits[state])
        state = state if ends is None else ends[state]
    return int(cost), b"".join(audit).decode()


@lru_cache(maxsize=1 << 16)
def _findings(codes: bytes) -> tuple:
    """Faults, wrong neighbours, cost and audit of a conversation."""
    faults = np.bincount(np.frombuffer(codes, np.uint8) // 4, minlength=4)
    roles = bytes(c % 4 for c in codes)
    illegal = sum(pair not in ((0, 1), (1, 2), (2, 1)) for pair in zip(roles, roles[1:]))
    return (int(faults[BLANK]), int(faults[DUPLICATE]), int(faults[TRUNCATED]), illegal, *least_edits(codes))


class _Table:
    """Rows gathered into Arrow batches of a Spark schema."""

    def __init__(self, schema: StructType, size: int = 2000):
        self.schema, self.size, self.rows = to_arrow_schema(schema), size, []

    def add(self, *row) -> Iterator[pa.RecordBatch]:
        self.rows.append(row)
        if len(self.rows) >= self.size:
            yield from self.rest()

    def rest(self) -> Iterator[pa.RecordBatch]:
        if self.rows:
            columns = [pa.array(c, t) for c, t in zip(zip(*self.rows), self.schema.types)]
            yield pa.RecordBatch.from_arrays(columns, schema=self.schema)
        self.rows = []


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        # Texts are turned into Python objects a few at a time.
        for first in range(0, batch.num_rows, 64):
            yield from zip(*(column.to_pylist() for column in batch.slice(first, 64).columns))


def _planner(schema: StructType):
    """Ordered ``conv_id``, ``turn``, ``code`` -> ``conv_id`` and its findings."""
    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _Table(schema)
        for conv_id, rows in groupby(_rows(batches), lambda row: row[0]):
            codes, first, last, different = bytearray(), None, None, 0
            for _, turn, code in rows:
                codes.append(code)
                if turn is not None and turn != last:
                    first, last, different = turn if first is None else first, turn, different + 1
            gaps = 0 if first is None else last - first + 1 - different
            find = _findings if len(codes) <= 64 else _findings.__wrapped__
            yield from table.add(conv_id, gaps, *find(bytes(codes)))
        yield from table.rest()
    return plan


def _hasher(schema: StructType):
    """Ordered ``conv_id``, ``place``, ``role``, ``text``, where the first row of
    each conversation holds its audit as the text -> ``conv_id`` and the
    hash of the repaired turns."""
    def repaired(rows: Iterator[tuple], audit: str) -> Iterator[str]:
        state = 2 if (len(audit) - audit.count("D")) % 2 else 0
        for edit in audit:
            _, _, role, text = (None, None, None, "") if edit == "I" else next(rows)
            if edit != "D":
                yield f"{role if edit == 'K' else ROLES[EXPECTED[state]]}:{text}"
                state = AFTER[state]

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _Table(schema)
        for conv_id, rows in groupby(_rows(batches), lambda row: row[0]):
            audit, digest = next(rows)[3], hashlib.sha256()
            for i, line in enumerate(repaired(rows, audit)):
                digest.update(("\n" * (i > 0) + line).encode())
            yield from table.add(conv_id, digest.hexdigest())
        yield from table.rest()
    return hashed


def repair_conversations(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Find the faults of conversations and the cheapest edits that mend them.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; a conversation's
    rows are read by ``turn`` (null first), then role and text, where null counts
    as one space. Each row has at most one fault: ``blank`` (only
    white space), ``duplicate`` (role and text of an earlier row) or
    ``truncated`` (ends without ``.``, ``!`` or ``?``). Edits are K (keep a
    row), R (make it a user's or assistant's, cost 2), D (delete it, 3; a must for
    blank and duplicate rows) and I (insert an empty user or assistant turn, 2); a
    truncated row that stays costs 1 more.

    Returns one row per conversation: ``conv_id``, ``gaps`` (turn numbers that
    are missing in between), the number of rows with each fault, ``illegal``
    (neighbours whose roles can't follow each other), ``cost``, ``audit`` (the
    edits in order; the ASCII-least of the cheapest) and ``repaired_sha256``
    (of the repaired ``role:text`` lines). Conversations of ``ids`` without rows
    have no faults and an empty audit. Rows without ``conv_id`` form one
    conversation. Texts and conversations may be of any length; other columns
    are not read.
    """
    text = F.coalesce("text", F.lit(" "))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = saved(turns.select("conv_id", F.col("turn").cast("bigint"), F.coalesce("role", F.lit(" ")).alias("role"),
                              text.alias("text")).withColumn("place", F.row_number().over(in_order).cast("bigint")),
                 "conversation_turns")
    ending = F.substring(F.rtrim("text", F.lit(" \t\n\x0b\f\r")), -1, 1)
    same = Window.partitionBy("conv_id", *(f"h{seed}" for seed in (1, 2))).orderBy("place")
    fault = (F.when(F.col("ending") == "", BLANK).when(F.row_number().over(same) > 1, DUPLICATE)
             .when(~F.col("ending").isin(".", "!", "?"), TRUNCATED).otherwise(SOUND))
    role = F.when(F.col("role") == "", 3).otherwise(F.pmod(F.instr(F.lit(INITIALS), F.substring("role", 1, 1)) - 1, F.lit(4)))
    codes = (rows.select("conv_id", "place", "turn", role.alias("role"), ending.alias("ending"),
                         *(F.xxhash64(F.lit(seed), "role", "text").alias(f"h{seed}") for seed in (1, 2)))
             .select("conv_id", "place", "turn", (F.col("role") + 4 * fault).cast("int").alias("code")))
    key = rows.schema["conv_id"]
    schema = StructType([key, *FINDINGS])
    plans = saved(codes.repartition("conv_id").sortWithinPartitions("conv_id", "place").select("conv_id", "turn", "code")
                  .mapInArrow(_planner(schema), schema), "conversation_edits", narrow=True)
    first = plans.select("conv_id", F.lit(0).cast("bigint").alias("place"), F.lit("").alias("role"), F.col("audit").alias("text"))
    schema = StructType([key, StructField("repaired_sha256", StringType())])
    hashes = (rows.select("conv_id", "place", "role", "text").unionAll(first)
              .repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(_hasher(schema), schema))
    found = plans.join(hashes.withColumnRenamed("conv_id", "id"), F.col("conv_id").eqNullSafe(F.col("id"))).drop("id")
    if ids is None:
        return found
    every = ids.select(F.col("conv_id").alias("id")).distinct()
    found = every.join(found, F.col("conv_id").eqNullSafe(F.col("id")), "left").drop("conv_id")
    return found.withColumnRenamed("id", "conv_id").fillna(0).fillna(
        {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()})

"""Conversation repair against all edits tried one by one.  All turns are made
up for the test."""

import hashlib
import random
import re
from itertools import groupby

import pytest

from kilowatch.llm import repair

GRAMMAR = re.compile(r"(s?(ua)+)?\Z")


def every_repair(codes):
    """All repairs with at most two inserts in a row: (cost, audit, roles)."""
    found = [(0, "", "")]
    for code in [*codes, None]:
        for _ in range(2):
            found += [(c + 2, a + "I", r + x) for c, a, r in found for x in "ua"]
            found = list(dict.fromkeys(found))
        if code is None:
            break
        fault, role = divmod(code, 4)
        after = [(c + 3, a + "D", r) for c, a, r in found]
        if fault < 2:
            after += [(c + fault, a + "K", r + "sua?"[role]) for c, a, r in found]
            after += [(c + fault + 2, a + "R", r + x) for c, a, r in found for x in "ua"]
        # No roles can follow a wrong beginning.
        found = [f for f in after if re.match(r"s?(ua)*u?\Z", f[2]) and f[0] <= 3 * len(codes)]
    return [f for f in found if GRAMMAR.match(f[2])]


def cheapest(codes):
    return min((c, a) for c, a, _ in every_repair(codes))


def test_edits_are_the_cheapest_and_least():
    rng = random.Random(1)
    for n in range(1, 6):
        for _ in range(40):
            codes = bytes(rng.choice([0, 1, 2, 3, 5, 6, 9, 14]) for _ in range(n))
            assert repair.least_edits(codes) == cheapest(codes), codes


def test_segments_do_not_change_the_edits():
    rng = random.Random(2)
    for n in (1, 7, 50, 333):
        codes = bytes(rng.randrange(16) for _ in range(n))
        whole = repair.least_edits(codes)
        assert all(repair.least_edits(codes, segment) == whole for segment in (1, 2, 5, 64))
    assert repair.least_edits(bytes([1, 2] * 100_000)) == (0, "K" * 200_000)


def expected(rows):
    """Findings of one conversation's rows, in plain Python."""
    rows = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
    codes, seen, counts = [], set(), [0] * 4
    for _, role, text in rows:
        end = text.rstrip(" \t\n\x0b\f\r")[-1:]
        fault = 2 if not end else 3 if (role, text) in seen else int(end not in ".!?")
        seen.add((role, text))
        counts[fault] += 1
        codes.append("sua".find(role[:1] or "?") % 4 + 4 * fault)
    turns = {t for t, _, _ in rows if t is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    cost, audit = cheapest(codes)
    roles = next(r for c, a, r in every_repair(codes) if (c, a) == (cost, audit))
    lines, left, names = [], iter(rows), {"u": "user", "a": "assistant"}
    for edit, role in zip([e for e in audit], iter_roles(audit, roles)):
        row = None if edit == "I" else next(left)
        if edit != "D":
            lines.append(f"{row[1] if edit == 'K' else names[role]}:{row[2] if row else ''}")
    return (gaps, counts[2], counts[3], counts[1], sum(p not in ("su", "ua", "au") for p in pairs), cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def iter_roles(audit, roles):
    roles = iter(roles)
    return [None if edit == "D" else next(roles) for edit in audit]


@pytest.fixture(scope="module")
def chats():
    rng = random.Random(3)
    rows = []
    for conv in range(60):
        for _ in range(rng.randrange(1, 6)):
            rows.append((conv, rng.choice([None, 0, 1, 2, 3, 9]), rng.choice(["system", "user", "assistant", "tool", None, ""]),
                         rng.choice(["Ok.", "Why?\n", "and then", " \t", "", None, "é!", "x" * 70_000 + "."])))
        if conv % 7 == 0:
            rows.append(rows[-1])
    return rows


def test_findings_of_odd_conversations(spark, chats):
    turns = spark.createDataFrame([(*r, "x") for r in chats], "conv_id bigint, turn int, role string, text string, code string")
    ids = spark.createDataFrame([(i,) for i in [*range(60), 60, 60, 61]], "conv_id bigint")
    found = {r.conv_id: tuple(r)[1:] for r in repair.repair_conversations(turns.repartition(5), ids).collect()}
    groups = {k: [r[1:] for r in g] for k, g in groupby(chats, lambda r: r[0])}
    nothing = (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert found == {k: expected(g) for k, g in groups.items()} | {60: nothing, 61: nothing}


def test_rows_without_an_id_and_empty_tables(spark):
    schema = "conv_id string, turn bigint, role string, text string"
    turns = spark.createDataFrame([(None, 2, "assistant", "Yes."), (None, 0, "user", "Is it?")], schema)
    row = repair.repair_conversations(turns).first()
    assert (row.conv_id, row.gaps, row.audit) == (None, 1, "KK")
    assert repair.repair_conversations(turns.limit(0)).count() == 0

"""The number rule and the model-file line rules on generated text, against
plain-Python versions of the same rules."""

from __future__ import annotations

import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kilowatch.functions import numbers
from kilowatch.operators import models as M
from tests import brute

SETTINGS = dict(max_examples=8, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])

PIECES = ["0", "1", "5", "9", "12", "999999999999", ".", "e", "E", "+", "-", "f", "D", " ", "\t",
          ",", "NaN", "x", "00", "e-7", "E+3", "1e12", "0.0000005"]
NUMBERISH = st.lists(st.sampled_from(PIECES), max_size=6).map("".join)

LINE = re.compile(r"^([+-]?[0-9]+)(?:[ \t\n\x0b\f\r]*[=:][ \t\n\x0b\f\r]*|[ \t\n\x0b\f\r]+)(.+)$")
LINE_PIECES = ["0", "3", "23", "24", "-1", "+2", "=", ":", " ", "  ", "#", "!", "x", "1.5", "abc",
               "NaN", "7.0", "1e-5", "\t"]
LINES = st.lists(st.lists(st.sampled_from(LINE_PIECES), max_size=5).map("".join),
                 min_size=1, max_size=12)


@settings(**SETTINGS)
@given(texts=st.lists(NUMBERISH, min_size=1, max_size=30))
def test_number_rule(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.v for r in df.select("i", numbers.to_decimal(F.col("t")).alias("v")).collect()}
    assert got == {i: brute.to_decimal(t) for i, t in enumerate(texts)}


def model_lines(files):
    """Expected (loaded, rejects) of the line rules in plain Python."""
    checked = []
    for path, lines in files.items():
        for no, line in enumerate(lines, 1):
            t = line.strip(brute.WS)
            if not t or t[0] in "#!":
                continue
            m = LINE.match(t)
            if not m:
                checked.append((path, no, line, None, None, "bad_format"))
                continue
            slot = int(m.group(1))
            if not 0 <= slot < 24:
                checked.append((path, no, line, slot, None, "bad_slot"))
                continue
            value = brute.to_decimal(m.group(2))
            checked.append((path, no, line, slot, value, None if value is not None else "bad_value"))
    good = Counter((c[0], c[3]) for c in checked if c[5] is None)
    loaded, rejects = {}, set()
    for path, no, line, slot, value, fault in checked:
        if fault is None and good[(path, slot)] > 1:
            fault = "repeated_slot"
        if fault is None:
            loaded[(path.rsplit("/", 1)[1], slot)] = value
        else:
            rejects.add((path, no, fault))
    return loaded, rejects


@settings(**SETTINGS)
@given(a=LINES, b=LINES)
def test_model_line_rules(spark, a, b):
    files = {"/m/h1.home": a, "/m/aggregated.model": b}
    rows = [(p, no, line) for p, ls in files.items() for no, line in enumerate(ls, 1)]
    lines = spark.createDataFrame(rows, "file_path string, line_no int, line string")
    loaded, rejects = model_lines(files)
    got = {(r.model_key, r.slot): r.baseline for r in M.load(lines).collect()}
    assert got == loaded
    assert {(r.file_path, r.line_no, r.reason) for r in M.line_rejects(lines).collect()} == rejects

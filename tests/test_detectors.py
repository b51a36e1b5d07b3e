"""The double and 32-bit float detectors against plain-Python arithmetic."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest

from kilowatch.operators import detect as D
from kilowatch.operators import totals as T
from kilowatch.plans import detection
from kilowatch.sources import tables
from tests import brute

LINE = re.compile(r"^([+-]?[0-9]+)(?:\s*[=:]\s*|\s+)(.+)$")


def to_double(text):
    if text is None:
        return None
    m = brute.NUMBER.match(text)
    if not m:
        return None
    v = float(m.group(1))
    return v if math.isfinite(v) else None


def minute(ts):
    return ts.replace(second=0, microsecond=0)


def expected_double_alerts(spark, folder):
    rows = tables.read_notify_events(spark, folder).select("event_id", "ts", "body").collect()
    out = brute.flatten([(r.event_id, r.ts, r.body) for r in rows])
    values = defaultdict(list)
    for a in out["attributes"]:
        v = to_double(a[7])
        if v is None:
            continue
        ts = next(r.ts for r in rows if r.event_id == a[0])
        if ts is None:
            continue
        w = minute(ts)
        values[("entity", a[3], a[4], w)].append(v)
        values[("global", None, None, w)].append(v)
    lines = tables.read_model_lines(spark, folder).collect()
    good = defaultdict(list)
    for r in lines:
        t = r.line.strip(brute.WS)
        if not t or t[0] in "#!":
            continue
        m = LINE.match(t)
        if not m:
            continue
        slot, v = int(m.group(1)), to_double(m.group(2))
        if 0 <= slot < 24 and v is not None:
            good[(r.file_path, slot)].append(v)
    profiles = {}
    for (path, slot), vs in good.items():
        if len(vs) != 1:
            continue
        key = path.rsplit("/", 1)[1]
        if key == "aggregated.model":
            series = ("global", None, None)
        elif "." in key:
            i, t = key.rsplit(".", 1)
            series = ("entity", i, t)
        else:
            series = ("entity", key, None)
        profiles[series + (slot,)] = vs[0]
    alerts, near = set(), set()
    for (scope, i, t, w), vs in values.items():
        total = math.fsum(vs)
        b = profiles.get((scope, i, t, w.minute % 24))
        if b is None or b == 0:
            continue
        ratio = Fraction(total) / Fraction(b)
        key = (scope, i, t, w)
        if abs(ratio - 3) <= Fraction(3, 10 ** 9):
            near.add(key)
        elif ratio > 3:
            alerts.add(key)
    return alerts, near


@pytest.mark.parametrize("which", ["small", "odd"])
def test_double_value_detector(spark, request, which):
    folder = request.getfixturevalue(which)
    got_rows = detection.double_value_detector(spark, folder).collect()
    got = {(r.scope, r.entity_id, r.entity_type, r.window_start.replace(tzinfo=None)) for r in got_rows}
    want, near = expected_double_alerts(spark, folder)
    want = {(s, i, t, w.replace(tzinfo=None)) for s, i, t, w in want}
    near = {(s, i, t, w.replace(tzinfo=None)) for s, i, t, w in near}
    assert got - near == want - near
    assert all(not math.isnan(r.ratio) and not math.isnan(r.total) for r in got_rows)


JAVA_FLOAT = re.compile(r"^[+-]?(?:NaN|Infinity|(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[fFdD]?)$")


def java_float(text):
    """A 32-bit float by Java's float syntax (trimmed), or None."""
    if text is None:
        return None
    t = text.strip(" ")
    if not JAVA_FLOAT.match(t):
        return None
    t = t.rstrip("fFdD") if t[-1:] in "fFdD" and "Infinity" not in t else t
    return float(np.float32(float(t.replace("Infinity", "inf"))))


@pytest.mark.parametrize("which", ["small", "odd"])
def test_float32_detector(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = tables.read_notify_events(spark, folder).select("event_id", "ts", "body").collect()
    ts_of = {r.event_id: r.ts for r in rows}
    out = brute.flatten([(r.event_id, r.ts, r.body) for r in rows])
    sums = defaultdict(list)
    for a in out["attributes"]:
        v, ts = java_float(a[7]), ts_of[a[0]]
        if v is None or ts is None:
            continue
        w = minute(ts)
        sums[("entity", a[3], a[4], w)].append(v)
        sums[("global", None, None, w)].append(v)
    last = {}
    for r in sorted(tables.read_model_lines(spark, folder).collect(), key=lambda r: r.line_no):
        t = r.line.strip(brute.WS)
        if not t or t[0] in "#!":
            continue
        m = LINE.match(t)
        if m and java_float(m.group(2)) is not None:
            last[(r.file_path, int(m.group(1)))] = java_float(m.group(2))
    profiles = {}
    for (path, slot), b in last.items():
        key = path.rsplit("/", 1)[1]
        series = (("global", None, None) if key == "aggregated.model"
                  else ("entity",) + tuple(key.rsplit(".", 1)) if "." in key else ("entity", key, None))
        profiles[series + (slot,)] = b
    want, near = set(), set()
    for (scope, i, t, w), vs in sums.items():
        b = profiles.get((scope, i, t, w.minute % 24))
        if b is None or b == 0 or math.isnan(b):
            continue
        total = float(np.float32(sum(vs)))
        ratio = float(np.float32(total / b)) if math.isfinite(total) or math.isfinite(b) else math.nan
        key = (scope, i, t, w.replace(tzinfo=None))
        if math.isnan(ratio):
            continue
        if abs(ratio - 3) < 1e-5:
            near.add(key)
        elif ratio > 3:
            want.add(key)
    got = {(r.scope, r.entity_id, r.entity_type, r.window_start.replace(tzinfo=None))
           for r in detection.float32_reference_detector(spark, folder).collect()}
    assert got - near == want - near


def test_slots_from_the_end_of_a_window(spark):
    ts = dt.datetime(2024, 1, 1, 10, 59, 30, tzinfo=dt.timezone.utc)
    readings = spark.createDataFrame([(ts, "h", "home", Decimal(1))],
                                     "ts timestamp, entity_id string, entity_type string, value decimal(18,6)")
    slots = {k: {r.slot for r in T.total_two_level(readings, slot_from=k).collect()} for k in ("start", "end")}
    assert slots == {"start": {11}, "end": {0}}
    with pytest.raises(ValueError):
        T.total_two_level(readings, slot_from="middle")


def test_overflowing_sums_of_doubles_do_not_alert(spark):
    nan = spark.sql("select double('NaN') as total, 1.0d as baseline union all select 9.0d, 1.0d")
    assert [r.total for r in D.anomalies(nan).collect()] == [9.0]

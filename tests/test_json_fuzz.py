"""Generated notifications, written with arbitrary spacing and number
spellings, against the plain-Python model: parse status, rendered values,
metadata and readings.  All payloads here are made up for the test."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kilowatch.operators import notifications as N
from kilowatch.sources import tables
from tests import brute

SPACE = st.sampled_from(["", " ", "  ", "\n", "\t"])
TEXT = st.lists(st.sampled_from(list('ab1.,:[]{}" \\/é-e+0') + ['"value":', ': 5', '\\u00e9']),
                max_size=8).map("".join)


def number_spelling():
    ints = st.sampled_from(["0", "-0", "7", "-12", "100"])
    fracs = st.sampled_from(["", ".0", ".50", ".125", ".000001", ".1234567"])
    exps = st.sampled_from(["", "e5", "E-3", "e+00", "E2"])
    return st.builds(lambda i, f, e: i + f + e, ints, fracs, exps)


def literal():
    return st.one_of(number_spelling(), st.sampled_from(["true", "false", "null"]),
                     TEXT.map(lambda t: json.dumps(t, ensure_ascii=False)))


def compound(depth=2):
    def obj(children):
        return st.lists(st.tuples(TEXT, children), max_size=3).map(
            lambda kv: "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + v for k, v in kv) + "}")

    def arr(children):
        return st.lists(children, max_size=3).map(lambda xs: "[" + ",".join(xs) + "]")

    return st.recursive(literal(), lambda c: st.one_of(obj(c), arr(c)), max_leaves=6)


def with_space(parts, sp):
    return sp.join(parts)


@st.composite
def notification(draw):
    sp = draw(SPACE)

    def kv(k, v):
        return json.dumps(k) + sp + ":" + sp + v

    attrs = []
    for _ in range(draw(st.integers(0, 3))):
        fields = [kv("name", json.dumps(draw(st.sampled_from(["oven", "tv", "power"]))))]
        fields.append(kv("type", json.dumps("float")))
        if draw(st.booleans()):
            fields.append(kv("value", draw(compound())))
        if draw(st.booleans()):
            mds = ["{" + "," .join([kv("name", json.dumps("unit")),
                                    kv("value", draw(compound()))]) + "}"
                   for _ in range(draw(st.integers(0, 2)))]
            fields.append(kv("metadatas", "[" + ",".join(mds) + "]"))
        attrs.append("{" + ("," + sp).join(fields) + "}")
    element = "{" + ",".join([kv("id", json.dumps(draw(TEXT), ensure_ascii=False)),
                              kv("type", json.dumps("home")),
                              kv("attributes", "[" + ("," + sp).join(attrs) + "]")]) + "}"
    body = "{" + sp + kv("contextResponses", "[{" + kv("contextElement", element) + "}]") + sp + "}"
    if draw(st.integers(0, 9)) == 0:
        body = body[: draw(st.integers(0, len(body)))]  # a truncated delivery
    return body


SETTINGS = dict(max_examples=10, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])


@settings(**SETTINGS)
@given(bodies=st.lists(notification(), min_size=1, max_size=12))
def test_generated_notifications(spark, bodies):
    ts = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(i, ts, None, bytearray(b.encode("utf-8"))) for i, b in enumerate(bodies)]
    events = spark.createDataFrame(rows, tables.NOTIFY_EVENTS_SCHEMA)
    expected = brute.flatten([(i, ts, bytes(b)) for i, ts, _, b in rows])

    texts = N.attribute_texts(events).select(
        "event_id", "entity_pos", "attr_pos", "value_text",
        N.quoted_value(F.col("value_text"), F.col("value_kind")).alias("quoted"),
        N.metadata_json(F.col("metadatas")).alias("md"))
    got = Counter(tuple(r) for r in texts.collect())
    want = Counter((a[0], a[1], a[2], a[7], a[8], a[10]) for a in expected["attributes"])
    assert got == want

    status = Counter((r.event_id, r.status) for r in
                     N.notification_summary(N.parse_payloads(N.decode_envelope(events))).collect())
    assert status == Counter((p[0], p[1]) for p in expected["parse"])

    readings = Counter((r.event_id, r.attr_pos, r.value) for r in N.readings_from_events(events).collect())
    assert readings == Counter((r[0], r[3], r[8]) for r in expected["readings"])

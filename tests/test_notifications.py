"""Flattening, rendering and validation of notifications against the
plain-Python model in ``brute``, on the small and the odd tables."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from kilowatch.plans import ingest
from kilowatch.sources import tables
from tests import brute


@pytest.fixture(scope="module", params=["small", "odd"])
def case(request, spark):
    folder = request.getfixturevalue(request.param)
    rows = tables.read_notify_events(spark, folder).select("event_id", "ts", "body").collect()
    return folder, brute.flatten([(r.event_id, r.ts, r.body) for r in rows])


def bag(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_parse(spark, case):
    folder, expected = case
    got = bag(ingest.notification_parse(spark, folder),
              ["event_id", "status", "subscription_id", "originator", "n_responses"])
    assert got == Counter(expected["parse"])


def test_entities(spark, case):
    folder, expected = case
    got = bag(ingest.entity_flatten(spark, folder),
              ["event_id", "entity_pos", "entity_id", "entity_type", "is_pattern", "status_code",
               "reason_phrase", "n_attributes"])
    assert got == Counter(expected["entities"])


def test_attributes(spark, case):
    folder, expected = case
    got = bag(ingest.attribute_flatten(spark, folder),
              ["event_id", "entity_pos", "attr_pos", "entity_id", "entity_type", "attr_name",
               "attr_type", "value_text", "has_value"])
    want = Counter(a[:8] + (a[9],) for a in expected["attributes"])
    assert got == want


def test_values_quoted(spark, case):
    folder, expected = case
    got = bag(ingest.attribute_values(spark, folder),
              ["event_id", "entity_pos", "attr_pos", "attr_name", "value_text", "value_quoted"])
    want = Counter((a[0], a[1], a[2], a[5], a[7], a[8]) for a in expected["attributes"])
    assert got == want


def test_metadata(spark, case):
    folder, expected = case
    got = bag(ingest.attribute_metadata(spark, folder),
              ["event_id", "entity_pos", "attr_pos", "metadata_json", "n_metadata"])
    want = Counter((a[0], a[1], a[2], a[10], a[11]) for a in expected["attributes"])
    assert got == want


def test_readings(spark, case):
    folder, expected = case
    got = bag(ingest.numeric_readings(spark, folder),
              ["event_id", "ts", "entity_pos", "attr_pos", "entity_id", "entity_type", "attr_name",
               "attr_type", "value"])
    assert got == Counter(expected["readings"])


def test_rejects(spark, case):
    folder, expected = case
    got = bag(ingest.reading_rejects(spark, folder),
              ["event_id", "ts", "entity_pos", "attr_pos", "reason"])
    assert got == Counter(expected["rejects"])


def test_every_attribute_is_a_reading_or_one_reject(spark, case):
    folder, expected = case
    n_attr = len(expected["attributes"])
    readings = ingest.numeric_readings(spark, folder).count()
    attr_rejects = ingest.reading_rejects(spark, folder).where(F.col("attr_pos").isNotNull()).count()
    assert readings + attr_rejects == n_attr


def test_ingest_writes_readings_and_quarantine(spark, case, tmp_path):
    folder, expected = case
    readings = ingest.notification_ingest(spark, folder, out=str(tmp_path / "ingest"))
    assert readings.count() == len(expected["readings"])
    rejects = spark.read.parquet(str(tmp_path / "ingest" / "outcome=reject"))
    assert bag(rejects, ["event_id", "ts", "entity_pos", "attr_pos", "reason"]) == \
        Counter(expected["rejects"])


def test_attribute_filter(spark, case):
    folder, expected = case
    got = bag(ingest.attribute_filter(spark, folder, "oven"),
              ["event_id", "entity_pos", "attr_pos", "value_text", "n_kept"])
    firsts = {}
    for a in expected["attributes"]:
        if a[5] == "oven":
            firsts.setdefault((a[0], a[1]), (a[2], a[7]))
    want = Counter()
    for e in expected["entities"]:
        if e[7] is None:
            continue
        hit = firsts.get((e[0], e[1]))
        want[(e[0], e[1], hit[0] if hit else None, hit[1] if hit else None, 1 if hit else 0)] += 1
    # repeated events give repeated entity rows; the model keys firsts by event
    assert got == want


def test_reject_counts(spark, case):
    folder, expected = case
    got = bag(ingest.reject_counts(spark, folder), ["day", "reason", "n_rejects", "n_events"])
    groups = {}
    for event_id, ts, _, _, reason in expected["rejects"]:
        key = (ts.date() if ts is not None else None, reason)
        n, ids = groups.get(key, (0, set()))
        ids.add(event_id)
        groups[key] = (n + 1, ids)
    assert got == Counter((d, r, n, len(ids)) for (d, r), (n, ids) in groups.items())


def test_home_fault_counts(spark, case):
    folder, expected = case
    got = bag(ingest.home_fault_counts(spark, folder),
              ["day", "entity_id", "entity_type", "reason", "n_faults", "n_attributes"])
    entity = {(e[0], e[1]): (e[2], e[3]) for e in expected["entities"]}
    names = {(a[0], a[1], a[2]): a[5] for a in expected["attributes"]}
    groups = {}
    for event_id, ts, epos, apos, reason in expected["rejects"]:
        if epos is None:
            continue
        eid, etype = entity[(event_id, epos)]
        key = (ts.date() if ts is not None else None, eid, etype, reason)
        n, attrs = groups.get(key, (0, set()))
        if apos is not None and names[(event_id, epos, apos)] is not None:
            attrs.add(names[(event_id, epos, apos)])
        groups[key] = (n + 1, attrs)
    assert got == Counter(k + (n, len(attrs)) for k, (n, attrs) in groups.items())


def test_stage_trace_parses_payloads_once(spark, small, tmp_path, capsys):
    """The readings are stored, and no stage parses again."""
    ingest.stage_trace(spark, small, out=str(tmp_path)).explain()
    assert "from_json" not in capsys.readouterr().out
    stored = spark.read.parquet(f"{tmp_path}/readings")
    assert stored.count() == ingest.numeric_readings(spark, small).count() > 0

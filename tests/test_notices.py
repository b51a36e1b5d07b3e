"""Live notices over streams that stop and go on.  All events are made up for
the test."""

import datetime as dt
import json
from decimal import Decimal

import pytest

from kilowatch.operators import notifications as N
from kilowatch.plans import ingest
from kilowatch.sources import tables
from kilowatch.streaming import jobs, notices, trace

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


@pytest.fixture
def landing(spark, tmp_path):
    """Deliver (event id, minute, home, value) rows as one more file."""
    def deliver(*rows):
        events = [(i, START + dt.timedelta(minutes=m), None, bytearray(json.dumps({"contextResponses": [{"contextElement": {
            "id": home, "type": "home", "attributes": [{"name": "power", "value": value}]}}]}).encode()))
            for i, m, home, value in rows]
        spark.createDataFrame(events, tables.NOTIFY_EVENTS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        return f"{tmp_path}/in"
    return deliver


def minutes(*times):
    return [int((t.replace(tzinfo=dt.timezone.utc) - START).total_seconds() // 60) for t in times]


def test_incidents_open_and_close_once(spark, landing, tmp_path):
    profiles = spark.createDataFrame(
        [("entity", h, "home", slot, Decimal(1)) for h in "ab" for slot in range(24)],
        "scope string, entity_id string, entity_type string, slot int, baseline decimal(28,6)")
    for rows in ([(1, 0, "a", 1), (2, 1, "a", 4), (3, 2, "a", 9), (4, 2, "b", 5)],
                 [(5, 3, "a", 5), (6, 4, "a", 3), (7, 5, "a", 8), (8, 9, "x", 0)], [(9, 20, "x", 0)]):
        jobs.run_tumbling_totals(spark, landing(*rows), f"{tmp_path}/totals", f"{tmp_path}/c1")
        notices.run_incident_notices(spark, f"{tmp_path}/totals", profiles, f"{tmp_path}/out", f"{tmp_path}/c2")
    found = spark.read.parquet(f"{tmp_path}/out").orderBy("entity_id", "window_start").collect()
    assert [(r.entity_id, r.notice, *minutes(r.first_window, r.window_start), int(r.total), r.n_alerts, r.peak_ratio)
            for r in found] == [("a", "opened", 1, 1, 4, 1, 4.0), ("a", "closed", 1, 4, 3, 3, 9.0),
                                ("a", "opened", 5, 5, 8, 1, 8.0), ("b", "opened", 2, 2, 5, 1, 5.0)]


def test_silences_are_told_once(spark, landing, tmp_path):
    for rows in ([(1, 0, "a", 1), (2, 119, "a", 1), (2, 119, "a", 1), (3, 10, "b", 1)],
                 [(4, 239, "a", 1), (5, 300, "b", "on")], [(6, 360, "c", 1)]):
        notices.run_silence_notices(spark, landing(*rows), f"{tmp_path}/out", f"{tmp_path}/c")
    found = spark.read.parquet(f"{tmp_path}/out").orderBy("silent_from").collect()
    assert [(r.entity_id, *minutes(r.reporting_since, r.silent_from), r.n_readings) for r in found] == [
        ("b", 10, 10, 1), ("a", 0, 119, 3), ("a", 239, 239, 1)]


def test_copies_count_once_after_a_restart(spark, landing, tmp_path):
    for rows in ([(1, 0, "a", 1), (1, 0, "a", 1), (2, 0, "a", 1), (3, 0, "a", "off")],
                 [(1, 0, "a", 1), (4, -90_000, "a", 2), (3, 0, "a", "off")]):
        jobs.run_unique_ingest(spark, landing(*rows), f"{tmp_path}/out", f"{tmp_path}/c")
    assert sorted(r.event_id for r in N.read_classified(spark, f"{tmp_path}/out").collect()) == [1, 2, 4]
    assert [r.event_id for r in N.read_classified(spark, f"{tmp_path}/out", "reject").collect()] == [3]


def test_stages_are_traced_once_a_minute_is_complete(spark, landing, tmp_path):
    """The copy of event 1 counts; minute 9 is still open at the end."""
    def seen():
        return trace.read_stage_trace(spark, f"{tmp_path}/trace")

    first = [(1, 0, "a", 1), (1, 0, "a", 1), *((i, 0, "b", i) for i in range(2, 15))]
    for rows, done in ((first, []), ([(20, 1, "a", 3), (21, 3, "a", 3)], [0, 1]), ([(22, 9, "a", 3)], [0, 1, 3])):
        folder = landing(*rows)
        trace.run_stage_trace(spark, folder, f"{tmp_path}/trace", f"{tmp_path}/c", console=True)
        assert sorted(set(minutes(*(r.window_start for r in seen().collect())))) == done
    events = spark.read.schema(tables.NOTIFY_EVENTS_SCHEMA).parquet(folder).where("event_id < 22")
    want = ingest.trace_stages(events)
    assert sorted(map(str, seen().collect())) == sorted(map(str, want.select(*seen().columns).collect()))


def test_stages_start_from_the_cached_minute(spark, landing, tmp_path, monkeypatch):
    """No stage restores the events from the state or parses them again."""
    trace_stages, starts = ingest.trace_stages, []

    def watched(*args):
        rows = trace_stages(*args)
        leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
        starts.append([leaves.apply(i).nodeName() for i in range(leaves.size())])
        return rows

    monkeypatch.setattr(ingest, "trace_stages", watched)
    trace.run_stage_trace(spark, landing((1, 0, "a", 1), (2, 9, "a", 2)), f"{tmp_path}/trace", f"{tmp_path}/c")
    assert starts == [["InMemoryRelation"] * 5]


def test_stages_share_the_readings_given(spark, landing, tmp_path, capsys):
    events = spark.read.schema(tables.NOTIFY_EVENTS_SCHEMA).parquet(landing((1, 0, "a", 1), (2, 0, "b", 2)))
    N.readings_from_events(events).write.parquet(f"{tmp_path}/readings")
    shared = ingest.trace_stages(events, readings=spark.read.parquet(f"{tmp_path}/readings"))
    shared.explain()
    assert "from_json" not in capsys.readouterr().out
    assert sorted(map(str, shared.collect())) == sorted(map(str, ingest.trace_stages(events).collect()))

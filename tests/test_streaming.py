"""Streaming jobs on small event files written step by step, each step run
with ``availableNow`` on the same checkpoint (a stop and restart)."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kilowatch.operators import detect as D
from kilowatch.operators import profiles as P
from kilowatch.sources import tables
from kilowatch.streaming import jobs


def at(hms: str, day: int = 1) -> dt.datetime:
    h, m, s = map(int, hms.split(":"))
    return dt.datetime(2024, 1, day, h, m, s, tzinfo=dt.timezone.utc)


def body(entity: str, value) -> bytearray:
    """A made-up notification carrying one power reading."""
    return bytearray(json.dumps({"subscriptionId": "s", "originator": "test", "contextResponses": [
        {"contextElement": {"id": entity, "type": "home", "isPattern": "false",
                            "attributes": [{"name": "power", "type": "float", "value": str(value)}]},
         "statusCode": {"code": "200", "reasonPhrase": "OK"}}]}).encode())


def deliver(spark, folder, rows, start_id):
    data = [(start_id + i, ts, None, b) for i, (ts, b) in enumerate(rows)]
    spark.createDataFrame(data, tables.NOTIFY_EVENTS_SCHEMA).write.mode("append").parquet(folder)


def test_modeler_restarts_and_drops_late_rows(spark, tmp_path):
    src, store, ckpt = str(tmp_path / "src"), str(tmp_path / "store"), str(tmp_path / "ckpt")

    def slot0(key):
        snap = jobs.latest_snapshot(spark, store)
        if snap is None:
            return None
        rows = snap.where((F.col("model_key") == key) & (F.col("slot") == 0)).collect()
        return rows[0].baseline if rows else None

    deliver(spark, src, [(at("00:00:10"), body("h1", 1))], 0)
    jobs.run_modeler(spark, src, store, ckpt)
    assert slot0("h1.home") is None  # the window is still open

    deliver(spark, src, [(at("00:00:50"), body("h1", 2)), (at("00:24:10"), body("h1", 7))], 10)
    jobs.run_modeler(spark, src, store, ckpt)
    assert slot0("h1.home") == Decimal(3)  # the partial sum survived the restart
    assert slot0("aggregated.model") == Decimal(3)

    deliver(spark, src, [(at("00:00:55"), body("h1", 100)), (at("00:30:00"), body("h1", 5))], 20)
    jobs.run_modeler(spark, src, store, ckpt)
    assert slot0("h1.home") == Decimal(7)  # the 100 came too late; minute 30 is still open

    dense = jobs.export_store(spark, store, str(tmp_path / "export"))
    assert dense.where("model_key = 'h1.home'").count() == 24


def test_modeler_writes_only_changes_and_merges_them(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "MERGE_EVERY", 3)
    monkeypatch.setattr(jobs, "RECORDS_PER_FOLDER", 4)
    src, store, ckpt = str(tmp_path / "src"), str(tmp_path / "store"), str(tmp_path / "ckpt")

    def written(kind):
        return len(list((tmp_path / "store" / kind).glob("*"))) if (tmp_path / "store").exists() else 0

    deliver(spark, src, [(at("00:00:10"), body("h0", 1))], 0)
    jobs.run_modeler(spark, src, store, ckpt)
    assert not (tmp_path / "store").exists()  # no window has closed
    for i in range(1, 8):
        deliver(spark, src, [(at(f"00:{3 * i:02d}:10"), body(f"h{i}", i))], 10 * i)
        jobs.run_modeler(spark, src, store, ckpt)
        assert (written("changes"), written("snapshots")) == (i, i // 3)
        slots = jobs.latest_snapshot(spark, store).where("scope = 'entity'").collect()
        assert {(r.entity_id, r.slot) for r in slots} == {(f"h{k}", 3 * k) for k in range(i)}
    with pytest.raises(ValueError, match="learned with"):
        jobs.run_modeler(spark, src, store, ckpt, window="1 hour", slot_unit="hour")


def test_ingest_restart_has_no_loss_or_duplicates(spark, tmp_path):
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    deliver(spark, src, [(at("00:00:10"), body("h1", 1)), (at("00:00:20"), bytearray(b"{bad"))], 0)
    jobs.run_ingest(spark, src, out, ckpt)
    deliver(spark, src, [(at("00:01:10"), body("h2", 2)), (at("00:01:10"), body("h2", 2))], 10)
    jobs.run_ingest(spark, src, out, ckpt)
    jobs.run_ingest(spark, src, out, ckpt)
    readings = jobs.read_ingested(spark, out)
    assert sorted((r.entity_id, r.value) for r in readings.collect()) == [
        ("h1", Decimal(1)), ("h2", Decimal(2)), ("h2", Decimal(2))]
    assert [r.reason for r in jobs.read_ingested(spark, out, "reject").collect()] == ["malformed_json"]


def test_detector_alerts_once_when_window_closes(spark, tmp_path):
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    profiles = spark.createDataFrame(
        [("entity", "h1", "home", 0, Decimal(1)), ("global", None, None, 0, Decimal(100))],
        "scope string, entity_id string, entity_type string, slot int, baseline decimal(28,6)")
    pinned = jobs.pin_profiles(profiles, str(tmp_path / "profiles"))
    deliver(spark, src, [(at("00:00:10"), body("h1", 5))], 0)
    jobs.run_detector(spark, src, pinned, out, ckpt)
    assert spark.read.parquet(out).count() == 0  # minute 0 still open
    deliver(spark, src, [(at("00:05:00"), body("h1", 1))], 10)
    jobs.run_detector(spark, src, pinned, out, ckpt)
    jobs.run_detector(spark, src, pinned, out, ckpt)
    alerts = spark.read.parquet(out).collect()
    assert [(a.model_key, a.total, a.ratio) for a in alerts] == [("h1.home", Decimal(5), 5.0)]
    assert alerts[0].message == ("[h1.home] Anomaly detected, stream-based value (5.0) is greater "
                                 "than the modeled one (1.0)")


def test_profiles_of_a_detector_are_not_broadcast(spark, tmp_path, capsys):
    """The driver would hold all slots at once, for each micro-batch."""
    slots = spark.createDataFrame([("entity", "h", "home", 3, 2, 7)], "scope string, entity_id string, "
                                  "entity_type string, slot int, baseline int, total int")
    D.lookup(slots.drop("baseline"), jobs.pin_profiles(slots, str(tmp_path / "profiles"))).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_late_rows_follow_arrival_batches(spark):
    def ev(i, ts, arrival):
        ms = int(arrival.timestamp() * 1000)
        return (i, ts, {"timestamp": str(ms)}, body("h1", 1))

    rows = [ev(1, at("00:10:00"), at("00:10:01")),
            ev(2, at("00:09:30"), at("00:11:05")),   # window 00:09 ends 00:10 > mark 00:09:00: kept
            ev(3, at("00:08:10"), at("00:11:06")),   # window 00:08 ends 00:09 <= mark: dropped
            ev(4, at("00:12:00"), at("00:12:01"))]
    events = spark.createDataFrame(rows, tables.NOTIFY_EVENTS_SCHEMA)
    late = jobs.late_rows(events).collect()
    assert [r.event_id for r in late] == [3]


@pytest.mark.parametrize("block", [10_000, 3])
def test_arrival_of_events_without_the_header(spark, block):
    known = {2: 100, 3: 110, 11: 200, 40: 300}
    rows = [(i, at("00:00:01"), {"timestamp": str(known[i])} if i in known else None, None) for i in range(45)]
    got = {r.event_id: r.arrival_ms for r in
           jobs.arrivals(spark.createDataFrame(rows, tables.NOTIFY_EVENTS_SCHEMA), block).collect()}
    own = int(at("00:00:01").timestamp() * 1000)
    assert got == {i: max((v for k, v in known.items() if k <= i), default=own) for i in range(45)}


def test_snapshot_equals_batch_fit(spark, tmp_path):
    src, store, ckpt = str(tmp_path / "src"), str(tmp_path / "store"), str(tmp_path / "ckpt")
    rows = [(at(f"00:{m:02d}:05"), body(f"h{m % 3}", m)) for m in range(0, 50, 7)]
    deliver(spark, src, rows[:4], 0)
    jobs.run_modeler(spark, src, store, ckpt)
    deliver(spark, src, rows[4:] + [(at("00:00:00", day=2), bytearray(b"{}"))], 10)
    jobs.run_modeler(spark, src, store, ckpt)
    from kilowatch.operators import notifications as N
    from kilowatch.operators import totals as T
    events = spark.read.parquet(src)
    batch = P.fit(T.total_two_level(N.readings_from_events(events)))
    snap = jobs.latest_snapshot(spark, store)
    key = ["scope", "entity_id", "entity_type", "slot", "baseline", "updated_at"]
    assert sorted(map(tuple, snap.select(*key).collect()), key=str) == \
        sorted(map(tuple, batch.select(*key).collect()), key=str)


def test_console_preview(spark, tmp_path):
    src = str(tmp_path / "src")
    deliver(spark, src, [(at("00:00:10"), body("h1", 1.5))], 0)
    query = jobs.run_preview(spark, src, str(tmp_path / "ckpt"), 10)
    assert sum(p["numInputRows"] for p in query.recentProgress) == 1


@pytest.mark.parametrize("which", ["small", "odd"])
def test_late_rows_match_a_replay_in_arrival_order(spark, request, which):
    folder = request.getfixturevalue(which)
    events = tables.read_notify_events(spark, folder)
    got = sorted((r.event_id, r.ts) for r in jobs.late_rows(events).collect())

    batches, arrival = {}, None
    for r in sorted(events.collect(), key=lambda r: r.event_id):
        header = (r.headers or {}).get("timestamp") or ""
        arrival = int(header) if header.isdigit() else arrival
        if r.ts is not None:
            own = int(r.ts.timestamp() * 1000)
            batches.setdefault((own if arrival is None else arrival) // 60000, []).append(r)
    latest, late = None, []
    for b in sorted(batches):
        mark = None if latest is None else latest - dt.timedelta(minutes=1)
        for r in batches[b]:
            window_end = r.ts.replace(second=0, microsecond=0) + dt.timedelta(minutes=1)
            if mark is not None and window_end <= mark:
                late.append((r.event_id, r.ts))
        top = max(r.ts for r in batches[b])
        latest = top if latest is None else max(latest, top)
    assert got == sorted(late)

"""Round trips: exported notifications, rebuilt history notifications and
JSON-lines payload files read back through ingestion."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from kilowatch.operators import export
from kilowatch.operators import notifications as N
from kilowatch.plans import history, ingest
from kilowatch.sources import payload_files, tables


def as_events(payloads, times):
    """(event_id, payload) rows as transport events, with the original times."""
    return (payloads.join(times, "event_id")
            .select("event_id", "ts", F.lit(None).cast("map<string,string>").alias("headers"),
                    F.encode("payload", "UTF-8").alias("body")))


def bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("which", ["small", "odd"])
def test_notification_export_round_trip(spark, request, which, tmp_path):
    folder = request.getfixturevalue(which)
    events = tables.read_notify_events(spark, folder)
    exported = ingest.notification_export(spark, folder, out=str(tmp_path / "export"))
    assert exported.count() == ingest.notification_parse(spark, folder).where("status = 'ok'").count()
    times = events.select("event_id", "ts").dropDuplicates(["event_id"])
    again = as_events(exported, times)
    ok_events = events.join(
        ingest.notification_parse(spark, folder).where("status = 'ok'").select("event_id").distinct(),
        "event_id", "left_semi")

    def texts(ev):
        t = N.attribute_texts(ev)
        return t.select("event_id", "entity_pos", "attr_pos", "entity_id", "entity_type", "attr_name",
                        "attr_type", "value_text", "value_kind",
                        N.metadata_json(F.col("metadatas")).alias("md"))

    assert bag(texts(again)) == bag(texts(ok_events))
    assert bag(N.readings_from_events(again)) == bag(N.readings_from_events(ok_events))
    assert bag(N.rejects_from_events(again)) == bag(N.rejects_from_events(ok_events))
    lines = spark.read.text(str(tmp_path / "export" / "text"))
    assert lines.count() == exported.count()


def test_export_parses_each_payload_once(spark, small, capsys):
    events = tables.read_notify_events(spark, small)
    export.render_notifications(N.parse_payloads(N.decode_envelope(events), exact_values=True)).explain()
    assert capsys.readouterr().out.count("from_json") == 1


@pytest.mark.parametrize("which", ["small", "odd"])
def test_history_export_law(spark, request, which, tmp_path):
    folder = request.getfixturevalue(which)
    exported = history.history_export(spark, folder, out=str(tmp_path / "hist"))
    events = exported.select(F.monotonically_increasing_id().alias("event_id"),
                             F.col("recv_ts").alias("ts"),
                             F.lit(None).cast("map<string,string>").alias("headers"),
                             F.encode("payload", "UTF-8").alias("body"))
    parsed = N.parse_payloads(N.decode_envelope(events))
    assert parsed.where("status != 'ok'").count() == 0
    cols = ["ts", "entity_id", "entity_type", "attr_name", "attr_type", "value"]
    got = bag(N.readings_from_events(events).select(*cols))
    want = bag(history.history_readings(spark, folder).select(*cols))
    assert got == want


def test_payload_files_law(spark, small, tmp_path):
    exported = ingest.notification_export(spark, small, out=str(tmp_path / "export"))
    times = tables.read_notify_events(spark, small).select("event_id", "ts").dropDuplicates(["event_id"])
    lines = exported.join(times, "event_id")
    path = str(tmp_path / "lines")
    payload_files.write_payload_lines(lines, path)
    # a made-up truncated line, as a file of its own next to the written ones
    (tmp_path / "lines" / "broken.txt").write_text('{"event_id": 9, "notification": {"contextResponses": [\n')
    parsed = payload_files.read_payload_lines(spark, path)
    got = bag(payload_files.readings_from_parsed(parsed))
    assert got == bag(ingest.numeric_readings(spark, small))
    rejects = payload_files.rejects_from_parsed(parsed).collect()
    assert [r.reason for r in rejects] == ["malformed_json"]


def test_payload_files_as_a_stream(spark, small, tmp_path):
    exported = ingest.notification_export(spark, small, out=str(tmp_path / "export"))
    times = tables.read_notify_events(spark, small).select("event_id", "ts").dropDuplicates(["event_id"])
    path = str(tmp_path / "lines")
    payload_files.write_payload_lines(exported.join(times, "event_id"), path)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    payload_files.run_payload_stream(spark, path, out, ckpt)
    # a made-up truncated line arrives later, in a file of its own
    (tmp_path / "lines" / "late.txt").write_text('{"event_id": 9, "notification": {\n')
    payload_files.run_payload_stream(spark, path, out, ckpt)
    table = spark.read.parquet(out)
    got = bag(table.where("outcome = 'reading'").select(*N.READING_COLUMNS))
    assert got == bag(ingest.numeric_readings(spark, small))
    rejects = table.where("outcome = 'reject'")
    assert rejects.where("reason = 'malformed_json'").count() == 1
    cols = ["event_id", "entity_pos", "attr_pos", "reason"]
    want = ingest.reading_rejects(spark, small).where("reason != 'malformed_json'")
    assert bag(rejects.where("reason != 'malformed_json'").select(*cols)) == bag(want.select(*cols))

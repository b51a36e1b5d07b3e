"""Payloads that are nearly right, and texts that are hard to quote.  All of
them are made up for the test."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kilowatch.functions import json_text
from kilowatch.operators import export
from kilowatch.operators import notifications as N
from kilowatch.plans import ingest, modeling
from kilowatch.sources import payload_files, tables

TS = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def events(spark, bodies):
    return spark.createDataFrame([(i, TS, None, bytearray(b.encode())) for i, b in enumerate(bodies)],
                                 tables.NOTIFY_EVENTS_SCHEMA)


def notification(value='"1"', **fields):
    attribute = {"name": "power", "type": "kW", "value": 0, "metadatas": []} | fields.pop("attribute", {})
    element = {"id": "h", "type": "home", "attributes": [attribute]} | fields.pop("element", {})
    whole = {"subscriptionId": "s", "contextResponses": [{"contextElement": element}]} | fields
    return json.dumps(whole).replace('"value": 0', f'"value": {value}')


GOOD = [notification(), " \n" + notification() + "\n ", "{}", notification(note={"type": {"a": 1}}),
        notification(element={"id": '{"type":{'}), notification('{"type": {"id": [1]}}'), notification(_p=[1]),
        notification("12345678901234567890"), notification(note="0000000000000012"),
        '{"a":1,"a":2,"subscriptionId":"s","type":{}}', '{"\\u0069d":"{","n\\u006fte":{"id":1}}']
BAD = [notification() + " trailing", notification() * 2, "{}{}", "{}]", '{}],"x":[{}', "{},{}", "[{}]", "null", "5",
       "", " ", notification(subscriptionId={"a": 1}), notification(element={"type": ["home"]}),
       notification(attribute={"name": {}}), notification(attribute={"metadatas": [{"name": [1]}]}),
       notification(contextResponses=[{"statusCode": {"code": {"a": 1}}}]), notification(contextResponses={}),
       # numbers that JSON does not allow, short and long
       *[notification(v) for v in ("0012", "0000000000000012", "1.2.3", "1.2.3.4.5.6.7.8.9.0", "1234567890123456.",
                                   "-", "+1234567890.123456", "01234567890.123456")],
       "{1234567890123456:1}", "{1234567890.123456:1}", '{"a":1,1234567890.123456}',
       # text fields in objects that repeat a key, or under an escaped name
       '{"a":1,"a":2,"subscriptionId":{"a":1}}', notification(element={"id": {}}).replace('"id"', '"i\\u0064"')]


@pytest.mark.parametrize("exact", [False, True])
def test_only_one_well_formed_object_is_accepted(spark, exact):
    parsed = N.parse_payloads(N.decode_envelope(events(spark, GOOD + BAD)), exact_values=exact)
    status = {r.event_id: r.status for r in parsed.select("event_id", "status").collect()}
    assert [status[i] for i in range(len(GOOD + BAD))] == ["ok"] * len(GOOD) + ["malformed_json"] * len(BAD)


def test_long_bare_numbers_are_exact(spark):
    values = ["123456789012.345678", "-123456789012.345678", "99999999999.9999995", "0.00000050000000000000001",
              "1234567890123456.5e-6", "1.5"]
    found = N.readings_from_events(events(spark, [notification(v) for v in values]))
    assert {r.event_id: r.value for r in found.collect()} == {
        0: Decimal("123456789012.345678"), 1: Decimal("-123456789012.345678"), 2: Decimal("100000000000.000000"),
        3: Decimal("0.000001"), 4: Decimal("1234567890.123457"), 5: Decimal("1.5")}


def test_payloads_are_parsed_once(spark, capsys):
    N.readings_from_events(events(spark, GOOD)).explain(True)
    plan = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    assert plan.count("from_json") == 1


def test_texts_that_are_hard_to_quote(spark):
    hard = "a\u2028b\u2029c\u0085d\\u0005x\\\"\\"
    body = notification(json.dumps({"path": "C:\\u0005x", "n": 1.50, "deep": [hard, "\\u0003", True]}),
                        subscriptionId=hard, attribute={"metadatas": [{"name": hard, "value": hard}]})
    source = events(spark, [body])
    row = N.attribute_texts(source).select("value_text", N.metadata_json(F.col("metadatas")).alias("md")).first()
    assert json.loads(row.value_text) == {"path": "C:\\u0005x", "n": 1.5, "deep": [hard, "\\u0003", True]}
    assert json.loads(row.md)[0]["name"] == hard
    parsed = N.parse_payloads(N.decode_envelope(source), exact_values=True)
    written = json.loads(export.render_notifications(parsed).first().payload)
    assert written["subscriptionId"] == hard


def test_a_table_of_faults_only(spark, tmp_path):
    events(spark, ["{bad", ""]).write.parquet(f"{tmp_path}/in/notify_events.parquet")
    assert ingest.notification_ingest(spark, f"{tmp_path}/in", f"{tmp_path}/out").count() == 0
    assert N.read_classified(spark, f"{tmp_path}/out", "reject").count() == 2
    assert modeling.event_modeler(spark, f"{tmp_path}/in").count() == 0


def test_blank_and_doubled_payload_lines_are_rejects(spark, tmp_path):
    record = '{"event_id":1,"ts":"2024-01-01T00:00:00.000000Z","notification":%s}'
    good = record % notification("2.5")
    lines = [good, "", "  ", good + good, good + " x", record % "null", record % notification(element={"id": {}})]
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(f"{tmp_path}/lines")
    found = payload_files.ingest_payload_files(spark, f"{tmp_path}/lines", f"{tmp_path}/out").collect()
    assert [(r.event_id, r.ts.replace(tzinfo=None), r.value) for r in found] == [
        (1, dt.datetime(2024, 1, 1), Decimal("2.5"))]
    assert N.read_classified(spark, f"{tmp_path}/out", "reject").count() == 6


def test_long_event_ids_are_read_exactly(spark, tmp_path):
    ids = [1234567890123456, 1234567890123456789, -(1 << 63), (1 << 63) - 1]
    rows = spark.createDataFrame([(i, TS, notification("1234567890.1234567")) for i in ids],
                                 "event_id bigint, ts timestamp, payload string")
    payload_files.write_payload_lines(rows, f"{tmp_path}/lines")
    found = payload_files.ingest_payload_files(spark, f"{tmp_path}/lines", f"{tmp_path}/out").collect()
    assert {r.event_id: r.value for r in found} == dict.fromkeys(ids, Decimal("1234567890.123457"))


def test_strings_are_escaped_only_where_needed(spark):
    texts = ["", "plain text ~!#[]", 'a "quote"', "back\\slash", "tab\tand\nline", "\x7f", "é ß 漢 😀", "\x01", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", json_text.json_string(F.col("t")).alias("j"))
    assert [r.j and json.loads(r.j) for r in rows.collect()] == texts
    assert {r.t: r.j for r in rows.collect()}["plain text ~!#[]"] == '"plain text ~!#[]"'

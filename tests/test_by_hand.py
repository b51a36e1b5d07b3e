"""Jobs over a few made-up rows, with the results written out."""

import datetime as dt
import json
from decimal import Decimal

import pytest

from kilowatch.plans import detection, history, ingest, modeling, totals
from kilowatch.sources import tables


def at(day, hms, month=3):
    return dt.datetime(2024, month, day, *map(int, hms.split(":")), tzinfo=dt.timezone.utc)


def body(home, **values):
    attributes = [{"name": n, "type": "kW", "value": v} for n, v in values.items()]
    return json.dumps({"contextResponses": [{"contextElement": {"id": home, "type": "home", "attributes": attributes}}]})


E2 = (2, at(1, "10:05:00"), None, body("g", power="3.5"))  # delivered twice
EVENTS = [(1, at(1, "09:05:30"), None, body("h", power=7, tv="1.5")), E2, E2,
          (3, at(9, "09:05:10"), None, body("h", power="60")), (4, None, None, None)]
FEB = at(10, "10:05:00", month=2)
HISTORY = [(at(10, f"10:{ms}", month=2), "/z", "h", "home", name, "kW", value, "[]") for ms, name, value in [
    ("05:10", "power", "1"), ("05:40", "power", "1"), ("05:50", "tv", "on"), ("06:00", "power", None)]]
LINES = [("/m/h.home", 1, "5=2"), ("/m/h.home", 2, "6=1")]

W1, W2, W3 = at(1, "09:05:00"), at(1, "10:05:00"), at(9, "09:05:00")
H, G, FLEET = ("entity", "h", "home"), ("entity", "g", "home"), ("global", None, None)
POWER, TV, G_POWER = ("h", "home", "power", "kW"), ("h", "home", "tv", "kW"), ("g", "home", "power", "kW")
SERIES, WINDOW, METER = "scope entity_id entity_type ", "window_start ", "entity_id entity_type attr_name attr_type "

WANT = {
    "envelope_decode": (ingest.envelope_decode, "event_id payload valid_utf8 n_bytes", [
        (i, b, b is not None, b and len(b)) for i, _, _, b in EVENTS]),
    "duplicate_deliveries": (ingest.duplicate_deliveries, "day n_events n_deliveries n_redelivered n_extra_copies", [
        (W1.date(), 2, 3, 1, 1), (W3.date(), 1, 1, 0, 0), (None, 1, 1, 0, 0)]),
    "series_keys": (ingest.series_keys, "entity_key attribute_key label n_readings", [
        ("h.home", "h.home.power,.kW", "h,home,power,kW", 2), ("h.home", "h.home.tv,.kW", "h,home,tv,kW", 1),
        ("g.home", "g.home.power,.kW", "g,home,power,kW", 2)]),
    "stage_preview": (ingest.stage_preview, "event_id attr_pos attr_name value", [
        (1, 0, "power", 7), (1, 1, "tv", 1.5), (2, 0, "power", 3.5), (2, 0, "power", 3.5), (3, 0, "power", 60)]),
    "slot_assign": (totals.slot_assign, WINDOW + "slot n_readings", [(W1, 5, 2), (W2, 5, 2), (W3, 5, 1)]),
    "total_global": (totals.total_global, WINDOW + "slot total n_readings", [
        (W1, 5, 8.5, 2), (W2, 5, 7, 2), (W3, 5, 60, 1)]),
    "total_by_entity": (totals.total_by_entity, "entity_id model_key window_start total n_readings", [
        ("h", "h.home", W1, 8.5, 2), ("g", "g.home", W2, 7, 2), ("h", "h.home", W3, 60, 1)]),
    "total_by_attribute": (totals.total_by_attribute, METER + "window_start total", [
        (*POWER, W1, 7), (*TV, W1, 1.5), (*G_POWER, W2, 7), (*POWER, W3, 60)]),
    "history_rejects": (history.history_rejects, "entity_id attr_name reason", [
        ("h", "tv", "invalid_number"), ("h", "power", "missing_value")]),
    "attribute_profile_fit": (modeling.attribute_profile_fit, METER + "slot baseline updated_at", [(*POWER, 5, 2, FEB)]),
    "model_compare": (modeling.model_compare, SERIES + "slot saved_baseline learned_baseline difference", [
        (*H, 5, 2, 2, 0), (*H, 6, 1, None, None), (*FLEET, 5, None, 2, None)]),
    "missing_models": (detection.missing_models, SERIES + "n_windows first_window last_window", [
        (*G, 1, W2, W2), (*FLEET, 3, W1, W3)]),
    "history_backtest": (detection.history_backtest, SERIES + "window_start total baseline ratio", [
        (*H, W1, 8.5, 2, 4.25), (*FLEET, W1, 8.5, 2, 4.25), (*FLEET, W2, 7, 2, 3.5), (*H, W3, 60, 2, 30),
        (*FLEET, W3, 60, 2, 30)]),
    "event_backtest": (detection.event_backtest, SERIES + "window_start total baseline", [
        (*H, W3, 60, 8.5), (*FLEET, W3, 60, 7)]),
    "hourly_anomalies": (detection.hourly_anomalies, SERIES + "window_start slot total baseline ratio", [
        (*FLEET, at(1, "10:00:00"), 10, 7, 2, 3.5)]),
    "attribute_anomalies": (detection.attribute_anomalies, METER + "window_start total baseline ratio", [
        (*POWER, W1, 7, 2, 3.5), (*POWER, W3, 60, 2, 30)]),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("by-hand"))
    events = [(i, ts, h, b and bytearray(b.encode())) for i, ts, h, b in EVENTS]
    for name, rows in (("notify_events", events), ("reading_history", HISTORY), ("model_lines", LINES)):
        spark.createDataFrame(rows, tables.SCHEMAS[name]).write.parquet(f"{path}/{name}.parquet")
    return path


def plain(value):
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return float(value) if isinstance(value, (int, float, Decimal)) else value


@pytest.mark.parametrize("name", sorted(WANT))
def test_results_written_out(spark, folder, name):
    job, columns, want = WANT[name]
    got = job(spark, folder).select(*columns.split()).collect()
    assert sorted((tuple(map(plain, r)) for r in got), key=str) == sorted((tuple(map(plain, r)) for r in want), key=str)

"""Totals, profile fitting, completion, upserts and the alert rule on small
rows built here (times are UTC on 2024-01-01)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kilowatch.operators import detect as D
from kilowatch.operators import profiles as P
from kilowatch.operators import totals as T

READING_DDL = ("event_id bigint, ts timestamp, entity_pos int, attr_pos int, entity_id string, "
               "entity_type string, attr_name string, attr_type string, value decimal(18,6)")


def at(hms: str) -> dt.datetime:
    h, m, s = map(int, hms.split(":"))
    return dt.datetime(2024, 1, 1, h, m, s, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def training(spark):
    rows = [("00:00:10", "h1", 1), ("00:00:50", "h1", 2), ("00:00:59", "h2", 4),
            ("00:01:00", "h1", 5), ("00:24:10", "h1", 7), ("00:24:20", "h3", 1),
            ("00:59:30", "h2", 6), ("00:59:40", "h2", -6)]
    data = [(i, at(t), 0, 0, e, "home", "power", "float", Decimal(v)) for i, (t, e, v) in enumerate(rows)]
    return spark.createDataFrame(data, READING_DDL)


def profile_map(df):
    return {(r.model_key, r.slot): r.baseline for r in df.collect()}


def test_fit_latest_window_wins(training):
    got = profile_map(P.fit(T.total_two_level(training)))
    assert got == {
        ("h1.home", 0): Decimal("7"), ("h1.home", 1): Decimal("5"),
        ("h2.home", 0): Decimal("4"), ("h2.home", 11): Decimal("0"),
        ("h3.home", 0): Decimal("1"),
        ("aggregated.model", 0): Decimal("8"), ("aggregated.model", 1): Decimal("5"),
        ("aggregated.model", 11): Decimal("0"),
    }


def test_densify_gives_24_slots(training):
    dense = P.densify(P.fit(T.total_two_level(training)))
    assert dense.count() == 4 * 24
    h1 = {r.slot: (r.baseline, r.observed, r.updated_at) for r in
          dense.where("model_key = 'h1.home'").collect()}
    assert h1[0][:2] == (Decimal("7"), True)
    assert h1[2] == (Decimal("0"), False, None)
    zero = dense.where("model_key = 'h2.home' AND slot = 11").first()
    assert zero.observed and zero.baseline == 0


def test_global_equals_sum_of_entities(training):
    totals = T.total_two_level(training)
    g = {r.window_start: r.total for r in totals.where("scope = 'global'").collect()}
    e = {}
    for r in totals.where("scope = 'entity'").collect():
        e[r.window_start] = e.get(r.window_start, 0) + r.total
    assert g == e


def test_entity_named_like_the_fleet_stays_apart(spark):
    data = [(1, at("00:00:01"), 0, 0, "aggregated", "model", "p", "float", Decimal("2")),
            (2, at("00:00:02"), 0, 0, None, "home", "p", "float", Decimal("3"))]
    totals = T.total_two_level(spark.createDataFrame(data, READING_DDL))
    rows = {(r.scope, r.entity_id, r.entity_type): (r.model_key, r.total) for r in totals.collect()}
    assert rows[("global", None, None)] == ("aggregated.model", Decimal("5"))
    assert rows[("entity", "aggregated", "model")] == ("aggregated.model", Decimal("2"))
    assert rows[("entity", None, "home")] == ("null.home", Decimal("3"))


def test_hour_slots(spark, training):
    totals = T.total_two_level(training, "1 hour", slot_unit="hour")
    assert {r.slot for r in totals.collect()} == {0}
    later = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 1, 23, 30, tzinfo=dt.timezone.utc), 0, 0, "h", "home", "p", "f",
          Decimal(1))], READING_DDL)
    assert T.total_two_level(later, "1 hour", slot_unit="hour").first().slot == 23


def test_update_is_idempotent_and_equals_fitting_at_once(training):
    totals = T.total_two_level(training)
    early = totals.where(F.col("window_start") < at("00:20:00"))
    late = totals.where(F.col("window_start") >= at("00:20:00"))
    once = profile_map(P.fit(totals))
    merged = P.update(P.fit(early), late)
    assert profile_map(merged) == once
    assert profile_map(P.update(merged, late)) == once


def test_replay_last_day_equals_update(spark, training):
    totals = T.total_two_level(training)
    start = P.fit(totals.where(F.col("window_start") < at("00:20:00")))
    later = totals.where(F.col("window_start") >= at("00:20:00"))
    day = dt.date(2024, 1, 1)
    replay = P.replay_daily(start, later, day, dt.date(2024, 1, 2))
    last = {(r.scope, r.entity_id, r.slot): r.baseline
            for r in replay.where(F.col("as_of") == dt.date(2024, 1, 2)).collect()}
    upd = {(r.scope, r.entity_id, r.slot): r.baseline for r in P.update(start, later).collect()}
    assert last == upd


def test_replay_gives_the_state_of_every_day(spark):
    """Changes on days 2 and 4; a start that is newer than the first stays."""
    def totals(*rows):
        return spark.createDataFrame(
            [("entity", home, None, "m", 0, Decimal(v), dt.datetime(2024, 1, d, tzinfo=dt.timezone.utc)) for home, d, v in rows],
            "scope string, entity_id string, entity_type string, model_key string, slot int, total decimal(28,6), "
            "window_start timestamp")

    replay = P.replay_daily(P.fit(totals(("a", 1, 1), ("b", 3, 7))), totals(("a", 2, 2), ("a", 4, 4), ("b", 2, 2), ("b", 4, 4), ("c", 4, 5)),
                            dt.date(2024, 1, 1), dt.date(2024, 1, 5))
    states = {}
    for r in replay.orderBy("as_of").collect():
        states.setdefault(r.entity_id, []).append((r.as_of.day, int(r.baseline)))
    assert states == {"a": [(1, 1), (2, 2), (3, 2), (4, 4), (5, 4)], "b": [(1, 7), (2, 7), (3, 7), (4, 4), (5, 4)],
                      "c": [(4, 5), (5, 5)]}


@pytest.mark.parametrize("total,baseline,alert", [
    ("40", "10", True), ("30.01", "10", True), ("30", "10", False), ("2.1", "0.7", False),
    ("1", "10", False), ("1000", "0", False), ("-40", "-10", True), ("-20", "-10", False),
    ("40", "-10", False), ("40", None, False),
])
def test_alert_rule(spark, total, baseline, alert):
    df = spark.createDataFrame([(Decimal(total), Decimal(baseline) if baseline else None)],
                               "total decimal(28,6), baseline decimal(28,6)")
    assert (D.anomalies(df).count() == 1) == alert


def test_alert_message(spark):
    df = spark.createDataFrame([("h1.home", Decimal("40"), Decimal("10")),
                                ("aggregated.model", Decimal("15000000"), Decimal("0.0001"))],
                               "model_key string, total decimal(28,6), baseline decimal(28,6)")
    got = [r.m for r in df.select(D.alert_message(F.col("model_key"), F.col("total"),
                                                  F.col("baseline")).alias("m")).collect()]
    assert got == [
        "[h1.home] Anomaly detected, stream-based value (40.0) is greater than the modeled one (10.0)",
        "[aggregated.model] Anomaly detected, stream-based value (1.5E7) is greater than the "
        "modeled one (1.0E-4)",
    ]


def test_lookup_keeps_every_total_once(spark, training):
    totals = T.total_two_level(training)
    profiles = P.fit(totals)
    scored = D.lookup(totals, profiles)
    assert scored.count() == totals.count()
    assert scored.where("baseline IS NULL").count() == 0


def test_drift_reports_the_replaced_total(training):
    rows = {(r.model_key, r.slot): (r.baseline, r.previous, r.change)
            for r in P.drift(T.total_two_level(training)).collect()}
    assert rows[("h1.home", 0)] == (Decimal("7"), Decimal("3"), Decimal("4"))
    assert rows[("h3.home", 0)] == (Decimal("1"), None, None)
    assert rows[("aggregated.model", 0)] == (Decimal("8"), Decimal("7"), Decimal("1"))

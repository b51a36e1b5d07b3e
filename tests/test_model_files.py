"""Model text files: line rules, export layout and the save-then-load law."""

from __future__ import annotations

import os
from decimal import Decimal

from kilowatch.operators import models as M
from kilowatch.operators import profiles as P
from kilowatch.plans import modeling

LINES_DDL = "file_path string, line_no int, line string"
BASE = "/var/lib/homeprofiles/models"


def test_line_rules(spark):
    rows = [
        (f"{BASE}/h1.home", 1, "# saved profile"),
        (f"{BASE}/h1.home", 2, "0=7.0"),
        (f"{BASE}/h1.home", 3, "1 : 2"),
        (f"{BASE}/h1.home", 4, "2 3"),
        (f"{BASE}/h1.home", 5, ""),
        (f"{BASE}/h1.home", 6, "! note"),
        (f"{BASE}/h1.home", 7, "x=1"),
        (f"{BASE}/h1.home", 8, "3=abc"),
        (f"{BASE}/h1.home", 9, "4=1"),
        (f"{BASE}/h1.home", 10, "4=2"),
        (f"{BASE}/h1.home", 11, "24=1"),
        (f"{BASE}/h1.home", 12, "5=NaN"),
        (f"{BASE}/h1.home", 13, "6=1.23E-5"),
        (f"{BASE}/aggregated.model", 1, "0=0"),
        (f"{BASE}/urn:ngsi:Home:x y.Home ", 1, "0=1.4641747"),
    ]
    lines = spark.createDataFrame(rows, LINES_DDL)
    loaded = {(r.scope, r.entity_id, r.entity_type, r.slot): r.baseline for r in M.load(lines).collect()}
    assert loaded == {
        ("entity", "h1", "home", 0): Decimal("7"),
        ("entity", "h1", "home", 1): Decimal("2"),
        ("entity", "h1", "home", 2): Decimal("3"),
        ("entity", "h1", "home", 6): Decimal("0.000012"),
        ("global", None, None, 0): Decimal("0"),
        ("entity", "urn:ngsi:Home:x y", "Home ", 0): Decimal("1.464175"),
    }
    rejects = {(r.line_no, r.reason) for r in M.line_rejects(lines).collect()
               if r.file_path.endswith("h1.home")}
    assert rejects == {(7, "bad_format"), (8, "bad_value"), (9, "repeated_slot"),
                       (10, "repeated_slot"), (11, "bad_slot"), (12, "bad_value")}


def test_lines_format(spark):
    prof = spark.createDataFrame(
        [("entity", "h1", "home", "h1.home", 0, Decimal("7"), None),
         ("entity", "h1", "home", "h1.home", 1, Decimal("1.52"), None)],
        "scope string, entity_id string, entity_type string, model_key string, slot int, "
        "baseline decimal(28,6), updated_at timestamp")
    lines = {r.line_no: r.line for r in M.to_lines(P.densify(prof)).collect()}
    assert len(lines) == 24
    assert lines[1] == "0=7.0" and lines[2] == "1=1.52" and lines[3] == "2=0" and lines[24] == "23=0"


def test_save_then_load_round_trip(spark, small, tmp_path):
    out = str(tmp_path / "save")
    saved = modeling.model_save(spark, small, out=out)
    dense = {(r.scope, r.entity_id, r.entity_type, r.slot): r.baseline
             for r in spark.read.parquet(f"{out}/profiles").collect()}
    back = M.load(M.read_text_files(spark, f"{out}/models"))
    got = {(r.scope, r.entity_id, r.entity_type, r.slot): r.baseline for r in back.collect()}

    def text(v):
        return "null" if v is None else v

    want = {(s, text(i) if s == "entity" else None, text(t) if s == "entity" else None, slot): b
            for (s, i, t, slot), b in dense.items()}
    assert got == want
    assert saved.count() == len(dense)


def profile(spark, series):
    return spark.createDataFrame(
        [(scope, i, t, "x", 0, Decimal(n + 1), None) for n, (scope, i, t) in enumerate(series)],
        "scope string, entity_id string, entity_type string, model_key string, slot int, "
        "baseline decimal(28,6), updated_at timestamp")


def test_series_that_share_a_key_have_files_of_their_own(spark, tmp_path):
    series = [("global", None, None), ("entity", "aggregated", "model"), ("entity", "a.b", "c"), ("entity", "a", "b.c"),
              ("entity", "", "home"), ("entity", "é/ +%2F", " ")]
    M.write_text_files(M.to_lines(P.densify(profile(spark, series))), f"{tmp_path}/models")
    back = M.load(M.read_text_files(spark, f"{tmp_path}/models"))
    assert back.count() == 24 * len(series)
    assert {(r.scope, r.entity_id, r.entity_type): r.baseline for r in back.where("slot = 0").collect()} == {
        s: Decimal(n + 1) for n, s in enumerate(series)}


def test_flat_files_named_by_their_key(spark, tmp_path):
    names = {"h1.home": ("entity", "h1", "home"), "aggregated.model": ("global", None, None),
             "urn%3Ax é+1.Home ": ("entity", "urn:x é+1", "Home "), "a%2Fb.home": ("entity", "a/b", "home")}
    for n, name in enumerate(names):
        (tmp_path / name).write_text("# made up\n" + "".join(f"{slot}={n}.5\n" for slot in range(24)) + "x=1\n")
    lines = M.read_flat_files(spark, str(tmp_path))
    found = M.load(lines)
    assert found.count() == 24 * len(names)
    assert {(r.scope, r.entity_id, r.entity_type): r.baseline for r in found.where("slot = 23").collect()} == {
        s: Decimal(f"{n}.5") for n, s in enumerate(names.values())}
    assert {(r.line_no, r.reason) for r in M.line_rejects(lines).collect()} == {(26, "bad_format")}


def test_key_with_slash_stays_inside(spark, tmp_path):
    prof = spark.createDataFrame(
        [("entity", "../../etc/x", "home", "../../etc/x.home", 0, Decimal("1"), None)],
        "scope string, entity_id string, entity_type string, model_key string, slot int, "
        "baseline decimal(28,6), updated_at timestamp")
    out = tmp_path / "models"
    M.write_text_files(M.to_lines(P.densify(prof)), str(out))
    written = [os.path.join(d, f) for d, _, fs in os.walk(tmp_path) for f in fs]
    assert all(p.startswith(str(out)) for p in written)
    assert {r.entity_id for r in M.read_text_files(spark, str(out)).collect()} == {"../../etc/x"}

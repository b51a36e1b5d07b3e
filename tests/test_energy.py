"""Energy, lasting changes and groups of homes on small readings made up for the test."""

import datetime as dt
import random
import statistics

import pytest
from pyspark.sql import functions as F

from kilowatch.operators import energy as E
from kilowatch.operators import profiles as P
from kilowatch.plans import energy, modeling

DAY = dt.datetime(2024, 1, 1)


def readings(spark, rows):
    """(minute, home, meter, value) -> readings"""
    rows = [(h, "home", m, DAY + dt.timedelta(minutes=t) if t is not None else None, str(v)) for t, h, m, v in rows]
    return spark.createDataFrame(rows, "entity_id string, entity_type string, attr_name string, ts timestamp, v string").select(
        "*", F.col("v").cast("decimal(18,6)").alias("value"))


def test_energy_below_the_lines(spark):
    rows = [(30, "a", "m", 2), (90, "a", "m", 4), (90, "a", "m", 4), (210, "a", "m", 4),
            (45, "a", "n", 1), (75, "a", "n", 1), (75, "a", "n", 3), (5, "b", "m", 9), (60, "c", "m", 1), (120, "c", "m", -1),
            (None, "b", "m", 1)]
    found = {(r.entity_id, r.hour_start.replace(tzinfo=None).hour): (r.kwh, r.n_points)
             for r in E.hourly_energy(readings(spark, rows).repartition(3)).collect()}
    # Meter n rises from 1 to 2 kW in half an hour.
    assert found == {k: (pytest.approx(kwh), n) for k, (kwh, n) in {
        ("a", 0): (1.25 + 0.3125, 2), ("a", 1): (1.75 + 2 + 0.4375, 2), ("a", 2): (4, 0), ("a", 3): (2, 1),
        ("c", 1): (0, 1)}.items()}


def test_tasks_grow_with_the_readings(spark, small, capsys):
    assert energy.reading_tasks(spark, small, per_task=10) > 5 * energy.reading_tasks(spark, small, per_task=100) > 0
    assert energy.reading_tasks(spark, small) == spark.sparkContext.defaultParallelism
    E.hourly_energy(readings(spark, [(30, "a", "m", 2)]), tasks=37).explain()
    assert capsys.readouterr().out.count("37), REPARTITION_BY_NUM") == 2


def test_cuts_against_medians_of_both_sides():
    rng = random.Random(1)

    def misfit(side):
        return sum(abs(x - statistics.median(side)) for x in side)

    for n in range(14, 40):
        values = [rng.choice([1.0, 2.0, rng.random() * 9]) + 3 * (i > n // 3) for i in range(n)]
        fits = {c: misfit(values[:c]) + misfit(values[c:]) for c in range(7, n - 6)}
        cut = min(c for c, f in fits.items() if f <= min(fits.values()) + 1e-6)
        assert E.best_cut(values, 7) == pytest.approx((
            cut, statistics.median(values[:cut]), statistics.median(values[cut:]), 1 - fits[cut] / misfit(values)))
    assert E.best_cut([5.0] * 14, 7) == (7, 5.0, 5.0, 0.0)


def test_homes_are_in_the_nearest_group(spark):
    rng = random.Random(2)
    full = [(f"h{i}", "home", 24, [rng.random() + 5 * (i % 11 == h % 11) for h in range(24)]) for i in range(150)]
    full += [(f"same{i}", None, 24, [1.0] * 24) for i in range(60)]
    part = [(f"p{i}", "home", 12, [rng.random() if h % 2 else None for h in range(24)]) for i in range(20)]
    days = spark.createDataFrame(full + part, "entity_id string, entity_type string, n_hours int, curve array<double>")
    rows = E.home_groups(days, E.group_centers(days)).collect()
    group = {r.entity_id: r.group_id for r in rows}
    members = {g: [c for i, _, _, c in full if group[i] == g] for g in range(8)}
    means = {g: [sum(x) / len(x) for x in zip(*curves)] for g, curves in members.items()}

    def distance(curve, g):
        off = [(x - m) ** 2 for x, m in zip(curve, means[g]) if x is not None]
        return (sum(off) / len(off)) ** 0.5

    assert len(rows) == 230 and all(members.values())
    curves = {i: c for i, _, _, c in full + part}
    for r in rows:
        assert r.distance == pytest.approx(distance(curves[r.entity_id], r.group_id), abs=1e-9)
        assert r.distance <= min(distance(curves[r.entity_id], g) for g in range(8)) + 1e-9


def test_few_curves_make_few_groups(spark):
    schema = "entity_id string, entity_type string, n_hours int, curve array<double>"
    days = spark.createDataFrame([(str(i), "home", 24, [float(i % 3)] * 24) for i in range(9)], schema)
    assert sorted(E.group_centers(days)) == [[float(i)] * 24 for i in range(3)]
    assert E.home_groups(days.limit(0), E.group_centers(days.limit(0))).count() == 0


def test_groups_are_kept_as_starting_profiles(spark, small, tmp_path):
    found = energy.home_groups(spark, small, str(tmp_path))
    profiles = spark.read.parquet(f"{tmp_path}/profiles")
    assert profiles.groupBy("group_id").count().where("count = 24").count() == found.select("group_id").distinct().count()


def test_ranges_of_many_totals_stay_within_the_error(spark):
    """100,000 totals in one slot, summed up day by day."""
    n = 100_000
    value = (F.pmod(F.col("id") * 7919, F.lit(n)) - 500).cast("decimal(28,6)")
    totals = spark.range(n).select(
        F.lit("global").alias("scope"), *(F.lit(None).cast("string").alias(c) for c in ("entity_id", "entity_type")),
        F.lit("aggregated.model").alias("model_key"), F.lit(3).alias("slot"),
        F.timestamp_seconds(F.col("id") * 60).alias("window_start"), value.alias("total"))
    row = P.slot_ranges(P.daily_ranges(totals)).first()
    assert row.n_totals == n
    assert [row.low, row.middle, row.high] == pytest.approx([0.05 * n - 500, 0.5 * n - 500, 0.95 * n - 500], abs=0.01 * n)


def test_flat_files_are_named_by_their_key(spark, small, tmp_path):
    lines = {}
    for r in modeling.flat_model_export(spark, small, str(tmp_path)).orderBy("file_key", "line_no").collect():
        lines[r.file_key] = lines.get(r.file_key, "") + r.line + "\n"
    files = {f.name: f.read_text() for f in (tmp_path / "models").iterdir()}
    assert files == lines and all(text.count("\n") == 24 for text in files.values())

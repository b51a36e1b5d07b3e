"""Energy from scattered power readings, and what it tells about a home.

A meter reports power now and then. Between two readings its power is taken to
run in a straight line, and the energy of an hour is the area below the lines of
all meters of a home. From hourly energy follow lasting changes of a home's use and
groups of homes with a similar day.
"""

from __future__ import annotations

import heapq
import math

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kilowatch.operators import totals as T

HOME = ["entity_id", "entity_type"]
METER = [*HOME, "attr_name"]
HOUR = 3_600_000_000
HOURS = 24


def hourly_energy(readings: DataFrame, tasks: int | None = None) -> DataFrame:
    """Energy of each home and UTC hour, from readings in kW.

    ``readings`` has ``ts``, the meter's columns and ``value``; repeated
    readings change nothing, and different values of one moment count as their
    mean. A meter's line runs from its first to its last reading. An hour that
    no line covers for more than an instant has no row. Columns: entity_id,
    entity_type, hour_start, kwh, n_points (readings in the hour, at most one per
    meter and moment). The readings are dealt to ``tasks`` tasks, each of which
    sorts its share, so their number should grow with that of the readings; if
    it is not given, Spark chooses it.
    """
    dealt = [tasks] if tasks else []
    at = F.unix_micros("ts")
    rows = readings.where("ts is not null").select(*METER, (at - F.pmod(at, F.lit(HOUR))).alias("hour"), at.alias("at"), "value")
    # One shuffle serves all steps within an hour of a meter.
    points = (rows.repartition(*dealt, *METER, "hour").distinct()
              .groupBy(*METER, "hour", "at").agg(F.avg("value").cast("double").alias("power")))
    point = F.struct("at", "power")
    following = F.lead(point).over(Window.partitionBy(*METER, "hour").orderBy("at"))
    within = (points.withColumn("next", following).groupBy(*METER, "hour").agg(
        F.min(point).alias("first"), F.max(point).alias("last"), F.count("*").alias("n"),
        F.coalesce(F.sum((F.col("power") + F.col("next.power")) / 2 * (F.col("next.at") - F.col("at"))), F.lit(0.0)).alias("area")))
    # The gap to the next hour with a reading: one row per meter and hour.
    gaps = within.repartition(*dealt, *METER).withColumn("next", F.lead("first").over(Window.partitionBy(*METER).orderBy("hour")))
    end = F.coalesce(F.col("next.at"), F.col("last.at"))
    hours = gaps.withColumn("of", F.explode(F.sequence("hour", end - F.pmod(end, F.lit(HOUR)), F.lit(HOUR))))
    start, stop = F.greatest("last.at", "of"), F.least(end, F.col("of") + HOUR)
    own = F.col("of") == F.col("hour")
    slope = F.coalesce(F.try_divide(F.col("next.power") - F.col("last.power"), end - F.col("last.at")), F.lit(0.0))
    middle = F.col("last.power") + slope * ((start + stop) / 2 - F.col("last.at"))
    area = F.when(stop > start, middle * (stop - start)).otherwise(0.0) + F.when(own, F.col("area")).otherwise(0.0)
    return (hours.groupBy(*HOME, "of")
            .agg((F.sum(area) / HOUR).alias("kwh"), F.sum(F.when(own, F.col("n")).otherwise(0)).alias("n_points"),
                 F.max((stop > start) | (own & (F.col("n") > 1))).alias("covered"))
            .where("covered").select(*HOME, F.timestamp_micros("of").alias("hour_start"), "kwh", "n_points"))


# -- lasting changes -----------------------------------------------------------

def _misfits(values: list[float]) -> list[tuple[float, float]]:
    """Median of the first 1, 2, ... values, and the sum of their distances from it."""
    low, high, low_sum, high_sum, found = [], [], 0.0, 0.0, []
    for value in values:
        # ``low`` (negated) holds the smaller half and is as long or one longer.
        moved = -heapq.heappushpop(low, -value)
        low_sum += value - moved
        heapq.heappush(high, moved)
        high_sum += moved
        if len(high) > len(low):
            moved = heapq.heappop(high)
            heapq.heappush(low, -moved)
            high_sum, low_sum = high_sum - moved, low_sum + moved
        odd = len(low) > len(high)
        median = -low[0] if odd else (high[0] - low[0]) / 2
        found.append((median, high_sum - low_sum + (median if odd else 0.0)))
    return found


def best_cut(values: list[float], least: int, within: float = 1e-6) -> tuple[int, float, float, float]:
    """Where to cut a series so that medians of both sides fit best: the first
    place after the cut, both medians, and the share of the misfit explained."""
    before, after = _misfits(values), _misfits(values[::-1])[::-1]
    cuts = range(least, len(values) - least + 1)
    fits = [before[c - 1][1] + after[c][1] for c in cuts]
    cut = next(c for c, fit in zip(cuts, fits) if fit <= min(fits) + within)
    whole = before[-1][1]
    explained = 0.0 if whole < within else 1 - fits[cut - least] / whole
    return cut, before[cut - 1][0], after[cut][0], explained


def usage_shifts(hourly: DataFrame, least_days: int = 7) -> DataFrame:
    """The day from which each home's daily use differs most from before.

    Only days with all hours and a reading count, and ``least_days`` of them on
    either side. Columns: entity_id, entity_type, changed_on, use_before,
    use_after (medians, in kWh a day), explained (0 if nothing changed).
    """
    @F.pandas_udf("cut int, use_before double, use_after double, explained double")
    def cut(uses: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([best_cut(list(u), least_days) for u in uses],
                            columns=["cut", "use_before", "use_after", "explained"])

    days = (hourly.groupBy(*HOME, T.utc_date(F.col("hour_start")).alias("day"))
            .agg(F.sum("kwh").alias("use"), F.count("*").alias("hours"), F.sum("n_points").alias("n"))
            .where((F.col("hours") == HOURS) & (F.col("n") > 0)))
    series = (days.groupBy(*HOME).agg(F.array_sort(F.collect_list(F.struct("day", "use"))).alias("days"))
              .where(F.size("days") >= 2 * least_days))
    found = series.withColumn("c", cut(F.col("days.use")))
    return found.select(*HOME, F.get("days.day", F.col("c.cut")).alias("changed_on"),
                        "c.use_before", "c.use_after", "c.explained")


# -- groups of homes -----------------------------------------------------------

def typical_days(hourly: DataFrame) -> DataFrame:
    """A home's median energy per hour of day over hours with readings, as a
    ``curve`` of 24 values (null where it has none), and ``n_hours``."""
    hour = F.pmod(F.floor(F.unix_seconds("hour_start") / 3600), F.lit(HOURS)).cast("int")
    medians = hourly.where("n_points > 0").groupBy(*HOME, hour.alias("hour")).agg(F.median("kwh").alias("kwh"))
    by_hour = F.map_from_entries(F.collect_list(F.struct("hour", "kwh")))
    return (medians.groupBy(*HOME).agg(by_hour.alias("m"))
            .select(*HOME, F.size("m").alias("n_hours"), F.transform(
                F.sequence(F.lit(0), F.lit(HOURS - 1)), lambda h: F.try_element_at("m", h)).alias("curve")))


def _nearest(centers: list[list[float]]) -> Column:
    """Mean squared distance of ``curve`` from the nearest center over the hours
    that it has, and the center's number."""
    def off(center: list[float]) -> Column:
        squares = F.zip_with("curve", F.array(*map(F.lit, center)), lambda a, b: F.coalesce((a - b) * (a - b), F.lit(0.0)))
        return F.aggregate(squares, F.lit(0.0), lambda total, x: total + x) / F.col("n_hours")

    return F.array_min(F.array(*(F.struct(off(c).alias("off"), F.lit(i).alias("group_id")) for i, c in enumerate(centers))))


def _far_apart(curves: list[list[float]], n: int) -> list[list[float]]:
    chosen = curves[:1]
    while len(chosen) < n:
        chosen.append(max(curves, key=lambda c: min(math.dist(c, other) for other in chosen)))
    return chosen


def group_centers(days: DataFrame, groups: int = 8, candidates: int = 1000) -> list[list[float]]:
    """Curves of ``groups`` groups of homes with a full day, each home in the group
    whose mean curve is nearest to its own.

    The groups begin at curves far apart, out of at most ``candidates``; all
    homes are then assigned and the means taken anew until nothing moves.
    A group that has lost all its homes begins again at the home worst served.
    Only sums for each group reach the driver.
    """
    full = days.where(F.col("n_hours") == HOURS)
    first = [list(r.curve) for r in full.select("curve").distinct().orderBy(F.xxhash64("curve"), "curve").limit(candidates).collect()]
    centers = _far_apart(first, min(groups, len(first)))
    while centers:
        near = full.withColumn("near", _nearest(centers))
        means = near.groupBy("near.group_id").agg(*(F.avg(F.col("curve")[h]).alias(f"h{h}") for h in range(HOURS)))
        found = {r.group_id: list(r)[1:] for r in means.collect()}
        empty = [i for i in range(len(centers)) if i not in found]
        if empty:
            worst = near.groupBy("curve").agg(F.max("near.off").alias("off")).orderBy(F.desc("off"), "curve").limit(len(empty))
            found |= {i: list(r.curve) for i, r in zip(empty, worst.collect())}
        moved = max(math.dist(found[i], c) for i, c in enumerate(centers))
        size = max(math.hypot(*c) for c in centers)
        centers = [found[i] for i in range(len(centers))]
        if not empty and moved <= 1e-12 * size:
            break
    return centers


def home_groups(days: DataFrame, centers: list[list[float]]) -> DataFrame:
    """Each home's group and its distance from the group's curve (root of the mean
    square over its hours)."""
    if not centers:
        return days.limit(0).select(*HOME, "n_hours", F.lit(0).alias("group_id"), F.lit(0.0).alias("distance"))
    near = days.withColumn("near", _nearest(centers))
    return near.select(*HOME, "n_hours", "near.group_id", F.sqrt("near.off").alias("distance"))

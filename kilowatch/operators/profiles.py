"""Cyclic profiles: the latest window's total per series and slot.

A profile holds, for each series and slot, the total of the latest window
that fell in that slot (``baseline``) and that window's start
(``updated_at``).  Totals replace each other; they are never averaged.
Fitting is a ``max_by`` aggregation, which Spark combines map-side, so the
shuffle carries at most one row per series, slot and task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kilowatch import settings
from kilowatch.functions import keys
from kilowatch.operators.totals import utc_date

PROFILE_COLUMNS = ["scope", "entity_id", "entity_type", "model_key", "slot", "baseline", "updated_at"]
DENSE_COLUMNS = PROFILE_COLUMNS + ["observed"]


def fit(totals: DataFrame, series: list[str] | None = None) -> DataFrame:
    """Latest total per series and slot.

    ``series`` defaults to (scope, entity_id, entity_type); ``model_key`` is a
    function of the series and is carried along.  Columns: series,
    model_key, slot, baseline, updated_at.
    """
    series = series or keys.SERIES
    return (totals.groupBy(*series, "model_key", "slot")
            .agg(F.max_by("total", "window_start").cast(settings.TOTAL_TYPE).alias("baseline"),
                 F.max("window_start").alias("updated_at"))
            .select(*series, "model_key", "slot", "baseline", "updated_at"))


def densify(profiles: DataFrame, num_slots: int = settings.NUM_SLOTS,
            series: list[str] | None = None) -> DataFrame:
    """Every series with all ``num_slots`` slots; unseen slots hold 0.

    One aggregation per series gathers its (at most ``num_slots``) observed
    slots into a map, then ``sequence(0, num_slots - 1)`` is exploded against
    it: no join and no cross product.  ``observed`` marks slots that held a
    total (also a total of 0); unseen slots have a null ``updated_at``.
    """
    series = series or keys.SERIES
    per_series = (profiles.groupBy(*series, "model_key")
                  .agg(F.map_from_entries(F.collect_list(F.struct(
                      "slot", F.struct("baseline", "updated_at")))).alias("_m")))
    dense = per_series.select(*series, "model_key", "_m",
                              F.explode(F.sequence(F.lit(0), F.lit(num_slots - 1))).alias("slot"))
    hit = F.try_element_at(F.col("_m"), F.col("slot"))
    return dense.select(
        *series, "model_key", "slot",
        F.coalesce(hit["baseline"], F.lit(0).cast(settings.TOTAL_TYPE)).alias("baseline"),
        hit["updated_at"].alias("updated_at"),
        hit.isNotNull().alias("observed"))


def update(old: DataFrame, new_totals: DataFrame, series: list[str] | None = None) -> DataFrame:
    """Upsert a profile with newer totals, slot by slot.

    Per series and slot the candidate with the latest window start wins,
    comparing the old row's ``updated_at`` with the new totals'
    ``window_start``; on equal times a new total wins.  Series and slots
    without new totals keep their row.  Applying the same totals twice
    changes nothing, and the result equals fitting both inputs at once.
    """
    series = series or keys.SERIES
    old_rows = old.select(*series, "model_key", "slot", F.col("baseline").alias("total"),
                          F.col("updated_at").alias("window_start"), F.lit(0).alias("_new"))
    new_rows = new_totals.select(*series, "model_key", "slot",
                                 F.col("total").cast(settings.TOTAL_TYPE).alias("total"),
                                 "window_start", F.lit(1).alias("_new"))
    # One number instead of a struct keeps this a hash aggregate.
    order = F.unix_micros("window_start") * 2 + F.col("_new")
    return (old_rows.unionByName(new_rows)
            .groupBy(*series, "model_key", "slot")
            .agg(F.max_by("total", order).alias("baseline"),
                 F.max("window_start").alias("updated_at"))
            .select(*series, "model_key", "slot", "baseline", "updated_at"))


def replay_daily(start: DataFrame, totals: DataFrame, first_day: dt.date, last_day: dt.date,
                 series: list[str] | None = None) -> DataFrame:
    """Profile state at the end of each UTC day, carried forward day by day.

    The state of day D is ``start`` updated with every total whose window
    starts on a day from ``first_day`` to D.  Totals are first reduced to the
    latest per series, slot and day (a partial aggregation).  One pass over
    these in order gives the state from each day on, which is repeated until
    the day of the next change.  Columns: as_of, series, slot, baseline,
    updated_at.
    """
    series = series or keys.SERIES
    day = utc_date(F.col("window_start"))
    daily = (totals.where((day >= F.lit(first_day)) & (day <= F.lit(last_day)))
             .groupBy(*series, "slot", day.alias("day"))
             .agg(F.max_by("total", "window_start").cast(settings.TOTAL_TYPE).alias("baseline"),
                  F.max("window_start").alias("updated_at"))
             .select(*series, "slot", "day", "baseline", "updated_at", F.lit(1).alias("_new")))
    seed = start.select(*series, "slot", F.lit(first_day).cast("date").alias("day"),
                        "baseline", "updated_at", F.lit(0).alias("_new"))
    in_order = Window.partitionBy(*series, "slot").orderBy("day", "_new")
    latest = F.max_by(F.struct("baseline", "updated_at"), F.struct("updated_at", "_new"))
    next_day = F.lead("day").over(in_order)
    states = daily.unionByName(seed).select(
        *series, "slot", "day", latest.over(in_order.rowsBetween(Window.unboundedPreceding, 0)).alias("state"),
        F.coalesce(F.date_sub(next_day, 1), F.lit(last_day)).alias("until"))
    return (states.where("day <= until")
            .select(F.explode(F.sequence("day", "until")).alias("as_of"), *series, "slot", "state.*"))


def drift(totals: DataFrame, series: list[str] | None = None) -> DataFrame:
    """How far each slot's baseline moved at its last update.

    Per series and slot: the latest total (the baseline), the total it
    replaced (the previous window in that slot) and the change.  The two
    latest windows are picked with ``row_number() <= 2``, which Spark turns
    into a per-task top-2 before the shuffle, so a busy series never ships
    all its windows.  Slots seen once have a null previous value.
    Columns: series, model_key, slot, baseline, updated_at, previous,
    previous_at, change.
    """
    series = series or keys.SERIES
    latest_first = Window.partitionBy(*series, "slot").orderBy(F.col("window_start").desc())
    top2 = (totals.withColumn("_rn", F.row_number().over(latest_first))
            .where(F.col("_rn") <= 2))
    pairs = (top2.groupBy(*series, "model_key", "slot")
             .agg(F.max_by(F.struct("total", "window_start"), F.col("_rn") == 1).alias("last"),
                  F.max_by(F.struct("total", "window_start"), F.col("_rn") == 2).alias("prev"),
                  F.max("_rn").alias("_n")))
    prev = F.when(F.col("_n") == 2, F.col("prev"))
    return pairs.select(
        *series, "model_key", "slot",
        F.col("last.total").cast(settings.TOTAL_TYPE).alias("baseline"),
        F.col("last.window_start").alias("updated_at"),
        prev["total"].cast(settings.TOTAL_TYPE).alias("previous"),
        prev["window_start"].alias("previous_at"),
        (F.col("last.total") - prev["total"]).cast("decimal(29,6)").alias("change"))


# -- usual ranges ----------------------------------------------------------------

#: Size of a quantile sketch.  It keeps up to this many totals as they are; beyond,
#: its error in rank is about 0.15% (99% of the time).
SKETCH_SIZE = 4096
DAILY_RANGES_DDL = ("day date, scope string, entity_id string, entity_type string, model_key string, slot int, "
                    "n_totals bigint, sketch binary")
RANGE = {"low": 0.05, "middle": 0.5, "high": 0.95}


def daily_ranges(totals: DataFrame, sketch_size: int = SKETCH_SIZE) -> DataFrame:
    """A summary of each UTC day's totals per series and slot: their number and a
    quantile sketch.  Summaries of further days can be added at any time."""
    return (totals.groupBy(utc_date(F.col("window_start")).alias("day"), *keys.SERIES, "model_key", "slot")
            .agg(F.count(F.lit(1)).alias("n_totals"),
                 F.kll_sketch_agg_double(F.col("total").cast("double"), sketch_size).alias("sketch")))


def slot_ranges(days: DataFrame, sketch_size: int = SKETCH_SIZE, range: dict[str, float] | None = None) -> DataFrame:
    """The usual range of each series and slot over the given day summaries: the
    totals that 5, 50 and 95 percent do not exceed."""
    merged = (days.groupBy(*keys.SERIES, "model_key", "slot")
              .agg(F.sum("n_totals").alias("n_totals"), F.kll_merge_agg_double("sketch", sketch_size).alias("sketch")))
    return merged.select(*keys.SERIES, "model_key", "slot", "n_totals", *(
        F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in (range or RANGE).items()))

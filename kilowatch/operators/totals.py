"""Tumbling-window totals of readings, per entity, per attribute and fleet-wide.

Windows are ``window(ts, length)`` intervals aligned to the epoch in UTC, so
the same code serves batch jobs and streaming queries (where a watermark on
``ts`` closes the windows).  The slot is computed from the window start's
epoch seconds, independent of the session time zone: the minute of the hour
modulo ``num_slots``, or the hour of the day for hourly profiles.

Sums are exact decimals: ``sum`` over ``decimal(18,6)`` gives
``decimal(28,6)``.  Every aggregation here is a hash aggregate with a partial
(map-side) step, so a hot entity is combined within each task before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilowatch import settings
from kilowatch.functions import keys


def slot_of(window_start: Column, slot_unit: str = "minute",
            num_slots: int = settings.NUM_SLOTS) -> Column:
    """Cyclic slot of a window start: minute of the hour % num_slots, or
    hour of the day % num_slots (UTC)."""
    seconds = F.unix_seconds(window_start)
    if slot_unit == "minute":
        unit = F.floor(seconds / 60) % 60
    elif slot_unit == "hour":
        unit = F.floor(seconds / 3600) % 24
    else:
        raise ValueError(f"unknown slot unit {slot_unit!r}")
    return (unit % num_slots).cast("int")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def with_window(readings: DataFrame, window: str = settings.WINDOW) -> DataFrame:
    """Readings with a non-null ``ts`` and their tumbling window."""
    return (readings.where(F.col("ts").isNotNull())
            .withColumn("w", F.window("ts", window)))


def _finish(df: DataFrame, slot_unit: str, num_slots: int, slot_from: str = "start") -> DataFrame:
    if slot_from not in ("start", "end"):
        raise ValueError(f"slots are taken from the start or end of a window, not {slot_from!r}")
    return (df.withColumn("window_start", F.col("w.start"))
            .withColumn("slot", slot_of(F.col(f"w.{slot_from}"), slot_unit, num_slots)))


def window_slots(readings: DataFrame, window: str = settings.WINDOW,
                 slot_unit: str = "minute", num_slots: int = settings.NUM_SLOTS) -> DataFrame:
    """One row per window holding a reading, with its slot.

    Columns: window_start, window_end, slot, n_readings.
    """
    agg = with_window(readings, window).groupBy("w").agg(F.count(F.lit(1)).alias("n_readings"))
    return (_finish(agg, slot_unit, num_slots)
            .select("window_start", F.col("w.end").alias("window_end"), "slot", "n_readings"))


def total_global(readings: DataFrame, window: str = settings.WINDOW,
                 slot_unit: str = "minute", num_slots: int = settings.NUM_SLOTS) -> DataFrame:
    """Fleet total per window. Columns: model_key, window_start, slot, total, n_readings."""
    agg = (with_window(readings, window).groupBy("w")
           .agg(F.sum("value").alias("total"), F.count(F.lit(1)).alias("n_readings")))
    return (_finish(agg, slot_unit, num_slots)
            .select(F.lit(settings.GLOBAL_KEY).alias("model_key"), "window_start", "slot",
                    "total", "n_readings"))


def total_by_entity(readings: DataFrame, window: str = settings.WINDOW,
                    slot_unit: str = "minute", num_slots: int = settings.NUM_SLOTS) -> DataFrame:
    """Per-entity total per window, over all attributes.

    Columns: entity_id, entity_type, model_key, window_start, slot, total, n_readings.
    """
    agg = (with_window(readings, window).groupBy("w", "entity_id", "entity_type")
           .agg(F.sum("value").alias("total"), F.count(F.lit(1)).alias("n_readings")))
    return (_finish(agg, slot_unit, num_slots)
            .select("entity_id", "entity_type", keys.entity_key().alias("model_key"),
                    "window_start", "slot", "total", "n_readings"))


def total_by_attribute(readings: DataFrame, window: str = settings.WINDOW,
                       slot_unit: str = "minute", num_slots: int = settings.NUM_SLOTS) -> DataFrame:
    """Per-attribute total per window, under the long attribute key.

    Columns: entity_id, entity_type, attr_name, attr_type, model_key,
    window_start, slot, total, n_readings.
    """
    agg = (with_window(readings, window).groupBy("w", *keys.ATTRIBUTE_SERIES)
           .agg(F.sum("value").alias("total"), F.count(F.lit(1)).alias("n_readings")))
    return (_finish(agg, slot_unit, num_slots)
            .select(*keys.ATTRIBUTE_SERIES, keys.attribute_key().alias("model_key"),
                    "window_start", "slot", "total", "n_readings"))


TWO_LEVEL_COLUMNS = ["scope", "entity_id", "entity_type", "model_key", "window_start", "slot",
                     "total", "n_readings"]


def total_two_level(readings: DataFrame, window: str = settings.WINDOW,
                    slot_unit: str = "minute", num_slots: int = settings.NUM_SLOTS,
                    slot_from: str = "start", also: dict[str, Column] | None = None) -> DataFrame:
    """Entity and fleet totals per window in one aggregation.

    ``GROUPING SETS ((w, entity_id, entity_type), (w))`` reads and shuffles
    the readings once for both levels; ``grouping()`` tells the fleet row
    (``scope`` 'global', null entity) from an entity whose parts are null.
    ``slot_from="end"`` takes the slot from the window's end, for profiles of
    programs that read the clock after a window had closed.
    Columns: TWO_LEVEL_COLUMNS, and the further aggregates of ``also`` by name.
    """
    agg = (with_window(readings, window)
           .groupingSets([["w", "entity_id", "entity_type"], ["w"]], "w", "entity_id", "entity_type")
           .agg(F.sum("value").alias("total"), F.count(F.lit(1)).alias("n_readings"),
                F.grouping("entity_id").alias("_g"), *(c.alias(n) for n, c in (also or {}).items())))
    scope = F.when(F.col("_g") == 1, F.lit(settings.SCOPE_GLOBAL)).otherwise(F.lit(settings.SCOPE_ENTITY))
    return (_finish(agg, slot_unit, num_slots, slot_from)
            .withColumn("scope", scope)
            .withColumn("model_key", keys.model_key())
            .select(*TWO_LEVEL_COLUMNS, *(also or {})))


def prefer(first: DataFrame, second: DataFrame, series: list[str] | None = None) -> DataFrame:
    """The totals of both tables; where both have a series' window, that of ``first``."""
    return (first.withColumn("_first", F.lit(1)).unionByName(second.withColumn("_first", F.lit(0)))
            .groupBy(*(series or keys.SERIES), "model_key", "slot", "window_start")
            .agg(F.max_by("total", "_first").alias("total")))

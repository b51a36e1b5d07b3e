"""Baseline lookup and the ratio test.

Lookup is an equi-join of totals with profiles on the series parts and the
slot, nulls matching nulls (``<=>``), so the fleet row only meets the fleet
profile.  The planner chooses the strategy: profiles grow as slots x series,
so they are broadcast only when the optimizer's size estimate is under
``spark.sql.autoBroadcastJoinThreshold``; otherwise both sides are shuffled
on the series and AQE splits a skewed partition.

The alert rule is evaluated in exact decimals by cross-multiplication:
``baseline > 0 AND total > k * baseline`` or ``baseline < 0 AND total < k *
baseline``, i.e. total / baseline > k strictly; a zero or missing baseline
never alerts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilowatch import settings
from kilowatch.functions import doubles, keys


def lookup(totals: DataFrame, profiles: DataFrame, series: list[str] | None = None) -> DataFrame:
    """Totals with the baseline of the same series and slot (null if none).

    Every total is kept exactly once, provided the profile has one row per
    series and slot.
    """
    series = series or keys.SERIES
    t = totals.alias("t")
    p = profiles.select(*series, "slot", "baseline").alias("p")
    cond = None
    for c in series + ["slot"]:
        term = F.col(f"t.{c}").eqNullSafe(F.col(f"p.{c}"))
        cond = term if cond is None else cond & term
    return t.join(p, cond, "left").select("t.*", F.col("p.baseline").alias("baseline"))


def alert_condition(total: Column, baseline: Column, threshold: int | float = settings.THRESHOLD) -> Column:
    """total / baseline > threshold, strict and signed, never for 0 or null.
    A total that is not a number (overflowing sums of doubles) never alerts."""
    k = F.lit(threshold)
    return (baseline.isNotNull() & ~F.isnan(total.cast("double"))
            & (((baseline > 0) & (total > k * baseline)) | ((baseline < 0) & (total < k * baseline))))


def ratio(total: Column, baseline: Column) -> Column:
    """total / baseline as a double (null for a zero or missing baseline)."""
    return F.try_divide(total.cast("double"), baseline.cast("double"))


def anomalies(scored: DataFrame, threshold: int | float = settings.THRESHOLD) -> DataFrame:
    """Scored totals that alert, with their ratio."""
    return (scored.where(alert_condition(F.col("total"), F.col("baseline"), threshold))
            .withColumn("ratio", ratio(F.col("total"), F.col("baseline"))))


def alert_message(model_key: Column, total: Column, baseline: Column) -> Column:
    """``[key] Anomaly detected, stream-based value (T) is greater than the
    modeled one (B)`` with both numbers printed as Java doubles."""
    return F.concat(
        F.lit("["), F.coalesce(model_key, F.lit("null")),
        F.lit("] Anomaly detected, stream-based value ("),
        doubles.java_double_text(total.cast("double")),
        F.lit(") is greater than the modeled one ("),
        doubles.java_double_text(baseline.cast("double")),
        F.lit(")"))


def unmodelled(totals: DataFrame, profiles: DataFrame, series: list[str] | None = None) -> DataFrame:
    """Series with totals but no profile row at all.

    Totals are first reduced per series (count, first and last window), then
    anti-joined with the distinct profiled series, so the join sees one row
    per series on each side.
    """
    series = series or keys.SERIES
    per_series = (totals.groupBy(*series, "model_key")
                  .agg(F.count(F.lit(1)).alias("n_windows"),
                       F.min("window_start").alias("first_window"),
                       F.max("window_start").alias("last_window")))
    known = profiles.select(*series).distinct()
    cond = None
    for c in series:
        term = per_series[c].eqNullSafe(known[c])
        cond = term if cond is None else cond & term
    return per_series.join(known, cond, "left_anti")

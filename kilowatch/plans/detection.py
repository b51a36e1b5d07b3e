"""Detection jobs: totals tested against stored or learned profiles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowatch import session, settings
from kilowatch.functions import keys, numbers
from kilowatch.operators import detect as D
from kilowatch.operators import models as M
from kilowatch.operators import notifications as N
from kilowatch.operators import profiles as P
from kilowatch.operators import totals as T
from kilowatch.plans import modeling
from kilowatch.plans import totals as totals_plan
from kilowatch.plans.totals import event_readings
from kilowatch.sources import tables

# Totals starting before this instant train event_backtest; the rest are tested.
BACKTEST_CUTOFF = dt.datetime(2024, 3, 8, tzinfo=dt.timezone.utc)

ANOMALY_COLUMNS = ["scope", "entity_id", "entity_type", "model_key", "window_start", "slot",
                   "total", "baseline", "ratio"]
LOOKUP_COLUMNS = ["scope", "entity_id", "entity_type", "model_key", "window_start", "slot",
                  "total", "baseline"]


def _scored(spark: SparkSession, folder: str) -> DataFrame:
    totals = T.total_two_level(event_readings(spark, folder))
    return D.lookup(totals, modeling.model_load(spark, folder))


def baseline_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each one-minute event total with its stored baseline (or null)."""
    return _scored(spark, folder).select(*LOOKUP_COLUMNS)


def missing_models(spark: SparkSession, folder: str) -> DataFrame:
    """Series with event totals but no saved profile at all."""
    totals = T.total_two_level(event_readings(spark, folder))
    return D.unmodelled(totals, modeling.model_load(spark, folder)).select(
        "scope", "entity_id", "entity_type", "model_key", "n_windows", "first_window", "last_window")


def ratio_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Event totals above three times their stored baseline."""
    return D.anomalies(_scored(spark, folder)).select(*ANOMALY_COLUMNS)


def alert_sink(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """One readable alert line per anomaly, appended to an alert folder."""
    alerts = D.anomalies(_scored(spark, folder)).select(
        "scope", "entity_id", "entity_type", "window_start",
        D.alert_message(F.col("model_key"), F.col("total"), F.col("baseline")).alias("message"))
    out = out or session.run_folder(spark, "alert_sink")
    alerts.write.mode("append").parquet(f"{out}/alerts")
    return spark.read.parquet(f"{out}/alerts")


def hourly_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly event totals against the hour-of-day profile of the history."""
    totals = T.total_two_level(event_readings(spark, folder), "1 hour", slot_unit="hour")
    scored = D.lookup(totals, modeling.hourly_profile_fit(spark, folder))
    return D.anomalies(scored).select(*ANOMALY_COLUMNS)


def attribute_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Per-attribute event totals against the attribute profiles of the history."""
    totals = T.total_by_attribute(event_readings(spark, folder))
    profiles = modeling.attribute_profile_fit(spark, folder)
    scored = D.lookup(totals, profiles, series=keys.ATTRIBUTE_SERIES)
    return D.anomalies(scored).select(*keys.ATTRIBUTE_SERIES, "model_key", "window_start", "slot",
                                      "total", "baseline", "ratio")


def double_value_detector(spark: SparkSession, folder: str) -> DataFrame:
    """ratio_anomalies with values, totals and baselines kept as doubles.

    Values follow the number rule without the magnitude limit or rounding;
    NaN and infinities are still refused, so no NaN reaches a comparison.
    """
    readings = N.readings_from_events(tables.read_notify_events(spark, folder),
                                      parse_value=numbers.to_double)
    totals = T.total_two_level(readings)
    profiles = M.load(tables.read_model_lines(spark, folder), parse_value=numbers.to_double)
    scored = D.lookup(totals, profiles)
    return D.anomalies(scored).select(*ANOMALY_COLUMNS)


def float32_reference_detector(spark: SparkSession, folder: str) -> DataFrame:
    """The legacy detector's arithmetic: 32-bit float values and baselines.

    Kept to compare today's exact alerts with those of the float-based
    detector that wrote the legacy model files.  Readings and model values
    are parsed as 32-bit floats (Java's float syntax, so ``NaN`` and
    ``Infinity`` are accepted); a repeated slot in a model file takes its
    last line, as a properties file does.  Totals are summed and rounded to
    float, and the alert test is the float ratio ``total / baseline > 3`` for
    a non-zero baseline; a NaN ratio never alerts.  Windows are event-time
    minutes, as in the other detectors.
    """
    def java_float(text):
        return F.trim(text).try_cast("float")

    readings = N.readings_from_events(tables.read_notify_events(spark, folder),
                                      parse_value=java_float)
    totals = (T.total_two_level(readings)
              .withColumn("total", F.col("total").cast("float")))
    lines = tables.read_model_lines(spark, folder)
    text = F.regexp_replace(F.col("line"), r"^\s+|\s+$", "")
    parsed = (lines.where((text != "") & ~text.startswith("#") & ~text.startswith("!"))
              .select("file_path", "line_no",
                      F.regexp_extract(text, M.LINE_PATTERN, 1).try_cast("int").alias("slot"),
                      java_float(F.regexp_extract(text, M.LINE_PATTERN, 2)).alias("baseline"))
              .where(F.col("slot").isNotNull() & F.col("baseline").isNotNull()))
    last_per_slot = (parsed.groupBy("file_path", "slot")
                     .agg(F.max_by("baseline", "line_no").alias("baseline")))
    profiles = last_per_slot.select(*M.file_series(), "slot", "baseline")
    scored = D.lookup(totals, profiles)
    ratio = F.try_divide(F.col("total"), F.col("baseline")).cast("float")
    return (scored.where((F.col("baseline") != 0) & ~F.isnan(ratio) & (ratio > F.lit(3.0).cast("float")))
            .withColumn("ratio", ratio)
            .select(*ANOMALY_COLUMNS))


def event_backtest(spark: SparkSession, folder: str,
                   cutoff: dt.datetime = BACKTEST_CUTOFF, out: str | None = None) -> DataFrame:
    """Fit on totals before ``cutoff``, flag later totals above 3x baseline.

    The totals are written once and read by both halves, so the events are
    parsed a single time.
    """
    out = out or session.run_folder(spark, "event_backtest")
    T.total_two_level(event_readings(spark, folder)).write.parquet(f"{out}/totals")
    totals = spark.read.parquet(f"{out}/totals")
    cut = F.lit(cutoff).cast("timestamp")
    profiles = P.fit(totals.where(F.col("window_start") < cut))
    scored = D.lookup(totals.where(F.col("window_start") >= cut), profiles)
    return D.anomalies(scored).select(*ANOMALY_COLUMNS)


def history_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Which homes, and in which minutes the whole fleet, used more than three
    times the value learned from the history?"""
    totals = T.total_two_level(event_readings(spark, folder))
    scored = D.lookup(totals, modeling.history_profile(spark, folder))
    return D.anomalies(scored, settings.THRESHOLD).select(*ANOMALY_COLUMNS)


# -- reference SQL (DuckDB) ----------------------------------------------------


def anomalies_sql(totals_sql: str, profiles_sql: str, keys_sql: list[str],
                  columns: str = "t.scope, t.entity_id, t.entity_type") -> str:
    """Totals above three times the baseline of the same series and slot."""
    on = " AND ".join(f"t.{k} IS NOT DISTINCT FROM p.{k}" for k in keys_sql)
    return f"""
SELECT {columns}, t.model_key, t.window_start, t.slot, t.total, p.baseline,
       CAST(t.total AS DOUBLE) / CAST(p.baseline AS DOUBLE) AS ratio
FROM ({totals_sql}) t JOIN ({profiles_sql}) p ON {on} AND t.slot = p.slot
WHERE (p.baseline > 0 AND t.total > 3 * p.baseline) OR (p.baseline < 0 AND t.total < 3 * p.baseline)
"""


_SERIES = ["scope", "entity_id", "entity_type"]
_ATTR = ["entity_id", "entity_type", "attr_name", "attr_type"]

BASELINE_LOOKUP_SQL = f"""
SELECT t.scope, t.entity_id, t.entity_type, t.model_key, t.window_start, t.slot, t.total, p.baseline
FROM ({totals_plan.TOTAL_TWO_LEVEL_SQL}) t LEFT JOIN ({modeling.MODEL_LOAD_SQL}) p
  ON t.scope = p.scope AND t.entity_id IS NOT DISTINCT FROM p.entity_id
  AND t.entity_type IS NOT DISTINCT FROM p.entity_type AND t.slot = p.slot
"""

MISSING_MODELS_SQL = f"""
WITH t AS ({totals_plan.TOTAL_TWO_LEVEL_SQL}), p AS ({modeling.MODEL_LOAD_SQL})
SELECT scope, entity_id, entity_type, model_key, count(*) AS n_windows,
       min(window_start) AS first_window, max(window_start) AS last_window
FROM t WHERE NOT EXISTS (
  SELECT 1 FROM p WHERE p.scope = t.scope AND p.entity_id IS NOT DISTINCT FROM t.entity_id
    AND p.entity_type IS NOT DISTINCT FROM t.entity_type)
GROUP BY scope, entity_id, entity_type, model_key
"""

RATIO_ANOMALIES_SQL = anomalies_sql(totals_plan.TOTAL_TWO_LEVEL_SQL, modeling.MODEL_LOAD_SQL, _SERIES)
HOURLY_ANOMALIES_SQL = anomalies_sql(totals_plan.HOURLY_TOTALS_SQL, modeling.HOURLY_PROFILE_FIT_SQL,
                                     _SERIES)
ATTRIBUTE_ANOMALIES_SQL = anomalies_sql(totals_plan.TOTAL_BY_ATTRIBUTE_SQL,
                                        modeling.ATTRIBUTE_PROFILE_FIT_SQL, _ATTR,
                                        "t.entity_id, t.entity_type, t.attr_name, t.attr_type")
HISTORY_BACKTEST_SQL = anomalies_sql(totals_plan.TOTAL_TWO_LEVEL_SQL, modeling.HISTORY_PROFILE_SQL,
                                     _SERIES)
EVENT_BACKTEST_SQL = anomalies_sql(
    f"SELECT * FROM ({totals_plan.TOTAL_TWO_LEVEL_SQL}) WHERE window_start >= TIMESTAMP '2024-03-08'",
    modeling.profile_fit_sql(
        f"SELECT * FROM ({totals_plan.TOTAL_TWO_LEVEL_SQL}) WHERE window_start < TIMESTAMP '2024-03-08'"),
    _SERIES)

"""Windowed totals over the stored events and the exported history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kilowatch.operators import history as H
from kilowatch.operators import notifications as N
from kilowatch.operators import totals as T
from kilowatch.sources import tables


def event_readings(spark: SparkSession, folder: str) -> DataFrame:
    return N.readings_from_events(tables.read_notify_events(spark, folder))


def history_readings(spark: SparkSession, folder: str) -> DataFrame:
    return H.readings(tables.read_reading_history(spark, folder))


def slot_assign(spark: SparkSession, folder: str) -> DataFrame:
    """Each one-minute window holding readings, with its cyclic slot."""
    return T.window_slots(event_readings(spark, folder))


def total_global(spark: SparkSession, folder: str) -> DataFrame:
    """Fleet total per one-minute window."""
    return T.total_global(event_readings(spark, folder))


def total_by_entity(spark: SparkSession, folder: str) -> DataFrame:
    """Per-entity total per one-minute window."""
    return T.total_by_entity(event_readings(spark, folder))


def total_by_attribute(spark: SparkSession, folder: str) -> DataFrame:
    """Per-attribute total per one-minute window."""
    return T.total_by_attribute(event_readings(spark, folder))


def total_two_level(spark: SparkSession, folder: str) -> DataFrame:
    """Entity and fleet totals per one-minute window, one table."""
    return T.total_two_level(event_readings(spark, folder))


def hourly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Entity and fleet totals per UTC hour, slotted by hour of day."""
    return T.total_two_level(event_readings(spark, folder), "1 hour", slot_unit="hour")


def history_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Entity and fleet one-minute totals over the exported history."""
    return T.total_two_level(history_readings(spark, folder))


# -- reference SQL (DuckDB) ----------------------------------------------------
# Independent statements of the same results over the stored tables, used by
# the tests.  JSON is read with DuckDB's own functions; the number rule is the
# same regular expression followed by a cast to DECIMAL(18,6), which rounds
# half-up and refuses magnitudes from 1e12.

NUMBER_RE = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[fFdD]?\s*$"

EVENT_READINGS_SQL = f"""
WITH payloads AS (
  SELECT event_id, ts, try(decode(body)) AS payload FROM notify_events
), good AS (
  SELECT event_id, ts, payload::JSON AS j FROM payloads
  WHERE CASE WHEN payload IS NOT NULL AND json_valid(payload)
             THEN json_type(payload) = 'OBJECT' ELSE false END
), ents AS (
  SELECT event_id, ts,
         unnest(json_extract(j, '$.contextResponses[*]')) AS r,
         generate_subscripts(json_extract(j, '$.contextResponses[*]'), 1) - 1 AS entity_pos
  FROM good
), attrs AS (
  SELECT event_id, ts, entity_pos,
         json_extract_string(r, '$.contextElement.id') AS entity_id,
         json_extract_string(r, '$.contextElement.type') AS entity_type,
         unnest(json_extract(r, '$.contextElement.attributes[*]')) AS a,
         generate_subscripts(json_extract(r, '$.contextElement.attributes[*]'), 1) - 1 AS attr_pos
  FROM ents
), readings AS (
  SELECT event_id, ts AT TIME ZONE 'UTC' AS ts, CAST(entity_pos AS INTEGER) AS entity_pos,
         CAST(attr_pos AS INTEGER) AS attr_pos, entity_id, entity_type,
         json_extract_string(a, '$.name') AS attr_name,
         json_extract_string(a, '$.type') AS attr_type,
         TRY_CAST(regexp_extract(json_extract_string(a, '$.value'), '{NUMBER_RE}', 1) AS DECIMAL(18,6)) AS value
  FROM attrs
)
SELECT * FROM readings WHERE value IS NOT NULL
"""

HISTORY_READINGS_SQL = f"""
SELECT recv_ts AT TIME ZONE 'UTC' AS ts, service_path, entity_id, entity_type, attr_name, attr_type,
       TRY_CAST(regexp_extract(attr_value, '{NUMBER_RE}', 1) AS DECIMAL(18,6)) AS value
FROM reading_history
WHERE TRY_CAST(regexp_extract(attr_value, '{NUMBER_RE}', 1) AS DECIMAL(18,6)) IS NOT NULL
"""


def two_level_totals_sql(readings_sql: str, unit: str = "minute") -> str:
    """Entity and fleet totals per window of ``unit`` over a readings query."""
    slot = ("CAST(extract(minute FROM window_start) % 24 AS INTEGER)" if unit == "minute"
            else "CAST(extract(hour FROM window_start) AS INTEGER)")
    return f"""
WITH r AS ({readings_sql}),
w AS (SELECT *, date_trunc('{unit}', ts) AS window_start FROM r WHERE ts IS NOT NULL),
t AS (
  SELECT CASE WHEN GROUPING(entity_id) = 1 THEN 'global' ELSE 'entity' END AS scope,
         entity_id, entity_type, window_start, SUM(value) AS total, COUNT(*) AS n_readings
  FROM w GROUP BY GROUPING SETS ((window_start, entity_id, entity_type), (window_start))
)
SELECT scope, entity_id, entity_type,
       CASE WHEN scope = 'global' THEN 'aggregated.model'
            ELSE coalesce(entity_id, 'null') || '.' || coalesce(entity_type, 'null') END AS model_key,
       window_start, {slot} AS slot, CAST(total AS DECIMAL(28,6)) AS total, n_readings
FROM t
"""


TOTAL_TWO_LEVEL_SQL = two_level_totals_sql(EVENT_READINGS_SQL)
HOURLY_TOTALS_SQL = two_level_totals_sql(EVENT_READINGS_SQL, "hour")
HISTORY_TOTALS_SQL = two_level_totals_sql(HISTORY_READINGS_SQL)

TOTAL_BY_ENTITY_SQL = f"""
SELECT entity_id, entity_type, model_key, window_start, slot, total, n_readings
FROM ({TOTAL_TWO_LEVEL_SQL}) WHERE scope = 'entity'
"""

TOTAL_GLOBAL_SQL = f"""
SELECT model_key, window_start, slot, total, n_readings
FROM ({TOTAL_TWO_LEVEL_SQL}) WHERE scope = 'global'
"""

SLOT_ASSIGN_SQL = f"""
SELECT window_start, window_start + INTERVAL 1 minute AS window_end, slot, n_readings
FROM ({TOTAL_TWO_LEVEL_SQL}) WHERE scope = 'global'
"""

TOTAL_BY_ATTRIBUTE_SQL = f"""
WITH r AS ({EVENT_READINGS_SQL}),
w AS (SELECT *, date_trunc('minute', ts) AS window_start FROM r WHERE ts IS NOT NULL)
SELECT entity_id, entity_type, attr_name, attr_type,
       coalesce(entity_id, 'null') || '.' || coalesce(entity_type, 'null') || '.'
         || coalesce(attr_name, 'null') || ',.' || coalesce(attr_type, 'null') AS model_key,
       window_start, CAST(extract(minute FROM window_start) % 24 AS INTEGER) AS slot,
       CAST(SUM(value) AS DECIMAL(28,6)) AS total, COUNT(*) AS n_readings
FROM w GROUP BY entity_id, entity_type, attr_name, attr_type, window_start
"""

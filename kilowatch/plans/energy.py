"""Jobs on the energy that homes use: per hour, lasting changes, typical days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowatch import session
from kilowatch.operators import energy as E
from kilowatch.plans import totals as totals_plan
from kilowatch.plans.totals import event_readings, history_readings
from kilowatch.sources import tables

READINGS_PER_TASK = 500_000
BYTES_PER_READING = 100  # of notification text, at least


def hourly_energy(spark: SparkSession, folder: str) -> DataFrame:
    """Energy of each home and hour, from the readings of history and events."""
    columns = ["ts", *E.METER, "value"]
    readings = history_readings(spark, folder).select(*columns).unionAll(event_readings(spark, folder).select(*columns))
    return E.hourly_energy(readings, reading_tasks(spark, folder))


def reading_tasks(spark: SparkSession, folder: str, per_task: int = READINGS_PER_TASK) -> int:
    """Number of tasks for the readings of history and events, at most about
    ``per_task`` each. Spark's own choice goes by compressed size, and readings
    compress so well that a task would get millions."""
    text = tables.read_notify_events(spark, folder).agg(F.sum(F.octet_length("body").cast("bigint"))).first()[0] or 0
    readings = tables.read_reading_history(spark, folder).count() + text // BYTES_PER_READING
    return max(spark.sparkContext.defaultParallelism, -(-readings // per_task))


def usage_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """From which day each home's use differs most from before, and by how much."""
    return E.usage_shifts(hourly_energy(spark, folder))


def home_groups(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Homes grouped by their typical day; each group's curve is written to
    ``out/profiles`` as a starting profile for new homes."""
    out = out or session.run_folder(spark, "home_groups")
    E.typical_days(hourly_energy(spark, folder)).write.parquet(f"{out}/days")
    days = spark.read.parquet(f"{out}/days")
    centers = E.group_centers(days)
    slots = [(group, hour, kwh) for group, center in enumerate(centers) for hour, kwh in enumerate(center)]
    spark.createDataFrame(slots, "group_id int, slot int, baseline double").coalesce(1).write.parquet(f"{out}/profiles")
    return E.home_groups(days, centers)


# -- reference SQL (DuckDB) ----------------------------------------------------

HOURLY_ENERGY_SQL = f"""
WITH r AS (
  SELECT DISTINCT entity_id, entity_type, attr_name, ts, value FROM (
    SELECT entity_id, entity_type, attr_name, ts, value FROM ({totals_plan.HISTORY_READINGS_SQL})
    UNION ALL
    SELECT entity_id, entity_type, attr_name, ts, value FROM ({totals_plan.EVENT_READINGS_SQL})
  ) WHERE ts IS NOT NULL
), p AS (
  SELECT entity_id, entity_type, attr_name, epoch_us(ts) AS t, avg(value) AS v FROM r GROUP BY ALL
), s AS (
  SELECT *, lead(t) OVER m AS t2, lead(v) OVER m AS v2 FROM p
  WINDOW m AS (PARTITION BY entity_id, entity_type, attr_name ORDER BY t)
), h AS (
  SELECT *, unnest(range(t // 3600000000, t2 // 3600000000 + 1)) * 3600000000 AS hour FROM s WHERE t2 IS NOT NULL
), c AS (
  SELECT *, greatest(t, hour) AS a, least(t2, hour + 3600000000) AS b FROM h
), e AS (
  SELECT entity_id, entity_type, hour,
         sum((v + (v2 - v) * ((a + b) / 2 - t) / (t2 - t)) * (b - a)) / 3600000000 AS kwh
  FROM c WHERE b > a GROUP BY ALL
), n AS (
  SELECT entity_id, entity_type, t // 3600000000 * 3600000000 AS hour, count(*) AS n_points FROM p GROUP BY ALL
)
SELECT e.entity_id, e.entity_type, make_timestamp(e.hour) AS hour_start, kwh, coalesce(n_points, 0) AS n_points
FROM e LEFT JOIN n ON e.hour = n.hour AND e.entity_id IS NOT DISTINCT FROM n.entity_id
  AND e.entity_type IS NOT DISTINCT FROM n.entity_type
"""

USAGE_SHIFTS_SQL = f"""
WITH d AS (
  SELECT entity_id, entity_type, CAST(hour_start AS DATE) AS day, sum(kwh) AS use FROM ({HOURLY_ENERGY_SQL})
  GROUP BY ALL HAVING count(*) = 24 AND sum(n_points) > 0
), l AS (
  SELECT entity_id, entity_type, list(day ORDER BY day) AS days, list(use ORDER BY day) AS uses,
         median(use) AS middle, count(*) AS n
  FROM d GROUP BY ALL HAVING count(*) >= 14
), c AS (
  SELECT *, list_aggregate(uses[:cut], 'median') AS use_before, list_aggregate(uses[cut + 1:], 'median') AS use_after
  FROM (SELECT *, unnest(range(7, n - 6)) AS cut FROM l)
), m AS (
  SELECT *, list_sum([abs(x - use_before) for x in uses[:cut]]) + list_sum([abs(x - use_after) for x in uses[cut + 1:]])
           AS misfit, list_sum([abs(x - middle) for x in uses]) AS whole
  FROM c
), b AS (
  SELECT *, min(misfit) OVER (PARTITION BY entity_id, entity_type) AS least FROM m
)
SELECT entity_id, entity_type, arg_min(days[cut + 1], cut) AS changed_on, arg_min(use_before, cut) AS use_before,
       arg_min(use_after, cut) AS use_after,
       arg_min(CASE WHEN whole < 0.000001 THEN 0 ELSE 1 - misfit / whole END, cut) AS explained
FROM b WHERE misfit <= least + 0.000001 GROUP BY entity_id, entity_type
"""

"""Live notices: incidents that open and close, and homes that fall silent.

Both keep one small record of state per series or home, whatever the length of
the stream, and write every notice once.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from kilowatch import settings
from kilowatch.functions import keys
from kilowatch.operators import detect as D
from kilowatch.plans import detection
from kilowatch.plans import totals as totals_plan
from kilowatch.streaming import jobs

TOTALS_DDL = (f"scope string, entity_id string, entity_type string, model_key string, window_start timestamp, slot int, "
              f"total {settings.TOTAL_TYPE}, n_readings bigint")

_NOTICES_DDL = (f"scope string, entity_id string, entity_type string, model_key string, first_at bigint, notice string, "
                f"at bigint, total {settings.TOTAL_TYPE}, n_alerts bigint, peak_ratio double")


def _incident_notices(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Notices of one series for the windows that closed in a micro-batch; the
    state is the open incident: its first window, alerts so far and peak ratio."""
    totals = pd.concat(list(batches)).sort_values("at")
    incident, notices = state.get if state.exists else None, []
    for row in totals.itertuples():
        notice = None
        if row.alerting and incident:
            incident = (incident[0], incident[1] + 1, max(incident[2], row.ratio))
        elif row.alerting:
            notice = incident = (row.at, 1, row.ratio)
        else:
            notice, incident = incident, None
        if notice:
            notices.append((*key, row.model_key, notice[0], "opened" if incident else "closed", row.at, row.total, *notice[1:]))
    if incident:
        state.update(incident)
    elif state.exists:
        state.remove()
    if notices:
        yield pd.DataFrame(notices, columns=[field.split()[0] for field in _NOTICES_DDL.split(", ")])


def run_incident_notices(spark: SparkSession, totals: str, profiles: DataFrame, out: str, checkpoint: str,
                         trigger: dict = jobs.AVAILABLE_NOW) -> StreamingQuery:
    """Append a notice when an incident of a series opens and when it closes.

    ``totals`` is the folder that :func:`jobs.run_tumbling_totals` appends to; a
    series' windows arrive there in order. An incident is a run of successive
    totals that alert against ``profiles``; it closes at the next total that does
    not, with the number of its alerts and their greatest ratio.
    """
    rows = spark.readStream.schema(TOTALS_DDL).parquet(totals)
    alerting = F.coalesce(D.alert_condition(F.col("total"), F.col("baseline")), F.lit(False))
    scored = D.lookup(rows, profiles).select(
        *keys.SERIES, "model_key", F.unix_micros("window_start").alias("at"), "total", alerting.alias("alerting"),
        D.ratio(F.col("total"), F.col("baseline")).alias("ratio"))
    notices = scored.groupBy(*keys.SERIES).applyInPandasWithState(
        _incident_notices, _NOTICES_DDL, "first_at bigint, n_alerts bigint, peak_ratio double", "append", "NoTimeout")
    query = (notices.select(*keys.SERIES, "model_key", F.timestamp_micros("first_at").alias("first_window"), "notice",
                            F.timestamp_micros("at").alias("window_start"), "total", "n_alerts", "peak_ratio")
             .writeStream.format("parquet").outputMode("append")
             .option("path", out).option("checkpointLocation", checkpoint).trigger(**trigger).start())
    return jobs.finish(query, trigger)


def run_silence_notices(spark: SparkSession, source, out: str, checkpoint: str, hours: int = 2,
                        watermark: str = settings.WATERMARK, trigger: dict = jobs.AVAILABLE_NOW) -> StreamingQuery:
    """Append a notice each time a home has sent no reading for ``hours``.

    The readings between two silences are one session. It ends, and the notice is
    written, once the readings of other homes are ``hours`` past its last one (and
    the lateness allowed).
    """
    readings = jobs.stream_readings(jobs.event_stream(spark, source)).withWatermark("ts", watermark)
    # A gap of exactly ``hours`` is a silence, while sessions that touch are joined.
    session = F.session_window("ts", f"{hours * 3_600_000_000 - 1} microseconds")
    notices = readings.groupBy(session, "entity_id", "entity_type").agg(
        F.min("ts").alias("reporting_since"), F.max("ts").alias("silent_from"), F.count("*").alias("n_readings"))
    query = (notices.drop("session_window").writeStream.format("parquet").outputMode("append")
             .option("path", out).option("checkpointLocation", checkpoint).trigger(**trigger).start())
    return jobs.finish(query, trigger)


# -- reference SQL (DuckDB) ----------------------------------------------------

INCIDENT_NOTICES_SQL = f"""
WITH t AS (
  SELECT *, coalesce((baseline > 0 AND total > 3 * baseline) OR (baseline < 0 AND total < 3 * baseline), false) AS hit
  FROM ({detection.BASELINE_LOOKUP_SQL})
), r AS (
  SELECT *, count(*) FILTER (NOT hit) OVER (PARTITION BY scope, entity_id, entity_type ORDER BY window_start) AS run,
         lag(hit, 1, false) OVER (PARTITION BY scope, entity_id, entity_type ORDER BY window_start) AS before
  FROM t
), i AS (
  SELECT scope, entity_id, entity_type, run, min(window_start) AS first_window, count(*) AS n_alerts,
         max(CAST(total AS DOUBLE) / CAST(baseline AS DOUBLE)) AS peak_ratio
  FROM r WHERE hit GROUP BY ALL
)
SELECT r.scope, r.entity_id, r.entity_type, model_key, first_window, CASE WHEN hit THEN 'opened' ELSE 'closed' END AS notice,
       window_start, total, CASE WHEN hit THEN 1 ELSE n_alerts END AS n_alerts,
       CASE WHEN hit THEN CAST(total AS DOUBLE) / CAST(baseline AS DOUBLE) ELSE peak_ratio END AS peak_ratio
FROM r JOIN i ON r.scope = i.scope AND r.entity_id IS NOT DISTINCT FROM i.entity_id
  AND r.entity_type IS NOT DISTINCT FROM i.entity_type AND i.run = CASE WHEN hit THEN r.run ELSE r.run - 1 END
WHERE hit <> before
"""

SILENCE_NOTICES_SQL = f"""
WITH r AS (
  SELECT entity_id, entity_type, ts FROM ({totals_plan.EVENT_READINGS_SQL}) WHERE ts IS NOT NULL
), g AS (
  SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY entity_id, entity_type ORDER BY ts) >= INTERVAL 2 HOUR, true) AS fresh
  FROM r
), s AS (
  SELECT *, count(*) FILTER (fresh) OVER (PARTITION BY entity_id, entity_type ORDER BY ts) AS part FROM g
), n AS (
  SELECT entity_id, entity_type, min(ts) AS reporting_since, max(ts) AS silent_from, count(*) AS n_readings,
         part < max(part) OVER (PARTITION BY entity_id, entity_type) AS followed
  FROM s GROUP BY entity_id, entity_type, part
)
SELECT entity_id, entity_type, reporting_since, silent_from, n_readings FROM n
WHERE followed OR silent_from + INTERVAL 2 HOUR <= (SELECT max(ts) FROM r)
"""

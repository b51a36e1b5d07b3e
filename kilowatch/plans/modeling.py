"""Profile learning jobs: fitting, completion, upserts, replays, model files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowatch import session, settings
from kilowatch.functions import keys
from kilowatch.operators import history as H
from kilowatch.operators import models as M
from kilowatch.operators import profiles as P
from kilowatch.operators import totals as T
from kilowatch.plans import ingest
from kilowatch.plans import totals as totals_plan
from kilowatch.plans.totals import event_readings, history_readings
from kilowatch.sources import tables

# Days replayed by profile_replay (UTC, inclusive).
REPLAY_FIRST_DAY = dt.date(2024, 3, 1)
REPLAY_LAST_DAY = dt.date(2024, 3, 14)


def event_totals(spark: SparkSession, folder: str) -> DataFrame:
    return T.total_two_level(event_readings(spark, folder))


def history_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles learned from the one-minute totals of the history."""
    return P.fit(T.total_two_level(history_readings(spark, folder)))


def profile_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Per series and slot, the total of the latest one-minute window."""
    return P.fit(event_totals(spark, folder))


def profile_densify(spark: SparkSession, folder: str) -> DataFrame:
    """Every learned profile completed to all 24 slots."""
    return P.densify(P.fit(event_totals(spark, folder)))


def profile_update(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """History profiles upserted with the newer event totals, as a new snapshot.

    The history profile is stored as snapshot 0 and the merged profile is
    written next to it as snapshot 1; snapshot 0 is never rewritten, so its
    readers are unaffected.
    """
    out = out or session.run_folder(spark, "profile_update")
    history_profile(spark, folder).write.parquet(f"{out}/snapshot=0")
    old = spark.read.parquet(f"{out}/snapshot=0")
    merged = P.update(old, event_totals(spark, folder))
    merged.write.parquet(f"{out}/snapshot=1")
    return spark.read.parquet(f"{out}/snapshot=1")


def profile_replay(spark: SparkSession, folder: str,
                   first_day: dt.date = REPLAY_FIRST_DAY,
                   last_day: dt.date = REPLAY_LAST_DAY) -> DataFrame:
    """Profile state at the end of each day, from the history profile on."""
    return P.replay_daily(history_profile(spark, folder), event_totals(spark, folder),
                          first_day, last_day)


def profile_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per series and slot of the event totals, the latest baseline, the
    total it replaced and the change, to spot unstable profiles."""
    return P.drift(event_totals(spark, folder))


def hourly_profile_fit(spark: SparkSession, folder: str) -> DataFrame:
    """A daily profile from the history: one slot per hour of day."""
    hourly = T.total_two_level(history_readings(spark, folder), "1 hour", slot_unit="hour")
    return P.fit(hourly)


def attribute_profile_fit(spark: SparkSession, folder: str) -> DataFrame:
    """24-slot profiles per entity attribute from the history."""
    totals = T.total_by_attribute(history_readings(spark, folder))
    return P.fit(totals, series=keys.ATTRIBUTE_SERIES)


def _save_profiles(spark: SparkSession, dense: DataFrame, out: str) -> DataFrame:
    """Write the dense profile table, then export model files from it."""
    dense.write.parquet(f"{out}/profiles")
    stored = spark.read.parquet(f"{out}/profiles")
    M.write_text_files(M.to_lines(stored), f"{out}/models")
    return stored


def event_modeler(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Batch training over all stored events.

    Parses once: readings and rejects are written side by side (the rejects
    are the quarantine table), then the dense profile table is learned from
    the written readings and exported as model files.
    """
    out = out or session.run_folder(spark, "event_modeler")
    readings = ingest.write_classified(tables.read_notify_events(spark, folder), f"{out}/ingest")
    dense = P.densify(P.fit(T.total_two_level(readings)))
    return _save_profiles(spark, dense, out).select(*P.DENSE_COLUMNS)


def history_modeler(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Batch training from the exported reading history."""
    out = out or session.run_folder(spark, "history_modeler")
    history = tables.read_reading_history(spark, folder)
    H.rejects(history).write.parquet(f"{out}/rejects")
    dense = P.densify(P.fit(T.total_two_level(H.readings(history))))
    return _save_profiles(spark, dense, out).select(*P.DENSE_COLUMNS)


def model_load(spark: SparkSession, folder: str) -> DataFrame:
    """Saved profile files read into profile rows."""
    return M.load(tables.read_model_lines(spark, folder))


def model_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Model file lines that model_load refuses, with the reason."""
    return M.line_rejects(tables.read_model_lines(spark, folder))


def model_save(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """History profiles exported as one 24-line text file per series.

    The dense profile is written as Parquet (the store of record) and the
    text files are exported from it.
    """
    out = out or session.run_folder(spark, "model_save")
    dense = P.densify(history_profile(spark, folder))
    stored = _save_profiles(spark, dense, out)
    return M.to_lines(stored)


def slot_ranges(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Usual range of each series and slot over all totals of history and events.

    ``out`` keeps one summary per day, series and slot, so a later day is added
    by writing its own summary beside them.
    """
    out = out or session.run_folder(spark, "slot_ranges")
    history = T.total_two_level(history_readings(spark, folder))
    P.daily_ranges(T.prefer(event_totals(spark, folder), history)).write.partitionBy("day").parquet(out)
    return P.slot_ranges(spark.read.schema(P.DAILY_RANGES_DDL).parquet(out))


def flat_model_export(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Profiles of all stored readings as flat files named by their key, for
    programs that know a series by this text and read the clock after a minute
    has closed.

    Series that share a key share a file. ``out/models`` gets the files,
    ``out/refused`` the keys that cannot name one.
    """
    out = out or session.run_folder(spark, "flat_model_export")

    def by_key(readings: DataFrame) -> DataFrame:
        totals = T.total_two_level(readings, slot_from="end")
        named_as_fleet = (F.col("scope") == settings.SCOPE_ENTITY) & (F.col("model_key") == settings.GLOBAL_KEY)
        return totals.where(~named_as_fleet).groupBy("model_key", "slot", "window_start").agg(F.sum("total").alias("total"))

    key = ["scope", "entity_id", "entity_type"]
    totals = T.prefer(by_key(event_readings(spark, folder)), by_key(history_readings(spark, folder)), series=["model_key"])
    dense = P.densify(P.fit(totals.withColumns(dict.fromkeys(key, F.lit(None).cast("string")))))
    M.to_lines(dense).select("file_key", "line_no", "line").write.parquet(f"{out}/lines")
    lines = spark.read.parquet(f"{out}/lines")
    named = M.valid_file_name(F.col("file_key"))
    lines.where(~named).select("file_key").distinct().write.parquet(f"{out}/refused")
    M.write_flat_files(lines.where(named), f"{out}/models")
    return lines.where(named)


def model_compare(spark: SparkSession, folder: str) -> DataFrame:
    """Saved profile files against profiles learned from the history."""
    saved = model_load(spark, folder).select(*keys.SERIES, "slot", F.col("baseline").alias("saved"))
    learned = history_profile(spark, folder).select(*keys.SERIES, "slot",
                                                     F.col("baseline").alias("learned"))
    on = keys.SERIES + ["slot"]
    cond = None
    for c in on:
        term = saved[c].eqNullSafe(learned[c])
        cond = term if cond is None else cond & term
    joined = saved.join(learned, cond, "full_outer")
    key_cols = [F.coalesce(saved[c], learned[c]).alias(c) for c in on]
    return joined.select(
        *key_cols,
        saved["saved"].cast(settings.TOTAL_TYPE).alias("saved_baseline"),
        learned["learned"].cast(settings.TOTAL_TYPE).alias("learned_baseline"),
        (learned["learned"] - saved["saved"]).cast("decimal(29,6)").alias("difference"))


# -- reference SQL (DuckDB) ----------------------------------------------------

SERIES_SQL = "scope, entity_id, entity_type"
ATTRIBUTE_SERIES_SQL = "entity_id, entity_type, attr_name, attr_type"


def profile_fit_sql(totals_sql: str, series: str = SERIES_SQL) -> str:
    """Latest total per series and slot over a totals query."""
    return f"""
SELECT {series}, model_key, slot, CAST(arg_max(total, window_start) AS DECIMAL(28,6)) AS baseline,
       max(window_start) AS updated_at
FROM ({totals_sql}) GROUP BY {series}, model_key, slot
"""


def densify_sql(profile_sql: str) -> str:
    """All 24 slots of every profiled series, unseen slots 0."""
    return f"""
WITH p AS ({profile_sql}),
s AS (SELECT DISTINCT scope, entity_id, entity_type, model_key FROM p),
g AS (SELECT s.*, CAST(r.slot AS INTEGER) AS slot FROM s, range(0, 24) r(slot))
SELECT g.scope, g.entity_id, g.entity_type, g.model_key, g.slot,
       CAST(coalesce(p.baseline, 0) AS DECIMAL(28,6)) AS baseline, p.updated_at,
       p.slot IS NOT NULL AS observed
FROM g LEFT JOIN p ON g.scope = p.scope AND g.entity_id IS NOT DISTINCT FROM p.entity_id
  AND g.entity_type IS NOT DISTINCT FROM p.entity_type AND g.slot = p.slot
"""


PROFILE_FIT_SQL = profile_fit_sql(totals_plan.TOTAL_TWO_LEVEL_SQL)
PROFILE_DENSIFY_SQL = densify_sql(PROFILE_FIT_SQL)
EVENT_MODELER_SQL = PROFILE_DENSIFY_SQL
HOURLY_EVENT_MODELER_SQL = densify_sql(profile_fit_sql(totals_plan.HOURLY_TOTALS_SQL))
HISTORY_PROFILE_SQL = profile_fit_sql(totals_plan.HISTORY_TOTALS_SQL)
HISTORY_MODELER_SQL = densify_sql(HISTORY_PROFILE_SQL)
HOURLY_PROFILE_FIT_SQL = profile_fit_sql(
    totals_plan.two_level_totals_sql(totals_plan.HISTORY_READINGS_SQL, "hour"))
ATTRIBUTE_PROFILE_FIT_SQL = profile_fit_sql(
    totals_plan.TOTAL_BY_ATTRIBUTE_SQL.replace(
        totals_plan.EVENT_READINGS_SQL, totals_plan.HISTORY_READINGS_SQL),
    ATTRIBUTE_SERIES_SQL)

PROFILE_UPDATE_SQL = f"""
WITH c AS (
  SELECT scope, entity_id, entity_type, model_key, slot, baseline AS total, updated_at AS window_start,
         0 AS is_new FROM ({HISTORY_PROFILE_SQL})
  UNION ALL
  SELECT scope, entity_id, entity_type, model_key, slot, total, window_start, 1 AS is_new
  FROM ({totals_plan.TOTAL_TWO_LEVEL_SQL})
)
SELECT scope, entity_id, entity_type, model_key, slot,
       CAST(arg_max(total, (window_start, is_new)) AS DECIMAL(28,6)) AS baseline,
       max(window_start) AS updated_at
FROM c GROUP BY scope, entity_id, entity_type, model_key, slot
"""

MODEL_LINES_CHECKED_SQL = r"""
WITH l AS (
  SELECT file_path, line_no, line, regexp_replace(line, '^\s+|\s+$', '', 'g') AS t FROM model_lines
), c AS (
  SELECT *, regexp_matches(t, '^([+-]?[0-9]+)(?:\s*[=:]\s*|\s+)(.+)$') AS fmt,
         TRY_CAST(regexp_extract(t, '^([+-]?[0-9]+)(?:\s*[=:]\s*|\s+)(.+)$', 1) AS INTEGER) AS slot,
         TRY_CAST(regexp_extract(regexp_extract(t, '^([+-]?[0-9]+)(?:\s*[=:]\s*|\s+)(.+)$', 2),
              '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[fFdD]?\s*$', 1)
              AS DECIMAL(18,6)) AS val
  FROM l WHERE t <> '' AND NOT starts_with(t, '#') AND NOT starts_with(t, '!')
), f AS (
  SELECT *, CASE WHEN NOT fmt THEN 'bad_format'
                 WHEN slot IS NULL OR slot < 0 OR slot > 23 THEN 'bad_slot'
                 WHEN val IS NULL THEN 'bad_value' END AS fault FROM c
), g AS (
  SELECT *, count(*) FILTER (WHERE fault IS NULL) OVER (PARTITION BY file_path, slot) AS n_good FROM f
)
SELECT *, CASE WHEN fault IS NOT NULL THEN fault WHEN n_good > 1 THEN 'repeated_slot' END AS reason,
       regexp_extract(file_path, '([^/]*)$', 1) AS file_key FROM g
"""

MODEL_LOAD_SQL = f"""
SELECT CASE WHEN file_key = 'aggregated.model' THEN 'global' ELSE 'entity' END AS scope,
       CASE WHEN file_key = 'aggregated.model' THEN NULL
            WHEN contains(file_key, '.') THEN regexp_extract(file_key, '^(.*)\\.([^.]*)$', 1)
            ELSE file_key END AS entity_id,
       CASE WHEN file_key = 'aggregated.model' THEN NULL
            WHEN contains(file_key, '.') THEN regexp_extract(file_key, '^(.*)\\.([^.]*)$', 2) END AS entity_type,
       file_key AS model_key, slot, CAST(val AS DECIMAL(28,6)) AS baseline
FROM ({MODEL_LINES_CHECKED_SQL}) WHERE reason IS NULL
"""

MODEL_LINE_REJECTS_SQL = f"""
SELECT file_path, line_no, line, reason FROM ({MODEL_LINES_CHECKED_SQL}) WHERE reason IS NOT NULL
"""

MODEL_SAVE_SQL = f"""
SELECT scope, entity_id, entity_type, model_key AS file_key, slot + 1 AS line_no,
       CAST(slot AS VARCHAR) || '=' || CASE WHEN observed THEN
         regexp_replace(regexp_replace(CAST(baseline AS VARCHAR), '(\\.[0-9]*?)0+$', '\\1'), '\\.$', '.0')
       ELSE '0' END AS line
FROM ({HISTORY_MODELER_SQL})
"""

MODEL_COMPARE_SQL = f"""
WITH s AS ({MODEL_LOAD_SQL}), l AS ({HISTORY_PROFILE_SQL})
SELECT coalesce(s.scope, l.scope) AS scope, coalesce(s.entity_id, l.entity_id) AS entity_id,
       coalesce(s.entity_type, l.entity_type) AS entity_type, coalesce(s.slot, l.slot) AS slot,
       s.baseline AS saved_baseline, l.baseline AS learned_baseline,
       CAST(l.baseline - s.baseline AS DECIMAL(29,6)) AS difference
FROM s FULL OUTER JOIN l ON s.scope = l.scope AND s.entity_id IS NOT DISTINCT FROM l.entity_id
  AND s.entity_type IS NOT DISTINCT FROM l.entity_type AND s.slot = l.slot
"""

PROFILE_REPLAY_SQL = f"""
WITH days AS (
  SELECT CAST(d AS DATE) AS as_of
  FROM range(DATE '{REPLAY_FIRST_DAY}', DATE '{REPLAY_LAST_DAY}' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
), c AS (
  SELECT scope, entity_id, entity_type, slot, baseline AS total, updated_at AS ws, 0 AS is_new,
         DATE '{REPLAY_FIRST_DAY}' AS day
  FROM ({HISTORY_PROFILE_SQL})
  UNION ALL
  SELECT scope, entity_id, entity_type, slot, total, window_start, 1, CAST(window_start AS DATE)
  FROM ({totals_plan.TOTAL_TWO_LEVEL_SQL})
  WHERE CAST(window_start AS DATE) BETWEEN DATE '{REPLAY_FIRST_DAY}' AND DATE '{REPLAY_LAST_DAY}'
)
SELECT d.as_of, c.scope, c.entity_id, c.entity_type, c.slot,
       CAST(arg_max(c.total, (c.ws, c.is_new)) AS DECIMAL(28,6)) AS baseline, max(c.ws) AS updated_at
FROM days d JOIN c ON c.day <= d.as_of
GROUP BY d.as_of, c.scope, c.entity_id, c.entity_type, c.slot
"""

PROFILE_DRIFT_SQL = f"""
WITH t AS ({totals_plan.TOTAL_TWO_LEVEL_SQL}),
r AS (
  SELECT *, row_number() OVER (PARTITION BY scope, entity_id, entity_type, slot
                               ORDER BY window_start DESC) AS rn
  FROM t
)
SELECT a.scope, a.entity_id, a.entity_type, a.model_key, a.slot,
       CAST(a.total AS DECIMAL(28,6)) AS baseline, a.window_start AS updated_at,
       CAST(b.total AS DECIMAL(28,6)) AS previous, b.window_start AS previous_at,
       CAST(a.total - b.total AS DECIMAL(29,6)) AS change
FROM r a LEFT JOIN r b ON b.rn = 2 AND a.scope = b.scope
  AND a.entity_id IS NOT DISTINCT FROM b.entity_id
  AND a.entity_type IS NOT DISTINCT FROM b.entity_type AND a.slot = b.slot
WHERE a.rn = 1
"""

ALL_TOTALS_SQL = f"""
SELECT scope, entity_id, entity_type, model_key, slot, window_start, arg_max(total, live) AS total
FROM (SELECT *, 1 AS live FROM ({totals_plan.TOTAL_TWO_LEVEL_SQL})
      UNION ALL SELECT *, 0 FROM ({totals_plan.HISTORY_TOTALS_SQL}))
GROUP BY ALL
"""

SLOT_RANGES_SQL = f"""
SELECT scope, entity_id, entity_type, model_key, slot, count(*) AS n_totals,
       quantile_disc(CAST(total AS DOUBLE), 0.05) AS low, quantile_disc(CAST(total AS DOUBLE), 0.5) AS middle,
       quantile_disc(CAST(total AS DOUBLE), 0.95) AS high
FROM ({ALL_TOTALS_SQL}) GROUP BY ALL
"""

FLAT_MODEL_EXPORT_SQL = f"""
WITH r AS (
  SELECT entity_id, entity_type, ts, value, 1 AS live FROM ({totals_plan.EVENT_READINGS_SQL})
  UNION ALL
  SELECT entity_id, entity_type, ts, value, 0 FROM ({totals_plan.HISTORY_READINGS_SQL})
), k AS (
  SELECT coalesce(entity_id, 'null') || '.' || coalesce(entity_type, 'null') AS file_key, * FROM r WHERE ts IS NOT NULL
), t AS (
  SELECT file_key, date_trunc('minute', ts) + INTERVAL 1 MINUTE AS closed, live, sum(value) AS total
  FROM (SELECT * FROM k WHERE file_key <> 'aggregated.model'
        UNION ALL SELECT * REPLACE ('aggregated.model' AS file_key) FROM k)
  GROUP BY ALL
), p AS (
  SELECT file_key, minute(closed) % 24 AS slot, CAST(arg_max(total, (closed, live)) AS DECIMAL(28,6)) AS baseline
  FROM t GROUP BY ALL
), s AS (
  SELECT file_key, unnest(range(24)) AS slot FROM (SELECT DISTINCT file_key FROM p)
  WHERE NOT contains(file_key, '/') AND file_key NOT IN ('', '.', '..') AND octet_length(encode(file_key)) <= 255
)
SELECT file_key, CAST(slot + 1 AS INTEGER) AS line_no,
       slot || '=' || CASE WHEN baseline IS NULL THEN '0' ELSE
         regexp_replace(regexp_replace(CAST(baseline AS VARCHAR), '(\\.[0-9]*?)0+$', '\\1'), '\\.$', '.0') END AS line
FROM s LEFT JOIN p USING (file_key, slot)
"""

"""Jobs over the exported reading history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kilowatch import session
from kilowatch.operators import history as H
from kilowatch.plans import totals as totals_plan
from kilowatch.sources import tables


def history_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Exported attribute rows as exact decimal readings."""
    return H.readings(tables.read_reading_history(spark, folder)).select(*H.HISTORY_READING_COLUMNS)


def history_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Exported attribute rows that give no reading, with the reason."""
    return H.rejects(tables.read_reading_history(spark, folder))


def history_export(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """History rows rebuilt as notification payloads, written one per line."""
    out = out or session.run_folder(spark, "history_export")
    H.to_notifications(tables.read_reading_history(spark, folder)).write.parquet(
        f"{out}/table")
    written = spark.read.parquet(f"{out}/table")
    written.select("payload").write.text(f"{out}/text")
    return written


# -- reference SQL (DuckDB) ----------------------------------------------------

HISTORY_READINGS_SQL = totals_plan.HISTORY_READINGS_SQL

HISTORY_REJECTS_SQL = f"""
SELECT recv_ts AT TIME ZONE 'UTC' AS recv_ts, entity_id, entity_type, attr_name, attr_value,
       CASE WHEN attr_value IS NULL THEN 'missing_value' ELSE 'invalid_number' END AS reason
FROM reading_history
WHERE TRY_CAST(regexp_extract(attr_value, '{totals_plan.NUMBER_RE}', 1) AS DECIMAL(18,6)) IS NULL
"""

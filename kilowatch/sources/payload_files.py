"""Notification payloads as JSON-lines text files, as a batch or stream source.

Each line is one record ``{"event_id": .., "ts": .., "notification": {..}}``.
Lines are read as text and parsed with a declared schema (never inferred), so
the same reader serves ``spark.read`` and ``spark.readStream``; a line that is
not exactly one well-formed record, also a blank one, becomes a
'malformed_json' reject instead of failing the read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowatch import settings
from kilowatch.functions import json_text
from kilowatch.operators import notifications as N

TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

RECORD_FIELDS = f"event_id: bigint, ts: timestamp, notification: struct<{json_text.NOTIFICATION_FIELDS}>"

READ_OPTIONS = dict(json_text.JSON_OPTIONS, timestampFormat=TS_FORMAT)


def payload_lines(payloads: DataFrame) -> DataFrame:
    """(event_id, ts, payload) -> one JSON-lines record per row (``value``).

    ``payload`` must be JSON object text; it is embedded as is, except that
    line breaks become spaces (valid JSON has them only as white space
    between tokens), so every record stays on one line.
    """
    ts_text = json_text.json_string(F.date_format("ts", TS_FORMAT))
    line = F.concat(F.lit('{"event_id":'), F.coalesce(F.col("event_id").cast("string"), F.lit("null")),
                    F.lit(',"ts":'), F.coalesce(ts_text, F.lit("null")),
                    F.lit(',"notification":'), F.regexp_replace("payload", "[\r\n]", " "),
                    F.lit("}"))
    return payloads.select(line.alias("value"))


def write_payload_lines(payloads: DataFrame, path: str) -> None:
    """Write (event_id, ts, payload) rows as JSON-lines text files."""
    payload_lines(payloads).write.text(path)


def _as_parsed(lines: DataFrame) -> DataFrame:
    """Lines (``value``) -> event_id, ts, status, n; all but the status are null
    for a line that is not one well-formed record."""
    text = lines.select(json_text.quote_long_numbers(F.col("value")).alias("value"))
    parsed = N.parse_text(text, "value", RECORD_FIELDS, "$.notification", READ_OPTIONS)
    record = F.col("_object")
    status = F.when(record["notification"].isNotNull(), F.col("status")).otherwise(F.lit(settings.MALFORMED_JSON))
    return parsed.select(record["event_id"].alias("event_id"), record["ts"].alias("ts"),
                         status.alias("status"), record["notification"].alias("n"))


def read_payload_lines(spark: SparkSession, path: str) -> DataFrame:
    """Parsed notifications of JSON-lines files (batch): event_id, ts, status, n."""
    return _as_parsed(spark.read.text(path))


def stream_payload_lines(spark: SparkSession, path: str) -> DataFrame:
    """Parsed notifications of JSON-lines files arriving in ``path`` (stream)."""
    return _as_parsed(spark.readStream.text(path))


def readings_from_parsed(parsed: DataFrame) -> DataFrame:
    """Readings of parsed notifications (columns of numeric readings)."""
    return N.readings_from_parsed(parsed)


def rejects_from_parsed(parsed: DataFrame) -> DataFrame:
    """Unreadable lines as 'malformed_json' rejects (event_id, ts, reason)."""
    return (parsed.where(F.col("status") != N.OK)
            .select("event_id", "ts", F.lit(None).cast("int").alias("entity_pos"),
                    F.lit(None).cast("int").alias("attr_pos"), F.col("status").alias("reason")))


def ingest_payload_files(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Read JSON-lines payload files (batch) into a readings table, with every
    fault in a quarantine table beside it; returns the readings.

    Lines are parsed once: one write, partitioned by ``outcome``, produces
    ``out/outcome=reading`` and ``out/outcome=reject``.
    """
    N.classify_parsed(read_payload_lines(spark, path)).write.partitionBy("outcome").parquet(out)
    return N.read_classified(spark, out)


def run_payload_stream(spark: SparkSession, path: str, out: str, checkpoint: str,
                       trigger: dict | None = None):
    """Stream JSON-lines payload files arriving in ``path`` into readings and
    quarantine rows (``outcome`` 'reading' or 'reject') in the file sink
    ``out``, exactly once per line."""
    trigger = trigger or {"availableNow": True}
    query = (N.classify_parsed(stream_payload_lines(spark, path))
             .writeStream.format("parquet").outputMode("append").partitionBy("outcome")
             .option("path", out).option("checkpointLocation", checkpoint)
             .trigger(**trigger).start())
    if trigger.get("availableNow") or trigger.get("once"):
        query.awaitTermination()
    return query

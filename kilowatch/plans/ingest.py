"""Ingestion jobs over stored transport events (``notify_events``).

Each function takes a session and the folder holding the tables and returns
a DataFrame; jobs that must also persist something (readings, quarantine,
exported payloads) write under the session's shared checkpoint folder and
return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kilowatch import session, settings
from kilowatch.functions import json_text, keys
from kilowatch.operators import export
from kilowatch.operators import notifications as N
from kilowatch.operators import totals as T
from kilowatch.plans import totals as totals_plan
from kilowatch.sources import tables


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_notify_events(spark, folder)


def envelope_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Each transport event's notification text, headers discarded."""
    return N.decode_envelope(_events(spark, folder))


def notification_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Each payload's envelope, or 'malformed_json'."""
    return N.notification_summary(N.parse_payloads(N.decode_envelope(_events(spark, folder))))


def entity_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """One row per context element of every well-formed notification."""
    parsed = N.parse_payloads(N.decode_envelope(_events(spark, folder)))
    return N.explode_entities(parsed).drop("attributes")


def _exact_entities(spark: SparkSession, folder: str) -> DataFrame:
    parsed = N.parse_payloads(N.decode_envelope(_events(spark, folder)), exact_values=True)
    return N.explode_entities(parsed, exact_values=True)


def attribute_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """One row per attribute, repeated names kept, value rendered as written."""
    t = N.attribute_texts(_events(spark, folder))
    return t.select("event_id", "ts", "entity_pos", "attr_pos", "entity_id", "entity_type",
                    "attr_name", "attr_type", "value_text",
                    F.col("raw_value").isNotNull().alias("has_value"))


def attribute_values(spark: SparkSession, folder: str) -> DataFrame:
    """Every attribute value as text, bare and quoted, whatever its JSON kind."""
    t = N.attribute_texts(_events(spark, folder))
    return t.select("event_id", "entity_pos", "attr_pos", "attr_name", "value_text",
                    N.quoted_value(F.col("value_text"), F.col("value_kind")).alias("value_quoted"))


def attribute_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Each attribute's metadata list as compact JSON array text."""
    t = N.attribute_texts(_events(spark, folder))
    return t.select("event_id", "entity_pos", "attr_pos",
                    N.metadata_json(F.col("metadatas")).alias("metadata_json"),
                    N.metadata_count(F.col("metadatas")).cast("int").alias("n_metadata"))


def attribute_filter(spark: SparkSession, folder: str, name: str = "oven") -> DataFrame:
    """Each context element with only its first attribute named ``name``."""
    ents = _exact_entities(spark, folder).where(F.col("attributes").isNotNull())
    kept = N.first_attribute(ents, name)
    first = F.try_element_at("attributes", F.lit(1))
    return kept.select("event_id", "entity_pos", "entity_id", "entity_type", "attr_pos",
                       json_text.unmark_value(first["value"]).alias("value_text"),
                       F.size("attributes").cast("int").alias("n_kept"))


def numeric_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Every numeric attribute as an exact decimal reading."""
    return N.readings_from_events(_events(spark, folder))


def reading_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every fault that keeps a payload, entity or attribute from a reading."""
    return N.rejects_from_events(_events(spark, folder))


def write_classified(events: DataFrame, path: str) -> DataFrame:
    """Parse once and write readings and rejects side by side; returns the
    readings.

    One job writes ``path`` partitioned by ``outcome``: ``outcome=reading`` is
    the readings table and ``outcome=reject`` the quarantine table.
    """
    N.classify_events(events).write.partitionBy("outcome").parquet(path)
    return N.read_classified(events.sparkSession, path)


def notification_ingest(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Transport events -> readings table, every fault quarantined beside it."""
    out = out or session.run_folder(spark, "notification_ingest")
    return write_classified(_events(spark, folder), out)


def reject_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Ingestion faults per UTC day and reason."""
    rej = N.rejects_from_events(_events(spark, folder))
    return (rej.groupBy(T.utc_date(F.col("ts")).alias("day"), "reason")
            .agg(F.count(F.lit(1)).alias("n_rejects"),
                 F.countDistinct("event_id").alias("n_events")))


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Redelivered transport events per UTC day, as a broker health report.

    A redelivery repeats an event's row exactly, id included.  Rows are first
    counted per event id (a partial aggregation keyed by id), then per day:
    events, deliveries, events delivered more than once and extra copies.
    Events without a time form the group with a null day.
    """
    per_event = (_events(spark, folder)
                 .groupBy("event_id", T.utc_date(F.col("ts")).alias("day"))
                 .agg(F.count(F.lit(1)).alias("copies")))
    return (per_event.groupBy("day")
            .agg(F.count(F.lit(1)).alias("n_events"),
                 F.sum("copies").alias("n_deliveries"),
                 F.count(F.when(F.col("copies") > 1, True)).alias("n_redelivered"),
                 (F.sum("copies") - F.count(F.lit(1))).alias("n_extra_copies")))


def home_fault_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Entity and attribute faults per UTC day, home and reason.

    Tells which homes send values that cannot be read (text, NaN, absurd
    magnitudes) or elements without attributes; malformed payloads carry no
    home and are counted by reject_counts instead.  n_attributes counts the
    distinct attribute names involved.
    """
    rejects = (N.classify_events(_events(spark, folder))
               .where((F.col("outcome") == "reject") & F.col("entity_pos").isNotNull()))
    return (rejects.groupBy(T.utc_date(F.col("ts")).alias("day"), "entity_id", "entity_type", "reason")
            .agg(F.count(F.lit(1)).alias("n_faults"),
                 F.countDistinct("attr_name").alias("n_attributes")))


def stage_preview(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The first ``n`` readings by time, event and position (a top-k)."""
    r = N.readings_from_events(_events(spark, folder))
    return (r.orderBy(F.col("ts").asc_nulls_last(), "event_id", "entity_pos", "attr_pos")
            .limit(n)
            .select("event_id", "ts", "entity_pos", "attr_pos", "entity_id", "entity_type",
                    "attr_name", "value"))


def stage_trace(spark: SparkSession, folder: str, n: int = 10, out: str | None = None) -> DataFrame:
    """The first ``n`` rows of each processing stage for every one-minute batch.

    The readings are kept in ``out/readings``, so that payloads are parsed once
    for all stages."""
    out = out or session.run_folder(spark, "stage_trace")
    events = _events(spark, folder)
    N.readings_from_events(events).write.parquet(f"{out}/readings")
    return trace_stages(events, n, spark.read.parquet(f"{out}/readings"))


def trace_stages(events: DataFrame, n: int = 10, readings: DataFrame | None = None) -> DataFrame:
    """The first ``n`` rows of each processing stage for every minute of the events.

    Each stage keeps its top rows per batch within each task before the
    shuffle, so a long table sends no more than a trace of itself. Several stages
    use the ``readings`` of the events; unless they are given as stored or cached
    rows, each of these stages parses the payloads.
    """
    readings = N.readings_from_events(events) if readings is None else readings
    minute = F.window("ts", settings.WINDOW)["start"].alias("window_start")

    def first_rows(stage: str, rows: DataFrame, order: list[str]) -> DataFrame:
        place = F.row_number().over(Window.partitionBy("window_start").orderBy(*order))
        return (rows.withColumn("place", place).where(F.col("place") <= n)
                .select("window_start", F.lit(stage).alias("stage"), (F.col("place") - 1).alias("pos"),
                        "item", F.col("value").cast(settings.TOTAL_TYPE).alias("value")))

    payloads = (N.decode_envelope(events).where("ts is not null")
                .select(minute, "event_id", F.col("payload").alias("item"), F.lit(None).alias("value")))
    in_order = ["event_id", "entity_pos", "attr_pos"]
    timed = readings.where("ts is not null")
    labels = timed.select(minute, *in_order, keys.series_label(*keys.ATTRIBUTE_SERIES).alias("item"), "value")
    pairs = timed.select(minute, *in_order, keys.entity_key().alias("item"), "value")
    fleet = T.total_global(readings).select("window_start", F.lit("aggregated,model,,").alias("item"),
                                            F.col("total").alias("value"))
    entities = T.total_by_entity(readings).select("window_start", F.col("model_key").alias("item"),
                                                  F.col("total").alias("value"))
    return (first_rows("payloads", payloads, ["event_id"])
            .unionByName(first_rows("readings", labels, in_order))
            .unionByName(first_rows("global_total", fleet, ["item"]))
            .unionByName(first_rows("pairs", pairs, in_order))
            .unionByName(first_rows("entity_totals", entities, ["item", "value"])))


def series_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading series with its entity key, attribute key and label."""
    r = N.readings_from_events(_events(spark, folder))
    return (r.groupBy(*keys.ATTRIBUTE_SERIES).agg(F.count(F.lit(1)).alias("n_readings"))
            .select(*keys.ATTRIBUTE_SERIES, keys.entity_key().alias("entity_key"),
                    keys.attribute_key().alias("attribute_key"),
                    keys.series_label(*keys.ATTRIBUTE_SERIES).alias("label"), "n_readings"))


def notification_export(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Well-formed notifications written back as JSON text, one per line."""
    parsed = N.parse_payloads(N.decode_envelope(_events(spark, folder)), exact_values=True)
    payloads = export.render_notifications(parsed)
    out = out or session.run_folder(spark, "notification_export")
    payloads.write.parquet(f"{out}/table")
    written = spark.read.parquet(f"{out}/table")
    written.select("payload").write.text(f"{out}/text")
    return written


# -- reference SQL (DuckDB) ----------------------------------------------------

ENVELOPE_DECODE_SQL = """
SELECT event_id, ts AT TIME ZONE 'UTC' AS ts, try(decode(body)) AS payload,
       try(decode(body)) IS NOT NULL AS valid_utf8, CAST(octet_length(body) AS INTEGER) AS n_bytes
FROM notify_events
"""

NUMERIC_READINGS_SQL = totals_plan.EVENT_READINGS_SQL

SERIES_KEYS_SQL = f"""
SELECT entity_id, entity_type, attr_name, attr_type,
       coalesce(entity_id, 'null') || '.' || coalesce(entity_type, 'null') AS entity_key,
       coalesce(entity_id, 'null') || '.' || coalesce(entity_type, 'null') || '.'
         || coalesce(attr_name, 'null') || ',.' || coalesce(attr_type, 'null') AS attribute_key,
       coalesce(entity_id, 'null') || ',' || coalesce(entity_type, 'null') || ','
         || coalesce(attr_name, 'null') || ',' || coalesce(attr_type, 'null') AS label,
       count(*) AS n_readings
FROM ({totals_plan.EVENT_READINGS_SQL}) GROUP BY entity_id, entity_type, attr_name, attr_type
"""

DUPLICATE_DELIVERIES_SQL = """
WITH e AS (
  SELECT event_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS copies
  FROM notify_events GROUP BY event_id, CAST(ts AT TIME ZONE 'UTC' AS DATE)
)
SELECT day, count(*) AS n_events, CAST(sum(copies) AS BIGINT) AS n_deliveries,
       count(*) FILTER (WHERE copies > 1) AS n_redelivered,
       CAST(sum(copies) - count(*) AS BIGINT) AS n_extra_copies
FROM e GROUP BY day
"""

STAGE_PREVIEW_SQL = f"""
SELECT event_id, ts, entity_pos, attr_pos, entity_id, entity_type, attr_name, value
FROM ({totals_plan.EVENT_READINGS_SQL})
ORDER BY ts ASC NULLS LAST, event_id, entity_pos, attr_pos LIMIT 10
"""

STAGE_TRACE_SQL = f"""
WITH p AS (
  SELECT date_trunc('minute', ts AT TIME ZONE 'UTC') AS w, event_id, try(decode(body)) AS item
  FROM notify_events WHERE ts IS NOT NULL
), r AS (
  SELECT date_trunc('minute', ts) AS w, event_id, entity_pos, attr_pos, value,
         coalesce(entity_id, 'null') || '.' || coalesce(entity_type, 'null') AS pair,
         coalesce(entity_id, 'null') || ',' || coalesce(entity_type, 'null') || ','
           || coalesce(attr_name, 'null') || ',' || coalesce(attr_type, 'null') AS label
  FROM ({totals_plan.EVENT_READINGS_SQL}) WHERE ts IS NOT NULL
), s AS (
  SELECT w, 'payloads' AS stage, row_number() OVER (PARTITION BY w ORDER BY event_id) AS n, item, NULL AS value FROM p
  UNION ALL SELECT w, 'readings', row_number() OVER (PARTITION BY w ORDER BY event_id, entity_pos, attr_pos), label, value
  FROM r
  UNION ALL SELECT w, 'pairs', row_number() OVER (PARTITION BY w ORDER BY event_id, entity_pos, attr_pos), pair, value
  FROM r
  UNION ALL SELECT window_start, 'global_total', 1, 'aggregated,model,,', total FROM ({totals_plan.TOTAL_GLOBAL_SQL})
  UNION ALL SELECT window_start, 'entity_totals',
                   row_number() OVER (PARTITION BY window_start ORDER BY model_key, total), model_key, total
  FROM ({totals_plan.TOTAL_BY_ENTITY_SQL})
)
SELECT w AS window_start, stage, CAST(n - 1 AS INTEGER) AS pos, item, CAST(value AS DECIMAL(28,6)) AS value
FROM s WHERE n <= 10
"""

_PAYLOADS_SQL = """
WITH p AS (SELECT event_id, ts, try(decode(body)) AS payload FROM notify_events)
SELECT *, CASE WHEN payload IS NOT NULL AND json_valid(payload)
               THEN json_type(payload) = 'OBJECT' ELSE false END AS ok
FROM p
"""

NOTIFICATION_PARSE_SQL = f"""
SELECT event_id, ts AT TIME ZONE 'UTC' AS ts,
       CASE WHEN ok THEN 'ok' ELSE 'malformed_json' END AS status,
       CASE WHEN ok THEN json_extract_string(payload, '$.subscriptionId') END AS subscription_id,
       CASE WHEN ok THEN json_extract_string(payload, '$.originator') END AS originator,
       CASE WHEN ok THEN CAST(coalesce(json_array_length(payload, '$.contextResponses'), 0) AS INTEGER)
       END AS n_responses
FROM ({_PAYLOADS_SQL})
"""

_ELEMENTS_SQL = f"""
WITH good AS (SELECT event_id, ts, payload::JSON AS j FROM ({_PAYLOADS_SQL}) WHERE ok)
SELECT event_id, ts, j,
       unnest(json_extract(j, '$.contextResponses[*]')) AS r,
       generate_subscripts(json_extract(j, '$.contextResponses[*]'), 1) - 1 AS entity_pos
FROM good
"""

ENTITY_FLATTEN_SQL = f"""
SELECT event_id, ts AT TIME ZONE 'UTC' AS ts,
       json_extract_string(j, '$.subscriptionId') AS subscription_id,
       json_extract_string(j, '$.originator') AS originator,
       CAST(entity_pos AS INTEGER) AS entity_pos,
       json_extract_string(r, '$.contextElement.id') AS entity_id,
       json_extract_string(r, '$.contextElement.type') AS entity_type,
       json_extract_string(r, '$.contextElement.isPattern') AS is_pattern,
       json_extract_string(r, '$.statusCode.code') AS status_code,
       json_extract_string(r, '$.statusCode.reasonPhrase') AS reason_phrase,
       CASE WHEN json_type(r, '$.contextElement.attributes') = 'ARRAY'
            THEN CAST(json_array_length(r, '$.contextElement.attributes') AS INTEGER) END AS n_attributes
FROM ({_ELEMENTS_SQL})
"""

READING_REJECTS_SQL = f"""
WITH e AS ({_ELEMENTS_SQL}),
a AS (
  SELECT event_id, ts, entity_pos,
         unnest(json_extract(r, '$.contextElement.attributes[*]')) AS attr,
         generate_subscripts(json_extract(r, '$.contextElement.attributes[*]'), 1) - 1 AS attr_pos
  FROM e
)
SELECT event_id, ts AT TIME ZONE 'UTC' AS ts, CAST(NULL AS INTEGER) AS entity_pos,
       CAST(NULL AS INTEGER) AS attr_pos, 'malformed_json' AS reason
FROM ({_PAYLOADS_SQL}) WHERE NOT ok
UNION ALL
SELECT event_id, ts AT TIME ZONE 'UTC', CAST(entity_pos AS INTEGER), CAST(NULL AS INTEGER),
       'missing_attributes'
FROM e WHERE coalesce(json_type(r, '$.contextElement.attributes'), 'NULL') = 'NULL'
UNION ALL
SELECT event_id, ts AT TIME ZONE 'UTC', CAST(entity_pos AS INTEGER), CAST(attr_pos AS INTEGER),
       CASE WHEN coalesce(json_type(attr, '$.value'), 'NULL') = 'NULL' THEN 'missing_value'
            ELSE 'invalid_number' END
FROM a
WHERE TRY_CAST(regexp_extract(json_extract_string(attr, '$.value'), '{totals_plan.NUMBER_RE}', 1)
               AS DECIMAL(18,6)) IS NULL
"""

REJECT_COUNTS_SQL = f"""
SELECT CAST(ts AS DATE) AS day, reason, count(*) AS n_rejects, count(DISTINCT event_id) AS n_events
FROM ({READING_REJECTS_SQL}) GROUP BY CAST(ts AS DATE), reason
"""

HOME_FAULT_COUNTS_SQL = f"""
WITH e AS ({_ELEMENTS_SQL}),
a AS (
  SELECT ts, r, unnest(json_extract(r, '$.contextElement.attributes[*]')) AS attr FROM e
),
faults AS (
  SELECT ts, r, 'missing_attributes' AS reason, CAST(NULL AS VARCHAR) AS attr_name
  FROM e WHERE coalesce(json_type(r, '$.contextElement.attributes'), 'NULL') = 'NULL'
  UNION ALL
  SELECT ts, r,
         CASE WHEN coalesce(json_type(attr, '$.value'), 'NULL') = 'NULL' THEN 'missing_value'
              ELSE 'invalid_number' END,
         json_extract_string(attr, '$.name')
  FROM a
  WHERE TRY_CAST(regexp_extract(json_extract_string(attr, '$.value'), '{totals_plan.NUMBER_RE}', 1)
                 AS DECIMAL(18,6)) IS NULL
)
SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day,
       json_extract_string(r, '$.contextElement.id') AS entity_id,
       json_extract_string(r, '$.contextElement.type') AS entity_type,
       reason, count(*) AS n_faults, count(DISTINCT attr_name) AS n_attributes
FROM faults GROUP BY ALL
"""

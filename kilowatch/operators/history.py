"""The exported reading history: flat attribute rows of an older collector.

Rows become readings by the same number rule as live notifications; rows
whose value is not a number go to a quarantine table with a reason.  The
history can also be turned back into notifications, one per received
entity, so that it can be replayed through the live ingestion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilowatch import settings
from kilowatch.functions import json_text, numbers
from kilowatch.operators import export

HISTORY_READING_COLUMNS = ["ts", "service_path", "entity_id", "entity_type", "attr_name",
                           "attr_type", "value"]


def readings(history: DataFrame) -> DataFrame:
    """Rows whose ``attr_value`` is a number, as exact decimal readings.

    The value is produced by a one-row ``inline`` generator, so the filter on
    it stays above the generator: filtering a projected value directly would
    be pushed below the projection and run the number rule twice per row.
    """
    value = F.struct(numbers.to_decimal(F.col("attr_value")).alias("value"))
    return (history.select(F.col("recv_ts").alias("ts"), "service_path", "entity_id", "entity_type",
                           "attr_name", "attr_type", F.inline(F.array(value)))
            .where(F.col("value").isNotNull()))


def rejects(history: DataFrame) -> DataFrame:
    """Rows that give no reading: 'missing_value' for a null value, else
    'invalid_number'."""
    value = numbers.to_decimal(F.col("attr_value"))
    reason = F.when(F.col("attr_value").isNull(), F.lit(settings.MISSING_VALUE)).otherwise(
        F.lit(settings.INVALID_NUMBER))
    return (history.where(value.isNull())
            .select("recv_ts", "entity_id", "entity_type", "attr_name", "attr_value",
                    reason.alias("reason")))


def to_notifications(history: DataFrame) -> DataFrame:
    """One notification payload per received entity.

    Rows sharing (recv_ts, service_path, entity_id, entity_type) came from
    one notification; each row becomes an attribute (repeated rows included)
    whose value is the text as a JSON string.  Metadata is parsed from
    ``attr_md`` and written back as a JSON array, values keeping their JSON
    kind and spelling (an empty array when ``attr_md`` is not an array of
    objects).

    Identical rows are counted first (an aggregation with a map-side step),
    so a row delivered very many times travels once with its count and is
    repeated only when the payload text is assembled.  Columns: recv_ts,
    service_path, entity_id, entity_type, n_attributes, payload.
    """
    group = ["recv_ts", "service_path", "entity_id", "entity_type"]
    copies = (history.groupBy(*group, "attr_name", "attr_type", "attr_value", "attr_md")
              .agg(F.count(F.lit(1)).alias("copies")))
    parsed_md = F.from_json(json_text.mark_scalars(F.col("attr_md")), json_text.METADATA_DDL)
    is_array = F.json_array_length("attr_md").isNotNull() & parsed_md.isNotNull()
    metadatas = F.when(is_array, export.metadata_list(parsed_md)).otherwise(F.lit("[]"))

    def js(c):
        return F.coalesce(json_text.json_string(F.col(c)), F.lit("null"))

    attribute = F.concat(
        F.lit('{"name":'), js("attr_name"), F.lit(',"type":'), js("attr_type"),
        F.lit(',"value":'), js("attr_value"),
        F.lit(',"metadatas":'), metadatas, F.lit("}"))
    grouped = (copies.groupBy(*group)
               .agg(F.collect_list(F.struct(attribute.alias("text"), "copies")).alias("attrs"),
                    F.sum("copies").alias("n")))
    texts = F.transform("attrs", lambda a: F.array_join(
        F.array_repeat(a["text"], a["copies"].cast("int")), ","))
    payload = F.concat(
        F.lit('{"contextResponses":[{"contextElement":{"id":'), js("entity_id"),
        F.lit(',"type":'), js("entity_type"),
        F.lit(',"isPattern":"false","attributes":['), F.array_join(texts, ","),
        F.lit(']},"statusCode":{"code":"200","reasonPhrase":"OK"}}]}'))
    return grouped.select(*group, F.col("n").cast("int").alias("n_attributes"),
                          payload.alias("payload"))

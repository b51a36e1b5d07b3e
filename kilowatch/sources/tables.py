"""Declared schemas and readers for the stored tables.

Every table is read with an explicit schema, never inferred, so that a job
plans the same way on any amount of data and streams can be started over an
empty folder.  Readers select only declared columns, which lets the Parquet
scan prune everything else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Transport events as received from the broker: the notification travels as a
# UTF-8 JSON body; headers are transport metadata.
NOTIFY_EVENTS_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("headers", T.MapType(T.StringType(), T.StringType())),
    T.StructField("body", T.BinaryType()),
])

# Flat attribute rows exported by an older collector.
READING_HISTORY_SCHEMA = T.StructType([
    T.StructField("recv_ts", T.TimestampType()),
    T.StructField("service_path", T.StringType()),
    T.StructField("entity_id", T.StringType()),
    T.StructField("entity_type", T.StringType()),
    T.StructField("attr_name", T.StringType()),
    T.StructField("attr_type", T.StringType()),
    T.StructField("attr_value", T.StringType()),
    T.StructField("attr_md", T.StringType()),
])

# One row per line of a saved profile text file.
MODEL_LINES_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

SCHEMAS = {
    "notify_events": NOTIFY_EVENTS_SCHEMA,
    "reading_history": READING_HISTORY_SCHEMA,
    "model_lines": MODEL_LINES_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a stored table with its declared schema."""
    schema = SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(folder, name)).select(*schema.names)


def read_notify_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "notify_events")


def read_reading_history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "reading_history")


def read_model_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "model_lines")


def stream_table(spark: SparkSession, folder: str, name: str, glob: str = "*.parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the Parquet files arriving in ``folder`` as a stream of table ``name``.

    ``glob`` selects the files of the table when the folder holds others too
    (for a folder of stored tables: ``"<name>*.parquet"``).
    """
    schema = SCHEMAS[name]
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder).select(*schema.names)

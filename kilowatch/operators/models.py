"""Profile text files ("model files"): import and export.

A model file holds one profile as ``slot=value`` lines and is named after
its series key (``<entity id>.<entity type>``, or ``aggregated.model`` for
the fleet).  Import works on a table of lines (``file_path``, ``line_no``,
``line``), read from a folder of such files or from an export.  Export writes
one file per series through Spark's partitioned writer, whose escaped folder
names keep any key inside the target folder.  Parquet stays the store
of record; the text form is lossy (6 decimals, null parts written ``null``).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kilowatch import settings
from kilowatch.functions import keys, numbers

# slot, then '=' or ':' with optional blanks around, or blanks alone, then value
LINE_PATTERN = r"^([+-]?[0-9]+)(?:\s*[=:]\s*|\s+)(.+)$"
KEY_PATTERN = r"^(.*)\.([^.]*)$"

BAD_FORMAT = "bad_format"
BAD_SLOT = "bad_slot"
BAD_VALUE = "bad_value"
REPEATED_SLOT = "repeated_slot"

LOADED_COLUMNS = ["scope", "entity_id", "entity_type", "model_key", "slot", "baseline"]


def _known_series(lines: DataFrame) -> list[str]:
    """The series columns, if the lines say which series they belong to."""
    return keys.SERIES if set(keys.SERIES) <= set(lines.columns) else []


def _checked_lines(lines: DataFrame, num_slots: int, parse_value=None) -> DataFrame:
    """Counting lines with their parsed slot and value and their first fault.

    A line counts when, trimmed, it is not empty and starts with neither
    ``#`` nor ``!``.  ``fault`` is null for a line that is well formed with a
    slot in range and a numeric value.
    """
    text = F.regexp_replace(F.col("line"), r"^\s+|\s+$", "")
    counting = (text != "") & ~text.startswith("#") & ~text.startswith("!")
    slot_text = F.regexp_extract(text, LINE_PATTERN, 1)
    value_text = F.regexp_extract(text, LINE_PATTERN, 2)
    slot = slot_text.try_cast("int")
    value = (parse_value(value_text) if parse_value
             else numbers.to_decimal(value_text).cast(settings.TOTAL_TYPE))
    first_fault = (F.when(~text.rlike(LINE_PATTERN), F.lit(BAD_FORMAT))
                   .when(slot.isNull() | (slot < 0) | (slot >= num_slots), F.lit(BAD_SLOT))
                   .when(value.isNull(), F.lit(BAD_VALUE)))
    return (lines.where(counting)
            .select("file_path", *_known_series(lines), "line_no", "line", slot.alias("slot"),
                    value.alias("baseline"), first_fault.alias("fault")))


def _good_per_slot(checked: DataFrame) -> DataFrame:
    """Good lines per file and slot: their count and (for a single one) value.

    A plain aggregation with a map-side step, so a file with very many lines
    for one slot is combined before the shuffle.
    """
    return (checked.where(F.col("fault").isNull())
            .groupBy("file_path", *_known_series(checked), "slot")
            .agg(F.count(F.lit(1)).alias("n_good"), F.first("baseline").alias("baseline")))


def key_series(key: Column) -> list[Column]:
    """scope, entity_id, entity_type and model_key of a file's key:
    ``aggregated.model`` is the fleet, any other key splits at its last dot."""
    is_global = key == settings.GLOBAL_KEY
    has_dot = key.contains(".")
    entity_id = F.when(is_global, F.lit(None)).when(has_dot, F.regexp_extract(key, KEY_PATTERN, 1)).otherwise(key)
    entity_type = F.when(is_global, F.lit(None)).when(has_dot, F.regexp_extract(key, KEY_PATTERN, 2))
    scope = F.when(is_global, F.lit(settings.SCOPE_GLOBAL)).otherwise(F.lit(settings.SCOPE_ENTITY))
    return [scope.alias("scope"), entity_id.cast("string").alias("entity_id"),
            entity_type.cast("string").alias("entity_type"), key.alias("model_key")]


def file_series(file_path_col: str = "file_path") -> list[Column]:
    """:func:`key_series` of a model file path, whose key follows its last '/'."""
    return key_series(F.regexp_extract(F.col(file_path_col), r"([^/]*)$", 1))


def load(lines: DataFrame, num_slots: int = settings.NUM_SLOTS, parse_value=None) -> DataFrame:
    """Profile rows of model files: one per file and accepted slot.

    A slot given by more than one good line of a file is refused.  The series
    follows from the file's name, unless the lines carry its columns.
    ``parse_value`` maps value text to a number or null; by default an exact
    ``decimal(28,6)`` by the number rule of readings.
    """
    per_slot = _good_per_slot(_checked_lines(lines, num_slots, parse_value))
    series = [*keys.SERIES, keys.model_key().alias("model_key")] if _known_series(lines) else file_series()
    return per_slot.where(F.col("n_good") == 1).select(*series, "slot", "baseline")


def line_rejects(lines: DataFrame, num_slots: int = settings.NUM_SLOTS) -> DataFrame:
    """Counting lines that give no baseline, with the reason.

    Good lines are matched with their slot's count by an equi-join on (file,
    slot), which AQE can split when one file holds very many lines.
    """
    checked = _checked_lines(lines, num_slots)
    counts = _good_per_slot(checked).select("file_path", "slot", "n_good")
    joined = checked.join(counts, ["file_path", "slot"], "left")
    reason = F.when(F.col("fault").isNotNull(), F.col("fault")).when(
        F.col("n_good") > 1, F.lit(REPEATED_SLOT))
    return (joined.select("file_path", "line_no", "line", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def to_lines(dense: DataFrame) -> DataFrame:
    """Dense profiles -> ``slot=value`` lines, one file key per series.

    Observed slots print their baseline in plain decimals (``7.0``,
    ``1.52``); unseen slots print a bare ``0``.  Columns: scope, entity_id,
    entity_type, file_key, line_no, line.
    """
    value = F.when(F.col("observed"), numbers.plain_decimal_text(F.col("baseline"))).otherwise(F.lit("0"))
    return dense.select("scope", "entity_id", "entity_type", F.col("model_key").alias("file_key"),
                        (F.col("slot") + 1).alias("line_no"),
                        F.concat(F.col("slot").cast("string"), F.lit("="), value).alias("line"))


def write_text_files(lines: DataFrame, path: str) -> None:
    """Write one text file per series under ``path``, lines in order.

    Each series has one folder, named by its scope, the lengths of its id and type
    (with a ``-`` if null) and its key: different series can share a key (``a.b`` +
    ``c`` and ``a`` + ``b.c``, or the fleet and an entity ``aggregated`` of type
    ``model``).  Rows of a series are brought to one task and sorted there, so the
    partitioned writer finds them ordered.
    """
    def size(part: str) -> Column:
        return F.when(F.isnull(part), "4-").otherwise(F.length(part).cast("string"))

    series = F.concat_ws(" ", "scope", size("entity_id"), size("entity_type"), keys.entity_key())
    (lines.select(series.alias("series"), "line_no", "line").repartition("series")
     .sortWithinPartitions("series", "line_no").drop("line_no").write.partitionBy("series").text(path))


def valid_file_name(key: Column) -> Column:
    """Whether a Linux file can be named exactly by this key."""
    return ~key.isin("", ".", "..") & ~key.contains("/") & ~key.contains("\0") & (F.octet_length(key) <= 255)


def write_flat_files(lines: DataFrame, folder: str) -> None:
    """Write one text file per ``file_key`` into ``folder``, named exactly by it,
    with the lines in order of ``line_no``.

    Spark's own writers choose file names themselves, so each task writes its
    files (of a few lines) directly to the folder's file system.  A file appears
    under its name when it is complete; a repeated task writes the same again.
    """
    place = folder if ":/" in folder else f"file://{folder}"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(place)
        for batch in batches:
            for key, text in zip(*(column.to_pylist() for column in batch.columns)):
                part = f"{path}/.{uuid.uuid4().hex}"
                with store.open_output_stream(part) as file:
                    file.write(text.encode())
                store.move(part, f"{path}/{key}")
            yield batch.select([0])

    store, path = fs.FileSystem.from_uri(place)
    store.create_dir(path, recursive=True)
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("line_no", "line"))), lambda x: F.concat(x["line"], F.lit("\n")))
    files = lines.groupBy("file_key").agg(F.array_join(in_order, "").alias("text"))
    files.mapInArrow(write, "file_key string").write.format("noop").mode("overwrite").save()


def _numbered(raw: DataFrame, *columns) -> DataFrame:
    """Text lines (``value``) with their file and their number in it."""
    lines = raw.select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("line"), *columns,
                       F.monotonically_increasing_id().alias("_i"))
    in_file = Window.partitionBy("file_path").orderBy("_i")
    return lines.withColumn("line_no", F.row_number().over(in_file).cast("int")).drop("_i")


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Read exported model files back as a lines table that names the series of
    each file (a null id or type comes back as the text ``null``)."""
    raw = spark.read.schema("value string, series string").text(path)
    scope, id_size, key = (F.regexp_extract("series", r"(?s)^(\w+) (\d+)-? \d+-? (.*)$", i) for i in (1, 2, 3))
    id_size = id_size.cast("int")
    parts = {"entity_id": F.substring(key, F.lit(1), id_size), "entity_type": F.substring(key, id_size + 2, F.length(key))}
    entity = scope == settings.SCOPE_ENTITY
    return _numbered(raw, scope.alias("scope"), *(F.when(entity, part).alias(name) for name, part in parts.items()))


def read_flat_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder with one flat model file per series, named by its key, as
    a lines table.  Names may hold escaped characters (``%2F``)."""
    lines = _numbered(spark.read.text(path))
    # The file system's own escapes first, then those of the name.
    name = F.replace(F.element_at(F.split("file_path", "/"), -1), F.lit("%25"), F.lit("%"))
    key = F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    return lines.select("*", *key_series(key)).drop("model_key")

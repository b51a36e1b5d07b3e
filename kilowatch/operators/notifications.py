"""From transport events to readings: decode, parse, flatten, validate.

The flow is one narrow pipeline per partition (no shuffle):

    events -> payloads -> parsed notifications -> entities -> attributes
                                                               -> readings
                                                               -> rejects

``from_json`` parses each payload once against a declared schema; the
context elements and their attributes are flattened with ``posexplode`` so
that positions are kept and repeated attribute names stay separate rows.
Elements are exploded with the outer variant and filtered on the
generator's own output: a filter on the parsed struct would be pushed below
the parse by the optimizer and evaluate ``from_json`` again.
Faults never stop a job: a malformed payload, an entity without an
attribute list and an attribute without a numeric value each become one
reject row with a reason, and good attributes next to them are still read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowatch import settings
from kilowatch.functions import json_text, numbers

OK = "ok"


# -- envelope -----------------------------------------------------------------

def decode_envelope(events: DataFrame) -> DataFrame:
    """Transport events -> notification text.

    ``payload`` is the body as UTF-8 text, null when the body is null or not
    valid UTF-8 (bad bytes are never replaced); headers play no part.
    Columns: event_id, ts, payload, valid_utf8, n_bytes.
    """
    payload = F.try_validate_utf8(F.col("body").cast("string"))
    return (events
            .select("event_id", "ts", payload.alias("payload"),
                    F.octet_length("body").alias("n_bytes"))
            .select("event_id", "ts", "payload",
                    F.col("payload").isNotNull().alias("valid_utf8"), "n_bytes"))


def _size(arr: Column) -> Column:
    """Number of elements, null for a null list whatever the session's
    legacy ``size(null)`` setting."""
    return F.when(arr.isNotNull(), F.size(arr))


# -- parsing ------------------------------------------------------------------

def parse_payloads(payloads: DataFrame, exact_values: bool = False) -> DataFrame:
    """Parse ``payload`` as a context notification.

    Adds ``status`` ('ok' or 'malformed_json') and ``n``, the notification
    struct (null when malformed).  A payload is malformed when it is null,
    empty, not exactly one JSON object, or holds a field of the wrong JSON
    kind (such as an object as an id); unknown fields are ignored.  With ``exact_values`` the attribute
    and metadata values keep their JSON kind and spelling (see
    :mod:`kilowatch.functions.json_text`); the readings path does not need it.
    """
    rewrite = json_text.mark_scalars if exact_values else json_text.quote_long_numbers
    return (parse_text(payloads.withColumn("_text", rewrite(F.col("payload"))), "_text", json_text.NOTIFICATION_FIELDS)
            .withColumnRenamed("_object", "n").drop("_text"))


def parse_text(rows: DataFrame, column: str, fields: str, path: str = "$",
               options: dict[str, str] = json_text.JSON_OPTIONS) -> DataFrame:
    """Parse a column that must hold one JSON object with a notification at
    ``path``: adds ``status`` and ``_object`` (null when malformed)."""
    text = F.col(column)
    ok, found = json_text.parsed_object(F.col("_j"), text)
    notification = found if path == "$" else found[path.removeprefix("$.")]
    return (rows
            .withColumn("_j", json_text.parse_object(text, fields, options))
            .withColumn("_ok", ok & ~json_text.has_compound_text(text, notification, path))
            .withColumn("status", F.when(F.col("_ok"), F.lit(OK)).otherwise(F.lit(settings.MALFORMED_JSON)))
            .withColumn("_object", F.when(F.col("_ok"), found))
            .drop("_j", "_ok"))


def notification_summary(parsed: DataFrame) -> DataFrame:
    """Envelope of each parsed payload, or that it is malformed.

    Columns: event_id, ts, status, subscription_id, originator, n_responses.
    """
    return parsed.select(
        "event_id", "ts", "status",
        F.col("n.subscriptionId").alias("subscription_id"),
        F.col("n.originator").alias("originator"),
        F.when(F.col("status") == OK,
               F.coalesce(_size(F.col("n.contextResponses")), F.lit(0))).alias("n_responses"),
    )


# -- flattening ---------------------------------------------------------------

def _plain(c: Column, exact_values: bool) -> Column:
    return json_text.unmark_plain(c) if exact_values else c


def explode_entities(parsed: DataFrame, exact_values: bool = False) -> DataFrame:
    """One row per context element of every well-formed notification.

    Every element is kept, whatever its status code.  Columns: event_id, ts,
    subscription_id, originator, entity_pos, entity_id, entity_type,
    is_pattern, status_code, reason_phrase, n_attributes, attributes.
    """
    # An outer explode, filtered on its own output: a filter on the parsed
    # struct (or the one Spark infers for a plain explode) would be pushed
    # below the parse and evaluate from_json once more per row.
    rows = (parsed.select("event_id", "ts", "n.subscriptionId", "n.originator",
                          F.posexplode_outer("n.contextResponses").alias("entity_pos", "r"))
            .where(F.col("entity_pos").isNotNull()))
    e = F.col("r.contextElement")
    s = F.col("r.statusCode")
    return rows.select(
        "event_id", "ts",
        _plain(F.col("subscriptionId"), exact_values).alias("subscription_id"),
        _plain(F.col("originator"), exact_values).alias("originator"),
        "entity_pos",
        _plain(e["id"], exact_values).alias("entity_id"),
        _plain(e["type"], exact_values).alias("entity_type"),
        _plain(e["isPattern"], exact_values).alias("is_pattern"),
        _plain(s["code"], exact_values).alias("status_code"),
        _plain(s["reasonPhrase"], exact_values).alias("reason_phrase"),
        _size(e["attributes"]).alias("n_attributes"),
        e["attributes"].alias("attributes"),
    )


def explode_attributes(entities: DataFrame, exact_values: bool = False) -> DataFrame:
    """One row per attribute of every context element, repeated names kept.

    ``raw_value`` is the value as read (marked text when the payload was
    parsed with ``exact_values``).  Columns: event_id, ts, entity_pos,
    entity_id, entity_type, attr_pos, attr_name, attr_type, raw_value,
    metadatas.
    """
    rows = entities.select("event_id", "ts", "entity_pos", "entity_id", "entity_type",
                           F.posexplode("attributes").alias("attr_pos", "a"))
    return rows.select(
        "event_id", "ts", "entity_pos", "entity_id", "entity_type", "attr_pos",
        _plain(F.col("a.name"), exact_values).alias("attr_name"),
        _plain(F.col("a.type"), exact_values).alias("attr_type"),
        F.col("a.value").alias("raw_value"),
        F.col("a.metadatas").alias("metadatas"),
    )


# -- readings and rejects -----------------------------------------------------

READING_COLUMNS = ["event_id", "ts", "entity_pos", "attr_pos", "entity_id", "entity_type",
                   "attr_name", "attr_type", "value"]

REJECT_COLUMNS = ["event_id", "ts", "entity_pos", "attr_pos", "reason"]


CLASSIFIED_DDL = (
    "event_id bigint, ts timestamp, entity_pos int, attr_pos int, entity_id string, entity_type string, "
    "attr_name string, attr_type string, value decimal(18,6), reason string, outcome string"
)


def classify_events(events: DataFrame) -> DataFrame:
    """Every reading and every fault of ``events`` in one pass.

    One parse, then ``posexplode_outer`` over elements and attributes so that
    malformed payloads and entities without an attribute list survive as a
    row.  ``outcome`` is 'reading' or 'reject'; readings carry ``value``,
    rejects carry ``reason``.  An empty list or a notification without
    elements gives no row at all.
    """
    return classify_parsed(parse_payloads(decode_envelope(events)))


def classify_parsed(parsed: DataFrame) -> DataFrame:
    """:func:`classify_events` for already parsed notifications (event_id,
    ts, status, n).

    The reason of every row is decided inside the generators' inputs: each
    attribute is turned into (name, type, value, reason) by ``transform``
    before the explode, so the number rule runs once per attribute and the
    final filter only reads generator output.
    """
    ents = parsed.select(
        "event_id", "ts", "status",
        F.posexplode_outer("n.contextResponses").alias("entity_pos", "r"))

    def typed(a: Column) -> Column:
        return F.struct(a["name"].alias("name"), a["type"].alias("type"),
                        (a.isNull() | a["value"].isNull()).alias("missing"),
                        numbers.to_decimal(a["value"]).alias("value"))

    def judged(a: Column) -> Column:
        reason = (F.when(a["missing"], F.lit(settings.MISSING_VALUE))
                  .when(a["value"].isNull(), F.lit(settings.INVALID_NUMBER)))
        return F.struct(a["name"].alias("name"), a["type"].alias("type"),
                        a["value"].alias("value"), reason.alias("reason"))

    attributes = F.col("r.contextElement.attributes")
    attrs = ents.select(
        "event_id", "ts", "entity_pos",
        F.col("r.contextElement.id").alias("entity_id"),
        F.col("r.contextElement.type").alias("entity_type"),
        # the fault of a row that has no attribute row of its own
        F.when(F.col("status") != OK, F.lit(settings.MALFORMED_JSON))
        .when(F.col("entity_pos").isNotNull() & attributes.isNull(),
              F.lit(settings.MISSING_ATTRIBUTES)).alias("_fault"),
        F.posexplode_outer(F.transform(F.transform(attributes, typed), judged))
        .alias("attr_pos", "a"))
    reason = F.when(F.col("attr_pos").isNull(), F.col("_fault")).otherwise(F.col("a.reason"))
    return (attrs.select(
        "event_id", "ts", "entity_pos", "attr_pos", "entity_id", "entity_type",
        F.col("a.name").alias("attr_name"), F.col("a.type").alias("attr_type"),
        F.col("a.value").alias("value"), reason.alias("reason"))
        .where(F.col("value").isNotNull() | F.col("reason").isNotNull())
        .withColumn("outcome", F.when(F.col("value").isNotNull(), F.lit("reading"))
                    .otherwise(F.lit("reject"))))


def read_classified(spark: SparkSession, path: str, outcome: str = "reading") -> DataFrame:
    """Readings or rejects of a folder of classified rows partitioned by
    ``outcome``; none of a kind is an empty table."""
    columns = READING_COLUMNS if outcome == "reading" else REJECT_COLUMNS
    return spark.read.schema(CLASSIFIED_DDL).parquet(path).where(F.col("outcome") == outcome).select(*columns)


def readings_from_events(events: DataFrame, parse_value=numbers.to_decimal) -> DataFrame:
    """The readings of ``events`` (columns READING_COLUMNS)."""
    return readings_from_parsed(parse_payloads(decode_envelope(events)), parse_value)


def readings_from_parsed(parsed: DataFrame, parse_value=numbers.to_decimal) -> DataFrame:
    """The readings of parsed notifications (event_id, ts, status, n).

    Values are converted inside ``transform`` before the attributes are
    exploded, so the number rule runs once per attribute and the filter on
    its result stays above the explode instead of being pushed below it
    (where it would be evaluated a second time).
    """
    entities = explode_entities(parsed)
    typed = F.transform("attributes", lambda a: F.struct(
        a["name"].alias("name"), a["type"].alias("type"), parse_value(a["value"]).alias("value")))
    rows = entities.select("event_id", "ts", "entity_pos", "entity_id", "entity_type",
                           F.posexplode(typed).alias("attr_pos", "a"))
    return (rows.where(F.col("a.value").isNotNull())
            .select("event_id", "ts", "entity_pos", "attr_pos", "entity_id", "entity_type",
                    F.col("a.name").alias("attr_name"), F.col("a.type").alias("attr_type"),
                    F.col("a.value").alias("value")))


def rejects_from_events(events: DataFrame) -> DataFrame:
    """The faults of ``events`` (columns REJECT_COLUMNS)."""
    return (classify_events(events).where(F.col("outcome") == "reject")
            .select(*REJECT_COLUMNS))


# -- rendering ----------------------------------------------------------------

def attribute_texts(events: DataFrame) -> DataFrame:
    """Attributes of ``events`` with values rendered as written.

    ``value_text`` is a string's own text, a number's spelling, ``true`` or
    ``false``, or the compact JSON of an object or array (keys in written
    order); ``value_kind`` tells which.  Null for JSON null or an absent key.
    """
    parsed = parse_payloads(decode_envelope(events), exact_values=True)
    attrs = explode_attributes(explode_entities(parsed, exact_values=True), exact_values=True)
    return (attrs
            .withColumn("value_kind", json_text.value_kind(F.col("raw_value")))
            .withColumn("value_text", json_text.unmark_value(F.col("raw_value"))))


def first_attribute(entities: DataFrame, name: str) -> DataFrame:
    """Entities keeping only the first attribute named ``name`` (exact match).

    Adds ``attr_pos`` (0-based position of that attribute, null when none
    matches) and replaces ``attributes`` with a list of at most that one
    attribute; an entity without a match stays, with an empty list.
    """
    names = F.transform("attributes", lambda a: json_text.unmark_plain(a["name"]))
    pos = F.array_position(names, F.lit(name))
    kept = F.filter("attributes", lambda a, i: i == pos - 1)
    return (entities
            .withColumn("attr_pos", F.when(pos > 0, (pos - 1).cast("int")))
            .withColumn("attributes", kept))


def quoted_value(text: Column, kind: Column) -> Column:
    """Strings, numbers and booleans between double quotes; compound values
    as they are; null stays null."""
    return F.when(kind == "compound", text).otherwise(F.concat(F.lit('"'), text, F.lit('"')))


def metadata_json(metadatas: Column) -> Column:
    """Compact JSON array text of a marked metadata list.

    One object ``{"name", "type", "value"}`` per non-null element, in list
    order; ``value`` is always a JSON string holding the value's text as
    written.  A null, empty or all-null list gives ``[]``.
    """
    kept = F.filter(metadatas, lambda m: m.isNotNull())

    def render(m: Column) -> Column:
        def field(c: Column) -> Column:
            return F.coalesce(json_text.json_string(c), F.lit("null"))
        return F.concat(
            F.lit('{"name":'), field(json_text.unmark_plain(m["name"])),
            F.lit(',"type":'), field(json_text.unmark_plain(m["type"])),
            F.lit(',"value":'), field(json_text.unmark_value(m["value"])),
            F.lit("}"))

    body = F.array_join(F.transform(kept, render), ",")
    return F.coalesce(F.concat(F.lit("["), body, F.lit("]")), F.lit("[]"))


def metadata_count(metadatas: Column) -> Column:
    """Number of non-null elements of a metadata list (0 for null)."""
    return F.coalesce(_size(F.filter(metadatas, lambda m: m.isNotNull())), F.lit(0))

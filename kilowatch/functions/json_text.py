"""JSON text helpers: schemas of a notification and exact value spelling.

Spark's JSON reader normalizes numbers (``0.50`` comes back as ``0.5``) and
cannot tell a boolean ``true`` from the string ``"true"`` once a value is
read as text.  Rendering a value "as written" therefore uses a JVM-side
rewrite before parsing (:func:`mark_scalars`): every bare number or boolean is
turned into a string carrying a marker character, and every string that is
directly the value of a ``"value"`` key gets another marker.  After
``from_json`` reads ``value`` as text, the marker tells the JSON kind and the
text keeps its original spelling; compound values come back as compact JSON
whose inner literals are unmarked again (:func:`unmark_value`).

The rewrite is one scanning ``regexp_replace`` plus three cheap clean-up
passes, and only the rendering jobs use it; the readings path parses the
payload once, without it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reader options: strict JSON (no single quotes, no bare NaN/Infinity) and a
# column that receives the text of any record that does not fit the schema.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
}

METADATA_DDL = "array<struct<name: string, type: string, value: string>>"

ATTRIBUTE_DDL = (
    "struct<name: string, type: string, value: string, "
    f"metadatas: {METADATA_DDL}>"
)

ENTITY_DDL = (
    "struct<id: string, type: string, isPattern: string, "
    f"attributes: array<{ATTRIBUTE_DDL}>>"
)

# The notification shape; attribute and metadata values are read as text.
NOTIFICATION_FIELDS = (
    "subscriptionId: string, originator: string, "
    "contextResponses: array<struct<contextElement: "
    f"{ENTITY_DDL}, statusCode: struct<code: string, reasonPhrase: string>>>"
)

# A key that holds text (beside attribute and metadata values), or any key with
# an escaped character, before an object or a list.
_TEXT_KEY = (r'"(?:subscriptionId|originator|id|type|isPattern|name|code|reasonPhrase)"\s*+:\s*+[\[{]'
             r'|\\u00[0-9a-fA-F]{2}[^"\\]*+(?:\\u00[0-9a-fA-F]{2}[^"\\]*+)*+"\s*+:\s*+[\[{]')


def parse_object(text: Column, fields: str, options: dict[str, str] = JSON_OPTIONS) -> Column:
    """Parse JSON text that must be exactly one object with the given fields.

    The JSON reader stops after the first complete value.  The text is
    therefore read as the first of two list elements, where the second repeats
    the text's hash: whatever follows the object moves or hides the second.
    The result is for :func:`parsed_object`.
    """
    wrapped = F.concat(F.lit('{"_p":['), text, F.lit(',{"_end":'), F.xxhash64(text).cast("string"), F.lit("}]}"))
    return F.from_json(wrapped, f"_p array<struct<{fields}, _end: bigint>>, _corrupt_record string", options)


def parsed_object(parsed: Column, text: Column) -> tuple[Column, Column]:
    """Whether a text was one well-formed object, and that object."""
    items = parsed["_p"]
    first, last = F.get(items, F.lit(0)), F.get(items, F.lit(1))
    ok = (parsed["_corrupt_record"].isNull() & first.isNotNull() & (F.size(items) == 2)
          & (last["_end"] == F.xxhash64(text)))
    return F.coalesce(ok, F.lit(False)), first


def _any_text(notification: Column, test, exists) -> Column:
    """Whether ``test(struct, names...)`` holds for text fields at any level of
    a notification; ``exists(struct, list name, test)`` looks into its lists."""
    def in_attribute(a: Column) -> Column:
        return test(a, "name", "type") | exists(a, "metadatas", lambda m: test(m, "name", "type"))

    def in_response(r: Column) -> Column:
        return (test(r, "contextElement.id", "contextElement.type", "contextElement.isPattern",
                     "statusCode.code", "statusCode.reasonPhrase")
                | exists(r, "contextElement.attributes", in_attribute))

    return test(notification, "subscriptionId", "originator") | exists(notification, "contextResponses", in_response)


def has_compound_text(text: Column, notification: Column, path: str = "$") -> Column:
    """Whether a text field of the notification at ``path`` holds an object or a
    list, which the JSON reader turns into text.

    ``notification`` is the struct read from ``text``.  Most texts have no such
    key and are not examined.  Of the others, only a notification with a text
    that looks like an object or a list can hold one; the kinds of its fields
    decide.  Where they cannot be read, as an object repeats a key, it counts
    as holding one.
    """
    def field(s: Column, path: str) -> Column:
        for name in path.split("."):
            s = s[name]
        return s

    def looks(s: Column, *names: str) -> Column:
        return F.array_contains(F.array(*[
            F.coalesce(field(s, n).rlike(r"^[\[{]"), F.lit(False)) for n in names]), True)

    def compound(v: Column, *names: str) -> Column:
        kinds = [F.schema_of_variant(F.try_variant_get(v, f"$.{n}", "variant")) for n in names]
        return F.array_contains(F.array(*[
            F.coalesce(k.startswith("OBJECT") | k.startswith("ARRAY"), F.lit(False)) for k in kinds]), True)

    suspect = _any_text(notification, looks,
                        lambda s, name, test: F.coalesce(F.exists(field(s, name), test), F.lit(False)))
    whole = F.try_variant_get(F.try_parse_json(text), path, "variant")
    found = _any_text(whole, compound, lambda v, name, test: F.coalesce(
        F.exists(F.try_variant_get(v, f"$.{name}", "array<variant>"), test), F.lit(False)))
    return (F.when(~text.rlike(_TEXT_KEY), F.lit(False))
            .when(~suspect, F.lit(False))
            .otherwise(whole.isNull() | found))


# Marker characters.  Raw control characters cannot occur in valid JSON text,
# so payloads holding any are left unchanged (and are refused by the parser).
_A, _B, _C = "\x01", "\x02", "\x04"
LITERAL_MARK = "\x03"   # bare number or boolean, original spelling follows
STRING_MARK = "\x05"    # JSON string that is directly a "value"

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_LITERAL = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false"

# One left-to-right scan.  Group 1 is a "value" key up to the opening quote of
# a string value and group 2 the rest of that string; group 3 any other string
# (consumed whole, so nothing inside it is touched); group 4 the delimiter
# before a bare literal in value position and group 5 the literal.  Every
# alternative starts with a fixed character, so the scan is linear.
_SCAN = (
    r'("value"\s*+:\s*+")((?:[^"\\]++|\\.)*+")'
    + r'|(' + _STRING + r')'
    + r'|([:\[,]\s*+)(' + _LITERAL + r')(?=\s*+[,}\]])'
)


# A fraction or a power of ten where JSON allows a value, and any string (which
# is consumed whole).
_FRACTION = (r'("(?:[^"\\]++|\\.)*+")|([:\[,]\s*+)'
             r'(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++(?:[eE][+-]?[0-9]++)?|[eE][+-]?[0-9]++))(?=\s*+[,}\]])')


def quote_long_numbers(payload: Column) -> Column:
    """Write bare numbers with a fraction as strings if any is long: the JSON
    reader passes them through a double, which would round them.  Whole
    numbers are read exactly, and what is no JSON number stays as it is."""
    quoted = F.regexp_replace(F.regexp_replace(payload, _FRACTION, "$1$2\u0001$3\u0002"), "\u0001\u0002", "")
    quoted = F.translate(quoted, "\u0001\u0002", '""')
    return F.when(payload.rlike("[0-9][0-9.]{15}") & ~payload.rlike("[\\x00-\\x08]"), quoted).otherwise(payload)


def mark_scalars(payload: Column) -> Column:
    """Rewrite JSON text so that value kinds and number spellings survive
    ``from_json`` with string-typed values (see the module notes).

    The scan writes each match as ``$4 $1 A $3 $2 B $5 C`` with sentinel
    characters A, B, C; plain (non-regex) replacements then finish the job:
    an empty literal ``B C`` is dropped, ``B`` and ``C`` quote a literal
    behind its marker, ``"A`` (which only follows the opening quote of a
    string value in valid JSON) becomes that string's marker, and any other
    ``A`` is dropped.
    """
    def rep(c: Column, old: str, new: str) -> Column:
        return F.replace(c, F.lit(old), F.lit(new))

    tagged = F.regexp_replace(payload, _SCAN, "$4$1" + _A + "$3$2" + _B + "$5" + _C)
    tagged = rep(tagged, _B + _C, "")
    tagged = rep(tagged, _B, '"\\u0003')
    tagged = rep(tagged, _C, '"')
    tagged = rep(tagged, '"' + _A, '"\\u0005')
    tagged = rep(tagged, _A, "")
    return F.when(payload.rlike("[\\x00-\\x08]"), payload).otherwise(tagged)


def _unmark_compound(text: Column) -> Column:
    """Compact JSON of an object or array read from marked text, with the
    markers removed so that literals read as spelled."""
    # An escaped backslash before "u0003" or "u0005" is text, not a marker.
    text = F.regexp_replace(text, r'((?:\\\\)++)|"\\u0003([^"]*+)"', "$1$2")
    return F.regexp_replace(text, r"((?:\\\\)++)|\\u0005", "$1")


def value_kind(marked: Column) -> Column:
    """JSON kind of a marked value: 'string', 'literal' (number or boolean),
    'compound' (object or array), or null for JSON null or an absent key."""
    return (F.when(marked.isNull(), F.lit(None).cast("string"))
            .when(marked.startswith(STRING_MARK), F.lit("string"))
            .when(marked.startswith(LITERAL_MARK), F.lit("literal"))
            .when(marked.startswith("{") | marked.startswith("["), F.lit("compound"))
            .otherwise(F.lit("literal")))


def unmark_value(marked: Column) -> Column:
    """Text of a marked value as written: a string's own text, a literal's
    spelling, or the compact JSON of an object or array."""
    return (F.when(marked.startswith(STRING_MARK) | marked.startswith(LITERAL_MARK),
                   F.substring(marked, 2, 1 << 30))
            .otherwise(_unmark_compound(marked)))


def json_string(text: Column) -> Column:
    """``text`` as a JSON string literal (quoted and escaped), null for null."""
    escaped = F.regexp_extract(F.to_json(F.struct(text.alias("s"))), r'(?s)^\{"s":(.*)\}\z', 1)
    # Printable ASCII without quotes and backslashes, as most texts are, needs no escapes.
    return (F.when(text.rlike(r'[^ !#-\[\]-~]'), escaped)
            .when(text.isNotNull(), F.concat(F.lit('"'), text, F.lit('"'))))


def unmark_plain(marked: Column) -> Column:
    """A string field read from marked text (an id, a name, a type): only a
    bare literal written where a string belongs carries a marker."""
    return F.when(marked.startswith(LITERAL_MARK), F.substring(marked, 2, 1 << 30)).otherwise(marked)

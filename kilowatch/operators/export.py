"""Notifications back to JSON text.

The parsed tree is rendered with string functions rather than ``to_json``:
values must come out with their original JSON kind and spelling (a number
``0.50`` stays a number spelled ``0.50``), which a typed struct cannot carry.
Strings are escaped through ``to_json``; the output is always valid JSON.
Null lists stay null, so parsing the text again gives the same entities,
attributes, readings and rejects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilowatch.functions import json_text
from kilowatch.operators.notifications import OK


def _js(c: Column) -> Column:
    return F.coalesce(json_text.json_string(json_text.unmark_plain(c)), F.lit("null"))


def _value(v: Column) -> Column:
    text = json_text.unmark_value(v)
    return (F.when(v.isNull(), F.lit("null"))
            .when(json_text.value_kind(v) == "string", json_text.json_string(text))
            .otherwise(text))


def _list(arr: Column, render) -> Column:
    body = F.array_join(F.transform(arr, render), ",")
    return F.when(arr.isNull(), F.lit("null")).otherwise(F.concat(F.lit("["), body, F.lit("]")))


def _metadata(m: Column) -> Column:
    return F.when(m.isNull(), F.lit("null")).otherwise(F.concat(
        F.lit('{"name":'), _js(m["name"]), F.lit(',"type":'), _js(m["type"]),
        F.lit(',"value":'), _value(m["value"]), F.lit("}")))


def metadata_list(metadatas: Column) -> Column:
    """A metadata list (parsed with exact values) as JSON text, each value
    keeping its JSON kind and spelling; a null list gives ``null``."""
    return _list(metadatas, _metadata)


def _attribute(a: Column) -> Column:
    return F.when(a.isNull(), F.lit("null")).otherwise(F.concat(
        F.lit('{"name":'), _js(a["name"]), F.lit(',"type":'), _js(a["type"]),
        F.lit(',"value":'), _value(a["value"]),
        F.lit(',"metadatas":'), metadata_list(a["metadatas"]), F.lit("}")))


def _response(r: Column) -> Column:
    ce = r["contextElement"]
    sc = r["statusCode"]
    element = F.when(ce.isNull(), F.lit("null")).otherwise(F.concat(
        F.lit('{"id":'), _js(ce["id"]), F.lit(',"type":'), _js(ce["type"]),
        F.lit(',"isPattern":'), _js(ce["isPattern"]),
        F.lit(',"attributes":'), _list(ce["attributes"], _attribute), F.lit("}")))
    status = F.when(sc.isNull(), F.lit("null")).otherwise(F.concat(
        F.lit('{"code":'), _js(sc["code"]), F.lit(',"reasonPhrase":'), _js(sc["reasonPhrase"]),
        F.lit("}")))
    return F.when(r.isNull(), F.lit("null")).otherwise(F.concat(
        F.lit('{"contextElement":'), element, F.lit(',"statusCode":'), status, F.lit("}")))


def render_notifications(parsed: DataFrame) -> DataFrame:
    """Well-formed notifications of ``parsed`` (parsed with exact values) as
    JSON text.  Columns: event_id, payload."""
    n = F.col("n")
    payload = F.concat(
        F.lit('{"subscriptionId":'), _js(n["subscriptionId"]),
        F.lit(',"originator":'), _js(n["originator"]),
        F.lit(',"contextResponses":'), _list(n["contextResponses"], _response), F.lit("}"))
    # An outer explode, filtered on its own output: a filter on the status would be
    # pushed below the parse and evaluate from_json again, seven times per row.
    rendered = F.when(F.col("status") == OK, F.array(payload))
    return (parsed.select("event_id", F.posexplode_outer(rendered).alias("pos", "payload"))
            .where(F.col("pos").isNotNull()).select("event_id", "payload"))

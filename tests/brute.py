"""A plain-Python model of notification handling, used as the test oracle.

It reads each event body with Python's ``json`` module, keeping number
spellings, and derives the expected rows of every flattening step one event
at a time.  It is deliberately simple and slow: it only runs on the small
test tables.
"""

from __future__ import annotations

import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

WS = " \t\n\x0b\f\r"
NUMBER = re.compile(r"^[ \t\n\x0b\f\r]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[fFdD]?[ \t\n\x0b\f\r]*$")
MICRO = Decimal("0.000001")


class Num(str):
    """A JSON number, kept as its original spelling."""


class Bad(Exception):
    pass


class Obj(list):
    """A JSON object as its (key, value) pairs in written order; repeated
    keys are kept for rendering, and lookups see the last one."""

    def get(self, key, default=None):
        for k, v in reversed(self):
            if k == key:
                return v
        return default

    def items(self):
        return list(self)


def _constant(name):
    raise Bad(name)


def loads(text: str):
    return json.loads(text, parse_float=Num, parse_int=Num, parse_constant=_constant,
                      object_pairs_hook=Obj)


def to_decimal(text):
    """Number rule: exact decimal rounded half-up to 6 places, or None."""
    if text is None:
        return None
    m = NUMBER.match(text)
    if not m:
        return None
    try:
        q = Decimal(m.group(1)).quantize(MICRO, rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    if abs(q) >= Decimal(10) ** 12:
        return None
    return q + 0


def compact(v) -> str:
    if v is None:
        return "null"
    if v is True:
        return "true"
    if v is False:
        return "false"
    if isinstance(v, Num):
        return str(v)
    if isinstance(v, str):
        return json.dumps(v, ensure_ascii=False)
    if isinstance(v, Obj):
        return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + compact(x) for k, x in v) + "}"
    return "[" + ",".join(compact(x) for x in v) + "]"


def value_text(v):
    """(text, kind) of an attribute value as written."""
    if v is None:
        return None, None
    if v is True or v is False:
        return ("true" if v else "false"), "literal"
    if isinstance(v, Num):
        return str(v), "literal"
    if isinstance(v, str):
        return v, "string"
    return compact(v), "compound"


def as_string(v):
    """A string field: strings as they are, anything else as JSON text."""
    if v is None or (isinstance(v, str) and not isinstance(v, Num)):
        return v
    if isinstance(v, Num):
        return str(v)
    return compact(v)


def _check_kinds(n) -> bool:
    def lst(x):
        return x is None or (isinstance(x, list) and not isinstance(x, Obj))

    def obj(x):
        return x is None or isinstance(x, Obj)

    def texts(x, *names):
        return not any(isinstance(x.get(k), (Obj, list)) for k in names)

    if not isinstance(n, Obj) or not lst(n.get("contextResponses")) or not texts(n, "subscriptionId", "originator"):
        return False
    for r in n.get("contextResponses") or []:
        if not obj(r):
            return False
        if r is None:
            continue
        if not obj(r.get("contextElement")) or not obj(r.get("statusCode")):
            return False
        ce = r.get("contextElement") or {}
        if not texts(ce, "id", "type", "isPattern") or not texts(r.get("statusCode") or {}, "code", "reasonPhrase"):
            return False
        if not lst(ce.get("attributes")):
            return False
        for a in ce.get("attributes") or []:
            if not obj(a):
                return False
            if a is None:
                continue
            if not lst(a.get("metadatas")) or not texts(a, "name", "type"):
                return False
            for m in a.get("metadatas") or []:
                if not obj(m) or (m is not None and not texts(m, "name", "type")):
                    return False
    return True


def decode(body):
    if body is None:
        return None
    try:
        return bytes(body).decode("utf-8")
    except UnicodeDecodeError:
        return None


def parse(payload):
    """The notification dict, or None when malformed."""
    if payload is None:
        return None
    try:
        n = loads(payload)
    except (ValueError, Bad):
        return None
    if not _check_kinds(n):
        return None
    return n


def flatten(events):
    """Expected rows of every step for ``events`` [(event_id, ts, body)]."""
    out = {"parse": [], "entities": [], "attributes": [], "readings": [], "rejects": []}
    for event_id, ts, body in events:
        payload = decode(body)
        n = parse(payload)
        if n is None:
            out["parse"].append((event_id, "malformed_json", None, None, None))
            out["rejects"].append((event_id, ts, None, None, "malformed_json"))
            continue
        responses = n.get("contextResponses")
        out["parse"].append((event_id, "ok", as_string(n.get("subscriptionId")),
                             as_string(n.get("originator")), len(responses or [])))
        for epos, r in enumerate(responses or []):
            r = r or {}
            ce = r.get("contextElement") or {}
            sc = r.get("statusCode") or {}
            attrs = ce.get("attributes")
            eid, etype = as_string(ce.get("id")), as_string(ce.get("type"))
            out["entities"].append((event_id, epos, eid, etype, as_string(ce.get("isPattern")),
                                    as_string(sc.get("code")), as_string(sc.get("reasonPhrase")),
                                    None if attrs is None else len(attrs)))
            if attrs is None:
                out["rejects"].append((event_id, ts, epos, None, "missing_attributes"))
                continue
            for apos, a in enumerate(attrs):
                a = a or {}
                text, kind = value_text(a.get("value"))
                name, atype = as_string(a.get("name")), as_string(a.get("type"))
                mds = [m for m in (a.get("metadatas") or []) if m is not None]
                md_json = "[" + ",".join(
                    "{" + '"name":' + (json.dumps(as_string(m.get("name")), ensure_ascii=False)
                                       if m.get("name") is not None else "null")
                    + ',"type":' + (json.dumps(as_string(m.get("type")), ensure_ascii=False)
                                    if m.get("type") is not None else "null")
                    + ',"value":' + (json.dumps(value_text(m.get("value"))[0], ensure_ascii=False)
                                     if m.get("value") is not None else "null") + "}"
                    for m in mds) + "]"
                quoted = None if text is None else (text if kind == "compound" else f'"{text}"')
                out["attributes"].append((event_id, epos, apos, eid, etype, name, atype, text,
                                          quoted, text is not None, md_json, len(mds)))
                value = to_decimal(text)
                if text is None:
                    out["rejects"].append((event_id, ts, epos, apos, "missing_value"))
                elif value is None:
                    out["rejects"].append((event_id, ts, epos, apos, "invalid_number"))
                else:
                    out["readings"].append((event_id, ts, epos, apos, eid, etype, name, atype, value))
    return out

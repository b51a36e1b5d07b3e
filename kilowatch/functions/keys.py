"""Series keys and labels.

A series is identified by its parts compared exactly (``scope``,
``entity_id``, ``entity_type`` and, at attribute grain, ``attr_name`` and
``attr_type``); grouping and joins always use the parts.  The text keys below
are labels only: they are the names of model files, where a null part is
written as ``null``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kilowatch import settings

SERIES = ["scope", "entity_id", "entity_type"]
ATTRIBUTE_SERIES = ["entity_id", "entity_type", "attr_name", "attr_type"]


def _part(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col, F.lit("null"))


def entity_key(entity_id: Column | str = "entity_id",
               entity_type: Column | str = "entity_type") -> Column:
    """``id.type``."""
    return F.concat(_part(entity_id), F.lit("."), _part(entity_type))


def attribute_key(entity_id: Column | str = "entity_id", entity_type: Column | str = "entity_type",
                  attr_name: Column | str = "attr_name", attr_type: Column | str = "attr_type") -> Column:
    """``id.type.name,.attrType``; the comma belongs to the key format."""
    return F.concat(entity_key(entity_id, entity_type), F.lit("."), _part(attr_name),
                    F.lit(",."), _part(attr_type))


def series_label(*parts: Column | str) -> Column:
    """The parts joined by commas."""
    cols = []
    for i, p in enumerate(parts):
        if i:
            cols.append(F.lit(","))
        cols.append(_part(p))
    return F.concat(*cols)


def model_key(scope: Column | str = "scope") -> Column:
    """The fleet label for global rows, else the entity key."""
    sc = F.col(scope) if isinstance(scope, str) else scope
    return F.when(sc == settings.SCOPE_GLOBAL, F.lit(settings.GLOBAL_KEY)).otherwise(entity_key())


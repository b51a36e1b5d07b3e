"""Decisions about single rows of a table whose ids may be missing or repeated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilowatch.llm.saved import saved

ROW = "_row_number"


def numbered(docs: DataFrame, name: str) -> DataFrame:
    """A saved copy of the documents in which each row has a number of its own,
    ``ROW``. Columns of the documents whose names begin like it get one more
    ``_`` at the end until :func:`without` gives the documents back."""
    renamed = docs.toDF(*(f"{c}_" if _begins_like_row(c) else c for c in docs.columns))
    return saved(renamed.withColumn(ROW, F.monotonically_increasing_id()), name)


def _begins_like_row(column: str) -> bool:
    return column.lower().startswith(ROW)


def by_number(rows: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of numbered rows, with the number as the id."""
    return rows.select(F.col(ROW).alias("doc_id"), "text")


def without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents of all numbered rows but the dropped ones."""
    left = rows.join(dropped.select(ROW), ROW, "left_anti").drop(ROW)
    return left.toDF(*(c[:-1] if _begins_like_row(c) else c for c in left.columns))


def one_of_each(rows: DataFrame, groups: DataFrame, chosen: Column, name: str) -> DataFrame:
    """The documents of one row of each group, and of all rows without a group.

    ``groups`` has ``ROW`` and ``group``; ``chosen`` is an aggregate over
    ``doc_id`` and ``ROW`` that gives a struct with the ``ROW`` to keep.
    """
    members = saved(rows.select(ROW, "doc_id").join(groups, ROW), name, narrow=True)
    kept = members.groupBy("group").agg(chosen.alias("kept")).select(f"kept.{ROW}")
    return without(rows, members.join(kept, ROW, "left_anti"))

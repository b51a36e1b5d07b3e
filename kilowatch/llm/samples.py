"""Bounded samples of labelled documents, to learn classifiers from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str, folds: int) -> Column:
    """A fixed fold, from 0 to ``folds - 1``, for each value of a column."""
    return F.pmod(F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), F.lit(folds))


def labelled_sample(labels: DataFrame, per_label: int) -> DataFrame:
    """At most ``per_label`` rows of ``labels`` (``doc_id``, ``label``) for each
    label, spread evenly over the ids, with ``weight``: how many rows of the
    label each stands for. The sample depends on the rows only, not on their
    order or partitions."""
    labels = labels.where("doc_id is not null and label is not null")
    chosen = labels.groupBy("label", F.pmod(F.xxhash64("doc_id"), F.lit(per_label)).alias("slot")).agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("weight"))
    return chosen.select("doc_id", "label", "weight")

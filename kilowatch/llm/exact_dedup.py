"""Exact deduplication that no large group of copies can slow down.

Copies are merged in three steps, each of which compares the whole text and
not only its digest: within each task before anything is shuffled, then per
digest and salt, so that a group of copies is spread over many tasks, and last
among the few salt winners of each text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilowatch.llm.rows import ROW, by_number, numbered, one_of_each
from kilowatch.llm.saved import saved

SALTS = 16


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def text_groups(docs: DataFrame, salts: int = SALTS,
                digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per different text: ``digest``, ``text``, ``keep_id`` (largest
    ``doc_id``), ``group_size``."""
    text = F.coalesce("text", F.lit(""))
    salt = F.pmod(F.xxhash64("doc_id"), F.lit(salts))
    by_salt = (docs.groupBy(digest(text).alias("digest"), text.alias("text"), salt.alias("salt"))
               .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")))
    return (by_salt.groupBy("digest", "text")
            .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")))


def exact_duplicates(docs: DataFrame, salts: int = SALTS,
                     digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Find texts that are identical, character by character.

    Returns one row per row of ``docs``: ``doc_id``, ``keep_id`` (the largest
    ``doc_id`` with this text), ``group_size``, ``kept`` (this row stays) and
    ``text_sha256``. A null text counts as empty; rows repeated with their id
    count each and are treated alike; a row without an id only stays if no
    copy has one. Other columns are not read.
    """
    groups = text_groups(docs, salts, digest)
    alone = F.count("*") == 1
    by_digest = saved(groups.groupBy("digest").agg(
        alone.alias("alone"), F.max("keep_id").alias("keep_id"),
        F.max("group_size").alias("group_size")), "exact_duplicates", narrow=True)
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", digest(text).alias("digest"), sha256(text).alias("text_sha256"))
    found = rows.join(by_digest.where("alone"), "digest").drop("digest", "alone")
    shared = by_digest.where("not alone").select("digest")
    if not shared.isEmpty():
        rows = docs.select("doc_id", text.alias("text"), digest(text).alias("digest")).join(shared, "digest")
        found = found.unionByName(
            rows.join(text_groups(rows, salts, digest), ["digest", "text"])
            .select("doc_id", sha256(F.col("text")).alias("text_sha256"), "keep_id", "group_size"))
    return found.select("doc_id", "keep_id", "group_size",
                        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """Keep one row of each text, with all its columns: one with the largest
    ``doc_id``. Ids may be missing, repeated or shared by different texts."""
    rows = numbered(docs, "exact_duplicates")
    groups = exact_duplicates(by_number(rows), salts).where("group_size > 1").select(
        F.col("doc_id").alias(ROW), F.col("keep_id").alias("group"))
    return one_of_each(rows, groups, F.max(F.struct("doc_id", ROW)), "exact_duplicates")

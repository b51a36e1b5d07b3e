"""Mixing sources to target weights by dependent rounding.

Every document of a source should be taken equally often, for example 1.3
times: once for certain, and once more with probability 0.3. Independent draws
would miss the source's target by chance. Here documents are paired instead:
one gains probability and the other loses as many expected words, in a random
direction, until one of them is settled at 0 or 1 and the other goes on to the
next pair. Blocks of documents do so in parallel and leave one unsettled
document each, which meet in the next level of a reduction tree. So the expected
words of a source never change, and only its very last document is rounded.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kilowatch.llm.saved import saved

WEIGHTS = (3, 1, 2)
SHARE = 1.5
LIMIT = 2
BLOCK = 512

_SPACE = r"[\x20\x09-\x0D]"
_WORD = r"[^\x20\x09-\x0D]"


def word_count(text: Column) -> Column:
    """Number of words between white space, 0 for null."""
    # Each word, with the white space around it, becomes one character.
    marks = F.regexp_replace(text, f"{_SPACE}*+{_WORD}++{_SPACE}*+", "x")
    return F.when(text.rlike(_WORD), F.length(marks)).otherwise(0).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE, limit: float = LIMIT) -> DataFrame:
    """How many words to take of each source, from ``source`` and ``size`` rows.

    Sources in the order of their code points (null last) have the ``weights``
    in turn and share ``share`` times all words by weight. A source gives at
    most ``limit`` times its own words; the others share what it leaves.
    Returns ``source``, ``place``, ``source_size``, ``target``.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("place", F.row_number().over(by_name))
               .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("place") - 1) % len(weights) + 1))
               .withColumn("cap", F.col("source_size") * float(limit)))
    # With the sources that reach their limit first in front, the words for one
    # unit of weight are most just where the remaining sources stay below theirs.
    before = Window.orderBy(F.col("cap") / F.col("weight"), "place").rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    return (sources.withColumn("unit", left / weight_left).withColumn("unit", F.max("unit").over(everything))
            .select("source", "place", "source_size",
                    F.least("cap", F.col("unit") * F.col("weight")).alias("target")))


def _given(value: Column, then) -> Column:
    """``then(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def _settle(state: Column, b: Column) -> Column:
    """Pair the unsettled document of ``state`` with document ``b``."""
    a = state["open"]

    def moved(m: Column) -> Column:
        # Words of probability that a can gain from b, and lose to it.
        draw = F.pmod(F.xxhash64(a["key"], b["key"]), F.lit(1 << 40)) / float(1 << 40)
        gains = draw * (m["gain"] + m["loss"]) < m["loss"]
        a_room, b_room = (1 - a["part"]) * a["size"], (1 - b["part"]) * b["size"]
        a_words, b_words = a["part"] * a["size"], b["part"] * b["size"]
        a_done = F.when(gains, a_room <= b_words).otherwise(a_words <= b_room)
        sign = F.when(gains, 1).otherwise(-1)
        return F.struct(a_done.alias("a_done"), gains.alias("gains"),
                        (a["part"] + sign * m_words(gains, m) / a["size"]).alias("a_part"),
                        (b["part"] - sign * m_words(gains, m) / b["size"]).alias("b_part"))

    def m_words(gains: Column, m: Column) -> Column:
        return F.when(gains, m["gain"]).otherwise(m["loss"])

    def after(r: Column) -> Column:
        settled = F.when(r["a_done"], a).otherwise(b)
        taken_once_more = r["a_done"] == r["gains"]
        return F.struct(
            F.when(r["a_done"], b.withField("part", r["b_part"])).otherwise(a.withField("part", r["a_part"])).alias("open"),
            F.array_append(state["settled"], settled.withField("part", taken_once_more.cast("double"))).alias("settled"))

    gain = F.least((1 - a["part"]) * a["size"], b["part"] * b["size"])
    loss = F.least(a["part"] * a["size"], (1 - b["part"]) * b["size"])
    return _given(F.struct(gain.alias("gain"), loss.alias("loss")), lambda m: _given(moved(m), after))


def _round_level(rows: DataFrame, block: int, level: int) -> DataFrame:
    """One level of the tree: ``place``, ``n`` (documents left open for this
    source), ``open`` and ``settled`` of each block of about ``block`` rows of
    ``place``, ``n`` and ``doc``. Long documents are paired first, so that the one
    left open tends to be short."""
    blocks = F.ceil(F.col("n") / block)
    number = F.pmod(F.xxhash64("doc.key", F.lit(level)), blocks)
    docs = rows.groupBy("place", blocks.alias("n"), number.alias("block")).agg(
        F.array_sort(F.collect_list("doc")).alias("docs"))
    start = F.struct(F.get("docs", F.lit(0)).alias("open"), F.slice("docs", 1, 0).alias("settled"))
    done = F.aggregate(F.slice("docs", 2, F.size("docs")), start, _settle)
    return docs.select("place", "n", done.alias("done")).select("place", "n", "done.open", "done.settled")


def _close(last: DataFrame) -> DataFrame:
    """Round the open document of the top blocks, and let settled ones of the
    block make up for the words that this adds or drops, long ones first."""
    doc = F.col("open")
    added = (F.round(doc["part"]) - doc["part"]) * doc["size"]

    def make_up(state: Column, d: Column) -> Column:
        off = state["off"]
        nearer = (d["part"] == (off > 0).cast("double")) & (d["size"] < 2 * F.abs(off))
        return F.when(nearer, F.struct(
            (off - F.signum(off) * d["size"]).alias("off"),
            F.array_append(state["docs"], d.withField("part", 1 - d["part"])).alias("docs"),
        )).otherwise(F.struct(off.alias("off"), F.array_append(state["docs"], d).alias("docs")))

    rounded = F.array(doc.withField("part", F.round(doc["part"])))
    closed = F.aggregate(F.array_sort("settled"), F.struct(added.alias("off"), rounded.alias("docs")), make_up)
    return last.select("place", closed["docs"].alias("settled"))


def mix_sources(docs: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE, limit: int = LIMIT,
                block: int = BLOCK) -> DataFrame:
    """Choose how often each document goes into a mix of all sources.

    Returns one row per row of ``docs``: ``doc_id``, ``size`` (its words),
    ``source_size`` and ``target`` (words of its source, and to take of it; see
    :func:`source_targets`) and ``taken``: ``size`` times the copies in the
    mix. The words taken of a source miss its target by at
    most half of one document. A null text is empty and a null source is a source; documents
    without words are taken as nothing. The choice depends on ids and texts
    only, so a second run agrees; rows with equal ids and texts count each.
    Texts of any length are counted whole; other columns are not read.
    """
    sizes = saved(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                              F.xxhash64("doc_id", "text").alias("key")), "mix_sizes")
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    targets = saved(source_targets(sizes, weights, share, limit).withColumn("rate", rate), "mix_targets", narrow=True)
    rows = sizes.withColumnRenamed("source", "of").join(targets, F.col("of").eqNullSafe(F.col("source")))
    part = F.col("rate") - F.floor("rate")
    doc = F.struct((-F.col("size")).alias("order"), "key", "doc_id", F.col("size").cast("double").alias("size"),
                   part.alias("part"))
    is_open = (F.col("size") > 0) & (part > 0)
    counts = saved(rows.where(is_open).groupBy("place").agg(F.count("*").alias("n")), "mix_counts", narrow=True)
    chosen = rows.where(~is_open).select("place", "doc_id", F.col("size").cast("double"), F.lit(0.0).alias("part"))
    left = counts.agg(F.max("n")).first()[0] or 0
    level, settled = rows.where(is_open).select("place", doc.alias("doc")).join(counts, "place"), []
    while left:
        done = saved(_round_level(level, block, len(settled)), "mix_level")
        settled += [_close(done.where("n = 1")), done.where("n > 1").select("place", "settled")]
        level = done.where("n > 1").select("place", "n", F.col("open").alias("doc"))
        left = math.ceil(left / block) if left > block else 0
    if settled:
        docs = reduce(DataFrame.unionAll, settled).select("place", F.explode("settled").alias("doc"))
        chosen = chosen.unionAll(docs.select("place", "doc.doc_id", "doc.size", "doc.part"))
    size = F.col("size").cast("bigint")
    return chosen.join(targets, "place").select(
        "doc_id", size.alias("size"), "source_size", "target",
        (size * (F.floor("rate") + F.col("part")).cast("bigint")).alias("taken"))

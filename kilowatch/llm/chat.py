"""Chat formatting of logged conversations.

Chat services often log a conversation again after every turn, so most logs
are the beginning of a longer one. Each log gets a rolling hash of its first 1,
2, ... turns; a log whose whole hash is a proper beginning of another one is
dropped by an anti-join, and only maximal conversations are rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kilowatch.llm.saved import saved


def _turn_hash(seed: int) -> Column:
    turn = F.xxhash64(F.lit(seed), "place", F.isnull("role"), "role", F.isnull("text"), "text")
    return turn.cast("decimal(20,0)")


def _turns(conversations: DataFrame) -> DataFrame:
    """Turns in order, with a hash of the conversation up to each of them.

    The hash of a beginning is the sum of 64-bit hashes of (place, role, text)
    under two seeds, so it rolls from turn to turn.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = (conversations.select("conv_id", "turn", "role", "text").distinct()
              .withColumn("place", F.row_number().over(order)))
    return placed.withColumns({"h1": F.sum(_turn_hash(1)).over(order), "h2": F.sum(_turn_hash(2)).over(order)})


def format_chats(conversations: DataFrame) -> DataFrame:
    """Render each maximal conversation as one training text.

    Returns ``conv_id``, ``n_turns``, ``n_logs`` (equal logs of it) and
    ``text``: ``<|role|>``, a line break, the turn's text and ``<|end|>`` for
    each turn. A log that begins a longer one is left out; of equal logs the
    one with the smallest ``conv_id`` stays. Turns are ordered by ``turn``
    (null first), then role and text; a turn repeated as a whole counts once;
    a null role is rendered as ``unknown``, a null text as empty. Each row
    without ``conv_id`` is a log of one turn. Other columns are not read.
    """
    rendered = F.concat(F.lit("<|"), F.coalesce("role", F.lit("unknown")), F.lit("|>\n"),
                        F.coalesce("text", F.lit("")), F.lit("<|end|>\n"))
    turn = F.struct("place", rendered.alias("text"), "h1", "h2")
    logs = (_turns(conversations.where("conv_id is not null"))
            .groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns")).withColumn("logs", F.lit(1)))
    # Nothing tells which rows without an id belong together; equal ones are counted.
    single = (conversations.where("conv_id is null").groupBy("conv_id", "role", "text").agg(F.count("*").alias("logs"))
              .withColumn("place", F.lit(1))
              .withColumns({f"h{seed}": _turn_hash(seed).cast("decimal(30,0)") for seed in (1, 2)}))
    logs = saved(logs.unionByName(single.select("conv_id", F.array(turn).alias("turns"), "logs"))
                 .withColumn("last", F.element_at("turns", -1)), "chats")
    beginnings = (logs.select(F.explode(F.slice("turns", 1, F.size("turns") - 1)).alias("turn"))
                  .select("turn.place", "turn.h1", "turn.h2").distinct())
    whole = (logs.groupBy(F.col("last.place").alias("place"), F.col("last.h1").alias("h1"), F.col("last.h2").alias("h2"))
             .agg(F.min("conv_id").alias("conv_id"), F.sum("logs").alias("n_logs")))
    maximal = whole.join(beginnings, ["place", "h1", "h2"], "left_anti")

    def without_id(h: str) -> Column:
        return F.when(F.isnull("conv_id"), F.col(h))

    maximal = maximal.select(F.col("conv_id").alias("kept_id"), without_id("h1").alias("kept_h1"),
                             without_id("h2").alias("kept_h2"), "n_logs")
    return logs.join(maximal, F.col("conv_id").eqNullSafe(F.col("kept_id"))
                     & without_id("last.h1").eqNullSafe(F.col("kept_h1"))
                     & without_id("last.h2").eqNullSafe(F.col("kept_h2"))).select(
        "conv_id", F.size("turns").alias("n_turns"), "n_logs",
        F.array_join(F.transform("turns", lambda t: t["text"]), "").alias("text"))

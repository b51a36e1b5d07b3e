"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilowatch.llm.saved import saved


def components(links: DataFrame) -> DataFrame:
    """Label each node of ``links`` (``a``, ``b``) with the smallest node it is
    connected to: ``node``, ``root``.

    Every round hangs the larger neighbours of a node onto its smallest one,
    then the smaller ones (alternating large and small stars), until each
    component is one star. The number of rounds grows with the logarithm of
    the longest path. A node with many links is summed up within each task
    before the shuffle, and the sums are written before they are joined, so
    that Spark can split the links of one node over many tasks.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = saved(edges.distinct(), "components", narrow=True)
    total = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = saved(both.groupBy("a").agg(F.min("b").alias("root"))
                         .withColumn("root", F.least("a", "root")), "components", narrow=True)
        edges = (both.where("b > a").join(smallest, "a")
                 .select(F.col("b").alias("a"), F.col("root").alias("b")).distinct())
        edges = saved(edges, "components", narrow=True)
        smallest = saved(edges.groupBy("a").agg(F.min("b").alias("root")), "components", narrow=True)
        edges = (edges.join(smallest, "a").where("b <> root")
                 .select(F.col("b").alias("a"), F.col("root").alias("b"))
                 .unionByName(smallest.select("a", F.col("root").alias("b")))
                 .distinct())
        edges = saved(edges, "components", narrow=True)
        before, total = total, edges.agg(
            F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if total == before:
            break
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        roots.select("node", F.col("node").alias("root")))

"""URL filter: rules first, then path templates learned for each host.

For each host the path segments form a tree. Below a node, a segment that few
of its pages share is variable and becomes a wildcard, unless its labels set it
apart; sibling branches whose
shares of bad pages do not differ significantly are merged. What remains are
templates such as ``/de|fr/*``. A template is blocked if its smoothed share of
good pages among the labelled ones is too low.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kilowatch.llm.saved import saved

NAMES = 50  # written out in a template for each group of branches

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: str | Column) -> Column:
    """What follows the first ``://`` up to the path, query or fragment, with
    A-Z lower-cased; empty without ``://`` or for null."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _URL, 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def path_of(url: str | Column) -> Column:
    """What follows the host up to the query or fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL, 2)


class Rule(NamedTuple):
    """``host`` and all its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def match_rules(rules: Sequence[Rule], host: Column, path: Column) -> tuple[Column, Column]:
    """The longest rule that fits, as text, and its verdict; else null."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), len(r.host))):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        name = F.when(fits, rule.host + rule.path).otherwise(name)
        verdict = F.when(fits, rule.verdict).otherwise(verdict)
    return name, verdict


def _branches(rows: DataFrame, min_share: float, z: float, low: Callable[[Column, Column], Column]) -> DataFrame:
    """The named branches below each template: ``host``, ``template``,
    ``segment`` and the ``branch`` it belongs to.

    A segment is named if it has a share of ``min_share`` of the node's pages,
    or if its labels differ from those of its siblings by more than chance
    explains among so many segments (a Chernoff bound). ``low`` tells from the
    numbers of labels and of bad ones whether a segment alone would be blocked;
    such segments are never merged with others.
    """
    node = ["host", "template"]
    counts = (rows.groupBy(*node, "segment")
              .agg(F.count("*").alias("pages"), F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("n_bad")))
    totals = counts.groupBy(*node).agg(
        F.sum("pages").alias("total"), F.count("*").alias("siblings"),
        F.sum("n").alias("all_n"), F.sum("n_bad").alias("all_bad"))
    others = (F.col("all_bad") - F.col("n_bad") + 1) / (F.col("all_n") - F.col("n") + 2)
    n_good = F.col("n") - F.col("n_bad")

    def surprise(count: Column, expected: Column) -> Column:
        return F.when(count > 0, count * F.log(count / F.col("n") / expected)).otherwise(0.0)

    differs = (surprise(F.col("n_bad"), others) + surprise(n_good, 1 - others)
               > z * z / 2 + F.log(F.col("siblings").cast("double")))
    named = (counts.join(totals, node)
             .where((F.col("pages") > 1) & ((F.col("pages") >= min_share * F.col("total")) | differs))
             .select(*node, "segment", "n", low(F.col("n"), F.col("n_bad")).cast("int").alias("low"),
                     ((F.col("n_bad") + 1) / (F.col("n") + 2)).alias("share")))
    order = Window.partitionBy(*node).orderBy("low", "share", "segment")
    spread = F.col("share") * (1 - F.col("share")) / (F.col("n") + 2)
    apart = ((F.col("low") != F.lag("low").over(order))
             | (F.col("share") - F.lag("share").over(order) > z * F.sqrt(spread + F.lag(spread).over(order))))
    merged = saved(named.withColumn("apart", F.coalesce(apart.cast("int"), F.lit(0))).select(
        *node, "segment", F.sum("apart").over(order).alias("group")), "url_filter", narrow=True)
    # Groups have no segment in common, so the first names tell them apart.
    names = F.array_sort(F.collect_list("segment"))
    name = F.concat(F.array_join(F.slice(names, 1, NAMES), "|"), F.when(F.size(names) > NAMES, "|...").otherwise(""))
    return merged.join(merged.groupBy(*node, "group").agg(name.alias("branch")), [*node, "group"]).drop("group")


def judge_urls(pages: DataFrame, rules: Sequence[Rule], labels: DataFrame,
               min_share: float = 0.02, z: float = 1.96, smoothing: float = 10.0,
               least_purity: float = 0.5) -> DataFrame:
    """Allow or block every URL.

    ``labels`` (``page_id``, ``bad`` 0 or 1) marks some of the pages. Returns
    one row per row of ``pages``: ``page_id``, ``host``, ``path``, ``rule``
    (the longest that fits, else null), ``verdict``, ``template`` and
    ``purity``, the share of good pages among the template's labelled ones,
    drawn towards the share of all labelled pages by ``smoothing`` pages.
    Paths of any depth are followed as long as labels can set their branches
    apart; ``/**`` stands for all segments after that. Empty segments do not count.
    A URL that is null or has no ``://`` has an empty host and path; without
    any labels nothing but the rules blocks. Repeated rows are judged each;
    other columns are not read.
    """
    marks = labels.where("page_id is not null").groupBy("page_id").agg(F.max("bad").alias("bad"))
    rows = saved(pages.select("page_id", host_of("url").alias("host"), path_of("url").alias("path"))
                 .join(marks, "page_id", "left")
                 .withColumns({"rest": F.filter(F.split("path", "/"), lambda s: s != ""), "template": F.lit("")}),
                 "url_filter")
    overall = rows.agg(F.avg(1 - F.col("bad"))).first()[0]
    overall = 1.0 if overall is None else overall

    def purity_of(n: Column, n_bad: Column) -> Column:
        return (n - n_bad + smoothing * overall) / (n + smoothing)

    def low(n: Column, n_bad: Column) -> Column:
        return purity_of(n, n_bad) < least_purity

    def split(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Rows whose template is complete, and those of nodes where it matters
        how it goes on: some of their labels alone could tip the verdict."""
        n, n_bad = F.count("bad"), F.coalesce(F.sum("bad"), F.lit(0))
        nodes = rows.where("size(rest) > 0").groupBy("host", "template").agg(
            ((n > 0) & low(n_bad, n_bad) & ~low(n - n_bad, F.lit(0))).alias("open"))
        rows = rows.join(saved(nodes.where("open"), "url_filter", narrow=True), ["host", "template"], "left")
        going_on = F.col("open").isNotNull() & (F.size("rest") > 0)
        end = F.when(F.size("rest") == 0, "").when(F.size("rest") == 1, "/*").otherwise("/**")
        ended = rows.where(~going_on).withColumn("template", F.concat("template", end))
        return ended.drop("rest", "open"), rows.where(going_on).drop("open")

    ended, rows = split(rows)
    while not rows.isEmpty():
        rows = rows.withColumn("segment", F.get("rest", F.lit(0)))
        branches = _branches(rows, min_share, z, low)
        done, rows = split(saved(rows.join(saved(branches, "url_filter", narrow=True), ["host", "template", "segment"], "left").select(
            "page_id", "host", "path", "bad", F.slice("rest", F.lit(2), F.size("rest")).alias("rest"),
            F.concat("template", F.lit("/"), F.coalesce("branch", F.lit("*"))).alias("template")), "url_filter"))
        ended = ended.unionByName(done)
    purity = ended.groupBy("host", "template").agg(
        purity_of(F.count("bad"), F.coalesce(F.sum("bad"), F.lit(0))).alias("purity"))
    rule, verdict = match_rules(rules, F.col("host"), F.col("path"))
    learned = F.when(F.col("purity") < least_purity, "block").otherwise("allow")
    return ended.join(saved(purity, "url_filter", narrow=True), ["host", "template"]).select(
        "page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, learned).alias("verdict"),
        "template", "purity")

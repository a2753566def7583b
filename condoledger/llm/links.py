"""URL filtering by rules and by trust that spreads over the links between hosts.

Trust starts at hosts that the rules allow and follows the links: pages link
to what they trust. Distrust starts at hosts that the rules block and runs
against the links: who links to a blocked host is suspect. Both are
personalised PageRank vectors over weighted host edges. A host without a
rule is blocked if its distrust clearly exceeds its trust and is not just a
trace of what reaches the host from all pages.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from condoledger.llm.common import checkpointed


# Links that one task passes scores over.
LINKS = 500_000


class Rule(NamedTuple):
    host: str
    path: str
    verdict: str


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule (struct of rule and verdict) for the host or a parent domain, and the path's start."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def host_edges(pages: DataFrame) -> DataFrame:
    """Count the links (source, target, weight) from each page's host to other hosts."""
    targets = F.regexp_extract_all(F.col("html"), F.lit(r"""(?i)href\s*=\s*["']?((?:https?:)?//[^"'\s>]+)"""), F.lit(1))
    found = pages.select(split_url(F.col("url"))[0].alias("source"), F.explode(targets).alias("link"))
    link = F.when(F.col("link").startswith("//"), F.concat(F.lit("http:"), "link")).otherwise(F.col("link"))
    return (
        found.select("source", split_url(link)[0].alias("target"))
        .where("source <> target AND source <> '' AND target <> ''")
        .groupBy("source", "target").agg(F.count("*").cast("double").alias("weight"))
    )


def personalised_rank(edges: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-6) -> DataFrame:
    """PageRank that restarts at the seeds: host and any number of columns of shares, each with the sum 1.

    Returns the same columns with each vector's scores. Edges are (source,
    target, weight). What dead ends hold is not passed on. Ends when five
    steps reach no new host and change the scores by less than ``tolerance``
    in total. Steps use as many tasks as the links need, so that a small
    graph leaves few shuffle files however many steps it takes.
    """
    names = [c for c in seeds.columns if c != "host"]
    total = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    edges = checkpointed(edges.join(total, "source").select("source", "target", (F.col("weight") / F.col("total")).alias("part")))
    tasks = edges.count() // LINKS + 1
    edges = checkpointed(edges.coalesce(tasks))
    restart = checkpointed(seeds.coalesce(tasks)).select("host", *(((1 - damping) * F.col(n)).alias(n) for n in names))
    rank, change, reached = seeds, 1.0, 1
    while change >= tolerance or reached:
        before = rank.select("host", *(F.col(n).alias("old_" + n) for n in names))
        for _ in range(5):
            passed = edges.join(rank, edges.source == rank.host).select(
                F.col("target").alias("host"), *((damping * F.col("part") * F.col(n)).alias(n) for n in names))
            rank = passed.unionByName(restart).coalesce(tasks).groupBy("host").agg(*(F.sum(n).alias(n) for n in names)).coalesce(tasks)
        rank = checkpointed(rank)
        old = {n: F.coalesce("old_" + n, F.lit(0.0)) for n in names}
        moved = sum(F.abs(F.col(n) - old[n]) for n in names)
        new = sum(((F.col(n) > 0) & (old[n] == 0)).cast("int") for n in names)
        change, reached = rank.join(before, "host", "left").agg(F.coalesce(F.sum(moved), F.lit(0.0)), F.coalesce(F.sum(new), F.lit(0))).first()
    return rank


def judge_urls(pages: DataFrame, edges: DataFrame, rules: Sequence[Rule], ratio: float = 2.0, floor: float = 0.01) -> DataFrame:
    """Judge every page's URL: the longest rule decides, else the host's trust and distrust.

    A host's seed share is the part of the allowed (blocked) pages it holds.
    Hosts are blocked if their distrust is at least ``ratio`` times their
    trust, and if at least the part ``floor`` of what they would get against
    the links from all pages comes from blocked ones. Neither depends on how
    many hosts there are. Returns page_id, host, path, rule, verdict, trust and
    distrust. Null or malformed URLs have an empty host, which no link reaches.
    """
    host, path = split_url(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    urls = urls.withColumn("found", longest_rule(F.col("host"), F.col("path"), rules))
    seen = checkpointed(urls.groupBy("host", F.col("found.verdict").alias("verdict")).count().where("host <> ''"))

    pages_of = lambda verdict: F.coalesce(F.sum(F.when(F.col("verdict") == verdict, F.col("count"))), F.lit(0))
    sums = [pages_of("allow").alias("allow"), pages_of("block").alias("block"), F.coalesce(F.sum("count"), F.lit(0)).alias("every")]
    hosts = seen.groupBy("host").agg(*sums)
    n_allowed, n_blocked, n_every = (n or 1 for n in seen.agg(*sums).first())
    trust = personalised_rank(edges, hosts.where("allow > 0").select("host", (F.col("allow") / n_allowed).alias("trust")))
    back = edges.select(F.col("target").alias("source"), F.col("source").alias("target"), "weight")
    against = personalised_rank(back, hosts.select("host", (F.col("block") / n_blocked).alias("distrust"), (F.col("every") / n_every).alias("reach")))
    scores = trust.join(against, "host", "full").na.fill(0.0, ["trust", "distrust"])
    from_blocked = F.col("distrust") * n_blocked / (F.col("reach") * n_every)
    judged = F.when((from_blocked >= floor) & (F.col("distrust") >= ratio * F.col("trust")), "block").otherwise("allow")
    return urls.join(scores, "host", "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", judged).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"))

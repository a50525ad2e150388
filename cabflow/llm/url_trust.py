"""Blocking web pages by rules and by the company their hosts keep."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.llm.common import with_results


class Rule(NamedTuple):
    """``verdict`` for pages of ``host`` and its subdomains whose path starts with ``path``."""
    verdict: str
    host: str
    path: str


RULES = (Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/"))


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, url_col: str = "url", html_col: str = "html",
               damping: float = 0.85, least_distrust: float = 2.0) -> DataFrame:
    """Every page with its host, path and verdict.

    The longest fitting rule decides (by host and path together). Where none
    fits, the host's standing in the link graph does: trust flows along links from
    the hosts of allowed pages, distrust flows back along them from hosts that a rule
    blocks as a whole, both as personalised PageRank. A blocked part of a host says
    nothing about its other pages. A host is blocked if its distrust is more than
    ``least_distrust`` times its trust.

    Adds ``host`` (with A-Z in lower case), ``path``, ``rule`` (host and path; null
    if none fits), ``trust``, ``distrust`` and ``verdict`` ("allow" or "block");
    input columns of these names are replaced. A null url, or one without "://",
    has an empty host and path and no place in the graph; such pages, and hosts
    that no rank reaches, are allowed. Repeated rows count as often as they occur.
    """
    rows = pages.select(F.struct("*").alias("row"), *_host_and_path(F.col(url_col)), F.col(html_col).alias("html"))
    rows = rows.withColumn("best", _longest_rule(rules))
    edges = host_links(rows)
    seeds = (rows.where("host != '' and best is not null").groupBy("host")
             .agg(F.count_if(F.col("best.verdict") == "allow").alias("allowed"), F.count_if((F.col("best.verdict") == "block") & (F.instr("best.rule", "/") == F.length("best.rule"))).alias("blocked"))).checkpoint()
    both_ways = edges.select(F.lit("trust").alias("kind"), "*").union(edges.select(F.lit("distrust"), "target", "source", "links"))
    weights = seeds.select("host", F.explode(F.array(F.struct(F.lit("trust").alias("kind"), F.col("allowed").alias("weight")),
                                                     F.struct(F.lit("distrust").alias("kind"), F.col("blocked").alias("weight")))).alias("seed"))
    ranks = link_ranks(both_ways, weights.select("seed.kind", "host", "seed.weight"), damping)
    standing = (ranks.groupBy(F.col("host").alias("ranked"))
                .agg(*[F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("rank"))), F.lit(0.0)).alias(kind) for kind in ("trust", "distrust")]))
    judged = rows.drop("html").join(standing, F.col("host") == F.col("ranked"), "left")
    by_links = F.when(F.col("distrust") > least_distrust * F.col("trust"), "block").otherwise("allow")
    return with_results("row", judged, {
        "host": F.col("host"), "path": F.col("path"), "rule": F.col("best.rule"), "trust": F.col("trust"), "distrust": F.col("distrust"),
        "verdict": F.coalesce("best.verdict", by_links)})


def host_links(rows: DataFrame) -> DataFrame:
    """Numbers of links between different hosts, from the absolute addresses in ``html``."""
    addresses = F.array_distinct(F.regexp_extract_all("html", F.lit(r'(?i)<a\s[^>]*?href\s*=\s*["\']?(?:https?:)?//([^/?#"\'\s>]+)'), F.lit(1)))
    found = rows.where("host != ''").select(F.col("host").alias("source"), F.explode(addresses).alias("target"))
    return (found.select("source", _ascii_lower(F.col("target")).alias("target")).where("source != target")
            .groupBy("source", "target").agg(F.count("*").alias("links")).checkpoint())


def link_ranks(edges: DataFrame, seeds: DataFrame, damping: float = 0.85, precision: float = 1e-9) -> DataFrame:
    """Personalised PageRank of each ``host``, for several graphs at once, told
    apart by ``kind``.

    A surfer starts at a seed, drawn by ``weight``, and goes on with the chance
    ``damping`` along a link, drawn by ``links``; else, or where there is none, the
    walk ends. Ranks only grow from step to step; once five steps add less than
    ``precision`` to all of them together, they have settled. Hosts that no seed
    reaches have no row. The lineage is cut every five steps.
    """
    shares = (edges.join(edges.groupBy("kind", "source").agg(F.sum("links").alias("all")), ["kind", "source"])
              .select("kind", F.col("source").alias("host"), "target", (F.lit(damping) * F.col("links") / F.col("all")).alias("share"))).checkpoint()
    totals = seeds.groupBy("kind").agg(F.sum("weight").alias("total"))
    start = (seeds.where("weight > 0").join(F.broadcast(totals), "kind")
             .select("kind", "host", ((1 - damping) * F.col("weight") / F.col("total")).alias("rank"))).checkpoint()
    ranks, before, total = start, -1.0, 0.0
    while total - before >= precision:
        for _ in range(5):
            passed = ranks.join(shares, ["kind", "host"]).select("kind", F.col("target").alias("host"), F.col("rank") * F.col("share"))
            ranks = start.union(passed).groupBy("kind", "host").agg(F.sum("rank").alias("rank"))
        ranks = ranks.checkpoint()
        before, total = total, ranks.agg(F.sum("rank")).first()[0] or 0.0
    return ranks


def _host_and_path(url: Column) -> tuple[Column, Column]:
    rest = F.get(F.split(url, "://", 2), F.lit(1))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return _ascii_lower(F.coalesce(host, F.lit(""))).alias("host"), F.coalesce(path, F.lit("")).alias("path")


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _longest_rule(rules: tuple[Rule, ...]) -> Column:
    """The verdict and text of the longest rule that fits ``host`` and ``path``."""
    best = F.lit(None).cast("struct<verdict:string,rule:string>")
    for rule in sorted(rules, key=lambda r: (len(r.host) + len(r.path), r)):
        fits = ((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)) & F.col("path").startswith(rule.path)
        best = F.when(fits, F.struct(F.lit(rule.verdict).alias("verdict"), F.lit(rule.host + rule.path).alias("rule"))).otherwise(best)
    return best

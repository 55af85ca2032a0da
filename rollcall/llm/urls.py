"""URL filters: rules first, and for the rest trust and distrust spread over the links between hosts."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.store import passing_tables, saved


class Rule(NamedTuple):
    """``verdict`` ("allow" or "block") for the host, its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)://([^/?#]*)([^?#]*)"
_LINK = r"""(?i)(?:href|src)\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>:]+)"""

#: Rounds of spreading in one job.
ROUNDS = 5
#: Trust that is too little for floating point to pass on.
LEAST = 1e-300
_WAYS = {"trust": "forward", "distrust": "backward", "more_trust": "forward", "more_distrust": "backward"}


def host(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z as a-z; empty for other strings and nulls."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), _UPPER, _LOWER)


def path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def fitting_rule(rules: list[Rule], host: Column, path: Column) -> Column:
    """verdict and name of the longest rule that fits, or null."""
    chosen = None
    for rule in sorted(set(rules), key=lambda r: (-len(r.host + r.path), r)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        value = F.struct(F.lit(rule.verdict).alias("verdict"), F.lit(rule.host + rule.path).alias("name"))
        chosen = F.when(fits, value) if chosen is None else chosen.when(fits, value)
    return F.lit(None).cast("struct<verdict:string,name:string>") if chosen is None else chosen


def host_links(pages: DataFrame) -> DataFrame:
    """source, target and weight of links between hosts, from the absolute links in pages.

    Weights of a host's links sum to 1. Links within a host are left out.
    """
    linked = pages.select(F.col("host").alias("source"), F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(_LINK), 1))).alias("target"))
    linked = linked.withColumn("target", F.translate("target", _UPPER, _LOWER)).filter("source != target and source != '' and target != ''")
    links = saved(linked.groupBy("source", "target").agg(F.count("*").alias("n")), "host_links")
    total = saved(links.groupBy("source").agg(F.sum("n").alias("total")), "host_link_totals")
    return saved(links.join(total, "source").select("source", "target", (F.col("n") / F.col("total")).alias("weight")), "host_link_weights")


def spread(links: DataFrame, seeds: DataFrame, follow: float = 0.85, tolerance: float = 1e-6) -> DataFrame:
    """Personalised PageRank of ``seeds`` (host, trust, distrust).

    Trust follows links forwards; distrust follows them backwards, to hosts
    that link to distrusted ones. Hosts without links give nothing on.

    Rounds go on until the last one added no more than ``tolerance`` of its
    value to any host's trust or distrust. A host that is reached for the
    first time gains its whole value, so every host that links lead to is
    reached, however far it is from the seeds.
    """
    weight = F.col("weight") * follow
    forward = links.select(F.col("source").alias("from"), F.col("target").alias("to"), weight.alias("forward"), F.lit(0.0).alias("backward"))
    backward = links.select(F.col("target").alias("from"), F.col("source").alias("to"), F.lit(0.0).alias("forward"), weight.alias("backward"))
    ways = saved(forward.unionAll(backward).groupBy("from", "to").agg(F.sum("forward").alias("forward"), F.sum("backward").alias("backward")), "host_ways")
    own = seeds.select("host", *((F.col(c) * (1 - follow)).alias(c) for c in ("trust", "distrust")))
    rank = own.withColumns({"more_trust": F.col("trust"), "more_distrust": F.col("distrust")})
    own = own.withColumns({"more_trust": F.lit(0.0), "more_distrust": F.lit(0.0)})
    growing = (F.col("more_trust") > F.col("trust") * tolerance + LEAST) | (F.col("more_distrust") > F.col("distrust") * tolerance + LEAST)
    while not rank.filter(growing).isEmpty():
        for _ in range(ROUNDS):
            moved = rank.join(ways, F.col("host") == F.col("from")).select(F.col("to").alias("host"), *((F.col(c) * F.col(way)).alias(c) for c, way in _WAYS.items()))
            rank = own.unionAll(moved).groupBy("host").agg(*(F.sum(c).alias(c) for c in _WAYS))
        rank = saved(rank, "host_rank")
    return rank.select("host", "trust", "distrust")


def judge_urls(pages: DataFrame, rules: list[Rule], margin: float = 1.0) -> DataFrame:
    """page_id, host, path, rule and verdict of every row of ``pages`` (page_id, url, html).

    The longest fitting rule decides. Where none fits, a host is blocked if
    its distrust is over ``margin`` times its trust. Seeds are the shares of
    a host's pages that rules allow and block; links carry both on. Hosts
    that neither reaches, and rows without a host, are allowed. rule is null
    where no rule fits. Repeated rows are kept.
    """
    read = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"), "html")
    ruled = read.withColumn("_rule", fitting_rule(rules, F.col("host"), F.col("path")))
    share = lambda verdict: F.avg(F.when(F.col("_rule.verdict") == verdict, 1.0).otherwise(0.0))
    with passing_tables(pages.sparkSession):
        seeds = saved(ruled.filter("host != ''").groupBy("host").agg(share("allow").alias("trust"), share("block").alias("distrust")), "host_seeds")
        rank = spread(host_links(read), seeds.filter("trust > 0 or distrust > 0"))
        blocked = saved(rank.filter(F.col("distrust") > F.col("trust") * margin).select("host", F.lit("block").alias("_method")), "blocked_hosts", keep=True)
    verdict = F.coalesce(F.col("_rule.verdict"), F.col("_method"), F.lit("allow"))
    return ruled.drop("html").join(blocked, "host", "left").select("page_id", "host", "path", F.col("_rule.name").alias("rule"), verdict.alias("verdict"))

"""URL verdicts from rules, and from trust that spreads over the host graph.

A URL that a rule fits gets the rule's verdict. All others are judged by host:
personalised PageRank spreads trust from the hosts of allowed pages along
links, and distrust from the hosts of blocked pages against them, because a
site that links to bad sites is suspect while a site they link to is not. A
host with more distrust than trust is blocked.

Hosts are connected by hyperlinks between them and by their names: a subdomain
and its parent domain vouch for each other. Everything is DataFrame operations
on counts by host, so pages of one large host are summed before any shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.workspace import Workspace, join_small
from quarry.sources.tables import read_table

# Verdicts by host and start of the path.
RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}

DAMPING = 0.85

# Ranks have settled when ROUNDS rounds, after which they are written and
# compared, change less than this part of all rank.
TOLERANCE = 1e-3
ROUNDS = 5

# Share of distrust in a host's trust and distrust from which it is blocked.
BLOCK_SHARE = 0.5

LINK = r"""(?i)\shref\s*=\s*["']?\s*((?:https?:)?//[^"'\s>]+)"""


def host_of(url: Column) -> Column:
    """What follows ``://`` up to the path, query, fragment or end, in ASCII
    lower case; empty for NULL or if there is no ``://``."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to the query, fragment or end."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule for the host or a parent domain whose path starts the path."""
    def fits(rule: str) -> Column:
        domain, slash, start = rule.partition("/")
        return ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start)
    ordered = sorted(rules, key=len, reverse=True)
    return F.coalesce(*(F.when(fits(rule), rule) for rule in ordered), F.lit(None).cast("string"))


def host_edges(pages: DataFrame) -> DataFrame:
    """(source, target, weight): links between hosts, and names in both ways."""
    found = pages.select("host", F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1))).alias("link"))
    target = host_of(F.when(F.col("link").startswith("//"), F.concat(F.lit("http:"), "link")).otherwise(F.col("link")))
    links = found.select(F.col("host").alias("source"), target.alias("target")).groupBy("source", "target").agg(
        F.count(F.lit(1)).cast("double").alias("weight"))
    hosts = pages.select("host").distinct().union(links.select("target")).distinct()
    labels = F.split("host", r"\.")
    parents = hosts.select("host", F.explode(F.transform(F.sequence(F.lit(1), F.greatest(F.size(labels) - 1, F.lit(1))), lambda k: F.struct(
        F.array_join(F.slice(labels, k, F.size(labels)), ".").alias("child"),
        F.array_join(F.slice(labels, k + 1, F.size(labels)), ".").alias("parent")))).alias("step")).select("step.*").filter(
        "parent like '%.%'").distinct()
    named = parents.select(F.col("child").alias("source"), F.col("parent").alias("target"), F.lit(1.0).alias("weight"))
    edges = reduce(DataFrame.union, [links, named, named.select(F.col("target").alias("source"), F.col("source").alias("target"), "weight")])
    return edges.filter("source <> target and source <> '' and target <> ''").groupBy("source", "target").agg(F.sum("weight").alias("weight"))


def spread(edges: DataFrame, seeds: DataFrame, work: Workspace, tolerance: float = TOLERANCE) -> DataFrame:
    """Personalised PageRank of each kind: (kind, host, rank), repeated until it
    settles. ``edges`` are
    (kind, source, target, weight), ``seeds`` (kind, host, weight). Ranks keep
    the scale of the seeds' weights, so those of two kinds can be compared."""
    out = edges.groupBy("kind", "source").agg(F.sum("weight").alias("total"))
    steps = work.save("steps", edges.join(out, ["kind", "source"]).select("kind", F.col("source").alias("host"), "target", (F.col("weight") / F.col("total")).alias("part")))
    ranks = work.save("start", seeds.select("kind", "host", F.col("weight").alias("rank")))
    again = ranks.select("kind", "host", ((1 - DAMPING) * F.col("rank")).alias("rank"))
    while True:
        before = ranks.select("kind", "host", F.lit(0.0).alias("rank"), F.col("rank").alias("before"))
        for _ in range(ROUNDS):
            moved = ranks.join(steps, ["kind", "host"]).select("kind", F.col("target").alias("host"), (DAMPING * F.col("rank") * F.col("part")).alias("rank"))
            ranks = moved.union(again).groupBy("kind", "host").agg(F.sum("rank").alias("rank"))
        compared = work.save("ranks", ranks.withColumn("before", F.lit(0.0)).union(before).groupBy("kind", "host").agg(
            F.sum("rank").alias("rank"), F.sum("before").alias("before")))
        ranks = compared.select("kind", "host", "rank")
        change, whole = compared.agg(F.sum(F.abs(F.col("rank") - F.col("before"))), F.sum("rank")).first()
        if not whole or change <= tolerance * whole:
            return ranks


def filter_urls(pages: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule`` (NULL if none
    fits), ``verdict`` (allow or block), and the host's ``trust`` and
    ``distrust``. A host that neither reaches, such as the empty one of a NULL
    URL, is allowed."""
    work = Workspace(pages.sparkSession, "urls")
    judged = pages.select(F.col("page_id"), host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), F.col("html").cast("string").alias("html")).withColumn(
        "rule", fitting_rule(F.col("host"), F.col("path"), rules))
    by_rule = F.coalesce(*(F.when(F.col("rule") == rule, verdict) for rule, verdict in rules.items()), F.lit(None).cast("string"))
    judged = judged.withColumn("by_rule", by_rule)
    links = work.save("links", host_edges(judged))
    edges = links.select(F.lit("allow").alias("kind"), "source", "target", "weight").union(
        links.select(F.lit("block").alias("kind"), F.col("target").alias("source"), F.col("source").alias("target"), "weight"))
    seeds = judged.filter("by_rule is not null").groupBy(F.col("by_rule").alias("kind"), "host").agg(F.count(F.lit(1)).cast("double").alias("weight"))
    ranks = spread(edges, seeds, work)
    rank = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("rank"))), F.lit(0.0))
    hosts = work.save("hosts", ranks.groupBy("host").agg(rank("allow").alias("trust"), rank("block").alias("distrust")))
    scored = join_small(judged.drop("html"), hosts, ["host"], "left").fillna(0.0, ["trust", "distrust"])
    blocked = F.col("distrust") > BLOCK_SHARE * (F.col("trust") + F.col("distrust"))
    return scored.select("page_id", "host", "path", "rule", F.coalesce("by_rule", F.when(blocked, "block").otherwise("allow")).alias("verdict"), "trust", "distrust")


def run(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts on the ``pages`` table."""
    return filter_urls(read_table(spark, root, "pages"))

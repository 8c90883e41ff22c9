"""URL filtering by rules, extended to unlisted hosts over the link graph.

Rules name a host and a path prefix.  Hosts with more allowed than blocked
pages are trusted seeds, hosts with more blocked ones are distrusted seeds.
Personalised PageRank spreads trust from its seeds along links, and distrust
from its seeds against them, to the hosts that link to a blocked one.  What
counts is the share of a host's whole PageRank that comes from the seeds, which
does not depend on the size of the graph.  A page without a rule gets the
verdict of its host.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.session import checkpointed

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?([^"'\s>]+)"""


def url_host(url: Column) -> Column:
    """Host of an absolute URL, A-Z lower-cased; empty for null or no ``://``."""
    host = F.regexp_extract(url, _URL, 1)
    return F.coalesce(F.translate(host, ascii_uppercase, ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """Path of an absolute URL, without query and fragment; else empty."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest of ``rules`` that fits, or null.

    A rule such as ``example.com/en/`` fits its host and all subdomains when
    the path starts with the rule's path.
    """
    fits = []
    for rule in sorted(rules, key=lambda rule: (-len(rule), rule)):
        name, slash, rest = rule.partition("/")
        on_host = (host == name) | F.endswith(host, F.lit(f".{name}"))
        fits.append(F.when(on_host & F.startswith(path, F.lit(slash + rest)), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def host_links(pages: DataFrame) -> DataFrame:
    """Distinct links between different hosts: ``source``, ``target``.

    ``pages`` has ``host`` and ``html``.  Relative links stay on their host
    and are left out.
    """
    link = F.explode(F.array_distinct(F.transform(
        F.regexp_extract_all("html", F.lit(_LINK), F.lit(1)),
        lambda href: url_host(F.when(href.startswith("//"), F.concat(F.lit("http:"), href)).otherwise(href)))))
    return (pages.select(F.col("host").alias("source"), link.alias("target"))
            .where("source <> '' and target <> '' and source <> target").distinct())


def page_ranks(links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 0.01) -> DataFrame:
    """PageRank of every host with restarts at the seeds, and with restarts at all hosts.

    ``seeds`` has ``kind`` (trust or distrust), ``host`` and ``score``.  A
    host passes ``damping`` of its rank on, in equal parts over its links:
    forwards for trust, backwards for distrust.  The rest comes from restarts:
    each seed restarts with its score (``seeded``), each host with one
    (``plain``).  Steps end when less than ``tolerance`` of all rank is still
    on the move.  A step is one join and one combining sum over what the last
    step moved, and is saved, so a lost executor repeats only the running step.
    """
    arcs = (links.select(F.lit("trust").alias("kind"), F.col("source").alias("host"), F.col("target").alias("to"))
            .union(links.select(F.lit("distrust"), "target", "source")))
    degrees = arcs.groupBy("kind", "host").agg((damping / F.count("*")).alias("part"))
    arcs = checkpointed(arcs.join(degrees, ["kind", "host"]), "host_arcs")
    hosts = arcs.select("kind", "host").union(arcs.select("kind", "to")).union(seeds.select("kind", "host")).distinct()
    moving = checkpointed(hosts.join(seeds, ["kind", "host"], "left").select(
        "kind", "host", ((1 - damping) * F.coalesce("score", F.lit(0.0))).alias("seeded"), F.lit(1 - damping).alias("plain")), "host_ranks")
    ranks, start = moving, moving.count() * (1 - damping)
    while True:
        moving = checkpointed(arcs.join(moving, ["kind", "host"]).groupBy("kind", F.col("to").alias("host")).agg(
            F.sum(F.col("seeded") * F.col("part")).alias("seeded"), F.sum(F.col("plain") * F.col("part")).alias("plain")), "host_ranks")
        ranks = ranks.union(moving)
        if (moving.agg(F.sum("plain")).first()[0] or 0.0) <= tolerance * start:
            return ranks.groupBy("kind", "host").agg(F.sum("seeded").alias("seeded"), F.sum("plain").alias("plain"))


def propagate(links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 0.01) -> DataFrame:
    """``trust`` and ``distrust`` of each host: the share of its rank that comes from seeds.

    The restart of a host that is no seed itself says nothing about it and is
    left out, so only what it receives over links counts.
    """
    own = F.when(F.col("score").isNull(), 1 - damping).otherwise(0.0)
    shares = (page_ranks(links, seeds, damping, tolerance).join(seeds, ["kind", "host"], "left")
              .select("kind", "host", F.when(F.col("seeded") > 0, F.col("seeded") / (F.col("plain") - own)).otherwise(0.0).alias("share")))
    return shares.groupBy("host").agg(*[
        F.coalesce(F.max(F.when(F.col("kind") == kind, F.col("share"))), F.lit(0.0)).alias(kind) for kind in ("trust", "distrust")])


def filter_urls(pages: DataFrame, allow: Sequence[str], block: Sequence[str],
                threshold: float = 0.1) -> DataFrame:
    """Judge every page: ``page_id, host, path, rule, verdict, trust, distrust``.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are
    ignored.  The longest fitting rule decides.  Without one, a page is
    blocked when its host's distrust is above ``threshold`` and above its
    trust, and allowed otherwise, also when nothing is known of the host.
    A null or relative URL has an empty host and is allowed.  Repeated rows
    are judged each, an empty table gives an empty result.
    """
    judged = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "html")
    judged = judged.withColumn("rule", matching_rule(F.col("host"), F.col("path"), [*allow, *block]))
    blocked = F.col("rule").isin(list(block))
    # The more frequent verdict makes a host a seed, weighed by its share of all the host's pages.
    share = judged.groupBy("host").agg(F.avg(F.when(blocked, 1.0).otherwise(0.0)).alias("bad"),
                                       F.avg(F.when(~blocked, 1.0).otherwise(0.0)).alias("good"))
    seeds = (share.where("host <> '' and bad <> good")
             .select(F.when(F.col("bad") > F.col("good"), "distrust").otherwise("trust").alias("kind"), "host",
                     F.greatest("bad", "good").alias("score")))
    scores = propagate(host_links(judged), checkpointed(seeds, "host_seeds"))
    trust, distrust = F.coalesce("trust", F.lit(0.0)), F.coalesce("distrust", F.lit(0.0))
    spread = F.when((distrust > threshold) & (distrust > trust), "block").otherwise("allow")
    return (judged.drop("html").join(scores, "host", "left")
            .select("page_id", "host", "path", "rule",
                    F.when(blocked, "block").when(F.col("rule").isNotNull(), "allow").otherwise(spread).alias("verdict"),
                    trust.alias("trust"), distrust.alias("distrust")))

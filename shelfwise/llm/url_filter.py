"""URL rules, and judgement of other hosts by the link graph.

Rules settle the urls they match.  For the rest, trust spreads from hosts with
allowed pages along their links, as a PageRank that restarts at these hosts, and
distrust spreads against the links from hosts that are blocked as a whole, since
who links to them is suspect.  A host is blocked if distrust makes up more than
a threshold of what it has received.

Everything is a Spark expression.  Defined results: a url that is NULL or has no
``://`` has an empty host and path, matches no rule and is allowed; rows that
repeat a page_id are judged one by one; repeated links count as often as they
occur; extra columns are ignored.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: (verdict, host and path): block or allow urls of the host and its subdomains
#: whose path starts so.  The longest matching rule wins.
RULES = (
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
)

_LINK = r"""(?i)\bhref\s*+=\s*+["']?+((?:https?:)?//[^"'\s>]++)"""


def host_of(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*+)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*+([^?#]*+)", 1)


def matched_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct of verdict and rule, or NULL."""
    found = F.lit(None)
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        domain, _, start = rule.partition("/")
        fits = F.concat(F.lit("."), host).endswith("." + domain) & path.startswith("/" + start)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """Links between different hosts: source, target and their number n."""
    links = F.explode(F.regexp_extract_all("html", F.lit(_LINK), F.lit(1))).alias("link")
    absolute = F.when(F.col("link").startswith("//"), F.concat(F.lit("http:"), "link")).otherwise(F.col("link"))
    found = pages.select(host_of(F.col("url")).alias("source"), links)
    found = found.select("source", host_of(absolute).alias("target"))
    return found.where("source <> target and source <> '' and target <> ''").groupBy("source", "target").agg(F.count("*").alias("n"))


def spread(links: DataFrame, seeds: DataFrame, damping: float = 0.85, steps: int = 20) -> DataFrame:
    """Personalised PageRank of two kinds at once.

    ``links`` has kind, source, target and n, ``seeds`` has kind, host and its
    weight.  Each kind restarts at its own seeds, whose weights are scaled to 1, and
    so does what hosts without links would pass on; scores of a kind sum to 1.
    What is left to move after all steps is below ``damping ** steps``."""
    totals = seeds.groupBy("kind").agg(F.sum("weight").alias("total"))
    restart = seeds.join(F.broadcast(totals), "kind").select("kind", "host", (F.col("weight") / F.col("total")).alias("score")).checkpoint()
    if links.isEmpty():
        return restart
    sent = links.groupBy("kind", "source").agg(F.sum("n").alias("sent"))
    shares = links.join(sent, ["kind", "source"]).select("kind", F.col("source").alias("host"), "target", (F.col("n") / F.col("sent")).alias("share")).checkpoint()
    scores = restart
    for _ in range(steps):
        moved = shares.join(scores, ["kind", "host"]).select("kind", F.col("target").alias("host"), (damping * F.col("score") * F.col("share")).alias("score"))
        moved = moved.groupBy("kind", "host").agg(F.sum("score").alias("score")).checkpoint()
        arrived = moved.groupBy("kind").agg(F.sum("score").alias("arrived"))  # one row per kind
        back = F.col("score") * (1 - F.coalesce("arrived", F.lit(0.0)))
        returned = restart.join(F.broadcast(arrived), "kind", "left").select("kind", "host", back.alias("score"))
        scores = moved.union(returned).groupBy("kind", "host").agg(F.sum("score").alias("score")).checkpoint()
    return scores


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, threshold: float = 0.5) -> DataFrame:
    """Per page: page_id, host, path, rule and verdict, and the share of
    distrust of hosts that the link graph reaches."""
    judged = (
        pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
        .withColumn("matched", matched_rule(F.col("host"), F.col("path"), rules))
    )
    # An allowed part vouches for its host; a blocked part does not condemn it.
    kind = F.when(F.col("matched.verdict") == "allow", "trust").when(F.col("matched.rule").rlike("^[^/]*/$"), "distrust")
    seeds = judged.select(kind.alias("kind"), "host").where("kind is not null").groupBy("kind", "host").agg(F.count("*").alias("weight"))
    links = host_links(pages).checkpoint()
    both = links.select(F.lit("trust").alias("kind"), "source", "target", "n").union(
        links.select(F.lit("distrust"), F.col("target"), F.col("source"), "n")
    )
    score = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0))
    hosts = spread(both, seeds).groupBy("host").agg((score("distrust") / (score("trust") + score("distrust"))).alias("distrust")).checkpoint()
    verdict = F.coalesce("matched.verdict", F.when(F.col("distrust") > threshold, "block").otherwise("allow"))
    return judged.join(hosts, "host", "left").select("page_id", "host", "path", "matched.rule", verdict.alias("verdict"), "distrust")

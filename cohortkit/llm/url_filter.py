"""Judge web pages by url rules, and by where their host stands in the link graph.

Rules decide for the pages they fit. Other pages follow their host: trust spreads
from allowed hosts along links, distrust from blocked ones against them (who links
to bad hosts is suspect), both as personalised PageRank over host edges, relative
to the PageRank that all hosts together give.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.session import ensure_checkpoint_dir

#: Share of a score that is handed on over links.
DAMPING = 0.85
#: Scores are final once none changes by more than this share of it.
TOLERANCE = 1e-3
#: A host is blocked from this distrust on, if it has less trust; a wholly blocked host has 1 at least.
LEAST_DISTRUST = 0.5

_LINK = r"""(?i)\shref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add host (A-Z lower-cased) and path of url; both are empty without a `://`."""
    part = lambda n: F.coalesce(F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)([^?#]*)", n), F.lit(""))
    return pages.withColumns({"host": _lower(part(1)), "path": part(2)})


def _rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """host and the rules (longest first) for it or a domain that it belongs to."""
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    own = rules.select(
        F.substring_index("rule", "/", 1).alias("domain"),
        F.struct(F.length("rule").alias("length"), "rule", F.expr("substring(rule, instr(rule, '/'))").alias("start"), "verdict").alias("rule"),
    )
    found = hosts.select("host", F.explode(domains).alias("domain")).join(own, "domain")
    return found.groupBy("host").agg(F.sort_array(F.collect_set("rule"), asc=False).alias("rules"))


def spread_scores(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """host, trust and distrust after spreading the seeds' over edges (source, target, links).

    What a host receives is divided by what it would if all hosts were full seeds,
    so it does not matter how many others share a neighbour. Its own seed is added.
    Each round is one join and one sum over hosts, written to the checkpoint folder.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    total = lambda by: edges.groupBy(by).agg(F.sum("links").alias("total"))
    share = (F.col("links") / F.col("total")).alias("share")
    forward = edges.join(total("source"), "source").select(F.col("source").alias("host"), F.lit("trust").alias("kind"), F.col("target").alias("to"), share)
    backward = edges.join(total("target"), "target").select(F.col("target").alias("host"), F.lit("distrust").alias("kind"), F.col("source").alias("to"), share)
    flows = forward.union(backward).checkpoint()
    hosts = seeds.select("host", "trust", "distrust").union(edges.selectExpr("explode(array(source, target)) AS host", "0D", "0D"))
    hosts = hosts.groupBy("host").agg(F.max("trust").alias("trust"), F.max("distrust").alias("distrust"))
    seeds = hosts.selectExpr("host", "stack(2, 'trust', trust, 'distrust', distrust) as (kind, seed)").checkpoint()
    scores = seeds.selectExpr("*", "0D AS score", "0D AS most")
    while True:
        handed = flows.join(scores, ["host", "kind"]).select(
            F.col("to").alias("host"), "kind", *((DAMPING * F.col("share") * (seed + F.col(c))).alias(c) for seed, c in ((F.col("seed"), "score"), (F.lit(1.0), "most")))
        )
        received = handed.groupBy("host", "kind").agg(F.sum("score").alias("score"), F.sum("most").alias("most"))
        new = seeds.join(received, ["host", "kind"], "left").fillna(0.0, ["score", "most"])
        new = new.join(scores.select("host", "kind", F.col("most").alias("old")), ["host", "kind"]).checkpoint()
        change = new.where("most > 0").agg(F.max((F.col("most") - F.col("old")) / F.col("most"))).first()[0] or 0.0
        scores = new.drop("old")
        if change <= TOLERANCE:
            break
    standing = F.col("seed") + F.when(F.col("most") > 0, F.col("score") / F.col("most")).otherwise(0.0)
    of = lambda kind: F.sum(F.when(F.col("kind") == kind, standing).otherwise(0.0)).alias(kind)
    return scores.groupBy("host").agg(of("trust"), of("distrust"))


def judge_pages(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add host, path, rule, verdict, trust and distrust to pages, which must have url and html.

    rules has rule (`domain/start of path`) and verdict (allow or block). A rule
    fits its domain and all subdomains if the path starts with the rule's; the
    longest one wins. rule is null where none fits; the verdict is then block if
    the host's distrust is at least LEAST_DISTRUST and above its trust, else
    allow. A host's seeds are the shares of its pages that rules allow and block.
    Null urls have no host, null html no links; repeated pages count each time.
    """
    judged = with_host_and_path(pages.drop("host", "path", "rule", "verdict", "trust", "distrust"))
    by_host = _rules_by_host(judged.select("host").distinct(), rules)
    judged = judged.join(by_host, "host", "left")
    fitting = F.filter("rules", lambda r: F.col("path").startswith(r["start"]))
    judged = judged.withColumn("_fits", F.get(fitting, F.lit(0))).drop("rules")
    mean = lambda verdict: F.avg(F.when(F.col("_fits.verdict") == verdict, 1.0).otherwise(0.0))
    seeds = judged.where("host != ''").groupBy("host").agg(mean("allow").alias("trust"), mean("block").alias("distrust"))
    links = with_host_and_path(pages).select(F.col("host").alias("source"), F.explode(F.regexp_extract_all("html", F.lit(_LINK), F.lit(1))).alias("target"))
    edges = links.select("source", _lower(F.col("target")).alias("target")).where("source != target AND source != ''").groupBy("source", "target").agg(F.count("*").alias("links"))
    judged = judged.join(spread_scores(edges.checkpoint(), seeds), "host", "left").fillna(0.0, ["trust", "distrust"])
    by_links = F.when((F.col("distrust") >= LEAST_DISTRUST) & (F.col("distrust") > F.col("trust")), "block").otherwise("allow")
    return judged.withColumns({"rule": F.col("_fits.rule"), "verdict": F.coalesce("_fits.verdict", by_links)}).drop("_fits")

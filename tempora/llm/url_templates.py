"""URL filter by rules and path templates, in DataFrame operations only.

Rules of host and path decide the URLs they fit, the longest first. These
decisions are the labels from which each host's path templates are judged:
segments that vary are generalised to wildcards, labelled siblings with similar
shares of blocked URLs are merged, and a template is rejected when its smoothed share of
blocked URLs is high. A template without labels of its own rejects nothing.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempora.llm.frames import kept_table

#: Host with path prefix, and whether matching URLs are blocked.
RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}

#: Levels of the tree; what lies deeper counts as one segment.
DEPTH = 5
#: Up to so many different segments below a parent are branches of their own.
BRANCHES = 20
#: Among more, a segment with this share of the parent's URLs still is one,
FREQUENT = 0.05
#: and so is one with so many labels whose blocked share is so many standard errors from that of its siblings.
LEAST_LABELS, APART_ERRORS = 5, 3.0
#: Keys over which the segments below one parent are dealt.
DEALS = 32
#: Smoothed blocked share from which a template is rejected; it takes at least eight labels to reach it.
REJECT = 0.9


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to a slash, question mark, hash or the end; A-Z lower-cased."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host, up to a question mark, hash or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits: its host or a subdomain of it, and a path with its prefix; else null."""
    fits = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, rest = rule.partition("/")
        fits = F.when(((host == name) | host.endswith("." + name)) & path.startswith(slash + rest), F.lit(rule)).otherwise(fits)
    return fits


def path_templates(urls: DataFrame) -> DataFrame:
    """Template and smoothed blocked share of every path of every host.

    ``urls`` has ``host``, ``path`` and ``verdict`` (null where unlabelled). Level by level, a parent with more than
    ``BRANCHES`` different segments below it gets a wildcard for them. Segments stay apart if they hold a
    ``FREQUENT`` share of the parent's URLs, or if their labels clearly differ from those of their siblings.
    Returns ``host``, ``path``, ``template``, ``labelled`` and ``purity``; without labels ``purity`` is null.
    """
    blocked = F.count_if(F.col("verdict") == "block").alias("blocked")
    counts = ["n", "labelled", "blocked"]
    leaves = urls.groupBy("host", "path").agg(F.count("*").alias("n"), F.count("verdict").alias("labelled"), blocked)
    # numbers and long codes vary by nature; generalising them first keeps the tree small
    shape = F.regexp_replace(F.regexp_replace("path", r"(?<=/)[^/]*\d[^/.]*", "*"), r"(?<=/)[^/]{40,}", "*")
    leaves = leaves.select("*", F.split(shape, "/").alias("segments"), F.lit("").alias("template"))
    for depth in range(1, DEPTH + 1):
        rest = F.array_join(F.slice("segments", depth + 1, F.greatest(F.size("segments") - depth, F.lit(0))), "/")
        here = F.when(F.size("segments") > depth, F.get("segments", F.lit(depth)) if depth < DEPTH else rest)
        leaves = kept_table(leaves.withColumn("segment", here), "path_tree")
        children = leaves.where("segment IS NOT NULL").groupBy("host", "template", "segment").agg(*[F.sum(c).alias(c) for c in counts])
        parents = children.groupBy("host", "template").agg(F.count("*").alias("kinds"), *[F.sum(c).alias(f"all_{c}") for c in counts]).where(
            F.col("kinds") > BRANCHES)
        # a parent may hold most of a site's segments, so they are dealt over several keys
        parents = parents.withColumn("deal", F.explode(F.sequence(F.lit(0), F.lit(DEALS - 1))))
        below = children.withColumn("deal", F.pmod(F.xxhash64("segment"), F.lit(DEALS)).cast("int")).join(parents, ["host", "template", "deal"])
        others = F.col("all_labelled") - F.col("labelled")
        share, usual = F.try_divide("blocked", "labelled"), F.try_divide(F.col("all_blocked") - F.col("blocked"), others)
        pooled = F.try_divide("all_blocked", "all_labelled")
        error = F.sqrt((pooled * (1 - pooled)) * (F.try_divide(F.lit(1), F.col("labelled")) + F.try_divide(F.lit(1), others)))
        apart = (F.col("labelled") >= LEAST_LABELS) & (F.abs(share - usual) > APART_ERRORS * error)
        varies = below.where(~((F.col("n") >= FREQUENT * F.col("all_n")) | F.coalesce(apart, F.lit(False)))).select(
            "host", "template", "segment", F.lit("*").alias("wildcard"))
        leaves = leaves.join(varies, ["host", "template", "segment"], "left").withColumn(
            "template", F.when(F.col("segment").isNull(), F.col("template")).otherwise(
                F.concat_ws("/", "template", F.coalesce("wildcard", "segment")))).drop("segment", "wildcard")
    leaves = kept_table(leaves.select("host", "path", "template", "labelled", "blocked"), "path_tree")
    nodes = leaves.groupBy("host", "template").agg(F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked")).where(
        "labelled > 0").withColumn("parent", F.regexp_replace("template", r"[^/]*$", ""))
    # labelled siblings whose blocked shares are alike are judged together
    family = nodes.groupBy("host", "parent").agg(F.sum("labelled").alias("all_labelled"), F.sum("blocked").alias("all_blocked"))
    wide = F.col("all_blocked") / F.col("all_labelled")
    alike = F.abs(F.col("blocked") / F.col("labelled") - wide) <= F.sqrt(wide * (1 - wide) / F.col("labelled"))
    good, bad = (F.when(alike, F.col(f"all_{c}")).otherwise(F.col(c)) for c in ("labelled", "blocked"))
    judged = nodes.join(family, ["host", "parent"]).select("host", "template", ((bad + 1) / (good + 2)).alias("purity"))
    return leaves.select("host", "path", "template", "labelled").join(judged, ["host", "template"], "left")


def judge_urls(pages: DataFrame, page_id: str = "page_id", url: str = "url", rules: dict[str, str] | None = None) -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.

    A URL that no rule fits is blocked if its template is: of the URLs there that have a rule, nearly all are
    blocked. Without such evidence it is allowed. A URL that is null or has no ``://`` has an empty host
    and path.
    """
    rules = rules or RULES
    rows = pages.select(F.col(page_id).alias("page_id"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    rows = rows.withColumn("rule", rule_for(F.col("host"), F.col("path"), rules))
    verdict = F.lit(None).cast("string")
    for rule, said in rules.items():
        verdict = F.when(F.col("rule") == rule, F.lit(said)).otherwise(verdict)
    rows = rows.withColumn("verdict", verdict)
    rejected = path_templates(rows).where(F.col("purity") >= REJECT).select("host", "path", F.lit("block").alias("template_verdict"))
    return rows.join(rejected, ["host", "path"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", "template_verdict", F.lit("allow")).alias("verdict"))

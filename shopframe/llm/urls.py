"""Allow or block web addresses by rules and, where none fits, by a tree of path templates.

A rule names a host and the beginning of a path; it covers the host's subdomains
and the longest fitting rule decides.  Addresses that rules decide are also the labels
from which the rest are judged.

Per host, paths form a tree of segments.  A segment that varies (it has a digit,
or is one of many rare ones in its place whose labels agree with the others') becomes a wildcard, so that
``/en/7817`` and ``/en/9034`` share the template ``/en/*``.  The tree is read from the
host downwards: each branch has a share of blocked labels, smoothed towards its
parent's.  Sister branches whose shares don't differ more than chance allows are merged and
share their labels.  A template is blocked if its smoothed share reaches ``MIN_BLOCKED``.

Defined cases: a null address or one without ``://`` has an empty host and path, which form a
host of their own; a host without labels is allowed; repeated rows are judged alike.  Other columns are not read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.session import broadcast_if_small, cut_lineage, stored

#: Host, beginning of the path, verdict.
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
WILDCARD = "*"
MIN_SEGMENT_SHARE = 0.02
PRIOR_LABELS = 10.0
MIN_BLOCKED = 0.8
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: tuple[tuple[str, str, str], ...]) -> Column:
    """Struct (rule, verdict) of the longest fitting rule, else null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for at, start, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == at) | host.endswith("." + at)) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(at + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _smoothed(labelled: Column, blocked: Column, towards: Column) -> Column:
    return (blocked + PRIOR_LABELS * towards) / (labelled + PRIOR_LABELS)


def _differs(labelled: Column, blocked: Column, all_labelled: Column, all_blocked: Column) -> Column:
    """Whether a branch's share of blocked labels differs from that of its sisters by more than chance allows."""
    one, rest = F.lit(1), all_labelled - labelled
    pooled = (all_blocked + 0.5) / (all_labelled + 1)
    gap = F.abs(blocked / F.greatest(labelled, one) - (all_blocked - blocked) / F.greatest(rest, one))
    error = F.sqrt(pooled * (1 - pooled) * (1 / F.greatest(labelled, one) + 1 / F.greatest(rest, one)))
    return (labelled > 0) & (rest > 0) & (gap > 2 * error)


def path_tree(paths: DataFrame) -> DataFrame:
    """``template`` and ``share`` for each (host, segments), from rows that also have n, labelled and blocked counts.

    A branch is followed only while it holds labels of both kinds: below one whose labels agree
    there is nothing left to tell apart.  So the tree is as deep as the labels ask for.
    """
    counts = [F.sum(c).alias(c) for c in ("n", "labelled", "blocked")]
    everywhere = paths.agg(F.least(F.coalesce(F.try_divide(F.sum("blocked"), F.sum("labelled")), F.lit(0.0)), F.lit(0.5)).alias("everywhere"))
    hosts = paths.groupBy("host").agg(*counts).join(F.broadcast(everywhere)).select(  # never enough to block a host without labels
        "host", _smoothed(F.col("labelled"), F.col("blocked"), F.col("everywhere")).alias("share"),
        F.col("blocked").between(F.lit(1), F.col("labelled") - 1).alias("mixed"))
    rows = cut_lineage(paths.join(hosts, "host").withColumn("template", F.array().cast("array<string>")))
    level, node = 0, ["host", "template"]
    while True:
        segment = F.get("segments", F.lit(level))
        split = rows.filter("mixed").withColumn("segment", segment).filter("segment IS NOT NULL")
        if split.isEmpty():
            return rows.select("host", "segments", "template", "share")
        parents = split.groupBy(*node).agg(F.sum("n").alias("of"), F.sum("labelled").alias("all_labelled"),
                                           F.sum("blocked").alias("all_blocked"), F.first("share").alias("above"))
        differs = _differs(*(F.col(c) for c in ("labelled", "blocked", "all_labelled", "all_blocked")))
        named = (F.col("n") > 1) & (F.col("n") >= MIN_SEGMENT_SHARE * F.col("of")) | differs
        branches = split.groupBy(*node, "segment").agg(*counts).join(parents, node).withColumn(
            "name", F.when(named, F.col("segment")).otherwise(WILDCARD))
        merged = branches.groupBy(*node, "name").agg(*counts, *(F.first(c).alias(c) for c in ("all_labelled", "all_blocked", "above")))
        own, sisters = (_smoothed(F.col(a), F.col(b), F.col("above")) for a, b in (("labelled", "blocked"), ("all_labelled", "all_blocked")))
        judged = merged.select(*node, "name", F.when(differs, own).otherwise(sisters).alias("below"),
                               F.col("blocked").between(F.lit(1), F.col("labelled") - 1).alias("still_mixed"))
        found = cut_lineage(branches.select(*node, "segment", "name").join(judged, [*node, "name"]))
        went = F.col("name").isNotNull()
        rows = cut_lineage(rows.withColumn("segment", F.when(F.col("mixed"), segment)).join(
            broadcast_if_small(found), [*node, "segment"], "left").select(
            "host", "segments", "n", "labelled", "blocked",
            F.when(went, F.concat("template", F.array("name"))).otherwise(F.col("template")).alias("template"),
            F.when(went, F.col("below")).otherwise(F.col("share")).alias("share"),
            (went & F.coalesce("still_mixed", F.lit(False))).alias("mixed")))
        level += 1


def judge_urls(pages: DataFrame, key: str = "page_id", url: str = "url",
               rules: tuple[tuple[str, str, str], ...] = RULES) -> DataFrame:
    """One row per row of ``pages``: ``key``, host, path, rule, verdict, template, blocked_share."""
    parts = pages.select(F.col(key).alias("key"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    # Segments with a digit vary from page to page; making them wildcards first leaves few distinct paths.
    segments = F.transform(F.filter(F.split("path", "/"), lambda s: s != ""),
                           lambda s: F.when(s.rlike(r"\d"), WILDCARD).otherwise(s))
    ruled = stored(parts.withColumn("by", fitting_rule(F.col("host"), F.col("path"), rules)).withColumn("segments", segments), "urls")
    blocked = F.coalesce((F.col("by.verdict") == "block").cast("long"), F.lit(0))
    paths = cut_lineage(ruled.groupBy("host", "segments").agg(
        F.count("*").alias("n"), F.count("by").alias("labelled"), F.sum(blocked).alias("blocked")))
    by_tree = F.when(F.col("share") >= MIN_BLOCKED, "block").otherwise("allow")
    return ruled.join(broadcast_if_small(stored(path_tree(paths), "urls")), ["host", "segments"]).select(
        F.col("key").alias(key), "host", "path", F.col("by.rule").alias("rule"), F.coalesce("by.verdict", by_tree).alias("verdict"),
        F.concat(F.lit("/"), F.array_join("template", "/")).alias("template"), F.col("share").alias("blocked_share"))


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Judge every page's address: page_id, host, path, rule, verdict, template, blocked_share."""
    return judge_urls(spark.read.parquet(f"{base}/pages.parquet"))

"""URL filters: hand-kept rules, and path templates learned from them.

Addresses that a rule decides are the labelled examples. The paths of each
host form a tree. From the top down, branches that are rare, or whose pages
look like those beside them (in how they are labelled and whether their paths
go on), merge into a wildcard, so that ``/user/ann/photos`` becomes
``/user/*/photos``. A template whose labelled pages are nearly all blocked is
rejected, and with it the pages that no rule decides.

Paths are counted before the tree is built, so a host of any size is a matter
of its distinct path shapes, not of its pages.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workledger.functions.sizing import broadcast_if_small
from workledger.session import materialize

LEVELS = 16
"""Path segments with a level of their own; all deeper ones share one."""
SUPPORT = 20
"""Pages that a branch needs to stand for itself."""
CRITICAL = 20.5
"""Chi-squared value that branches alike exceed once in a thousand times."""
STRENGTH = 10
"""Labelled pages that the overall share of blocked ones counts for."""
PURITY = 0.9
SALTS = 32

LABELS = ("blocked", "allowed", "unlabelled")
CELLS = [f"{label}_{way}" for label in LABELS for way in ("end", "on")]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Both empty for a null or an address without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, i), F.lit("")) for i in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def deciding_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits as ``rule`` and ``verdict``, or null."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule_host, rule_path, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        found = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))
                       ).otherwise(found)
    return found


def distinct_branches(paths: DataFrame) -> DataFrame:
    """``host, template, segment`` of the branches that keep their name:
    frequent ones that differ from all others below the same node."""
    pages = sum(F.col(c) for c in CELLS)
    branches = paths.groupBy("host", "template", "segment").agg(*[F.sum(c).alias(c) for c in CELLS])
    nodes = paths.groupBy("host", "template").agg(*[F.sum(c).alias(f"all_{c}") for c in CELLS])
    both = branches.filter(pages >= SUPPORT).join(nodes, ["host", "template"])
    mine = pages.cast("double")
    rest = sum(F.col(f"all_{c}") for c in CELLS) - mine
    unlike = sum(F.when(F.col(f"all_{c}") > 0,
                        F.pow(F.col(c) * rest - (F.col(f"all_{c}") - F.col(c)) * mine, 2) / F.col(f"all_{c}")).otherwise(0)
                 for c in CELLS)
    return both.filter((rest == 0) | (unlike > CRITICAL * mine * rest)).select("host", "template", "segment")


def path_templates(shapes: DataFrame) -> DataFrame:
    """``shapes`` (``host, shape``, counts by ``LABELS``) with ``template``."""
    parts = F.slice(F.split("shape", "/"), 2, 2 ** 30)
    deep = F.when(F.size(parts) > LEVELS, F.concat(F.slice(parts, 1, LEVELS), F.array(F.lit("**")))).otherwise(parts)
    tree = materialize(shapes.withColumns({"parts": deep, "template": F.lit("")}), "paths")
    levels = tree.agg(F.max(F.size("parts"))).first()[0] or 0
    for level in range(levels):
        ends = F.size("parts") == level + 1
        here = tree.withColumn("segment", F.get("parts", F.lit(level)))
        counts = [F.when(ends == (way == "end"), F.col(label)).otherwise(0).alias(f"{label}_{way}")
                  for label in LABELS for way in ("end", "on")]
        named = materialize(distinct_branches(
            here.filter("segment IS NOT NULL").select("host", "template", "segment", *counts)), "branches")
        named = broadcast_if_small(named.withColumn("named", F.lit(True)), named)
        step = F.when(F.col("named"), F.col("segment")).otherwise("*")
        tree = materialize(here.join(named, ["host", "template", "segment"], "left").select(
            *shapes.columns, "parts",
            F.when(F.col("segment").isNull(), F.col("template")).otherwise(F.concat("template", F.lit("/"), step))
            .alias("template")), "paths")
    return tree.drop("parts")


def rejected_shapes(shapes: DataFrame) -> DataFrame:
    """``host, shape, template`` of unlabelled pages in rejected templates."""
    tree = path_templates(shapes)
    sums = [F.sum(label).alias(label) for label in LABELS[:2]]
    blocked, allowed = tree.agg(*sums).first()
    share = (blocked or 0) / max(1, (blocked or 0) + (allowed or 0))
    purity = (F.col("blocked") + STRENGTH * share) / (F.col("blocked") + F.col("allowed") + STRENGTH)
    rejected = materialize(tree.groupBy("host", "template").agg(*sums, F.sum("unlabelled").alias("open"))
                           .filter((F.col("open") > 0) & (purity >= PURITY)).select("host", "template"), "rejected")
    return (tree.filter("unlabelled > 0").join(broadcast_if_small(rejected, rejected), ["host", "template"])
            .select("host", "shape", "template"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Every page with a verdict, ``allow`` or ``block``, on its address.

    ``pages`` has ``page_id`` and ``url``; ``rules`` is a short, hand-kept
    list of host, path and verdict. A rule fits its host and all subdomains
    where the path starts with the rule's; the longest one decides. All other
    pages are allowed unless their path template is rejected. Returns
    ``page_id, host, path, rule`` (null if none fits), ``verdict`` and
    ``template`` (the rejected one, else null), one row for each row given. A
    null or malformed address has an empty host and path.
    """
    host, path = host_and_path(F.col("url"))
    judged = (pages.select("page_id", host.alias("host"), path.alias("path"))
              .withColumn("found", deciding_rule(F.col("host"), F.col("path"), rules))
              .withColumn("shape", F.regexp_replace("path", "[0-9]+", "#")))
    verdict = F.col("found.verdict")
    shapes = judged.groupBy("host", "shape").agg(
        F.count_if(verdict == "block").alias("blocked"), F.count_if(verdict == "allow").alias("allowed"),
        F.count_if(verdict.isNull()).alias("unlabelled"))
    rejected = materialize(rejected_shapes(shapes), "rejected-shapes")
    # One shape can hold a large part of all pages, so each has several join keys.
    rejected = rejected.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salt = F.when(F.col("found").isNull(), F.pmod(F.xxhash64("page_id", "path"), F.lit(SALTS)).cast("int"))
    return (judged.withColumn("salt", salt).join(rejected, ["host", "shape", "salt"], "left")
            .select("page_id", "host", "path", "found.rule",
                    F.coalesce("found.verdict", F.when(F.col("template").isNotNull(), "block").otherwise("allow"))
                    .alias("verdict"), "template"))

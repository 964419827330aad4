"""Judge URLs by fixed rules and by the record of URLs built alike.

The paths of a host form a tree, as deep as its URLs.  Segments that few URLs
share are variable and become wildcards; branches whose labelled pages are
about equally good are merged.  What remains are templates, and a template
whose labelled pages are mostly bad is blocked.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventframes.session import checkpoint_root
from eventframes.sources.tables import load


class Rule(NamedTuple):
    """Decides URLs of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)

#: A segment is kept when this many URLs of its branch have it.
LEAST_URLS = 10
#: Labels that a template is taken to have before any is counted, and the share of good ones.
PRIOR_LABELS, PRIOR_PURITY = 10, 0.8
LEAST_PURITY = 0.5
#: Standard errors that a branch may lie off the mean of those it is merged with.
APART = 2.0
WILD = "*"

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, query or fragment,
    in lower case; empty for null and for URLs without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, PARTS, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """The path of a URL, from its first slash; empty if it has none."""
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def rule_for(rules: tuple[Rule, ...], host: Column, path: Column) -> Column:
    """The longest rule that fits, as struct of ``rule`` and ``verdict``; else null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def with_templates(urls: DataFrame) -> DataFrame:
    """Add ``template`` to rows with ``host`` and ``path``: the path's
    segments, wildcards for variable ones.

    The tree grows level by level.  In a branch with too few URLs to keep any
    segment, one wildcard stands for the rest of the path, so a few very long
    paths add no levels."""
    checkpoint_root(urls.sparkSession)
    rows = urls.withColumns({"segments": F.split(F.substr("path", F.lit(2)), "/"), "template": F.array().cast("array<string>")})
    level, finished = 0, []
    while level == 0 or not rows.isEmpty():
        rows = rows.withColumn("segment", F.get("segments", F.lit(level)))
        here = rows.groupBy("host", "template", "segment").agg(F.count("*").alias("n"))
        kept = here.filter(F.col("n") >= LEAST_URLS).select("host", "template", "segment", F.lit(True).alias("kept"))
        wide = here.groupBy("host", "template").agg(F.sum("n").alias("of")).filter(F.col("of") >= LEAST_URLS)
        rows = rows.join(kept, ["host", "template", "segment"], "left").join(wide, ["host", "template"], "left")
        longer = F.array_append("template", F.when(F.col("kept"), F.col("segment")).otherwise(WILD))
        further = F.col("of").isNotNull() & (F.size("segments") > level + 1)
        # Each level reads the last one twice; stored, the plan doesn't double.
        stored = rows.withColumns({"template": longer, "further": further}).drop("kept", "of").checkpoint()
        finished.append(stored.filter("not further").drop("further", "segments", "segment"))
        rows, level = stored.filter("further").drop("further"), level + 1
    return reduce(DataFrame.unionByName, finished)


def alike(branches: list[tuple[float, float, int]]) -> list[int]:
    """Number groups of branches, in order of purity.

    A branch is given as purity, labels, and how many such branches there are.
    The mean purity of a group lies within ``APART`` standard errors of each
    of its branches, so many small steps don't join good ones with bad ones."""
    groups, group, total, weight, highest = [0] * len(branches), -1, 0.0, 0.0, -1.0
    for i in sorted(range(len(branches)), key=branches.__getitem__):
        purity, seen, times = branches[i]
        error = APART * (purity * (1 - purity) / seen) ** 0.5
        mean = (total + purity * seen * times) / (weight + seen * times)
        if not purity - error <= mean <= min(highest, purity + error):
            group, total, weight, highest = group + 1, 0.0, 0.0, 2.0
        total, weight, highest = total + purity * seen * times, weight + seen * times, min(highest, purity + error)
        groups[i] = group
    return groups


def group_names(records: list[dict]) -> list[str]:
    """Name the group of each record of sibling branches by the first and last
    segment in it; a wildcard if all are in one."""
    rated = [((r["good"] + PRIOR_LABELS * PRIOR_PURITY) / (r["labels"] + PRIOR_LABELS), r["labels"] + PRIOR_LABELS, r["times"]) for r in records]
    groups, ends = alike(rated), {}
    for group, r in zip(groups, records):
        first, last = ends.get(group, (r["first"], r["last"]))
        ends[group] = min(first, r["first"]), max(last, r["last"])
    names = {group: first if first == last else f"{first}|{last}" for group, (first, last) in ends.items()}
    return [names[group] if len(names) > 1 else WILD for group in groups]


def _names(records: pa.Array) -> pa.Array:
    return pa.array([group_names(siblings) for siblings in records.to_pylist()], pa.list_(pa.string()))


def merged_templates(counts: DataFrame) -> DataFrame:
    """Merge similar branches of (host, template, labels, good).

    At each level, from the last segment to the first, the branches that
    differ only there are grouped by their share of good labels.  Branches
    with equal labels are alike, so only their distinct numbers of labels come
    together, however many branches a host has.  Adds ``merged``, in which a
    segment may be several, and the smoothed share of the merged template as
    ``purity``."""
    rows = counts.withColumn("merged", F.col("template")).checkpoint()
    totals = [F.sum("labels").alias("labels"), F.sum("good").alias("good")]
    for level in reversed(range(rows.agg(F.max(F.size("template"))).first()[0] or 0)):
        at_level = lambda name: F.transform("merged", lambda s, i: F.when(i == level, name).otherwise(s))
        branches = rows.filter(F.size("merged") > level).groupBy("host", "merged").agg(*totals)
        branches = branches.withColumns({"wider": at_level(F.lit(WILD)), "segment": F.get("merged", F.lit(level))})
        records = branches.groupBy("host", "wider", "labels", "good").agg(
            F.count("*").alias("times"), F.min("segment").alias("first"), F.max("segment").alias("last"))
        siblings = records.groupBy("host", "wider").agg(F.collect_list(F.struct("labels", "good", "times", "first", "last")).alias("records"))
        named = siblings.withColumn("names", F.arrow_udf(_names, "array<string>")("records"))
        named = named.select("host", "wider", F.inline(F.arrays_zip("records", "names")).alias("record", "name"))
        named = named.select("host", "wider", "record.labels", "record.good", "name")
        renamed = branches.join(named, ["host", "wider", "labels", "good"]).select("host", "merged", "name")
        name = F.coalesce("name", F.get("merged", F.lit(level)))
        rows = rows.join(renamed, ["host", "merged"], "left").withColumn("merged", at_level(name)).drop("name").checkpoint()
    purity = (F.col("good") + PRIOR_LABELS * PRIOR_PURITY) / (F.col("labels") + PRIOR_LABELS)
    rated = rows.groupBy("host", "merged").agg(*totals).select("host", "merged", purity.alias("purity"))
    return rows.select("host", "template", "merged").join(rated, ["host", "merged"])


def judged_urls(df: DataFrame, url: Column, good: Column, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Judge the URL of every row; ``good`` is true or false for labelled
    rows and null for others.

    Returns the row as struct ``row`` with ``host``, ``path``, ``rule`` (null
    if none fits), ``template`` and ``verdict``, ``allow`` or ``block``.
    URLs that a rule decides still count in their template's record."""
    row = F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in df.columns])
    parts = df.select(row.alias("row"), host_of(url).alias("host"), path_of(url).alias("path"), good.cast("int").alias("good"))
    urls = with_templates(parts)
    counts = urls.groupBy("host", "template").agg(F.count("good").alias("labels"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"))
    rated = urls.join(merged_templates(counts), ["host", "template"])
    learned = F.when(F.col("purity") < LEAST_PURITY, "block").otherwise("allow")
    ruled = rated.withColumn("ruled", rule_for(rules, F.col("host"), F.col("path")))
    template = F.concat(F.lit("/"), F.array_join("merged", "/"))
    return ruled.select("row", "host", "path", F.col("ruled.rule").alias("rule"), template.alias("template"), F.coalesce("ruled.verdict", learned).alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every page's URL.  The number that a path ends in names the
    document the page shows; the document's labels are the page's."""
    number = F.regexp_extract(path_of(F.col("url")), r"/(\d+)(\.html)?/?$", 1).try_cast("bigint")
    pages = load(spark, data_dir, "pages").select("page_id", "url", number.alias("doc_id"))
    labels = load(spark, data_dir, "labels").groupBy("doc_id").agg(F.min((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))
    rated = judged_urls(pages.join(labels, "doc_id", "left"), F.col("url"), F.col("good"))
    return rated.select("row.page_id", "host", "path", "rule", "verdict", "template")

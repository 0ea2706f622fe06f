"""URL rules that follow redirects and canonical links.

A page is judged by the longest rule that fits its URL. Redirects and canonical links make
URLs aliases of each other, so a page without a rule takes over a block from its aliases,
unless a rule allows one of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmod.llm.common import ascii_lower, checkpoint
from textmod.llm.components import connected_components
from textmod.operators.joins import lookup_join

CANONICAL = r"""(?is)<link\b(?=[^>]*\brel=["']?canonical\b)[^>]*\bhref=["']?([^"'\s>]+)"""


def url_host(url: Column) -> Column:
    """What follows the first :// up to a slash, question mark or hash sign, with A-Z
    lower-cased; empty without ://."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark or hash sign."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_links(pages: DataFrame) -> DataFrame:
    """(url, target) for each page whose HTML names a canonical URL."""
    return pages.select("url", F.regexp_extract("html", CANONICAL, 1).alias("target")).where("url is not null and target <> ''")


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``urls`` (column url) with host, path, rule (host and path of the longest rule that
    fits) and action; the last two are null where none fits.

    A rule (host, path, action) fits its host and all subdomains, where the path starts with the
    rule's. Equally long rules that fit one URL are equal; of those, allow wins."""
    split = urls.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    known = split.select("host").distinct().select("host", F.explode(suffixes).alias("suffix"))
    fitting = lookup_join(known, rules.select(F.col("host").alias("suffix"), F.struct(
        (F.length("host") + F.length("path")).alias("size"), (F.col("action") == "allow").alias("allow"), "path", F.concat("host", "path").alias("rule"), "action").alias("r")), ["suffix"])
    by_host = checkpoint(fitting.groupBy("host").agg(F.collect_list("r").alias("rules")))
    best = F.array_max(F.filter("rules", lambda r: F.startswith(F.col("path"), r["path"])))
    return lookup_join(split, by_host, ["host"], "left").withColumn("best", best).select(
        *urls.columns, "host", "path", F.col("best.rule").alias("rule"), F.col("best.action").alias("action"))


def judge_pages(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """One row for each row of ``pages`` (page_id, url): page_id, host, path, rule and
    verdict (allow or block).

    ``links`` holds redirects and canonical links as (url, target); targets need not be pages.
    The longest rule that fits a page decides. A page without one is blocked when a rule
    blocks one of its aliases and allows none of them; every other page is allowed. A null URL has
    an empty host and path and no aliases. Other columns are ignored."""
    judged = match_rules(pages.select("page_id", "url"), rules)
    groups = connected_components(links.select(F.col("url").alias("a"), F.col("target").alias("b")))
    aliases = match_rules(groups.withColumnRenamed("node", "url"), rules)
    blocked = aliases.groupBy("component").agg(F.bool_or(F.col("action") == "block").alias("b"), F.bool_or(F.col("action") == "allow").alias("a")).where("b and not coalesce(a, false)")
    inherits = checkpoint(groups.join(blocked, "component").select(F.col("node").alias("url"), F.lit("block").alias("inherited")))
    return lookup_join(judged, inherits, ["url"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("action", "inherited", F.lit("allow")).alias("verdict"))

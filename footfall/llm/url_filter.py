"""Block and allow rules for web pages that also reach their redirects and canonical forms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.components import connected_components
from footfall.llm.line_dedup import lower_ascii

# Link kinds that name the page's own address: the canonical one, and where the page forwards to.
CANONICAL = r"""(?i)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
FORWARD = r"""(?i)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""


def host(url: Column) -> Column:
    """Host of ``url`` with A-Z in lower case; empty if it has none."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def path(url: Column) -> Column:
    """Path of ``url`` up to its query or fragment; empty if it has none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def address(url: Column) -> Column:
    """What tells pages apart: ``url`` without scheme and fragment; null if it has no host."""
    query = F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1)
    return F.when(host(url) != "", F.concat(F.lit("://"), host(url), path(url), query))


def fitting_rule(url_host: Column, url_path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest of ``rules`` (verdict, ``host/path``) that fits, as a struct; null if none does.

    A rule fits its host and all subdomains where the path starts with the
    rule's. Of equally long ones, one that allows comes first.
    """
    fits = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), r[0] != "allow")):
        name, slash, rest = rule.partition("/")
        on_host = (url_host == name) | F.endswith(url_host, F.lit(f".{name}"))
        found = F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        fits = F.when(on_host & F.startswith(url_path, F.lit(slash + rest)), found).otherwise(fits)
    return fits


def full_link(link: Column, page: Column) -> Column:
    """``link`` as seen from the address ``page``; one with a scheme, or to a part of the page, stays as it is."""
    place = F.regexp_extract(link, r"(?s)^[^?#]*", 0)
    folder = F.regexp_extract(path(page), r"(?s)^.*/", 0)
    full = (F.when(place == "", path(page)).when(F.startswith(place, F.lit("/")), place)
            .otherwise(F.concat(F.when(folder == "", "/").otherwise(folder), place)))
    parts = F.aggregate(F.split(F.regexp_replace(full, r"(/\.\.?)$", "$1/"), "/"), F.array().cast("array<string>"), lambda above, part: (
        F.when(part == "..", F.slice(above, 1, F.greatest(F.size(above) - 1, F.lit(1))))
        .when(part == ".", above).otherwise(F.concat(above, F.array(part)))))
    return (F.when(F.startswith(link, F.lit("//")), F.concat(F.lit("http:"), link))
            .when(link.rlike(r"^([A-Za-z][A-Za-z0-9+.-]*:|#)"), link)
            .otherwise(F.concat(F.lit("http://"), host(page), F.array_join(parts, "/"), F.regexp_extract(link, r"(?s)^[^?#]*(.*)", 1))))


def page_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Links from each page to its canonical address and to where it forwards, as ``source``, ``target``."""
    links = pages.select(F.col(url).alias("source"), F.explode(F.array(
        F.regexp_extract(html, CANONICAL, 1), F.regexp_extract(html, FORWARD, 1))).alias("link")).where("link != ''")
    return links.select("source", full_link(F.col("link"), F.col("source")).alias("target"))


def judge_pages(pages: DataFrame, links: DataFrame, rules: Sequence[tuple[str, str]], url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``).

    The longest fitting rule decides. A page that no rule fits shares the fate
    of its aliases, which are all addresses that ``links`` (``source``,
    ``target``: redirects and canonical links) connect with it directly or
    through others: it is blocked if a rule blocks one of them and none of
    them is explicitly allowed. Pages without a usable address are allowed.
    """
    edges = links.select(address(F.col("source")).alias("a"), address(F.col("target")).alias("b"))
    aliases = connected_components(edges)
    verdict = fitting_rule(host(F.col("node")), path(F.col("node")), rules)["verdict"]
    judged = aliases.groupBy("component").agg(F.max(verdict == "block").alias("blocked"),
                                              F.max(verdict == "allow").alias("allowed"))
    judged = judged.where("blocked AND NOT coalesce(allowed, false)").select("component")
    blocked = aliases.join(judged, "component").select(F.col("node").alias("_alias"))

    names = {"host", "path", "rule", "verdict"}
    rest = [F.col(f"`{c}`") for c in pages.columns if c not in names]
    found = pages.select(*rest, host(F.col(url)).alias("host"), path(F.col(url)).alias("path"))
    found = found.withColumn("_rule", fitting_rule(F.col("host"), F.col("path"), rules))
    by_alias = F.when(F.col("_alias").isNull(), "allow").otherwise("block")
    return (found.join(blocked, address(F.col(url)) == F.col("_alias"), "left")
            .select(*rest, "host", "path", F.col("_rule.rule").alias("rule"),
                    F.coalesce("_rule.verdict", by_alias).alias("verdict")))

"""Allow and block pages by URL rules, and carry blocks over to aliases.

A blocked page often stays reachable under another address that redirects to
it or names it as its canonical page.  Such addresses are judged together.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dinelytics.llm.tables import settle, table
from dinelytics.operators.components import connected_components

#: verdict, host and path prefix of the rules that apply by default
RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]
CANONICAL = r"""(?is)<link\b(?=[^>]*\brel=["']?canonical\b)[^>]*\bhref=["']?([^"'\s>]+)"""
REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv=["']?refresh\b)[^>]*\bcontent=["'][^"'>]*?\burl=([^"'\s>]+)"""


def host_of(url: Column) -> Column:
    """What follows the first ``://``, A-Z in lower case; empty without one."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host, up to a query or fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def match_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` by the longest rule
    (``verdict``, ``host``, ``path``) that fits ``url``; null where none does.

    A rule fits its host and all subdomains if the path starts with its own.
    Between rules of one length the one with the longer host wins, then allow.
    Rules are looked up once per distinct host, not per page.
    """
    pages = pages.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    labels = F.split("site", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    rule = F.concat("host", "path")
    fitting = (
        pages.select(F.col("host").alias("site"))
        .distinct()
        .select("site", F.explode(parents).alias("host"))
        .join(rules.select("host", "path", "verdict"), "host")
        .groupBy(F.col("site").alias("host"))
        .agg(
            F.collect_set(
                F.struct(
                    F.length(rule).alias("length"),
                    F.length("host").alias("host_length"),
                    (F.col("verdict") == "allow").alias("allow"),
                    rule.alias("rule"),
                    F.col("path").alias("start"),
                )
            ).alias("fitting")
        )
    )
    best = F.array_max(F.filter("fitting", lambda r: F.startswith(F.col("path"), r["start"])))
    return (
        pages.drop("rule", "verdict", "fitting")
        .join(fitting, "host", "left")
        .withColumn("fitting", best)
        .withColumns({"rule": F.col("fitting.rule"), "verdict": F.when(F.col("fitting.allow"), "allow").when(~F.col("fitting.allow"), "block")})
        .drop("fitting")
    )


def address(url: Column) -> Column:
    """One form for all spellings of a page's URL: scheme and host in lower
    case, ``/`` for an empty path, and no fragment."""
    page = F.regexp_replace(url, r"(?s)#.*", "")
    site = F.regexp_extract(page, r"^[^/?#]*://[^/?#]*", 0)
    rest = F.substring(page, F.length(site) + 1, F.length(page))
    missing = F.when((site != "") & ~F.startswith(rest, F.lit("/")), "/").otherwise("")
    return F.concat(F.translate(site, string.ascii_uppercase, string.ascii_lowercase), missing, rest)


def page_links(pages: DataFrame) -> DataFrame:
    """``a`` and ``b``: each page's address and the one it redirects to or
    names as canonical in its ``html``; relative targets are completed."""
    targets = F.explode(F.array(F.regexp_extract("html", CANONICAL, 1), F.regexp_extract("html", REFRESH, 1)))
    part = lambda pattern: F.regexp_extract("a", pattern, 0)
    full = (
        F.when(F.col("b").rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), F.col("b"))
        .when(F.startswith("b", F.lit("//")), F.concat(part("^[^:]*:"), "b"))
        .when(F.startswith("b", F.lit("/")), F.concat(part("^[^:]*://[^/?#]*"), "b"))
        .otherwise(F.concat(part("^[^:]*://[^/?#]*(?:[^?#]*/)?"), "b"))
    )
    links = pages.select(address(F.col("url")).alias("a"), targets.alias("b")).where("b <> ''")
    links = links.withColumn("b", F.replace("b", F.lit("&amp;"), F.lit("&")))
    return links.select("a", address(full).alias("b"))


def judge_pages(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to
    every page, keeping all rows and other columns.

    A page's own rule decides.  Without one, a page is blocked if any address
    connected with it through ``links`` (``a``, ``b``) is blocked by a rule
    and none is allowed by one.  Pages with neither are allowed, as are null
    and malformed URLs.
    """
    groups = settle(connected_components(links))
    decided = (
        match_rules(groups.withColumnRenamed("node", "url"), rules)
        .groupBy("component")
        .agg(F.coalesce(F.max("verdict") == "block", F.lit(False)).alias("has_block"), F.coalesce(F.min("verdict") == "allow", F.lit(False)).alias("has_allow"))
        .where("has_block and not has_allow")
    )
    blocked = groups.join(decided, "component").select(F.col("node").alias("_address"), F.lit("block").alias("_alias_verdict"))
    own = match_rules(pages, rules).withColumn("_address", address(F.col("url")))
    return (
        own.join(blocked, "_address", "left")
        .withColumn("verdict", F.coalesce("verdict", "_alias_verdict", F.lit("allow")))
        .drop("_address", "_alias_verdict")
    )


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's URL under the default rules."""
    pages = table(spark, data_dir, "pages")
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    return judge_pages(pages.select("page_id", "url"), rules, page_links(pages)).select("page_id", "host", "path", "rule", "verdict")

"""URL block lists that reach every alias of a blocked address.

Pages name their own canonical address or redirect elsewhere. These links, and the everyday
redirects between spellings of one address (http and https, a trailing slash, tracking
parameters), join URLs into groups of aliases. An URL that no rule fits is blocked if a rule
blocks one of its aliases, unless a rule allows another: an explicit allow takes precedence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mentorlake.llm.common import ascii_lower
from mentorlake.llm.components import connected_components

CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*?\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*?\burl\s*=\s*["']?([^"'\s>]+)"""
TRACKING = r"(?<=[?&])(?:utm_[a-z]+|ref|fbclid|gclid)=[^&]*&?"


def host_of(url: Column) -> Column:
    """What follows the first `://` up to `/`, `?`, `#` or the end, with A-Z lowered; else empty."""
    return F.coalesce(ascii_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end; empty without `://`."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def usual_address(url: Column) -> Column:
    """The spelling that sites redirect an URL to: https, no fragment, no tracking parameters,
    no trailing slash."""
    query = F.regexp_replace(F.regexp_extract(url, r"(?s)\?([^#]*)", 0), TRACKING, "")
    path = F.regexp_replace(path_of(url), "/+$", "")
    return F.concat(F.lit("https://"), host_of(url), path, F.regexp_replace(query, r"[?&]+$", ""))


def _without_dots(path: Column) -> Column:
    """An absolute path with its `.` and `..` segments carried out."""
    step = lambda done, part: (
        F.when(part == "..", F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(1))))
        .when(part == ".", done)
        .otherwise(F.concat(done, F.array(part)))
    )
    # a dot segment at the end names a folder
    parts = F.split(F.regexp_replace(path, r"(?s)(/\.\.?)$", "$1/"), "/", -1)
    return F.array_join(F.aggregate(parts, F.array().cast("array<string>"), step), "/")


def resolved(target: Column, url: Column) -> Column:
    """The address that a link `target` on the page `url` leads to; null for an empty target and
    for one that is no web address, as `mailto:`."""
    site = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*", 0)
    folder = F.regexp_replace(path_of(url), r"(?s)[^/]*$", "")
    path, rest = F.regexp_extract(target, r"(?s)^[^?#]*", 0), F.regexp_extract(target, r"(?s)[?#].*$", 0)
    return (
        F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), target)
        .when((target == "") | target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), None)
        .when(F.startswith(target, F.lit("//")), F.concat(F.regexp_extract(url, r"(?s)^(.*?:)//", 1), target))
        .when(F.startswith(target, F.lit("/")), F.concat(site, _without_dots(path), rest))
        .when(F.startswith(target, F.lit("?")), F.concat(site, path_of(url), target))
        .when(F.startswith(target, F.lit("#")), F.concat(F.regexp_extract(url, r"(?s)^[^#]*", 0), target))
        .otherwise(F.concat(site, _without_dots(F.concat(F.when(folder == "", "/").otherwise(folder), path)), rest))
    )


def alias_links(pages: DataFrame) -> DataFrame:
    """(a, b): links between addresses of the same page, from `pages` (url, html)."""
    named = pages.where(F.contains("url", F.lit("://")))
    usual = named.select(F.col("url").alias("a"), usual_address(F.col("url")).alias("b"))
    targets = F.array(F.regexp_extract("html", CANONICAL, 1), F.regexp_extract("html", REFRESH, 1))
    # few pages hold such a tag; finding its word first is much cheaper than trying the patterns
    tagged = named.where(F.lower("html").rlike("canonical|refresh"))
    stated = tagged.select(F.col("url").alias("a"), F.explode(targets).alias("target"))
    stated = stated.where("target != ''").select("a", resolved(F.col("target"), F.col("a")).alias("b")).where("b IS NOT NULL")
    return usual.union(stated).union(stated.select("b", usual_address(F.col("b")))).where("a != b").distinct()


def _ruled(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """`urls` (url) with the longest rule that fits: host equal or a parent domain, path a prefix."""
    labels = F.split("host", "[.]")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    split = urls.withColumn("host", host_of(F.col("url"))).withColumn("path", path_of(F.col("url")))
    candidates = split.where("host != ''").select("url", "path", F.explode(F.array_distinct(parents)).alias("domain"))
    named = rules.select(
        F.col("host").alias("domain"), F.col("path").alias("prefix"), "verdict", F.concat("host", "path").alias("rule")
    )
    fitting = candidates.join(named, "domain").where(F.startswith("path", "prefix"))
    best = F.max(F.struct(F.length("rule").alias("length"), "rule", "verdict")).alias("best")
    return fitting.groupBy("url").agg(best).select("url", "best.rule", "best.verdict")


def filter_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Per row of `pages` (page_id, url, html): page_id, host, path, rule, verdict.

    `rules` has a host, a path that starts with `/`, and the verdict `block` or `allow`. `rule` is
    the longest that fits the URL itself, or null; its verdict stands. Otherwise the URL's aliases
    decide as the module describes; without any, it is allowed. A null URL, or one without
    `://`, has an empty host and path, fits no rule and is allowed. Repeated rows are judged alike.
    """
    links = alias_links(pages)
    groups = connected_components(links)
    nodes = pages.select("url").where("url IS NOT NULL").union(groups.select("node")).distinct()
    own = _ruled(nodes, rules)
    decided = (
        groups.join(own, groups["node"] == own["url"])
        .groupBy("component")
        .agg((F.bool_or(F.col("verdict") == "block") & ~F.bool_or(F.col("verdict") == "allow")).alias("blocked"))
        .where("blocked")
    )
    spread = groups.join(decided, "component").select(F.col("node").alias("url"), "blocked")
    return (
        pages.select("page_id", "url")
        .join(own, "url", "left")
        .join(spread, "url", "left")
        .select(
            "page_id",
            host_of(F.col("url")).alias("host"),
            path_of(F.col("url")).alias("path"),
            "rule",
            F.coalesce("verdict", F.when(F.col("blocked"), "block"), F.lit("allow")).alias("verdict"),
        )
    )

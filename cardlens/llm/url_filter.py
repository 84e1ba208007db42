"""Block and allow decisions for URLs, carried over to their aliases.

A rule names a host and the beginning of a path; it holds for the host's subdomains
too, and the longest rule that fits decides. A URL without a rule takes part in the
decision of its aliases: URLs joined by redirects or canonical links, over any number
of steps, are one group, and the group is blocked if a rule blocks a member and none
allows one.
"""

import html
from dataclasses import dataclass
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.llm.components import connected_components
from cardlens.llm.texts import settled
from cardlens.operators.joins import key_counts, split_left_join


@dataclass(frozen=True)
class Rule:
    """``action`` is allow or block; ``host`` also stands for its subdomains; ``path`` begins with a slash."""

    action: str
    host: str
    path: str = "/"


_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """From the first ``://`` to the path, query, fragment or end, A-Z lower-cased; empty without one."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """From the host to the query, fragment or end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: list[Rule]) -> tuple[Column, Column]:
    """Name (host and path) and action of the longest rule that fits; null if none does. Equal lengths: allow wins."""
    name, action = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), r.action == "allow")):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        name, action = F.when(fits, rule.host + rule.path).otherwise(name), F.when(fits, rule.action).otherwise(action)
    return name, action


def address_of(url: Column) -> Column:
    """The URL without its fragment, which no server sees."""
    return F.split_part(url, F.lit("#"), F.lit(1))


def _node(url: Column) -> Column:
    """A number for the address, whatever the case of its scheme and host; null for a null URL."""
    address = address_of(url)
    site = F.regexp_extract(address, r"(?s)^[^/?]*://[^/?]*", 0)
    return F.when(url.isNotNull(), F.xxhash64(F.concat(F.translate(site, _UPPER, _LOWER), F.substr(address, F.length(site) + 1))))


def _resolved(source: str, target: str) -> str | None:
    """The full URL of a link on the page ``source``, as written in HTML; None if it cannot be read."""
    try:
        return urljoin(source, html.unescape(target))
    except ValueError:
        return None


def declared_links(pages: DataFrame, url: str = "url", html_col: str = "html") -> DataFrame:
    """``source, target`` of canonical links and redirecting meta tags that pages declare, as full URLs."""

    def resolve(sources: pd.Series, targets: pd.Series) -> pd.Series:
        return pd.Series([_resolved(s, t) for s, t in zip(sources, targets, strict=True)], dtype=object)

    tags = F.regexp_extract_all(html_col, F.lit(r"(?is)(<(?:link|meta)\b[^>]*\b(?:canonical|refresh)\b[^>]*>)"), 1)
    found = pages.select(F.col(url).alias("source"), F.explode(tags).alias("tag"))
    target = F.regexp_extract("tag", r"(?is)\b(?:href|url)\s*=\s*[\"']?\s*([^\"'\s>]+)", 1)
    named = found.select("source", target.alias("target")).where("source is not null and target <> ''")
    full = F.when(F.col("target").rlike("(?i)^[a-z][a-z0-9+.-]*://[^&]*$"), F.col("target"))
    resolved = F.pandas_udf(resolve, "string")("source", "target")
    return named.select("source", F.coalesce(full, resolved).alias("target")).where("target like '%://%'")


def judge(pages: DataFrame, rules: list[Rule], links: DataFrame, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per page: ``id, host, path, rule, verdict``.

    ``links`` has the URLs ``source`` and ``target`` of redirects and canonical links; they may lead
    over URLs that are no page. A rule that fits a URL always wins over its aliases. Null URLs and URLs
    without a host have no rule and no alias, and are allowed.
    """
    edges = links.select(_node(F.col("source")).alias("a"), _node(F.col("target")).alias("b"))
    linked = connected_components(edges)
    members = linked.unionByName(linked.select(F.col("component").alias("node"), "component").distinct())
    url = F.col(url_col)
    named, action = fitting_rule(host_of(url), path_of(url), rules)
    known = (
        links.select(F.explode(F.array("source", "target")).alias(url_col))
        .unionByName(pages.select(url_col))
        .select(_node(url).alias("node"), action.alias("action"))
        .where("action is not null")
        .distinct()
    )
    # Only groups with a block and without an allow change a verdict.
    blocked = (
        known.join(members, "node")
        .groupBy("component")
        .agg(F.bool_or(F.col("action") == "block").alias("block"), F.bool_or(F.col("action") == "allow").alias("allow"))
        .where("block and not allow")
        .select("component")
    )
    aliases = members.join(blocked, "component", "left_semi").select("node", F.lit("block").alias("alias"))
    # Pages that no alias can change, those with a rule or without a URL, are spread by their own ids.
    open_node = F.when(action.isNull(), _node(url))
    judged = pages.select(
        F.col(id_col).alias("id"), host_of(url).alias("host"), path_of(url).alias("path"), named.alias("rule"), action.alias("action"),
        F.coalesce(open_node, F.xxhash64(F.lit("no alias"), id_col)).alias("node"),
    )
    lookup = settled(key_counts(pages.select(open_node.alias("node")), ["node"]).join(aliases, "node"))
    joined = split_left_join(judged, lookup, ["node"])
    return joined.select("id", "host", "path", "rule", F.coalesce("action", "alias", F.lit("allow")).alias("verdict"))

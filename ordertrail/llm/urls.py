"""URL filters whose decisions reach the other addresses of a blocked page."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertrail.llm.common import stored
from ordertrail.operators.components import connected_components

ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
# The target of a canonical link and of a redirect in a page's head.
CANONICAL = r"""(?is)<link\b(?=[^>]*\brel=["']?canonical\b)[^>]*\bhref=["']?([^"'\s>]+)"""
REDIRECT = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv=["']?refresh\b)[^>]*\burl=["']?([^"'\s>]+)"""


class Rule(NamedTuple):
    """A verdict on a host with its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str


PAGE_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def host_of(url: str) -> Column:
    """The host, with A to Z in lower case; empty for a null or an address without ``://``."""
    host = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), ADDRESS, 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: str) -> Column:
    """The path, without query and fragment."""
    return F.regexp_extract(F.coalesce(F.col(url), F.lit("")), ADDRESS, 2)


def ruled(df: DataFrame, rules: Sequence[Rule], url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, and ``rule`` and ``verdict`` of the longest rule that fits (else null)."""
    parts = df.withColumns({"host": host_of(url), "path": path_of(url)})
    fits = lambda r: F.concat(F.lit("."), "host").endswith(f".{r.host}") & F.col("path").startswith(r.path)
    by_length = sorted(rules, key=lambda r: (-len(r.host + r.path), r))
    first = lambda value: F.coalesce(*(F.when(fits(r), value(r)) for r in by_length), F.lit(None).cast("string"))
    return parts.withColumns({"rule": first(lambda r: r.host + r.path), "verdict": first(lambda r: r.verdict)})


def resolved(target: Column, url: str) -> Column:
    """The full address of a link's ``target`` on the page at ``url``; null if it has none.

    Steps such as ``../`` stay as they are written.
    """
    page = F.col(url)
    site = F.regexp_extract(page, r"(?s)^.*?://[^/?#]*", 0)
    folder = F.concat(site, F.coalesce(F.nullif(F.regexp_extract(path_of(url), r"(?s)^.*/", 0), F.lit("")), F.lit("/")))
    return (
        F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), target)
        .when((target == "") | (site == ""), F.lit(None))
        .when(target.startswith("//"), F.concat(F.substring_index(page, "://", 1), F.lit(":"), target))
        .when(target.startswith("/"), F.concat(site, target))
        .when(target.rlike("^[?#]"), F.concat(site, path_of(url), target))
        .otherwise(F.concat(folder, target))
    )


def page_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Columns ``url`` and ``target``: where pages redirect to and what they name as their main address."""
    targets = F.array(*(F.regexp_extract(html, pattern, 1) for pattern in (CANONICAL, REDIRECT)))
    links = pages.select(F.col(url).alias("url"), F.explode(targets).alias("target"))
    return links.select("url", resolved(F.col("target"), "url").alias("target")).dropna()


def filter_urls(pages: DataFrame, rules: Sequence[Rule], url: str = "url", html: str = "html") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to every page.

    A page that a rule fits has the rule's verdict.  Any other shares the fate of
    its aliases, the addresses connected with it by redirects and canonical links:
    allowed if a rule allows one of them, else blocked if a rule blocks one, else
    allowed.  Pages with a null address are allowed, repeated ones all stay, and
    columns that are already called so are replaced.  ``rules`` is a short list
    that becomes part of the plan.
    """
    aliases = connected_components(page_links(pages, url, html), "url", "target")
    judged = ruled(aliases, rules, "node").select("node", "component", "verdict")
    fates = judged.groupBy("component").agg(F.min("verdict").alias("fate")).where("fate = 'block'")
    # Only blocked aliases matter; everything else stays allowed.
    blocked = stored(judged.where("verdict is null").join(fates, "component").select(F.col("node").alias("_node")), "blocked-aliases")
    pages = ruled(pages.drop(html), rules, url)
    judged = pages.join(blocked, F.col(url) == F.col("_node"), "left")
    fate = F.when(F.col("_node").isNotNull(), "block").otherwise("allow")
    return judged.withColumn("verdict", F.coalesce("verdict", fate)).drop("_node")


def page_verdicts(spark: SparkSession, data_dir: str, rules: Sequence[Rule] = PAGE_RULES) -> DataFrame:
    """The verdict on every page, by its own rule or by those of the addresses it links itself with."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    return filter_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")

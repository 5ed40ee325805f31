"""The URL filter against a plain version.  All addresses are made up for the tests."""

from __future__ import annotations

import pytest

from ordertrail.llm import urls
from tests.conftest import data_dir

SCHEMA = "page_id long, url string, html string"
CANONICAL = '<head><link rel="canonical" href="{}"></head>'


def plain_verdict(url: str | None) -> tuple:
    """Host, path, rule and verdict of a page without aliases."""
    rest = url.partition("://")[2] if url else ""
    host = rest[:min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))]
    path = rest[len(host):].partition("?")[0].partition("#")[0]
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host)
    fits = [r for r in urls.PAGE_RULES if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.host + r.path), default=None)
    return host, path, best and best.host + best.path, best.verdict if best else "allow"


def test_host_path_and_rule_of_every_page(spark):
    odd = [None, "", "no address", "http://", "HTTP://WWW.Example.COM/en/?x#y", "https://example.com?/en/", "ftp://notexample.com/en/", "x://a.net/fr/://b",
           "http://EXAMPLE.com/en/#", "http://example.com/EN/", "http://É.net/es/"]
    given = [(r.page_id, r.url) for r in spark.read.parquet(f"{data_dir('sf0.01')}/pages.parquet").collect()] + [(-i, u) for i, u in enumerate(odd, 1)]
    found = urls.filter_urls(spark.createDataFrame([(*g, None) for g in given], SCHEMA), urls.PAGE_RULES)
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found.collect()} == {i: plain_verdict(u) for i, u in given}


@pytest.mark.parametrize("target, address", [
    ("https://b.org/x", "https://b.org/x"), ("//b.org/x", "http://b.org/x"), ("/x", "http://a.org/x"), ("x", "http://a.org/d/x"), ("?q=1", "http://a.org/d/p?q=1"), ("", None)])
def test_link_targets_are_resolved(spark, target, address):
    page = spark.createDataFrame([(1, "http://a.org/d/p?z", CANONICAL.format(target))], SCHEMA)
    assert [r.target for r in urls.page_links(page).collect()] == ([address] if address else [])


def test_a_page_shares_the_fate_of_the_address_it_names(spark):
    pages = [(1, "http://a.org/p", CANONICAL.format("//b.net/fr/p")), (2, "http://c.org/p", None), (3, "http://c.org/q", CANONICAL.format("/p")),
             (3, "http://c.org/q", CANONICAL.format("/p")), (4, "http://a.com/p", CANONICAL.format("http://b.net/fr/p")), (5, "http://d.org/p", CANONICAL.format("http://b.net/es/p"))]
    table = spark.createDataFrame([(*p, "x") for p in pages], SCHEMA + ", verdict string")
    found = sorted((r.page_id, r.verdict) for r in urls.filter_urls(table, urls.PAGE_RULES).collect())
    # Page 4 is allowed by its own rule, which also clears the addresses connected with it: page 1.
    assert found == [(1, "allow"), (2, "allow"), (3, "allow"), (3, "allow"), (4, "allow"), (5, "block")]
    assert urls.filter_urls(table.where("false"), urls.PAGE_RULES).isEmpty()

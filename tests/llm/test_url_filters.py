"""Test URL rules and aliases against hand-computed results. All URLs and pages are synthetic."""

import pytest

from tests.comparison import to_tuples
from tests.llm.samples import to_multiset, read
from wardlens.llm import queries
from wardlens.llm.url_filters import extract_alias_links, classify_urls, create_rules_df

PAGES_SCHEMA = "page_id long, url string, html string, host string, verdict string"
LINKS_SCHEMA = "source string, target string"


@pytest.fixture
def rules(spark):
    return create_rules_df(spark, queries.URL_RULES)


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_applies_longest_matching_rule(
    spark, frame, monkeypatch, no_broadcast, broadcast_bytes
):
    monkeypatch.setattr(
        "wardlens.llm.url_filters.MAX_DICTIONARY_BYTES", broadcast_bytes
    )
    expected = {
        "http://M.Example.COM/en/A?b#c": (
            "m.example.com",
            "/en/A",
            "example.com/en/",
            "block",
        ),
        "x://www.example.com/en/": (
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?to=a://net/es/": ("example.com", "", None, "allow"),
        "http://É.net/es/\nx": ("É.net", "/es/\nx", "net/es/", "block"),
        "http://a.net:80/es/": ("a.net:80", "/es/", None, "allow"),
        "http://tie.org/": ("tie.org", "/", "tie.org/", "allow"),
        "example.com/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rules = create_rules_df(
        spark, [*queries.URL_RULES, ("block", "tie.org/"), ("allow", "tie.org/")]
    )
    classified_df = classify_urls(
        frame([*enumerate(expected)] * 2, PAGES_SCHEMA), rules, frame([], LINKS_SCHEMA)
    )
    actual_df = classified_df.select("url", "host", "path", "rule", "verdict")
    assert to_multiset(actual_df) == to_multiset(
        (url, *rest) for url, rest in expected.items()
    )


def test_extracts_alias_links_ignoring_comments_and_scripts(frame):
    expected = {
        "<LINK href='../c?x=1&amp;y=2' REL=Canonical>": "http://a.org/c?x=1&y=2",
        '<meta content="0; URL=\'//b.org/\'" http-equiv="Refresh">': "http://b.org/",
        '<base href="https://c.org/d/"><link rel="canonical" href="e">': "https://c.org/d/e",
        '<link rel="canonical" href="http://[broken">': None,
    }
    ignored = [
        '<!-- <link rel="canonical" href="/old"> --><link rel="stylesheet" href="/s">',
        '<script>s = "<link rel=canonical href=/s>"</script><meta http-equiv=refresh content=5>',
        "<!--" + "<link " * 50_000,
        None,
    ]
    pages = [
        (n, f"http://a.org/b/{n}", html) for n, html in enumerate([*expected, *ignored])
    ]
    links = [
        (f"http://a.org/b/{n}", target) for n, target in enumerate(expected.values())
    ]
    assert to_multiset(extract_alias_links(frame(pages, PAGES_SCHEMA))) == to_multiset(
        links
    )


@pytest.mark.parametrize("edges_per_task", [0, 1_000])
def test_block_propagates_to_aliases_unless_allowlisted(
    frame, rules, monkeypatch, edges_per_task
):
    monkeypatch.setattr("wardlens.operators.components.EDGES_PER_TASK", edges_per_task)
    chain = [f"http://hop.org/{n}" for n in range(40)]
    links = [
        *zip(chain, chain[1:]),
        (chain[-1], "http://unfetched.net/fr/"),
        ("http://trusted.com/", chain[3]),
        ("http://loop.org/a", "http://loop.org/b"),
        ("http://loop.org/b", "http://loop.org/a"),
        ("http://loop.org/a", None),
        ("no address", chain[0]),
    ]
    expected = {
        chain[0]: ("block", "net/fr/"),
        "https://HOP.org/7#top": ("block", "net/fr/"),
        "http://hop.org/7?other": ("allow", None),
        "http://trusted.com/": ("allow", None),
        "http://loop.org/a": ("allow", None),
        "no address": ("allow", None),
    }
    classified_df = classify_urls(
        frame(enumerate(expected), PAGES_SCHEMA), rules, frame(links, LINKS_SCHEMA)
    )
    actual = to_tuples(classified_df.select("url", "verdict", "blocked_by"))
    assert {url: tuple(rest) for url, *rest in actual} == expected


def test_empty_tables(spark, frame):
    pages = frame([], PAGES_SCHEMA)
    assert (
        classify_urls(
            pages, create_rules_df(spark, []), extract_alias_links(pages)
        ).count()
        == 0
    )


def test_classifies_every_page(spark, realistic):
    verdicts = queries.url_verdicts(spark, realistic).toPandas()
    assert sorted(verdicts.page_id) == sorted(read(realistic, "pages").page_id)
    assert set(verdicts.verdict) == {"allow", "block"}

"""Test URL rules on hand-written cases, and the glob automaton against regular expressions."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.queries import URL_RULES
from tallyhouse.llm.urls import ALLOW, BLOCK, GlobAutomaton, UrlRule, judge_urls
from tests.support import rows

# All URLs in this file are synthetic test data.
CASES = {
    "https://a.example.net/en/1?x=/de/#y": (
        "a.example.net",
        "/en/1",
        "example.net/en/",
        ALLOW,
    ),
    "HTTP://Example.NET/EN/": ("example.net", "/EN/", "net/", BLOCK),
    "http://net/": ("net", "/", "net/", BLOCK),
    "http://example.net?/en/": ("example.net", "", None, ALLOW),
    "http://badexample.com/de/": ("badexample.com", "/de/", None, ALLOW),
    "http://a.org/x.net/": ("a.org", "/x.net/", None, ALLOW),
    "http://a.net:80/": ("a.net:80", "/", None, ALLOW),
    "x://É.org/fr/\n://b.net/": ("É.org", "/fr/\n://b.net/", "org/fr/", ALLOW),
    "http://a.net/" + "p" * 20_000: ("a.net", "/" + "p" * 20_000, "net/", BLOCK),
    "example.com/de/": ("", "", None, ALLOW),
    "": ("", "", None, ALLOW),
    None: ("", "", None, ALLOW),
}


def classify_urls(spark, urls, rules, *columns, **options):
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    return [
        row[1:]
        for row in rows(judge_urls(pages, rules, **options), "page_id", *columns)
    ]


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    assert classify_urls(
        spark, CASES, URL_RULES, "host", "path", "rule", "verdict"
    ) == list(CASES.values())


def test_url_normalization_prevents_block_rule_bypass(spark):
    blocked = [
        *(
            "http://a.net:80/",
            "http://example.org@a.net./x",
            "http://a.%4Eet/",
            "http://a.net",
        ),
        *(
            "http://example.net/en/../x",
            "http://example.net/en/%2e%2E",
            "http://example.com/../x/.././%64e/.",
        ),
    ]
    allowed = [
        "http://a.net@b.org/",
        "http://example.com/de%2f",
        "http://[::1]:80/%",
        "http://example.net/en/.",
        None,
    ]
    assert set(classify_urls(spark, blocked + allowed, URL_RULES, "verdict")) == {
        (ALLOW,)
    }
    verdicts = classify_urls(
        spark, blocked + allowed, URL_RULES, "verdict", resolve=True
    )
    assert verdicts == len(blocked) * [(BLOCK,)] + len(allowed) * [(ALLOW,)]


def test_handles_wildcards_anchors_ties_and_default_verdict(spark):
    rules = [
        UrlRule(ALLOW, "*/*.pdf$"),
        UrlRule(ALLOW, "CDN?.test"),
        UrlRule(BLOCK, "cdn1.t*st"),
    ]
    urls = [
        "s://a/b/c.pdf",
        "s://a/c.pdf.exe",
        "s://a.pdf",
        "s://x.cdné.test",
        "s://cdn1.test/",
        "s://cdn12.test",
    ]
    verdicts = [
        verdict
        for (verdict,) in classify_urls(spark, urls, rules, "verdict", default=BLOCK)
    ]
    assert verdicts == [ALLOW, BLOCK, BLOCK, ALLOW, BLOCK, BLOCK]
    assert classify_urls(spark, urls[:1], [], "rule", "verdict") == [(None, ALLOW)]


@settings(deadline=None)
@given(
    st.lists(st.text("abé*?", max_size=8), min_size=20, max_size=60),
    st.lists(st.text("abé", max_size=9)),
)
def test_globs_spanning_multiple_machine_words_match_regex_reference(globs, subjects):
    patterns = [
        glob.replace("?", ".").replace("*", ".*")
        for glob in sorted(globs, key=len, reverse=True)
    ]
    automaton = GlobAutomaton(
        [glob.encode() for glob in sorted(globs, key=len, reverse=True)]
    )
    expected = [
        next((i for i, p in enumerate(patterns) if re.fullmatch(p, s)), len(globs))
        for s in subjects
    ]
    assert (
        automaton.first_matches([subject.encode() for subject in subjects]).tolist()
        == expected
    )


def test_automaton_distinguishes_thousands_of_globs():
    automaton = GlobAutomaton([b"*.site%d.test" % n for n in range(2_000)])
    assert automaton.first_matches(
        [b"w.site%d.test" % n for n in range(2_001)]
    ).tolist() == list(range(2_001))


@pytest.mark.parametrize(("verdict", "pattern"), [("deny", "a/"), (BLOCK, "/path")])
def test_rejects_invalid_rules(verdict, pattern):
    with pytest.raises(ValueError):
        UrlRule(verdict, pattern)

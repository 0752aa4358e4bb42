"""Tests for the glob automaton and URL filtering rules."""

import re

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.helpers import row_multiset, create_dataframe
from tests.llm.corpus import assert_matches_sql
from threadmill.llm import wildcards
from threadmill.llm.queries import url_verdicts
from threadmill.llm.url_filter import Rule, apply_url_rules, build_site_rules

GLOB_TO_REGEX = {
    "a": "a",
    "é": "é",
    "/": "/",
    "?": "[^/]",
    "*a": "[^/]*a",
    "**/": ".*/",
    r"\*": r"\*",
}


def test_url_verdicts_match_sql(spark, corpus):
    assert_matches_sql(url_verdicts, spark, corpus)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from([*GLOB_TO_REGEX]), max_size=5), max_size=60),
    st.lists(st.text("aé/*x", max_size=6)),
)
@example(
    [["a"] * 200, ["?"] * 63 + ["*a"] + ["?"] * 70],
    ["a" * n for n in (133, 134, 200, 3000)],
)
def test_automaton_matches_regex_reference(patterns, texts):
    regexes = [re.compile("".join(map(GLOB_TO_REGEX.get, atoms))) for atoms in patterns]
    expected = [
        next(
            (index for index, regex in enumerate(regexes) if regex.fullmatch(text)), -1
        )
        for text in texts
    ]
    automaton = wildcards.GlobAutomaton(["".join(atoms) for atoms in patterns])
    assert automaton.first_match(texts).tolist() == expected


def test_rejects_masks_exceeding_broadcast_limit(monkeypatch):
    monkeypatch.setattr(wildcards, "MAX_TABLE_BYTES", 100)
    with pytest.raises(ValueError, match="masks"):
        wildcards.GlobAutomaton(["abcdefgh"])


def test_custom_rules_and_default_verdict(spark):
    rules = [
        *build_site_rules({"A.org/x*": "allow"}),
        Rule("pdf", "review", ("**.pdf",)),
    ]
    long_url = f"s://c.org/{'deep/' * 5000}.pdf"
    urls = ["s://b.a.org/x*.pdf", "s://a.org/xy", long_url, long_url, None]
    verdicts_df = apply_url_rules(
        create_dataframe(spark, "url string", zip(urls)), rules, default="block"
    )
    assert row_multiset(verdicts_df.select("rule", "verdict")) == row_multiset(
        [("A.org/x*", "allow"), *[("pdf", "review"), (None, "block")] * 2]
    )


def test_resolve_normalizes_variants_of_blocked_url(spark):
    # These URLs, including the credentials in one of them, are synthetic test data.
    expected = [
        ("http://a.org:8080/x/", "a.org", "/x/", "block"),
        ("http://b.com:secret@A.org./x/", "a.org", "/x/", "block"),
        ("http://%41.org/%78/%7e", "a.org", "/x/~", "block"),
        ("http://a.org/y/%2E%2e/./x/z/..", "a.org", "/x/", "block"),
        ("http://a.org/../../x/.hidden", "a.org", "/x/.hidden", "block"),
        ("http://a.org@b.com/x/", "b.com", "/x/", "allow"),
        ("http://a.org/x/../y", "a.org", "/y", "allow"),
        ("http://a.org/x%2F+é%2578%C3%", "a.org", "/x%2F+é%2578%C3%", "allow"),
        ("http://[::1]:80?/x/", "[::1]", "/", "allow"),
        ("a.org/x/", "", "", "allow"),
        (None, "", "", "allow"),
    ]
    urls_df = create_dataframe(spark, "url string", [row[:1] for row in expected])
    verdicts_df = apply_url_rules(
        urls_df, build_site_rules({"a.org/x/": "block"}), resolve=True
    )
    assert row_multiset(verdicts_df.drop("rule")) == row_multiset(expected)

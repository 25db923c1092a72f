from __future__ import annotations

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanlake.llm import jobs
from loanlake.llm.url_filter import (
    ALLOW,
    BLOCK,
    GlobAutomaton,
    UrlRule,
    apply_url_rules,
    build_site_rules,
)
from tests.llm.samples import (
    lower_ascii,
    read_rows,
    table,
    collect_sorted,
    with_conflicting_columns,
    write_tables,
)

GLOB_TO_REGEX = {
    "a": "a",
    "b": "b",
    "é": "é",
    "/": "/",
    "?": "[^/]",
    "*a": "[^/]*a",
    "**/": ".*/",
}
GLOB_TO_REGEX |= {"*?": "[^/]+", "[a-b]": "[a-b]", "[!a]": "[^a/]", r"\*": r"\*"}
GLOBS = st.lists(
    st.lists(st.sampled_from(sorted(GLOB_TO_REGEX)), max_size=6), max_size=50
)

EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/1",
    "http://example.net",
    "http://example.net?/en/",
    "HTTP://WWW.Example.NET/en/1#x",
    "http://example.net/EN/1",
    "http://notexample.net/en/1",
    "http://net/",
    "http://.net/",
    "http://internet/",
    "http://example.net:80/de/",
    "http://a.com/b.net/",
    "a?b://É.org/fr/\n?c://d.net/",
    "http://example.com/de/" + "x" * 20_000,
    "http://example.com/de",
]


@settings(deadline=None)
@given(GLOBS, st.lists(st.text("abé/*😀", max_size=7), min_size=1, max_size=30))
def test_automaton_first_match_agrees_with_regex(globs, texts):
    patterns = ["".join(map(GLOB_TO_REGEX.get, glob)) for glob in globs]
    expected = [
        next(
            (n for n, pattern in enumerate(patterns) if re.fullmatch(pattern, text)),
            len(globs),
        )
        for text in texts
    ]
    automaton = GlobAutomaton(["".join(glob) for glob in globs])
    assert automaton.first_matches(pa.array(texts)).tolist() == expected


def test_state_bits_carry_across_words_but_not_across_globs():
    automaton = GlobAutomaton(["a" * size + "*" * (size == 199) for size in range(200)])
    assert automaton.words > 300
    texts = pa.array(["a" * size for size in range(400)] + ["b"])
    assert automaton.first_matches(texts).tolist() == [*range(200), *[199] * 200, 200]


def find_longest_site_rule(url):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = lower_ascii(host)
    matching_rules = [
        (site + prefix, verdict)
        for verdict, site, prefix in jobs.SITES
        if (host == site or host.endswith(f".{site}")) and path.startswith(prefix)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, None)),
    )


def test_site_rules_take_precedence_over_blocked_categories(
    spark, sample_dir, tmp_path
):
    categories = {
        "https://m.big-casino.example.org/en/": "gambling",
        "https://poker.example.org": "gambling",
        "https://alphabets.example.org/casino.html": None,
        "https://example.org/tools/setup.exe?v=1": "download",
        "https://example.org/wp-admin/edit": "account page",
    }
    pages = read_rows(sample_dir, "pages") + [
        (None, url, None) for url in EDGE_CASE_URLS * 2
    ]
    pages += [(-n, url, None) for n, url in enumerate(categories, 1)]
    rows = jobs.url_verdicts(spark, write_tables(tmp_path, pages=pages)).collect()
    assert collect_sorted(
        (*row[:4], row.rule and row.verdict) for row in rows
    ) == collect_sorted(
        (page_id, *find_longest_site_rule(url)) for page_id, url, _ in pages
    )
    assert all(
        (r.verdict == BLOCK) == bool(r.unwanted_kind) for r in rows if not r.rule
    )
    by_id = {row.page_id: row.unwanted_kind for row in rows}
    assert [by_id[-n] for n in range(1, 6)] == list(categories.values())


def test_accepts_custom_or_empty_rules_and_overwrites_only_output_columns(spark):
    urls = [
        (1, "http://a*.org", None),
        (2, "http://x.a*.org/p", None),
        (3, "http://ab.org/", None),
    ]
    pages = with_conflicting_columns(
        table(spark, "pages", urls), "host", "rule", "verdict"
    )
    result = apply_url_rules(
        pages, build_site_rules([(ALLOW, "A*.org", "")]), default=BLOCK
    )
    assert collect_sorted(result.select("page_id", "verdict", "_record")) == [
        (1, ALLOW, "mine"),
        (2, ALLOW, "mine"),
        (3, BLOCK, "mine"),
    ]
    assert (
        collect_sorted(apply_url_rules(pages, []).select("rule", "verdict"))
        == [(None, ALLOW)] * 3
    )


def test_rule_rejects_invalid_verdict():
    with pytest.raises(ValueError):
        UrlRule("undecided", "maybe", ("**",))

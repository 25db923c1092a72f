"""Tests for secret scanning. All keys, tokens and passwords in this file are fake."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanlake.llm import jobs
from loanlake.llm.trigrams import MATCH_ALL, build_trigram_query
from tests.llm.samples import (
    table,
    collect_sorted,
    write_tables,
)

SECRET_KEY_PATTERN = "(?ai)(password|passwd|secret|token|api_?key)"
REFERENCE_RULES = [
    (
        "assign",
        SECRET_KEY_PATTERN + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]
FAKE_TOKENS = {
    "bearer": "Bearer " + "X" * 30,
    "github": "ghp_" + "X" * 36,
    "google": "AIza" + "X" * 35,
    "jwt": "eyJXXXXXXXX.eyJXXXXXXXX.XXXXXXXX",
    "private_key": "-----BEGIN RSA PRIVATE KEY-----\nXXXX\n-----END RSA PRIVATE KEY-----",
    "slack": "xoxb-" + "X" * 12,
    "stripe": "sk_live_" + "X" * 20,
    "url_password": "db://user:made-up@db.example",
}
PATTERN_PARTS = [
    "a",
    "B",
    "abc",
    "é",
    ".",
    "[ab]",
    "[^a]",
    r"\d",
    "(ab|c)",
    "(abc|)",
    "(a.c|cab)",
]


def matches_query(query, text):
    matches = (
        t in text.lower() if isinstance(t, str) else matches_query(t, text)
        for t in query.terms
    )
    return all(matches) if query.needs_all else any(matches)


@settings(deadline=None)
@given(st.data())
def test_trigram_query_has_no_false_negatives(data):
    quantifiers = st.sampled_from(["", "", *"?*+", "{2}", "{4}"])
    part = st.tuples(st.sampled_from(PATTERN_PARTS), quantifiers)
    pattern = "".join(map("".join, data.draw(st.lists(part, max_size=5))))
    assert matches_query(
        build_trigram_query(pattern), data.draw(st.from_regex(pattern, fullmatch=True))
    )


@pytest.mark.parametrize(
    "pattern", ["ab", "abc|d", "(abc)?", r"\p{L}abc", "[a-c&&[^b]]abc"]
)
def test_short_optional_and_unsupported_patterns_fall_back_to_match_all(pattern):
    assert build_trigram_query(pattern) == MATCH_ALL


def test_assignment_span_includes_key_but_min_length_applies_to_value(spark, tmp_path):
    docs = [(1, 'é Token = "0123456789abcdef"'), (2, "password = 'made-up-11c'")]
    result = jobs.secret_spans(spark, write_tables(tmp_path, documents=docs))
    assert collect_sorted(result.select("doc_id", "spans", "base_sha256")) == [
        (doc_id, spans, hashlib.sha256(spans.encode()).hexdigest())
        for doc_id, spans in [(1, "assign:2:27,hex:11:27"), (2, "")]
    ]

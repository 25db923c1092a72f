from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from loanlake.llm import jobs
from loanlake.llm.line_rules import clean_lines
from loanlake.llm.text_counts import with_text_counts
from tests.llm.samples import (
    edge_case_documents,
    get_physical_plan,
    generate_prose,
    read_rows,
    split_on_whitespace,
    table,
    collect_sorted,
    with_conflicting_columns,
    write_tables,
)

# Synthetic lines mapped to the rule each one violates, or None if the line is valid.
LINES = {
    "Home | News | Sport | Contact": "navigation",
    "Start » Garden » Roses.": "navigation",
    "  Skip to main content ": "navigation",
    "a | b " * 30_000: "navigation",
    "We use cookies to improve this site.": "boilerplate",
    "Copyright © 2024 Example. All rights reserved.": "boilerplate",
    "BUY!! NOW!! CHEAP!!": "overpunctuated",
    "win*** big$$$ today.": "overpunctuated",
    "tags roses tulips soil": "unpunctuated",
    "version 1.2.3": "unpunctuated",
    "He said, “It rains.”": None,
    "It rained all day. The last sentence breaks": None,
    "The list is as follows:": None,
    "今日は雨です。": None,
    "Prices rose by 5% & wages by 3%, which is what the bank expected.": None,
    generate_prose("long line", 39)
    + " Their privacy policy was discussed at length, too.": None,
    " \t": None,
}


def reference_text_stats(text):
    tokens = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    repeated = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(5)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(tokens) < 10 or 100 * len(repeated) > 20 * len(tokens)
    duplicate_count = len(lines) - len(set(lines))
    return (
        len(tokens),
        len("".join(tokens)),
        symbol_count,
        duplicate_count,
        len(repeated),
        failed,
    )


def test_counts_match_brute_force(spark, sample_dir, tmp_path):
    rng = random.Random(1)
    fragments = ["a ", "a ", "b ", "é\n", "\n", " \n", "#\r\n", "A\t"]
    random_docs = [
        (-n, "".join(rng.choices(fragments, k=rng.randrange(60))))
        for n in range(1, 300)
    ]
    at_threshold = "a b c d e. " + generate_prose("filler", 40) + " a b c d e."
    boundary_docs = [
        (8001, at_threshold),
        (8002, at_threshold.replace(",", "", 1).replace(", ", ",", 1)),
    ]
    docs = (
        read_rows(sample_dir, "documents")
        + edge_case_documents()
        + random_docs
        + boundary_docs
    )
    result = jobs.line_quality(spark, write_tables(tmp_path, documents=docs))
    assert "Exchange" not in get_physical_plan(result)
    rows = result.collect()
    assert collect_sorted(row[:7] for row in rows) == collect_sorted(
        (n, *reference_text_stats(t)) for n, t in docs
    )
    assert not [row for row in rows if row.kept and row.base_failed]

    by_id = {row.doc_id: row for row in rows}
    assert (by_id[8001].kept, by_id[8002].kept) == (True, False)
    labels = read_rows(sample_dir, "labels")
    positives = [
        by_id[n].kept for n, quality in labels if quality and not by_id[n].base_failed
    ]
    negatives = [by_id[n].kept for n, quality in labels if not quality]
    assert sum(positives) >= 0.98 * len(positives) and sum(negatives) <= 0.1 * len(
        negatives
    )


def test_removed_lines_report_first_violated_rule(spark):
    row = clean_lines(table(spark, "documents", [(1, "\n".join(LINES))])).first()
    assert dict(row.removed_lines) == {
        n: rule for n, rule in enumerate(LINES.values()) if rule
    }
    assert row.clean_text == "\n".join(line for line, rule in LINES.items() if not rule)


def test_rejects_document_when_more_than_half_is_removed(spark):
    texts = [
        "Good text.\n\nno stop 10",
        "Good text.\nno stop 11 ",
        "no stop",
        " ",
        "",
        None,
    ]
    docs = table(spark, "documents", enumerate(texts))
    rows = clean_lines(docs).orderBy("doc_id").collect()
    assert [row.accepted for row in rows] == [True, False, False, False, False, False]
    assert [row.lost_share for row in rows] == [0.5, 11 / 21, 1, 0, 0, 0]
    assert [row.clean_text for row in rows] == [
        "Good text.\n",
        "Good text.",
        "",
        " ",
        "",
        "",
    ]


def test_applies_custom_rules_and_overwrites_only_output_columns(spark):
    input_df = table(spark, "documents", [(1, "keep\nDROP")])
    docs = with_conflicting_columns(input_df, "accepted", "n_words", "line")
    cleaned = clean_lines(docs, rules={"shouting": lambda line: F.upper(line) == line})
    row = with_text_counts(cleaned).first()
    assert (row.clean_text, row.accepted, row.n_words) == ("keep", True, 2)
    assert row.line == row["_record"] == row["a.b"] == "mine"

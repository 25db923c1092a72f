from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanlake.llm import jobs
from loanlake.llm.decontamination import Decontaminator
from loanlake.llm.suffix_array import END_OF_TEXT, SuffixArray
from tests.llm.samples import (
    lower_ascii,
    edge_case_documents,
    get_physical_plan,
    generate_prose,
    read_rows,
    table,
    collect_sorted,
    with_conflicting_columns,
    words,
    write_tables,
)


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def reference_overlap_report(docs, items):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        tokens = split(text)
        for start in range(max(len(tokens) - 9, bool(tokens))):
            ngram_index[tuple(tokens[start : start + 10])].add(item_id)
    sizes = {len(ngram) for ngram in ngram_index}
    for doc_id, text in docs:
        tokens = split(text)
        hit_positions = set()
        leaked_ids = set()
        for size in sizes:
            for start in range(len(tokens) - size + 1):
                if matched_ids := ngram_index.get(tuple(tokens[start : start + size])):
                    hit_positions.update(range(start, start + size))
                    leaked_ids |= {
                        str(matched_id) for matched_id in matched_ids - {None}
                    }
        digest = hashlib.sha256(",".join(sorted(leaked_ids)).encode()).hexdigest()
        yield doc_id, len(tokens), len(hit_positions), len(leaked_ids), digest, bool(
            hit_positions
        )


def generate_two_word_vocab_texts(seed, count, length_bound):
    rng = random.Random(seed)
    return [
        (n, " ".join(rng.choices("ab", k=rng.randrange(length_bound))))
        for n in range(count)
    ]


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 2), max_size=40), min_size=1, max_size=5))
def test_suffixes_are_sorted(texts):
    vocab = sorted({word for text in texts for word in text})
    ids = [word for text in texts for word in (*map(vocab.index, text), END_OF_TEXT)]
    order = SuffixArray(np.array(ids, np.int32)).order.tolist()
    assert order == sorted(
        range(len(ids)), key=lambda i: (ids[i : ids.index(END_OF_TEXT, i)], i)
    )


def test_long_match_is_extended_only_from_first_word():
    passage = np.array([*range(300), END_OF_TEXT], np.int32)
    steps = list(SuffixArray(np.tile(passage, 5)).search(passage, window=10))
    assert [suffixes.tolist() for _, suffixes, _, _ in steps[10:]] == [[0]] * 290 + [[]]


def test_fully_matches_long_and_repetitive_passages_in_many_documents(spark):
    passage = " ".join(words("long item", 2000))
    items = table(spark, "benchmark", [(1, passage), (2, "0 " * 200)])
    docs = table(
        spark, "documents", [*((n, passage) for n in range(100)), (100, "0 " * 20_000)]
    )
    counts_df = (
        Decontaminator(items)
        .with_matches(docs)
        .groupBy("n_hit", "longest_match")
        .count()
    )
    assert sorted(map(tuple, counts_df.collect())) == [
        (2000, 2000, 100),
        (20_000, 200, 1),
    ]


def test_overlap_matches_brute_force_ngram_scan(spark, sample_dir, tmp_path):
    passage = words("item", 30)
    items = read_rows(sample_dir, "benchmark") + [
        (100, " ".join(passage)),
        (100, " ".join(passage)),
        (99, " ".join(passage[5:20])),
        (101, "Short, ITEM é!"),
        (102, "... !"),
        (103, None),
        (104, "la " * 40),
        (None, generate_prose("no id", 30)),
    ]
    docs = (
        read_rows(sample_dir, "documents")
        + edge_case_documents()
        + [
            (8001, " ".join(passage[:9])),
            (8002, " ".join(passage[9:18])),
            (8003, "_".join(passage[7:17]).replace("a", "A")),
            (8004, generate_prose("long", 50_000) + " ".join(passage)),
            (8005, "a short-item, é; and a short item É"),
            (8006, "la " * 5000),
        ]
    )
    result = jobs.benchmark_overlap(
        spark, write_tables(tmp_path, documents=docs, benchmark=items)
    )
    assert "Exchange" not in get_physical_plan(result)
    assert collect_sorted(row[:6] for row in result.collect()) == collect_sorted(
        reference_overlap_report(docs, items)
    )


@pytest.mark.parametrize("slice_bytes", [10**6, 90])
def test_finds_maximal_matches_across_shards_and_slices(spark, slice_bytes):
    docs = generate_two_word_vocab_texts(1, 60, 30)
    items = generate_two_word_vocab_texts(2, 12, 20)
    decontaminator = Decontaminator(
        table(spark, "benchmark", items), 5, 200, slice_bytes
    )
    rows = decontaminator.with_matches(
        table(spark, "documents", docs + docs[:5])
    ).collect()
    assert len(rows) == 65
    for row in rows:
        text, expected = row.text.replace(" ", ""), set()
        for item_id, item in (
            (str(n), item.replace(" ", "")) for n, item in items if item
        ):
            starts, min_length = range(len(text)), min(5, len(item))
            spans = [
                (a, b) for a in starts for b in range(a + min_length, len(text) + 1)
            ]
            matched_spans = [(a, b) for a, b in spans if text[a:b] in item]
            for a, b in matched_spans:
                if sum(c <= a and b <= d for c, d in matched_spans) == 1:
                    expected.add((a, b - a, item_id))
        assert [(m.word, m.words, m.item_id) for m in row.matches] == sorted(expected)
        for m in row.matches:
            item_words = items[int(m.item_id)][1].split()[m.item_word :][: m.words]
            assert row.text[m.start : m.end] == " ".join(item_words)


def test_drops_contaminated_documents_and_reports_longest_match_per_item(spark):
    passage = words("leak", 20)
    rows = [
        (1, "é😀 " + " ".join(passage[:15]) + "."),
        (2, " ".join(passage[8:])),
        (3, None),
    ]
    docs = with_conflicting_columns(
        table(spark, "documents", rows), "matches", "n_hit", "_found", "words"
    )
    decontaminator = Decontaminator(table(spark, "benchmark", [(7, " ".join(passage))]))
    assert collect_sorted(decontaminator.clean(docs)) == [(3, None, *["mine"] * 6)]
    assert collect_sorted(decontaminator.leaked_items(docs)) == [
        ("7", 2, 1, 3, len(rows[0][1]) - 1, 15)
    ]


def test_empty_benchmark_keeps_all_documents(spark):
    docs = table(spark, "documents", edge_case_documents())
    assert collect_sorted(
        Decontaminator(table(spark, "benchmark", [])).clean(docs)
    ) == collect_sorted(docs)

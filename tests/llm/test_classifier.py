from __future__ import annotations

import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from loanlake.llm import jobs
from loanlake.llm.classifier import FtrlOptimizer, HashedNgrams, train_quality_model
from tests.llm.samples import (
    edge_case_documents,
    generate_prose,
    read_rows,
    table,
    collect_sorted,
    with_conflicting_columns,
    words,
    write_tables,
)


def is_held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 3 == 1


def generate_corrupted_text(seed):
    """Generate low-quality text by repeating each of four words 15 times."""
    return " ".join(word for word in words(seed, 4) for _ in range(15))


def test_ftrl_updates_match_published_formulas():
    rng = random.Random(3)
    optimizer = FtrlOptimizer(alpha=0.5, beta=1.0, l1=0.4, l2=0.1)
    z, n = np.zeros((2, 30))
    ref_z = defaultdict(float)
    ref_n = defaultdict(float)

    def ref_weight(i):
        denom = (1.0 + math.sqrt(ref_n[i])) / 0.5 + 0.1
        return (
            0
            if abs(ref_z[i]) <= 0.4
            else (math.copysign(0.4, ref_z[i]) - ref_z[i]) / denom
        )

    for _ in range(100):
        example = {i: rng.random() for i in rng.sample(range(30), 5)}
        label, weights = float(min(example) < 4), {i: ref_weight(i) for i in example}
        predicted = 1 / (1 + math.exp(-sum(weights[i] * x for i, x in example.items())))
        for i, x in example.items():
            gradient = (predicted - label) * x
            sigma = (math.sqrt(ref_n[i] + gradient**2) - math.sqrt(ref_n[i])) / 0.5
            ref_z[i] += gradient - sigma * weights[i]
            ref_n[i] += gradient**2
        optimizer.learn(
            z, n, np.array(list(example)), np.array(list(example.values())), label
        )
    assert optimizer.weights(z, n) == pytest.approx([ref_weight(i) for i in range(30)])
    assert 0 < np.count_nonzero(optimizer.weights(z, n)) < 30


@pytest.mark.parametrize("text", ["", "one", "Two, two TWO!! words"])
def test_feature_vector_is_independent_of_other_texts_in_batch(text):
    ngrams = HashedNgrams(order=3)
    _, features, values = ngrams.vectors(pa.array([text]))
    rows, batch_features, batch_values = ngrams.vectors(
        pa.array(["Two one", text, "words words"])
    )
    assert batch_features[rows == 1].tolist() == features.tolist()
    assert batch_values[rows == 1].tolist() == values.tolist()


def test_classifies_held_out_documents_despite_flipped_labels(
    spark, sample_dir, tmp_path
):
    true_labels = dict(read_rows(sample_dir, "labels"))
    flipped_labels = [
        (n, 1 - quality if is_held_out(n) else quality)
        for n, quality in true_labels.items()
    ]
    docs = read_rows(sample_dir, "documents") + edge_case_documents()
    data_dir = write_tables(tmp_path, documents=docs, labels=flipped_labels)
    rows = jobs.quality_scores(spark, data_dir).collect()
    assert collect_sorted(row[:2] for row in rows) == collect_sorted(
        (n, is_held_out(n)) for n, _ in docs
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    for label, min_recall in ((0, 0.9), (1, 0.99)):
        correct = [
            r.predicted == label
            for r in rows
            if r.held_out and true_labels.get(r.doc_id) == label
        ]
        assert sum(correct) >= min_recall * len(correct) > 0


def test_sharded_training_is_invariant_to_partitioning_duplicates_and_null_labels(
    spark,
):
    rows = [
        (n, generate_prose(n, 60) if n % 2 else generate_corrupted_text(n))
        for n in range(200)
    ] + [(200, None)]
    labels = [(n, n % 2) for n in range(201)]
    dirty_labels = labels + labels[:9] + [(None, 1), (3, None)]
    options = {"max_examples": 150, "shard_bytes": 20_000, "mixes": 2}
    clean_model, dirty_model = (
        train_quality_model(docs, table(spark, "labels", label_rows), **options)
        for docs, label_rows in (
            (table(spark, "documents", rows), labels),
            (
                with_conflicting_columns(
                    table(spark, "documents", rows * 2), "label", "draw"
                ),
                dirty_labels,
            ),
        )
    )
    assert np.allclose(clean_model.weights, dirty_model.weights)

    unseen_df = table(
        spark,
        "documents",
        [(1, generate_prose("new", 50)), (2, generate_corrupted_text("new"))],
    )
    accepted_df = clean_model.accepted(with_conflicting_columns(unseen_df, "score"))
    assert collect_sorted(accepted_df.select("doc_id", "score")) == [(1, "mine")]


def test_scores_default_to_one_half_without_labels(spark, tmp_path):
    scores_df = jobs.quality_scores(
        spark, write_tables(tmp_path, documents=edge_case_documents())
    )
    assert {(row.score, row.predicted) for row in scores_df.collect()} == {(0.5, 1)}

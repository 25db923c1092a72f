from __future__ import annotations

import random
from itertools import combinations

import pyarrow as pa
import pytest

from loanlake.llm import jobs
from loanlake.llm.bottom_k import SimilarityConfig, TileLinker, compute_sketches
from loanlake.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from tests.llm.samples import (
    lower_ascii,
    edge_case_documents,
    read_rows,
    split_on_whitespace,
    table,
    collect_sorted,
    with_conflicting_columns,
    words,
    write_tables,
)


def shingles(text):
    tokens = split_on_whitespace(lower_ascii(text))
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}


def brute_force_clusters(docs, threshold_pct):
    hashes = [{hash(shingle) for shingle in shingles(text)} for _, text in docs]
    clusters = [{row} for row in range(len(docs))]
    for a, b in combinations(range(len(docs)), 2):
        smaller, larger = sorted((len(hashes[a]), len(hashes[b])))
        if (
            clusters[a] is not clusters[b]
            and smaller
            and 100 * smaller >= threshold_pct * larger
        ):
            overlap = len(hashes[a] & hashes[b])
            if 100 * overlap >= threshold_pct * (smaller + larger - overlap):
                merged = clusters[a] | clusters[b]
                for row in merged:
                    clusters[row] = merged
    min_ids = [
        min({docs[row][0] for row in rows} - {None}, default=None) for rows in clusters
    ]
    return collect_sorted(
        (d[0], len(s), min_id, d[0] == min_id)
        for d, s, min_id in zip(docs, hashes, min_ids)
    )


def apply_random_edits(base, num_edits, seed):
    rng, edited = random.Random(str(seed)), list(base)
    for _ in range(num_edits):
        edited[rng.randrange(len(edited))] = f"edit{rng.randrange(4)}"
    return edited


def assign_doc_ids(texts, start_id=2000):
    ids = random.Random(0).sample(range(start_id, start_id + len(texts)), len(texts))
    return [(doc_id, " ".join(text)) for doc_id, text in zip(ids, texts)]


def test_clusters_match_brute_force_for_threshold_chains_and_edge_cases(
    spark, sample_dir, tmp_path
):
    texts = [
        ["Two", "\tWORDS"],
        ["two", "words"],
        ["two", "words", "more"],
        ["É"],
        ["é"],
    ]
    for size in (20, 60, 100, 2000):
        for missing in (0, 1):
            base = words((size, missing), size + 4)
            texts += [base, base[: size * 85 // 100 + 4 - missing]]
    chain = words("chain", 400)
    texts += [chain[start : start + 150] for start in range(0, 250, 10)]
    docs = (
        read_rows(sample_dir, "documents")
        + edge_case_documents()
        + assign_doc_ids(texts)
    )
    docs.append((None, docs[0][1]))
    result = jobs.near_duplicate_classes(spark, write_tables(tmp_path, documents=docs))
    assert collect_sorted(result) == brute_force_clusters(docs, 85)


def test_finds_all_links_when_candidates_span_many_blocks(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    long_base = words("close", 200)
    short_base = words("far", 90)
    prefix = words("passage", 80)
    texts = [long_base] * 100 + [
        apply_random_edits(long_base, 1 + n % 6, n) for n in range(150)
    ]
    texts += [short_base] + [
        short_base[:n] + [f"own{n}"] + short_base[n + 1 :] + [f"tail{n}"]
        for n in range(5, 85)
    ]
    texts += [
        prefix + words(n // 2, 5 + n // 2) + words((n, 1), n % 3) for n in range(120)
    ]
    docs = assign_doc_ids(texts)
    result = cluster_near_duplicates(table(spark, "documents", docs), block_bytes=6000)
    assert collect_sorted(result) == brute_force_clusters(docs, 80)


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    base = words("base", 200)
    duplicates = [
        (5, " ".join(base)),
        (None, " ".join(base)),
        *[(4, " ".join(apply_random_edits(base, 1, 1)))] * 2,
    ]
    columns = ("key", "node", "weight", "kept", "leads", "_text_key", "_place")
    docs = with_conflicting_columns(
        table(spark, "documents", duplicates + edge_case_documents()), *columns
    )
    result = drop_near_duplicates(docs)
    assert result.columns == docs.columns
    expected = {duplicates[2], *edge_case_documents()}
    assert collect_sorted(result) == collect_sorted(
        row + ("mine",) * 9 for row in expected
    )


def test_sketch_contains_smallest_hashes_regardless_of_batch():
    text = " ".join(words("sketched", 300))
    full_sketch = compute_sketches(pa.array([text]), 5, None)[0].as_py()
    batched_sketch = compute_sketches(
        pa.array(["", "other words", text.replace("a", "A")]), 5, 64
    )[2].as_py()
    assert batched_sketch == {
        "n_shingles": 296,
        "sketch": sorted(full_sketch["sketch"])[:64],
    }


def test_tile_of_near_duplicates_emits_one_link_per_duplicate():
    texts = [" ".join(apply_random_edits(words("tile", 300), 1, n)) for n in range(200)]
    tile = pa.table({"block": [0] * 200, "label": list(range(200)), "text": texts})
    links = TileLinker(SimilarityConfig()).links(tile).to_pydict()
    assert links == {"a": list(range(1, 200)), "b": [0] * 199}


@pytest.mark.parametrize(
    "arguments", [{"threshold": 0}, {"threshold": 0.1}, {"shingle_words": 0}]
)
def test_rejects_config_that_could_miss_links(arguments):
    with pytest.raises(ValueError):
        SimilarityConfig(**arguments)

"""Tests for model accuracy on holdout data and for data leakage from the scored month."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest

from loanlake.plans import gold, predictions
from loanlake.sources.lake import Lake
from tests.books import TODAY, parse_utc, days_ago
from tests.compare import collect_by_key

CLASSIFIERS = [
    (predictions.delinquency_model, "worsened", 0.70),
    (predictions.call_success_model, "call_success_flag", 0.66),
    (predictions.payment_failure_model, "failed", 0.74),
]


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    n_pos = labels.sum()
    return (
        (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2)
        / n_pos
        / (len(labels) - n_pos)
    )


@pytest.mark.parametrize(("job", "outcome", "least_area"), CLASSIFIERS)
def test_holdout_scores_meet_auc_and_calibration_thresholds(
    spark, sample_dir, job, outcome, least_area
):
    scored = to_pandas(job(spark, sample_dir))
    assert area_under_roc(scored[outcome], scored.score) >= least_area
    assert abs(scored.score.mean() - scored[outcome].mean()) < 0.05


@pytest.fixture(scope="module")
def another_june(awkward_tables) -> dict[str, list[dict]]:
    """Return edge-case tables with changes to June outcomes and June-loaded loans and customers."""

    def override_rows(table: str, predicate, **overrides) -> list[dict]:
        return [
            row | overrides if predicate(row) else row for row in awkward_tables[table]
        ]

    def loaded_in_june(row: dict) -> bool:
        return row["etl_loaded_at"] >= parse_utc("2025-06-01")

    def in_late_june(column: str):
        return lambda row: (row[column] or "").startswith(("2025-06-2", "2025-06-3"))

    return {
        "loans_raw": override_rows(
            "loans_raw", loaded_in_june, due_date="2020-01-01", emi_amount="3"
        ),
        "crm_raw": override_rows("crm_raw", loaded_in_june, risk_category="very_high"),
        "calls_raw": override_rows(
            "calls_raw", in_late_june("call_start_time"), call_status="busy"
        ),
        "payments_raw": override_rows(
            "payments_raw", in_late_june("payment_date"), gateway_status="nsf"
        ),
    }


@pytest.mark.parametrize(
    ("job", "outcome"), [classifier[:2] for classifier in CLASSIFIERS]
)
def test_holdout_month_does_not_leak_into_scores(
    spark, awkward_dir, another_june, book, job, outcome
):
    baseline, altered = (
        to_pandas(job(spark, data_dir))
        for data_dir in (awkward_dir, book(**another_june))
    )
    merged = baseline.merge(altered, on=baseline.columns[0], validate="one_to_one")
    assert len(merged) == len(baseline) and baseline.score.between(0, 1).all()
    assert (merged[f"{outcome}_x"] != merged[f"{outcome}_y"]).any()
    assert np.allclose(merged.score_x, merged.score_y, atol=1e-6)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_segments_form_compact_converged_clusters(spark, request, folder):
    borrowers = to_pandas(
        predictions.borrower_segments(spark, request.getfixturevalue(folder))
    )
    features = borrowers.drop(columns=["borrower_id", "segment"])
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(borrowers.segment).mean()
    squared_distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )

    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == borrowers.segment).mean() >= 0.97
    inertia = squared_distances[np.arange(len(scaled)), borrowers.segment].sum()
    assert inertia <= 0.5 * (scaled.to_numpy() ** 2).sum()


def test_segment_features_aggregate_all_loans_per_borrower(spark, book):
    data_dir = book(
        loans_raw=[
            {
                "loan_id": "a",
                "borrower_id": "C",
                "principal_amount": "60",
                "due_date": days_ago(9),
            },
            {"loan_id": "b", "borrower_id": "C", "principal_amount": "39"},
            {"loan_id": "c", "borrower_id": "D", "principal_amount": "-5"},
            {"loan_id": "d", "borrower_id": " "},
        ],
        payments_raw=[
            {"payment_id": str(n), "loan_id": loan, "status": status}
            for n, (loan, status) in enumerate(zip("abbb", ["nsf", "ok", None, "ok"]))
        ],
        calls_raw=[
            {
                "call_id": "K",
                "loan_id": "b",
                "call_status": "completed",
                "call_duration_sec": "99",
            }
        ],
    )
    columns = ("log_principal", "log_dpd", "failure_share", "reach_share")
    actual = collect_by_key(
        predictions.borrower_segments(spark, data_dir), "borrower_id", *columns
    )
    assert actual == {
        "C": pytest.approx((np.log(100), np.log(10), 0.25, 1)),
        "D": (0, 0, 0, 0),
    }


def test_topic_model_recovers_known_topics_from_full_transcripts(spark, book):
    # The transcripts are synthetic. The customer speaks only after a very long agent script.
    topic_words = {
        "promise": "friday salary transfer tonight promise cheque".split(),
        "hardship": "hospital jobless flood harvest बीमारी funeral".split(),
        "dispute": "wrong charged twice receipt lawyer refund".split(),
    }
    sample = random.Random(6).sample
    script = "Agent: " + "this call is recorded for training. " * 400
    calls = [
        {
            "call_id": f"{topic}-{n}",
            "transcript": f"{script}Customer: {sample(words, 3)}",
        }
        for topic, words in topic_words.items()
        for n in range(40)
    ]
    edge_cases = [
        {"call_id": "mute", "transcript": script},
        {"call_id": "blank", "transcript": " "},
    ]
    tagged = to_pandas(
        predictions.transcript_topics(spark, book(calls_raw=calls + edge_cases))
    )

    assert tagged.topic.notna().all() and tagged.call_id[tagged.fit.idxmin()] == "mute"
    assert len(tagged) == len(calls) + 1 and tagged.topic.nunique() == len(topic_words)
    for topic, words in topic_words.items():
        [keywords] = tagged[tagged.call_id.str.startswith(topic)].keywords.unique()
        assert set(keywords.split(", ")) == set(words)


def test_topic_model_finds_minority_topic_in_large_vocabulary(spark, book):
    sample = random.Random(7).sample
    topic_sizes = {"large": 1500, "middling": 800, "small": 200}
    # The transcripts are synthetic.
    calls = [
        {
            "call_id": f"{topic}-{n}",
            "transcript": f"Agent: Good day. Customer: {sample(words, 12)}",
        }
        for topic, words in (
            (topic, [f"{topic}{n}" for n in range(550)]) for topic in topic_sizes
        )
        for n in range(topic_sizes[topic])
    ]
    tagged = to_pandas(predictions.transcript_topics(spark, book(calls_raw=calls)))
    labels_by_topic = tagged.groupby("topic").call_id.agg(
        lambda ids: {i.split("-")[0] for i in ids}
    )
    assert sorted(map(list, labels_by_topic)) == [[topic] for topic in topic_sizes]


def test_targets_outperform_historical_branch_mean(spark, sample_dir):
    targets = to_pandas(predictions.branch_collection_targets(spark, sample_dir))
    history = to_pandas(gold.branch_summary_backfill(spark, sample_dir))
    prior_months = history[history.report_date < TODAY.replace(day=1)]
    baseline = targets.branch_id.map(
        prior_months.groupby("branch_id").collection_amount.mean()
    )

    collected = targets.collection_amount.astype(float)
    mse = ((collected - targets.collection_target.astype(float)) ** 2).mean()
    assert mse < 0.9 * ((collected - baseline.astype(float)) ** 2).mean()
    assert (targets.collection_target >= 0).all()


def test_targets_exclude_same_day_collections_and_populate_mart(spark, book, lake_dir):
    amounts = {days_ago(days): "100" if days else "150" for days in range(120)}
    data_dir = book(
        loans_raw=[{"loan_id": "L"}],
        calls_raw=[
            {"call_id": "K", "loan_id": "L", "call_start_time": "2025-03-03 09:00:00"}
        ],
        payments_raw=[
            {"payment_id": day, "loan_id": "L", "amount": amount, "payment_date": day}
            for day, amount in amounts.items()
        ],
    )
    gold.manager_branch_summary(spark, data_dir, lake_dir=lake_dir)
    assert (
        predictions.branch_collection_targets(
            spark, data_dir, lake_dir=lake_dir
        ).count()
        == 30
    )
    mart_df = Lake(spark, lake_dir).branch_summary.read()
    actual = collect_by_key(
        mart_df, "branch_id", "collection_target", "target_achievement_pct"
    )
    assert actual == {"unknown": (100, 150)}


@pytest.mark.parametrize(
    "job",
    [
        *(job for job, _, _ in CLASSIFIERS),
        predictions.borrower_segments,
        predictions.transcript_topics,
        predictions.branch_collection_targets,
    ],
)
def test_empty_input_returns_no_predictions(spark, empty_dir, job):
    assert job(spark, empty_dir).count() == 0

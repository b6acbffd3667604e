import logging
import re

import numpy as np
import pytest

from linkloom.llm import quality
from linkloom.llm.quality import (
    L2_PENALTY,
    CoTrainingConfig,
    fit_logistic,
    score_quality,
)
from linkloom.operators.frames import create_local_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    split_words,
    with_conflicting_columns,
    words,
)

# Synthetic corruptions used to generate low-quality text.
TEXT_CORRUPTIONS = (
    lambda tokens: " | ".join(tokens),
    lambda tokens: " ".join(word.upper() + "!!" for word in tokens),
    lambda tokens: " ".join(tokens[:2] * 30),
)


def is_high_quality(doc_id):
    return doc_id % 4 != 0


@pytest.fixture(scope="module")
def docs(spark):
    def make_text(doc_id):
        tokens = words(doc_id, 30 + doc_id % 90)
        sentences = (
            " ".join(tokens[start : start + 8]).capitalize() + "."
            for start in range(0, len(tokens), 8)
        )
        return (
            " ".join(sentences)
            if is_high_quality(doc_id)
            else TEXT_CORRUPTIONS[doc_id % 3](tokens)
        )

    return documents(
        spark,
        [
            (doc_id, make_text(doc_id), "aa", f"site{doc_id % 7}")
            for doc_id in range(1200)
        ],
    )


def labels(spark, rows):
    return create_local_df(spark, rows, "doc_id long, quality int")


def test_co_training_exchanges_pseudo_labels_and_classifies_unlabelled_documents(
    spark, docs, caplog
):
    seed_labels = labels(
        spark, [(doc_id, int(is_high_quality(doc_id))) for doc_id in range(72)]
    )
    with caplog.at_level(logging.INFO, "linkloom.llm.quality"):
        scores = (
            score_quality(
                docs, seed_labels, training=CoTrainingConfig(max_pseudo_labelled=400)
            )
            .where("doc_id >= 72")
            .collect()
        )
    pseudo_label_counts = [
        int(count) for count in re.findall(r"labels (\d+) documents", caplog.text)
    ]
    assert len(pseudo_label_counts) == 4 and all(
        50 < count <= 400 for count in pseudo_label_counts
    )
    assert np.mean([row.keep == is_high_quality(row.doc_id) for row in scores]) >= 0.99
    for score_column in ("content_score", "metadata_score"):
        assert (
            np.mean(
                [
                    (row[score_column] >= 0.5) == is_high_quality(row.doc_id)
                    for row in scores
                ]
            )
            >= 0.95
        )


def test_each_co_training_exchange_scores_documents_once_and_drops_features(
    spark, docs, monkeypatch
):
    scored_rows = spark.sparkContext.accumulator(0)
    original_score = quality._score

    def score_spy(batches, **kwargs):
        for batch in original_score(batches, **kwargs):
            assert "content" not in batch.schema.names
            scored_rows.add(len(batch))
            yield batch

    monkeypatch.setattr(quality, "_score", score_spy)
    seed_labels = labels(
        spark, [(doc_id, int(is_high_quality(doc_id))) for doc_id in range(72)]
    )
    assert (
        score_quality(docs, seed_labels, training=CoTrainingConfig(exchanges=1)).count()
        == 1200
    )
    assert scored_rows.value == 2 * 1200


def test_scores_are_calibrated_to_noisy_labels_and_independent_of_partitioning(
    spark, docs
):
    flipped = np.random.default_rng(0).random(1000) < 0.15
    noisy_labels = labels(
        spark,
        [
            (doc_id, int(is_high_quality(doc_id) != flipped[doc_id]))
            for doc_id in range(1000)
        ],
    )
    config = CoTrainingConfig(exchanges=1, max_labelled=900)
    scores, repartitioned_scores = (
        score_quality(df, noisy_labels, training=config).orderBy("doc_id").collect()
        for df in (docs, docs.repartition(5))
    )
    assert np.mean(
        [row.score for row in scores[1000:] if is_high_quality(row.doc_id)]
    ) == pytest.approx(0.85, abs=0.05)
    assert np.mean(
        [row.score for row in scores[1000:] if not is_high_quality(row.doc_id)]
    ) == pytest.approx(0.15, abs=0.1)
    assert [row.score for row in repartitioned_scores] == pytest.approx(
        [row.score for row in scores], abs=1e-6
    )


def test_fit_logistic_converges_and_approximates_leave_one_out_scores():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(120, 4))
    weights = np.ones(120)
    targets = (features[:, 0] + rng.logistic(size=120) > 0).astype(float)
    model, loo_scores = fit_logistic(features, targets, weights)
    gradient = (
        1 / (1 + np.exp(-model(features))) - targets
    ) @ features + L2_PENALTY * model.weights
    assert np.abs(gradient).max() < 0.5
    train_masks = ~np.eye(120, dtype=bool)
    refit_scores = [
        fit_logistic(features[mask], targets[mask], weights[mask])[0](row)
        for row, mask in zip(features, train_masks)
    ]
    assert loo_scores == pytest.approx(refit_scores, abs=0.1)


def test_handles_edge_case_rows_and_labels(spark):
    edge_case_labels = labels(
        spark,
        [
            (1, 1),
            (1, 1),
            (1, 0),
            (6, 0),
            (7, 0),
            (7, 1),
            (None, 1),
            (2, None),
            (3, 1),
            (5, 9),
            (99, 0),
        ],
    )
    scores = score_quality(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)),
        with_conflicting_columns(edge_case_labels),
    ).collect()
    assert sorted(str(row.doc_id) for row in scores) == sorted(
        str(row[0]) for row in EDGE_CASE_ROWS
    )
    assert sorted(str(row.doc_id) for row in scores if row.score == 0) == [
        "3",
        "4",
        "5",
        "None",
    ]
    assert all(0 <= row.score <= 1 for row in scores)


@pytest.mark.parametrize(
    ("known", "keeps"),
    [([], True), ([(1, 1), (2, 1)], True), ([(1, 0), (2, 0)], False)],
)
def test_single_class_or_empty_labels_give_constant_prediction(spark, known, keeps):
    scores = score_quality(
        documents(spark, EDGE_CASE_ROWS),
        labels(spark, known),
        training=CoTrainingConfig(exchanges=1),
    ).collect()
    assert sum(row.keep for row in scores) == keeps * sum(
        bool(split_words(row[1])) for row in EDGE_CASE_ROWS
    )

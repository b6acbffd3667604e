"""Semi-supervised quality classifier for few labels, using co-training (Blum and Mitchell, 1998).

One logistic model uses a document's content features, another its metadata. In each round both score all unlabelled
documents, and each is refitted on the true labels plus the other's high-confidence pseudo-labels. Their scores are
calibrated on the true labels using approximate leave-one-out predictions, then averaged.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, broadcast, col, greatest, lit, xxhash64

from linkloom.llm.arrays import split_batches, utf8_bytes
from linkloom.llm.documents import corpus_job
from linkloom.llm.quality_features import extract_feature_views
from linkloom.operators.skew import skew_join
from linkloom.sources.scratch import materialize, materialize_all

log = logging.getLogger(__name__)

VIEWS = ("content", "metadata")
L2_PENALTY = 0.1

# Columns that identify a row during label joins and sampling. Rows with the same `row_key` have the same features.
_ROW_ID_COLUMNS = ["doc_id", "draw", "row_key"]


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training settings.

    Models are fitted on the driver, using seeded samples of at most `max_labelled` and `max_pseudo_labelled` rows.
    """

    exchanges: int = 2
    confidence: float = 0.9
    max_labelled: int = 20_000
    max_pseudo_labelled: int = 10_000
    seed: int = 0


class LinearModel(NamedTuple):
    """Linear model that maps features to the log-odds that a document is high quality."""

    weights: np.ndarray
    intercept: float

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights.astype(features.dtype) + self.intercept


@corpus_job
def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    facts: Sequence[Column | str] = ("source", "lang"),
    label: str = "quality",
    training: CoTrainingConfig | None = None,
) -> DataFrame:
    """Return each row's `doc_id`, probability of high quality per view and combined (`score`), and `keep` flag.

    `labels` has `doc_id` and a `label` column that is 1 for good and 0 for bad. Other values are ignored. Multiple
    labels are resolved by majority vote, and ties count as unlabelled. `facts` are categorical metadata columns, in
    which null is its own category. Texts that are null or have no words score 0 and are excluded from training. If
    there are no labels, all other rows score 0.5 and are kept. Duplicate rows get the same score.
    """
    training = training or CoTrainingConfig()
    features_df, doc_labels = materialize_all(
        _extract_features(docs, facts, training.seed), _majority_labels(labels, label)
    )
    # Force a sort-merge join: labels compress so well that Spark's file-size estimate would broadcast millions of rows.
    valid_df = features_df.where("has_words")
    doc_labels = doc_labels.hint("merge")
    labelled_ids = materialize(
        skew_join(valid_df.select(*_ROW_ID_COLUMNS), doc_labels, "doc_id")
    )
    labelled = _stratified_sample(
        valid_df, labelled_ids.withColumn("stratum", lit(0)), [training.max_labelled], 0
    )
    models, combined = (
        _co_train(labelled, valid_df, doc_labels, training)
        if len(labelled)
        else ({}, None)
    )
    scores = _score_documents(features_df, models, combined, ["doc_id"])
    return scores.withColumn("keep", col("score") >= 0.5)


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> tuple[LinearModel, np.ndarray]:
    """Fit ridge logistic regression by Newton's method, returning the model and each row's leave-one-out logit.

    The logits are approximated with one Newton step per row on the final Hessian (Rad and Maleki, 2020), so no
    labels need to be held out.
    """
    design = np.column_stack([features, np.ones(len(features), features.dtype)])
    coefficients = np.zeros(design.shape[1], design.dtype)

    def loss(candidate: np.ndarray) -> float:
        logits = (design @ candidate).astype(np.float64)
        return (
            weights @ (np.logaddexp(0, logits) - targets * logits)
            + L2_PENALTY / 2 * candidate @ candidate
        )

    while True:
        logits = design @ coefficients
        probs = _sigmoid(logits)
        residuals = weights * (probs - targets)
        curvatures = weights * probs * (1 - probs)
        scaled = design * np.sqrt(curvatures).astype(design.dtype)[:, None]
        inv_hessian = np.linalg.inv(
            scaled.T @ scaled + L2_PENALTY * np.eye(design.shape[1])
        ).astype(design.dtype)
        step, prev_loss = inv_hessian @ (
            residuals.astype(design.dtype) @ design + L2_PENALTY * coefficients
        ), loss(coefficients)
        steps = (step / 2**halvings for halvings in range(10))
        step = next(
            (
                step
                for step in steps
                if loss(coefficients - step) < prev_loss * (1 - 1e-4)
            ),
            None,
        )
        if step is None:
            break
        coefficients -= step

    leverages = np.einsum("ij,ij->i", design @ inv_hessian, design)
    loo_logits = logits + residuals * leverages / np.maximum(
        1 - curvatures * leverages, 1e-3
    )
    return LinearModel(coefficients[:-1], float(coefficients[-1])), loo_logits


def _extract_features(
    docs: DataFrame, facts: Sequence[Column | str], seed: int
) -> DataFrame:
    category_hashes = array(
        lit(0), *(xxhash64(lit(i), column) for i, column in enumerate(facts))
    )
    sample_hash = xxhash64(lit(seed), "doc_id", "text")
    rows = docs.select(
        col("doc_id").cast("long"),
        sample_hash.alias("draw"),
        "text",
        category_hashes.alias("facts"),
    )
    features_df = rows.mapInArrow(
        _featurize,
        "doc_id long, draw long, has_words boolean, content binary, metadata binary",
    )
    return features_df.withColumn("row_key", xxhash64("draw", "metadata"))


def _majority_labels(labels: DataFrame, label: str) -> DataFrame:
    votes = labels.select("doc_id", col(label).try_cast("double").alias("vote")).where(
        "vote IN (0, 1)"
    )
    majority = (
        votes.groupBy("doc_id").agg(avg("vote").alias("vote")).where("vote != 0.5")
    )
    return majority.select("doc_id", F.round("vote").alias("label"))


def _co_train(
    labelled: pa.Table,
    features_df: DataFrame,
    doc_labels: DataFrame,
    training: CoTrainingConfig,
) -> tuple[dict[str, LinearModel], LinearModel]:
    targets = labelled["label"].to_numpy()
    fits = {view: _fit_view(labelled, view) for view in VIEWS}
    for iteration in range(1, training.exchanges + 1):
        scored = _score_documents(
            features_df,
            {view: fit[0] for view, fit in fits.items()},
            None,
            _ROW_ID_COLUMNS,
        )
        scored = materialize(
            skew_join(scored, doc_labels, "doc_id", "left_anti").drop("doc_id", "score")
        )
        # The pseudo-labelled sample grows each round and preserves the class balance of the true labels.
        sample_size = training.max_pseudo_labelled * iteration / training.exchanges
        class_sizes = [
            int(sample_size * (1 - targets.mean())),
            int(sample_size * targets.mean()),
        ]
        for teacher, student in zip(VIEWS, reversed(VIEWS), strict=True):
            prob = col(f"{teacher}_score")
            confident = scored.where(greatest(prob, 1 - prob) >= training.confidence)
            pseudo_labelled = confident.withColumns(
                {"label": F.round(prob), "stratum": F.round(prob).cast("int")}
            )
            pseudo_labelled = _stratified_sample(
                features_df.drop(teacher), pseudo_labelled, class_sizes, iteration
            )
            log.info(
                "exchange %d: the %s view labels %d documents for the other",
                iteration,
                teacher,
                len(pseudo_labelled),
            )
            fits[student] = _fit_view(labelled, student, pseudo_labelled)
    # The views are too highly correlated to fit separate weights, so only their mean is recalibrated.
    combined = _calibrate(
        np.mean([fits[view][1] for view in VIEWS], axis=0)[:, None], targets
    )
    return {view: fit[0] for view, fit in fits.items()}, combined


def _fit_view(
    labelled: pa.Table, view: str, pseudo_labelled: pa.Table | None = None
) -> tuple[LinearModel, np.ndarray]:
    """Fit a calibrated model on one view, and return it with its leave-one-out logits for the labelled rows."""
    rows = pa.concat_tables(
        table.select([view, "label"])
        for table in (labelled, pseudo_labelled)
        if table is not None
    )
    # Cap the total weight of the pseudo-labels at that of the true labels.
    weights = np.full(
        len(rows), min(len(labelled) / max(len(rows) - len(labelled), 1), 1.0)
    )
    weights[: len(labelled)] = 1
    model, loo_logits = fit_logistic(
        _decode_feature_matrix(rows[view].combine_chunks()),
        rows["label"].to_numpy(),
        weights,
    )
    loo_logits = loo_logits[: len(labelled), None]
    calibrator = _calibrate(loo_logits, labelled["label"].to_numpy())
    slope = calibrator.weights[0]
    return LinearModel(
        slope * model.weights, slope * model.intercept + calibrator.intercept
    ), calibrator(loo_logits)


def _calibrate(logits: np.ndarray, labels: np.ndarray) -> LinearModel:
    """Fit Platt scaling. Logits not positively correlated with the labels are uninformative and get zero weight."""
    n_positive = labels.sum()
    targets = np.where(
        labels == 1,
        (n_positive + 1) / (n_positive + 2),
        1 / (len(labels) - n_positive + 2),
    )
    is_informative = (labels - labels.mean()) @ logits > 0
    return fit_logistic(logits * is_informative, targets, np.ones(len(labels)))[0]


def _stratified_sample(
    features_df: DataFrame, rows: DataFrame, sizes: Sequence[int], salt: int
) -> pa.Table:
    """Sample about `sizes[s]` rows from each `stratum` s, at most `sum(sizes)` in total, in deterministic order.

    Sampling runs on the narrow `rows` DataFrame, which provides `label`. Features are joined to sampled rows only.
    """
    counts = dict(rows.groupBy("stratum").count().collect())
    rates = lit([size / counts.get(stratum, 1) for stratum, size in enumerate(sizes)])
    sample_hash = xxhash64("draw", lit(salt))
    sampled = (
        rows.where(sample_hash / 2.0**64 + 0.5 < rates[col("stratum")])
        .orderBy(sample_hash)
        .limit(sum(sizes))
    )
    joined = features_df.join(
        broadcast(sampled.select("row_key", "label").distinct()), "row_key"
    )
    return joined.orderBy(sample_hash).limit(sum(sizes)).toArrow()


def _score_documents(
    features_df: DataFrame,
    models: dict[str, LinearModel],
    combined: LinearModel | None,
    kept: list[str],
) -> DataFrame:
    schema = f"{features_df.select(*kept).schema.toDDL()}, content_score double, metadata_score double, score double"
    return features_df.mapInArrow(
        partial(_score, models=models, combined=combined, kept=kept), schema
    )


def _score(
    batches: Iterator[pa.RecordBatch],
    models: dict[str, LinearModel],
    combined: LinearModel | None,
    kept: list[str],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        logits = [
            (
                models[view](_decode_feature_matrix(batch[view], np.float64))
                if models
                else np.zeros(len(batch))
            )
            for view in VIEWS
        ]
        mean = np.mean(logits, axis=0)
        logits.append(combined(mean[:, None]) if combined else mean)
        # Round off floating-point noise, which depends on a row's position in the batch.
        probs = [
            (
                _sigmoid(column) * batch["has_words"].to_numpy(zero_copy_only=False)
            ).round(9)
            for column in logits
        ]
        yield pa.record_batch(
            [*batch.select(kept).columns, *probs],
            [*kept, "content_score", "metadata_score", "score"],
        )


def _featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, 1 << 20):
        *matrices, n_words = extract_feature_views(batch["text"], batch["facts"])
        columns = {
            view: [row.tobytes() for row in matrix]
            for view, matrix in zip(VIEWS, matrices, strict=True)
        }
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "draw": batch["draw"],
                "has_words": n_words > 0,
                **columns,
            }
        )


def _decode_feature_matrix(features: pa.Array, dtype: type = np.float32) -> np.ndarray:
    return utf8_bytes(features).values.reshape(len(features), -1) / dtype(255)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits.astype(np.float64) / 2)) / 2

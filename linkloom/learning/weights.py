"""Fit rule weights to labelled links."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, when

from linkloom.operators.frames import total
from linkloom.rules.model import Kind, RuleSet
from linkloom.sources.scratch import materialize, short_lived_tables

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_LOCAL_PATTERNS = 10_000
MAX_STEPS = 500
MIN_STEP_SIZE = 1e-10


@short_lived_tables()
def fit_weights(
    labelled: DataFrame,
    rules: RuleSet,
    ridge: float = 1.0,
    few_patterns: int = MAX_LOCAL_PATTERNS,
) -> tuple[RuleSet, dict[str, int]]:
    """Fit weights to the `is_correct` labels and return the fitted rule set and the example count per rule.

    Minimizes the negative log-likelihood of the linker's own probabilities plus an L2 penalty of `ridge` / 2 times
    the sum of squared weights. Links that match the same pattern of rules are equivalent, so they are pre-aggregated.
    Each iteration sums the loss, gradient and approximate Hessian over the patterns in Spark. If there are at most
    `few_patterns`, they are collected to the driver instead, which gives the same sums without a job per iteration.
    """
    patterns = labelled.groupBy(*rules.names).agg(
        count("*").alias("_links"), count_if("is_correct").alias("_true")
    )
    patterns = materialize(patterns)
    objective = _build_objective(patterns, rules, few_patterns)
    n_rules = len(rules.names)

    def compute_loss_and_step(weights: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the regularized loss and the Gauss-Newton step."""
        loss, gradient, hessian = np.split(objective(weights), [1, 1 + n_rules])
        step = np.linalg.solve(
            hessian.reshape(n_rules, n_rules) + ridge * np.eye(n_rules),
            gradient + ridge * weights,
        )
        return loss[0] + ridge / 2 * weights @ weights, step

    # The loss is convex without refinement rules. With them, the initial weights determine the local minimum.
    weights = np.array(list(rules.weights.values())) * bool(rules.refinement_rules)
    loss, step = compute_loss_and_step(weights)
    for _ in range(MAX_STEPS):
        while (
            np.abs(step).max() > MIN_STEP_SIZE
            and (trial := compute_loss_and_step(weights - step))[0] >= loss
        ):
            step /= 2
        if np.abs(step).max() <= MIN_STEP_SIZE:
            break
        weights, (loss, step) = weights - step, trial

    fitted = rules.configured(
        f"learned_{rules.name}", dict(zip(rules.names, weights.tolist(), strict=True))
    )
    rule_counts = patterns.select(
        *(total(when(col(name), col("_links"))).alias(name) for name in rules.names)
    )
    return fitted, rule_counts.first().asDict()


def _build_objective(
    patterns: DataFrame, rules: RuleSet, few_patterns: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that evaluates `_loss_and_derivatives` over all patterns for the given weights."""
    kinds = np.array(
        [
            [rule.kind is kind for rule in rules]
            for kind in (Kind.CANDIDATE, Kind.SUPPORT, Kind.PENALTY)
        ]
    )
    if len(rows := patterns.take(few_patterns + 1)) <= few_patterns:
        return partial(
            _loss_and_derivatives,
            np.array(sorted(rows), np.int64).reshape(-1, len(patterns.columns)),
            kinds,
        )

    def evaluate_distributed(weights: np.ndarray) -> np.ndarray:
        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                matrix = np.column_stack(
                    [column.cast(pa.int64()).to_numpy() for column in batch.columns]
                )
                sums = _loss_and_derivatives(matrix, kinds, weights)
                yield pa.record_batch({"place": np.arange(len(sums)), "value": sums})

        totals = (
            patterns.mapInArrow(compute_partial_sums, "place long, value double")
            .groupBy("place")
            .sum("value")
        )
        return np.array([value for _, value in sorted(totals.collect())])

    return evaluate_distributed


def _loss_and_derivatives(
    patterns: np.ndarray, kinds: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the loss, gradient and Gauss-Newton Hessian concatenated into one flat array.

    Each row of `patterns` contains the rule indicators, the link count and the correct link count.
    """
    features = patterns[:, :-2]
    n_links = patterns[:, -2]
    n_correct = patterns[:, -1]
    log_odds, jacobian = _log_odds(features, kinds, weights)
    probability = _sigmoid(log_odds)
    loss = n_links @ np.logaddexp(0, log_odds) - n_correct @ log_odds
    gradient = jacobian.T @ (n_links * probability - n_correct)
    hessian = (jacobian.T * (n_links * probability * (1 - probability))) @ jacobian
    return np.concatenate([[loss], gradient, hessian.ravel()])


def _log_odds(
    features: np.ndarray, kinds: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pattern's log-odds, as in `functions.probability`, and their Jacobian with respect to the weights."""
    if kinds[0].all():
        return features @ weights, features
    prior, support, penalty = (features * kind for kind in kinds)
    positive = prior - penalty
    negative = prior - support
    jacobian = (
        _sigmoid(positive @ weights)[:, None] * positive
        - _sigmoid(negative @ weights)[:, None] * negative
    )
    return (
        np.logaddexp(0, positive @ weights) - np.logaddexp(0, negative @ weights),
        jacobian,
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))

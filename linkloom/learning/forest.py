"""A random forest that estimates the probability of a Boolean label from numeric features."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame

from linkloom.operators.frames import create_local_df
from linkloom.sources.scratch import materialize

NUM_TREES = 20
MAX_DEPTH = 8
MIN_INSTANCES_PER_NODE = 5
MIN_PARTITIONS = 8
EXAMPLES_PER_PARTITION = 500_000


def train_forest(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str, seed: int = 0
) -> PipelineModel:
    """Fit a model that adds an `estimate` column. Training is deterministic for the same examples."""
    examples = materialize(
        examples.selectExpr(
            *(f"double(`{name}`) AS `{name}`" for name in [*feature_cols, label_col])
        )
    )
    # Split thresholds come from rows sampled by position, so partitioning and row order must depend only on the data.
    num_partitions = max(
        MIN_PARTITIONS, math.ceil(examples.count() / EXAMPLES_PER_PARTITION)
    )
    # Add one neutral example (label 0.5) so that training succeeds without any labeled data.
    prior = create_local_df(
        examples.sparkSession, [[0.0] * len(feature_cols) + [0.5]], examples.schema
    )
    weighted = examples.union(prior).groupBy(*examples.columns).count()
    partitioned = weighted.repartition(
        num_partitions, *examples.columns
    ).sortWithinPartitions(*examples.columns)
    forest = RandomForestRegressor(
        labelCol=label_col,
        weightCol="count",
        predictionCol="estimate",
        numTrees=NUM_TREES,
        maxDepth=MAX_DEPTH,
        minInstancesPerNode=MIN_INSTANCES_PER_NODE,
        # Duplicates are aggregated into one weighted row, so rely on feature subsampling instead of bootstrapping.
        bootstrap=False,
        seed=seed,
    )
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(feature_cols), outputCol="features"),
            forest,
        ]
    ).fit(partitioned)

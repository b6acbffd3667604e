"""Bootstrap confidence intervals for macro accuracy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor

BINS = 1000


def accuracy_intervals(
    entity_accuracy: DataFrame,
    confidence: float = 0.95,
    resamples: int = 4000,
    seed: int = 0,
) -> DataFrame:
    """Compute each run's mean accuracy over entities and its bootstrap confidence interval.

    Returns (run_name, n, accuracy, lower_bound, upper_bound).

    Sampling entities with replacement is equivalent to drawing multinomial counts over accuracy bins. Spark
    aggregates each run into at most `BINS` + 1 bins, so resampling cost is independent of the number of entities.
    """
    bins = entity_accuracy.groupBy(
        "run_name", floor(col("accuracy") * BINS).alias("bin")
    ).agg(
        count("*").alias("n"),
        # Decimal sums are independent of row order, which keeps the bounds deterministic.
        F.sum(col("accuracy").cast("decimal(18, 17)")).cast("double").alias("total"),
    )

    def compute_interval(run: pa.Table) -> pa.Table:
        run = run.sort_by("bin")
        counts = run["n"].to_numpy()
        totals = run["total"].to_numpy()
        n = counts.sum()
        accuracy = totals.sum() / counts.sum()
        means = (
            np.random.default_rng(seed).multinomial(n, counts / n, size=resamples)
            @ (totals / counts)
            / n
        )
        lower, upper = np.quantile(means, [(1 - confidence) / 2, (1 + confidence) / 2])
        bounds = {
            "lower_bound": np.clip(lower, 0.0, accuracy),
            "upper_bound": np.clip(upper, accuracy, 1.0),
        }
        return pa.Table.from_pylist(
            [
                {
                    "run_name": run["run_name"][0].as_py(),
                    "n": n,
                    "accuracy": accuracy,
                    **bounds,
                }
            ]
        )

    schema = "run_name string, n long, accuracy double, lower_bound double, upper_bound double"
    return bins.groupBy("run_name").applyInArrow(compute_interval, schema)

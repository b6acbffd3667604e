"""Assign consecutive row numbers without an unpartitioned window."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from linkloom.operators.frames import create_local_df
from linkloom.sources.scratch import materialize


def number_rows(rows: DataFrame, order_by: Sequence[str], output_col: str) -> DataFrame:
    """Prepend a 1-based row number column, ordered by `order_by` ascending with nulls first.

    Rows are range-partitioned and sorted, numbered within each partition, then offset by the row count of the
    preceding partitions. A materialized tie-breaker lets rows with equal sort keys span partitions and keeps
    partition assignment deterministic across task retries.
    """
    indexed_df = materialize(rows.withColumn("_place", monotonically_increasing_id()))
    sorted_df = materialize(
        indexed_df.orderBy(*order_by, "_place").withColumns(
            {"_range": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    # This collects only one row per shuffle partition, regardless of table size.
    partitions = sorted(
        sorted_df.groupBy("_range")
        .agg(F.min("_place").alias("first"), count("*").alias("n"))
        .collect()
    )
    starts = accumulate((partition.n for partition in partitions), initial=1)
    offsets = [
        (partition["_range"], start - partition.first)
        for partition, start in zip(partitions, starts)
    ]
    joined_df = sorted_df.join(
        broadcast(
            create_local_df(rows.sparkSession, offsets, "_range int, _shift long")
        ),
        "_range",
    )
    return joined_df.select(
        (col("_place") + col("_shift")).alias(output_col), *rows.columns
    )

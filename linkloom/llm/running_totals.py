"""Running totals within groups of any size, in native functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright

from linkloom.operators.skew import get_shuffle_partitions


def with_offsets(
    rows: DataFrame, group: str, order: str, amount: str, name: str
) -> DataFrame:
    """Add the sum of `amount` over the earlier rows of the same `group`, in the order of the 64-bit hash `order`.

    No window spans a group. The leading bits of the hash cut each group into several equal buckets per task;
    a row's offset is that of its bucket plus its own within the bucket. Rows that tie in `order` take their places
    in any order. `group` must not be null, and `rows` is read twice.
    """
    bucket_bits = (16 * get_shuffle_partitions(rows)).bit_length()
    bucketed = rows.withColumn("_bucket", shiftright(order, 64 - bucket_bits))
    earlier_buckets = (
        Window.partitionBy(group)
        .orderBy("_bucket")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    starts = (
        bucketed.groupBy(group, "_bucket")
        .agg(F.sum(amount).alias("_total"))
        .select(
            group,
            "_bucket",
            (F.sum("_total").over(earlier_buckets) - col("_total")).alias("_start"),
        )
    )
    earlier_rows = (
        Window.partitionBy(group, "_bucket")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = col("_start") + F.sum(amount).over(earlier_rows) - col(amount)
    return bucketed.join(starts, [group, "_bucket"]).select(
        *rows.columns, offset.alias(name)
    )

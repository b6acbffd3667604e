"""DataFrame utilities shared across operators."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    from_json,
    get,
    inline,
    lit,
    log2,
    sequence,
    size,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame], fill: bool = False) -> DataFrame:
    """Union DataFrames by column name. If `fill` is set, missing columns are filled with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=fill), dfs)


def drop_nulls(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns` (default: all). Unlike `dropna`, this allows predicate pushdown."""
    return rows.where(
        " AND ".join(f"`{name}` IS NOT NULL" for name in columns or rows.columns)
    )


def short_hash(expr: str) -> str:
    """Return SQL for a 40-bit hash of `expr`, to reduce shuffle size for counts that tolerate collisions."""
    return f"shiftrightunsigned(xxhash64({expr}), 24)"


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local tuples that Spark can read without starting a Python worker."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    table = pa.Table.from_pylist(
        [dict(zip(fields.names, row, strict=True)) for row in rows],
        to_arrow_schema(fields),
    )
    return spark.createDataFrame(table, fields)


def explode_rows(rows: Iterable[Mapping[str, Column | str | float]]) -> Column:
    """Return an expression that explodes one row into `rows`, each a mapping of names to columns or literals."""
    structs = (
        struct(*(lit(value).alias(name) for name, value in row.items())) for row in rows
    )
    return inline(array(*structs))


def total(count_col: Column | str) -> Column:
    """Sum a count column, returning 0 instead of null for empty input."""
    return coalesce(F.sum(count_col), lit(0))


def constant_array(items: Iterable, item_type: str) -> Column:
    """Build a constant array of scalars or dicts (as structs), sent as one JSON literal and parsed during planning."""
    return from_json(lit(json.dumps(list(items))), f"array<{item_type}>")


def count_at_most(sorted_array: Column, value: Column) -> Column:
    """Count the elements of an ascending array that are at most `value`, using binary search."""

    def advance(count: Column, exponent: Column) -> Column:
        next_count = count + call_function("shiftleft", lit(1), exponent)
        return when(get(sorted_array, next_count - 1) <= value, next_count).otherwise(
            count
        )

    return aggregate(
        sequence(log2(size(sorted_array) + 1).cast("int"), lit(0)), lit(0), advance
    )

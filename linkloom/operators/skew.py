"""Joins and top-1 selection that stay parallel under data skew.

Hot keys are common in entity linking: one name, one long document or the NIL entity can account for a third of
a table. Aggregations handle this through partial aggregation before the shuffle. Joins split a hot key's rows
across tasks, either adaptively at run time (`skew_join`) or by salting up front (`salted_join`, `grid_join`).
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, expr

from linkloom.operators.frames import short_hash, create_local_df, union_all, drop_nulls

CELLS_PER_TASK = 32
MAX_BROADCAST_ROWS = 500_000
MAX_HOT_KEYS = 20_000
ROWS_PER_CHUNK = 10_000

# Maps a key hash to the (rows, columns) shape of the salt grid that partitions its join output.
type Grids = Mapping[int, tuple[int, int]]

_SALT_COLUMNS = ("_row", "_column")
_KEY_HASH = "_key_hash"


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an equi-join that lets adaptive query execution (AQE) split hot keys across tasks according to their size.

    Spark splits a skewed partition only if both sides of the join read directly from their own shuffle and no
    downstream operator relies on the join's partitioning. A side that was just grouped by the join key, as most
    lookup tables are, silently disables this. Also joining on a hash of the key restores both conditions, because
    no other operator is partitioned that way. The hash appears only in the join condition: as a column it would
    be shuffled, and it does not compress. A side that turns out to be small is still broadcast.

    Inner joins can be split on both sides. Left, semi and anti joins are split on the left only, so
    their right side should have few rows per key; see `skew_left_join` otherwise.
    """
    keys = [on] if isinstance(on, str) else list(on)
    left_keys = _quote_columns(keys)
    right_keys = [f"_right_key{i}" for i in range(len(keys))]
    # The seed prevents the next join on the same key from reusing this join's partitioning.
    seed = zlib.crc32(f"{how} {left.columns}".encode())
    hashes = [
        f"hash({seed}, {', '.join(columns)})" for columns in (left_keys, right_keys)
    ]
    condition = " AND ".join(
        f"{lhs} = {rhs}"
        for lhs, rhs in (hashes, *zip(left_keys, right_keys, strict=True))
    )
    joined = left.join(
        right.withColumnsRenamed(dict(zip(keys, right_keys, strict=True))),
        expr(condition),
        how,
    )
    if how.startswith(("right", "full", "outer")):
        joined = joined.withColumns(
            {
                key: coalesce(f"`{key}`", right_key)
                for key, right_key in zip(keys, right_keys, strict=True)
            }
        )
    return joined.drop(*right_keys).selectExpr(
        *left_keys, f"* EXCEPT ({', '.join(left_keys)})"
    )


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that have a match in `keys`, joining on all of its columns."""
    return skew_join(rows, keys.distinct(), keys.columns, "left_semi").selectExpr(
        *_quote_columns(rows.columns)
    )


def anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that have no match in `keys`, joining on all of its columns."""
    return skew_join(rows, keys.distinct(), keys.columns, "left_anti").selectExpr(
        *_quote_columns(rows.columns)
    )


def skew_left_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left join on a key that may be skewed on either side, as the union of an inner join and an anti join."""
    unmatched = anti_join(left, right.select(key))
    return skew_join(left, right, key).unionByName(unmatched, allowMissingColumns=True)


def grid_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Run a salted many-to-many inner join. Both sides are read twice, so they should be materialized or cheap."""
    return salted_join(left, right, key, *hot_keys((left, right, key)))


def hot_keys(
    *joins: tuple[DataFrame, DataFrame, str], rows_per_piece: int = ROWS_PER_CHUNK
) -> list[Grids]:
    """For each (left, right, key) join, return the `salted_join` grids for the keys that produce the most rows.

    A key's output, its left rows times its right rows, is partitioned into a grid of roughly square cells. One job
    counts all the joins and returns at most `MAX_HOT_KEYS` entries for any input, so the result can be broadcast.
    """
    tagged_keys = union_all(
        drop_nulls(df, key).selectExpr(
            f"{join_index} AS number",
            f"{_hash_key(key)} AS key_hash",
            f"{side} AS side",
        )
        for join_index, (*inputs, key) in enumerate(joins)
        for side, df in enumerate(inputs)
    )
    counts = tagged_keys.groupBy("number", "key_hash").agg(
        expr("sum(1 - side) AS lefts"), expr("sum(side) AS rights")
    )
    output_size = col("lefts").cast("double") * col("rights")
    # A few cells per task are enough to spread a key across the cluster; more would only increase row replication.
    grids = [{} for _ in joins]
    max_cells = CELLS_PER_TASK * get_shuffle_partitions(tagged_keys)
    for join_index, key_hash, n_left, n_right in (
        counts.where(output_size > rows_per_piece)
        .orderBy(-output_size)
        .take(MAX_HOT_KEYS)
    ):
        n_cells = min(n_left * n_right / rows_per_piece, max_cells)
        n_grid_rows = math.ceil(min(math.sqrt(n_cells * n_left / n_right), n_cells))
        grids[join_index][key_hash] = n_grid_rows, math.ceil(n_cells / n_grid_rows)
    return grids


def salted_join(
    left: DataFrame, right: DataFrame, key: str, hot: Grids, how: str = "inner"
) -> DataFrame:
    """Like an inner or left `skew_join`, but salted for high fan-out, such as a common name with many candidates.

    Spark detects skew from a partition's input bytes, not its output rows. So for each key in `hot`, left rows are
    hashed to a grid row and right rows to a grid column, and each is replicated along the other axis. A left join
    is split on the left only. The choice of keys in `hot` does not affect the result.
    """
    if not hot:
        return skew_join(left, right, key, how)
    if how != "inner":
        hot = {key_hash: (math.prod(grid), 1) for key_hash, grid in hot.items()}
    grids = _build_salt_grids(left, hot)
    join_keys = [key, *_SALT_COLUMNS]
    return (
        _salt_and_repartition(left, key, grids, "_row")
        .join(_salt_and_repartition(right, key, grids, "_column"), join_keys, how)
        .drop(*_SALT_COLUMNS)
    )


def detailed_join(
    left: DataFrame, right: DataFrame, details: DataFrame, key: str, hot: Grids
) -> DataFrame:
    """Run an inner `salted_join` and left join `details` (at most one row per key) in the same shuffle.

    Left rows are sorted by key within each partition before the shuffle, so repeated keys compress well.
    """
    grids = _build_salt_grids(left, hot)
    join_keys = [key, *_SALT_COLUMNS]
    enriched_right = _salt_and_repartition(right, key, grids, "_column").join(
        _salt_and_repartition(details, key, grids), join_keys, "left"
    )
    return (
        _salt_and_repartition(left, key, grids, "_row", in_order=True)
        .join(enriched_right, join_keys)
        .drop(*_SALT_COLUMNS)
    )


def repeat_rows(rows: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row by its value in `count_col` and drop that column. Large counts are split across tasks."""
    columns = _quote_columns(rows.drop(count_col).columns)
    chunks = rows.selectExpr(
        "*", f"explode(sequence(0, {count_col} - 1, {ROWS_PER_CHUNK})) AS _first"
    )
    repeat_expr = f"explode(sequence(1, least({count_col} - _first, {ROWS_PER_CHUNK})))"
    repartitioned = chunks.repartition(get_shuffle_partitions(rows), *columns, "_first")
    return repartitioned.selectExpr(*columns, repeat_expr).select(*columns)


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table of at most `max_rows` rows; return larger ones unchanged."""
    return df if df.select().offset(max_rows).take(1) else broadcast(df)


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def first_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: str, *extra_aggs: Column
) -> DataFrame:
    """Return the first row of each group by `order_by` (comma-separated SQL expressions), plus any `extra_aggs`.

    Partial aggregation runs before the shuffle, so a whole group is never shuffled to a single task.
    """
    value_columns = ", ".join(
        _quote_columns([name for name in rows.columns if name not in keys])
    )
    grouped = rows.groupBy(*keys).agg(
        expr(f"min_by(struct({value_columns}), struct({order_by})) AS _first"),
        *extra_aggs,
    )
    return grouped.selectExpr(
        *_quote_columns(keys),
        "_first.*",
        *_quote_columns(grouped.columns[len(keys) + 1 :]),
    )


def _build_salt_grids(rows: DataFrame, hot: Grids) -> DataFrame:
    shapes = ((key_hash, *grid) for key_hash, grid in hot.items())
    return broadcast(
        create_local_df(
            rows.sparkSession, shapes, f"{_KEY_HASH} long, _rows int, _columns int"
        )
    )


def _salt_and_repartition(
    rows: DataFrame,
    key: str,
    grids: DataFrame,
    split_axis: str | None = None,
    in_order: bool = False,
) -> DataFrame:
    """Repartition by key and salt, hashing rows along `split_axis` (if any) and replicating them along other axes."""
    columns = _quote_columns(rows.columns)
    salted = rows.join(grids, expr(f"{_hash_key(key)} = {_KEY_HASH}"), "left")
    if in_order:
        salted = salted.sortWithinPartitions(key)
    for axis in _SALT_COLUMNS:
        hashed_salt = f"int(pmod(xxhash64({', '.join(columns)}), coalesce({axis}s, 1)))"
        all_salts = f"explode(sequence(0, coalesce({axis}s, 1) - 1))"
        salted = salted.withColumn(
            axis, expr(hashed_salt if axis == split_axis else all_salts)
        )
    # An explicit partition count stops AQE from coalescing partitions with small inputs but large join outputs.
    return salted.select(*columns, *_SALT_COLUMNS).repartition(
        get_shuffle_partitions(rows), key, *_SALT_COLUMNS
    )


def _hash_key(key: str) -> str:
    return short_hash(f"`{key}`")


def _quote_columns(names: Sequence[str]) -> list[str]:
    return [f"`{name}`" for name in names]

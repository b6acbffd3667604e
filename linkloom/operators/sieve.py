"""Bloom filters that prune non-matching rows before a join shuffles them.

The join keys are aggregated into a blocked Bloom filter (Putze et al., 2007): a broadcast table of at most `BLOCKS`
rows, or 16 MB of bits. It has no false negatives. The false positive rate is 0.2% at ten million keys and 25% at
thirty million, so more keys increase the shuffle size but do not affect the join result.

Follow `bloom_filter` with an inner or outer join, or materialize its output: Spark would push a semi or anti join
below the filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, xxhash64

from linkloom.operators.skew import skew_join

BLOCKS = 1 << 18

_HASH = "_sieve_hash"
# A key sets one bit in each of the eight 64-bit words of its block.
_BIT_MASKS = {
    f"_word{word}": f"shiftleft(1L, int(shiftright({_HASH}, {6 * word}) & 63))"
    for word in range(8)
}
_MIGHT_CONTAIN = " AND ".join(
    f"(zeroifnull({word}) & {mask}) != 0" for word, mask in _BIT_MASKS.items()
)


def bloom_filter(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match `keys` on all of its columns, plus any false positives."""
    return _apply_bloom_filter(rows, keys, _MIGHT_CONTAIN)


def bloom_anti_filter(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that `bloom_filter` rejects."""
    return _apply_bloom_filter(rows, keys, f"NOT ({_MIGHT_CONTAIN})")


def bloom_semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Like `semi_join`, but optimized for low match rates. `keys` is read twice, so it should be materialized."""
    # Force a sort-merge join: keys compress so well that Spark would broadcast millions of them based on file size.
    matched = skew_join(
        bloom_filter(rows, keys), keys.distinct().hint("merge"), keys.columns
    )
    return matched.select(*(f"`{name}`" for name in rows.columns))


def bloom_filter_many_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Apply `bloom_filter` to any number of keys, few of which occur in `rows`. Shuffles hashes to find the overlap."""
    key_hash = xxhash64(*(f"`{name}`" for name in keys.columns)).alias("_shared")
    shared_hashes = (
        rows.select(key_hash)
        .distinct()
        .join(keys.select(key_hash).distinct().hint("merge"), "_shared")
    )
    return bloom_filter(rows.select("*", key_hash), shared_hashes).drop("_shared")


def sparse_left_join(
    left: DataFrame, right: DataFrame, key: str | list[str]
) -> DataFrame:
    """Run a left `skew_join` optimized for low match rates. Both sides are read repeatedly, so materialize them."""
    keys = right.select(key)
    joined = skew_join(bloom_filter(left, keys), right, key, "left")
    return joined.unionByName(bloom_anti_filter(left, keys), allowMissingColumns=True)


def _apply_bloom_filter(rows: DataFrame, keys: DataFrame, condition: str) -> DataFrame:
    key_hash = xxhash64(*(f"`{name}`" for name in keys.columns)).alias(_HASH)
    block_index = expr(f"pmod(xxhash64({_HASH}), {BLOCKS})")
    word_aggs = (expr(f"bit_or({mask}) AS {word}") for word, mask in _BIT_MASKS.items())
    blocks = keys.select(key_hash).groupBy(block_index.alias("_block")).agg(*word_aggs)
    probed = rows.select("*", key_hash).join(
        broadcast(blocks), block_index == col("_block"), "left"
    )
    return probed.where(condition).drop(_HASH, "_block", *_BIT_MASKS)

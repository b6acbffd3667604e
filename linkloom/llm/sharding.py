"""Shards of about equal bytes and similar metadata, as the leaves of a k-d tree, in native functions only.

Each document is a point with one coordinate per metadata dimension. A node that is to become several shards is cut
along the dimension in which its points spread the widest, relative to the whole corpus, at the median by bytes; for
an odd number of shards, at the quantile that keeps them equal. All nodes of a level are cut together. Their medians
are found by narrowing histograms, which each task aggregates on its own, so nothing is sorted or collected but a few
numbers per shard.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    col,
    crc32,
    expr,
    floor,
    get,
    greatest,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftleft,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    DateType,
    NumericType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from linkloom.errors import InputError
from linkloom.llm.documents import corpus_job, document_key
from linkloom.llm.running_totals import with_offsets
from linkloom.operators.frames import constant_array, total
from linkloom.operators.skew import skew_join
from linkloom.sources.scratch import materialize
from linkloom.sources.store import TableStore

TARGET_BYTES = 1 << 30
HISTOGRAM_BINS = 1024

# As shares of a shard: how near a cut must come to its median, and up to what size copies of a text stay together.
CUT_PRECISION = 0.001
MAX_GROUP_FRACTION = 0.05

# A position along a dimension: the coordinate, then a hash of the text, then one of the row, which break its ties.
_COORDINATE_BITS = 18
_TEXT_BITS = 24
_ROW_BITS = 20


@corpus_job
def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[Column | str],
    target_bytes: int = TARGET_BYTES,
    shards: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Per row: `key`, `doc_id`, `size`, `text_crc32`, `shard`, and the `slot` there, gapless from 0 in seeded order.

    There are as many shards as `target_bytes` calls for, unless their number is given. The size is that of the text
    in UTF-8, plus 1; a null text counts as empty. Numbers and times keep their order along a dimension, with null
    and non-finite values first; other values, null too, are placed by hash. Equal points are parted by hash.

    Equal texts, repeated rows among them, take the least of their points and stay in one shard, unless they
    amount to more than a twentieth of one. A shard may be empty if there are few documents or one exceeds a shard.
    """
    if not dimensions or target_bytes < 1 or (shards is not None and shards < 1):
        raise InputError(
            "sharding needs a dimension, a positive target and at least one shard"
        )
    values = [col(value) if isinstance(value, str) else value for value in dimensions]
    text = coalesce("text", lit("")).cast("binary")
    rows = materialize(
        docs.select(
            document_key().alias("key"),
            (length(text).cast("long") + 1).alias("size"),
            crc32(text).alias("text_crc32"),
            array(*map(_coordinate, values, docs.select(*values).schema)).alias(
                "point"
            ),
            monotonically_increasing_id().alias("row"),
        )
    )
    extent = rows.select(
        total("size").alias("bytes"), _ranges(col("point"), len(values))
    ).first()
    shards = shards or max(math.ceil(extent.bytes / target_bytes), 1)
    shard_bytes = extent.bytes / shards

    points = materialize(
        _with_positions(rows, extent.ranges, MAX_GROUP_FRACTION * shard_bytes)
    )
    tree = _KdTree(shards)
    while tree.open_nodes:
        tree.grow(
            _find_median_splits(points, tree, len(values), CUT_PRECISION * shard_bytes)
        )

    # A row's positions tell apart the repeats of a large group, which would otherwise be numbered in one task.
    order = xxhash64(lit(seed), "key", "positions")
    placed = points.select(
        "key", "size", "text_crc32", tree.shard().alias("shard"), order.alias("order")
    )
    slotted = with_offsets(
        materialize(placed).withColumn("one", lit(1)), "shard", "order", "one", "slot"
    )
    return slotted.select("key", "key.doc_id", "size", "text_crc32", "shard", "slot")


def write_shards(
    docs: DataFrame, assignment: DataFrame, output_dir: str | None = None
) -> DataFrame:
    """Store `docs` as the table `shards`, a folder per shard with its rows in the order of `slot`, and return it."""
    rows = docs.select(
        document_key().alias("key"), struct("*").alias("row")
    ).dropDuplicates(["key"])
    kept = [col("row")[name].alias(name) for name in docs.drop("shard", "slot").columns]
    placed = skew_join(assignment.select("key", "shard", "slot"), rows, "key").select(
        *kept, "slot", "shard"
    )
    ordered = placed.repartition("shard").sortWithinPartitions("shard", "slot")
    return TableStore(docs.sparkSession, output_dir).save("shards", ordered, ["shard"])


class _KdTree:
    """The cuts so far. The root is node 1, and the children of node n are 2n and 2n + 1."""

    def __init__(self, shards: int):
        self.leaves = {1: range(shards)}
        self.cuts: dict[int, dict] = {}

    @property
    def open_nodes(self) -> dict[int, range]:
        """The leaves that stand for more than one shard."""
        return {node: shards for node, shards in self.leaves.items() if len(shards) > 1}

    def grow(self, cuts: dict[int, dict]) -> None:
        """Split every open node. One without points needs no cut."""
        self.cuts |= cuts
        for node, shards in self.open_nodes.items():
            del self.leaves[node]
            self.leaves |= {
                2 * node: shards[: len(shards) // 2],
                2 * node + 1: shards[len(shards) // 2 :],
            }

    def node(self) -> Column:
        """The leaf that a row's `positions` lead to."""
        cuts = _node_lookup_array(self.cuts, "struct<dimension: int, last: long>")

        def descend(node: Column, _: Column) -> Column:
            cut = get(cuts, node)
            return coalesce(
                2 * node + (get("positions", cut.dimension) > cut["last"]).cast("int"),
                node,
            )

        return aggregate(
            array_repeat(lit(0), max(self.leaves).bit_length() - 1), lit(1), descend
        )

    def shard(self) -> Column:
        """The shard of that leaf."""
        return get(
            _node_lookup_array(
                {node: shards[0] for node, shards in self.leaves.items()}, "int"
            ),
            self.node(),
        )


def _find_median_splits(
    points: DataFrame, tree: _KdTree, n_dimensions: int, precision: float
) -> dict[int, dict]:
    """For each open node with points: its widest `dimension`, and the `last` position that goes to the left."""
    placed = points.select(tree.node().alias("node"), "positions", "size")
    open_nodes = tree.open_nodes
    extents = placed.groupBy("node").agg(
        F.sum("size"), _ranges(col("positions"), n_dimensions)
    )
    searches, cuts = {}, {}
    for node, size, ranges in extents.collect():
        if shards := len(open_nodes.get(node, ())):
            widths = [
                (high >> _TEXT_BITS + _ROW_BITS) - (low >> _TEXT_BITS + _ROW_BITS)
                for low, high in ranges
            ]
            widest = widths.index(max(widths))
            searches[node] = {
                "dimension": widest,
                "goal": size * (shards // 2) / shards,
                **ranges[widest].asDict(),
            }

    while searches:
        for node, low, high, size, goal in _find_median_bins(
            placed, searches
        ).collect():
            if low == high or size <= precision:
                cuts[node] = {
                    "dimension": searches.pop(node)["dimension"],
                    "last": high if 2 * goal >= size else low - 1,
                }
            else:
                searches[node] |= {"low": low, "high": high, "goal": goal}
    return cuts


def _find_median_bins(placed: DataFrame, searches: dict[int, dict]) -> DataFrame:
    """Per search, the bin of its range in which the bytes reach the goal, and what is left of the goal there."""
    search = get(
        _node_lookup_array(
            searches, "struct<dimension: int, low: long, high: long, goal: double>"
        ),
        col("node"),
    )
    so_far = F.sum("size").over(Window.partitionBy("node").orderBy("low"))
    return (
        placed.select("node", "size", "positions", inline(array(search)))
        .withColumn("position", get("positions", col("dimension")))
        .where("position BETWEEN low AND high")
        .groupBy(
            "node",
            "goal",
            expr(f"(position - low) DIV ((high - low) DIV {HISTOGRAM_BINS} + 1)"),
        )
        .agg(
            F.min("position").alias("low"),
            F.max("position").alias("high"),
            F.sum("size").alias("size"),
        )
        .select(
            "node",
            "low",
            "high",
            "size",
            (col("goal") - so_far + col("size")).alias("rest"),
        )
        .where("rest > 0 AND rest <= size")
    )


def _with_positions(
    rows: DataFrame, ranges: Sequence[tuple[float, float]], largest_group: float
) -> DataFrame:
    """Give each row its `positions`. The copies of a text share theirs, unless they weigh more than `largest_group`."""
    rows = rows.withColumn("digest", col("key.digest"))
    groups = rows.groupBy("digest").agg(
        F.min("point").alias("point"), F.sum("size").alias("bytes")
    )
    is_parted = col("bytes") > greatest(lit(largest_group), "size")
    row_hash = when(is_parted, pmod(xxhash64("row"), lit(1 << _ROW_BITS))).otherwise(0)
    ties = (
        shiftleft(pmod(xxhash64("digest"), lit(1 << _TEXT_BITS)), _ROW_BITS) + row_hash
    )

    def position(dimension: int, low: float | None, high: float | None) -> Column:
        share = try_divide(col("point")[dimension] - lit(low), lit(high) - lit(low))
        step = coalesce(floor(share * ((1 << _COORDINATE_BITS) - 1)), lit(0))
        return shiftleft(step, _TEXT_BITS + _ROW_BITS) + ties

    positions = array(
        *(position(dimension, *extent) for dimension, extent in enumerate(ranges))
    )
    return skew_join(rows.drop("point"), groups, "digest").select(
        "key", "size", "text_crc32", positions.alias("positions")
    )


def _coordinate(value: Column, field: StructField) -> Column:
    if isinstance(field.dataType, DateType | TimestampType | TimestampNTZType):
        return value.cast("timestamp").cast("double")
    if isinstance(field.dataType, NumericType):
        return when(F.abs(value.cast("double")) < math.inf, value.cast("double"))
    return xxhash64(value).cast("double")


def _ranges(point: Column, n_dimensions: int) -> Column:
    axes = (point[dimension] for dimension in range(n_dimensions))
    return array(
        *(struct(F.min(axis).alias("low"), F.max(axis).alias("high")) for axis in axes)
    ).alias("ranges")


def _node_lookup_array(values: dict[int, object], value_type: str) -> Column:
    return constant_array(
        map(values.get, range(max(values, default=0) + 1)), value_type
    )

"""Mix sources to target weights using Sainte-Lague apportionment of fixed-size token blocks.

Each source is a stream of documents in seeded random order, split into blocks. Blocks are apportioned to sources
one shard at a time, so every shard and every prefix of the shard sequence has the target proportions. A source
fills its quotas from a seeded starting block, and only repeats a block after all its blocks have been used.
"""

from __future__ import annotations

import heapq
import math
import random
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    sequence,
    struct,
    transform,
    xxhash64,
)

from linkloom.errors import InputError
from linkloom.llm.documents import corpus_job, document_key, word_count
from linkloom.llm.running_totals import with_offsets
from linkloom.operators.frames import count_at_most, create_local_df
from linkloom.operators.skew import skew_join
from linkloom.sources.scratch import materialize

MAX_BLOCK_TOKENS = 2048
MAX_QUOTAS = 1_000_000
MIN_BLOCKS_PER_SHARE = 1000

_PLAN_SCHEMA = "source string, source_size long, target double, quotas array<long>, bounds array<long>"

type Source = str | None
type Weights = Mapping[Source, float] | Callable[[list[Source]], Mapping[Source, float]]


class SourcePlan(NamedTuple):
    """Sampling plan for one source. Shard k gets `quotas[k]` blocks, from offset `bounds[k]` to `bounds[k + 1]`."""

    source: Source
    source_size: int
    target: float
    quotas: list[int]
    bounds: list[int]


@corpus_job
def mix_sources(
    docs: DataFrame,
    weights: Weights,
    scale: float = 1.0,
    max_epochs: float = 2.0,
    shards: int = 8,
    seed: int = 0,
    block_tokens: int | None = None,
    size: Column | None = None,
) -> DataFrame:
    """Plan a mix of `scale` times the corpus size, with at most `max_epochs` passes over any source.

    Returns each row's `key`, `doc_id`, `source` and `size` (in words by default); its source's `source_size` and
    `target`; `taken`, the number of tokens sampled including repeats; and their ranges as `pieces` (shard, start, end).

    `weights` maps sources to weights, or is a function that builds that mapping from the sources in code point order.
    Null is a valid source and sorts last; sources without a weight are excluded. No tokens are sampled from null or
    empty texts. Duplicate rows are counted separately.
    """
    size = word_count() if size is None else greatest(size.cast("long"), lit(0))
    doc_sizes = materialize(docs.select(_row_key().alias("key"), size.alias("size")))
    totals = doc_sizes.groupBy("key.source").sum("size").take(MAX_QUOTAS // shards + 1)
    if len(totals) * shards > MAX_QUOTAS:
        raise InputError(
            f"more than {MAX_QUOTAS} pairs of a source and a shard; merge sources or use fewer shards"
        )
    source_sizes = dict(
        sorted(totals, key=lambda row: (row.source is None, row.source))
    )
    plans = plan_sources(
        source_sizes,
        weights(list(source_sizes)) if callable(weights) else weights,
        scale,
        max_epochs,
        shards,
        seed,
        block_tokens,
    )
    plans_df = create_local_df(docs.sparkSession, plans, _PLAN_SCHEMA)

    stream_key = struct(col("key.source").alias("source"))
    randomized = doc_sizes.select(
        "*", stream_key.alias("stream"), xxhash64(lit(seed), "key").alias("order")
    )
    doc_offsets = with_offsets(randomized, "stream", "order", "size", "offset")
    # A selection that starts mid-stream may wrap around into one extra epoch.
    pieces = flatten(
        transform(
            sequence(lit(0), lit(math.ceil(max_epochs))), _shard_overlaps_in_epoch
        )
    )
    return (
        doc_offsets.join(broadcast(plans_df), col("stream") == struct("source"))
        .select(
            "key",
            "key.document.doc_id",
            "source",
            "size",
            "source_size",
            "target",
            pieces.alias("pieces"),
        )
        .withColumn(
            "taken",
            expr(
                "aggregate(pieces, 0L, (total, piece) -> total + piece.end - piece.start)"
            ),
        )
    )


def apply_mix(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """Resample the rows of `docs` according to `mix`, shuffled so that each task gets a similar share of the mix.

    Texts are never split: the two documents at the ends of a source's selection have their copy counts rounded to
    the nearest integer.
    """
    copy_counts = mix.groupBy("key").agg(
        expr("int(round(try_divide(sum(taken), sum(size)))) AS copies")
    )
    keyed_rows = docs.select(struct("*").alias("row"), _row_key().alias("key"))
    sampled = skew_join(keyed_rows, copy_counts.where("copies > 0"), "key")
    return sampled.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def plan_sources(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    scale: float,
    max_epochs: float,
    shards: int,
    seed: int = 0,
    block_tokens: int | None = None,
) -> list[SourcePlan]:
    """Compute each source's token target, per-shard block quotas and selected token ranges.

    By default, blocks are sized so that the smallest nonzero weight gets at least `MIN_BLOCKS_PER_SHARE` of them.
    An exhausted source may end with a partial block.
    """
    if (
        not all(
            0 <= number < math.inf for number in (scale, max_epochs, *weights.values())
        )
        or shards < 1
    ):
        raise InputError(
            "weights, scale and epochs must be finite and not negative, and there must be a shard"
        )
    source_weights = [Fraction(weights.get(source, 0)) for source in sizes]
    token_caps = [math.floor(Fraction(max_epochs) * size) for size in sizes.values()]
    targets = allocate_capped_shares(
        Fraction(scale) * sum(sizes.values()), source_weights, token_caps
    )
    min_share = (
        sum(targets) * min(filter(None, source_weights)) / sum(source_weights)
        if any(source_weights)
        else 0
    )
    block_size = block_tokens or min(
        max(min_share // MIN_BLOCKS_PER_SHARE, 1), MAX_BLOCK_TOKENS
    )

    block_caps = [-(-token_cap // block_size) for token_cap in token_caps]
    target_blocks = [
        block_cap if target == token_cap else target / block_size
        for target, token_cap, block_cap in zip(targets, token_caps, block_caps)
    ]
    # Allocations never shrink as the total grows, so differences between cumulative allocations are valid quotas.
    allocations = [
        sainte_lague(
            target_blocks, round(sum(target_blocks)) * shard // shards, block_caps
        )
        for shard in range(shards + 1)
    ]

    plans = []
    for (source, size), target, token_cap, cum_blocks in zip(
        sizes.items(), targets, token_caps, zip(*allocations), strict=True
    ):
        first_block = random.Random(f"{seed} {source!r}").randrange(
            max(size // block_size, 1)
        )
        bounds = [
            first_block * block_size + min(n_blocks * block_size, token_cap)
            for n_blocks in cum_blocks
        ]
        plans.append(
            SourcePlan(
                source,
                size,
                float(target),
                [b - a for a, b in zip(cum_blocks, cum_blocks[1:])],
                bounds,
            )
        )
    return plans


def allocate_capped_shares(
    total: Fraction, weights: Sequence[Fraction], caps: Sequence[int]
) -> list[Fraction]:
    """Allocate `total` by weight. Any excess over a cap is redistributed, or dropped once all caps are reached."""
    shares = [Fraction(0)] * len(weights)
    remaining_weight = sum(weights)
    for index in sorted(
        (index for index, weight in enumerate(weights) if weight),
        key=lambda i: caps[i] / weights[i],
    ):
        shares[index] = min(
            Fraction(caps[index]), total * weights[index] / remaining_weight
        )
        total = total - shares[index]
        remaining_weight = remaining_weight - weights[index]
    return shares


def sainte_lague(
    weights: Sequence[Fraction | int], total: int, caps: Sequence[int]
) -> list[int]:
    """Apportion `total` units by weight using the Sainte-Lague method, subject to `caps`.

    Each unit goes to the entry with the highest quotient `weight / (2 * allocated + 1)` that is still below its cap;
    ties go to the lowest index. Rounding the shares of a slightly smaller total gives a lower bound on the result,
    so only a few units per entry need to be assigned individually.
    """
    weights = [Fraction(weight) for weight in weights]
    initial_shares = allocate_capped_shares(
        max(total - Fraction(len(weights), 2), Fraction(0)), weights, caps
    )
    allocated = [math.floor(share + Fraction(1, 2)) for share in initial_shares]
    quotients = sorted(
        (-weight / (2 * allocated[index] + 1), index)
        for index, weight in enumerate(weights)
        if weight
    )
    remaining = total - sum(allocated)
    while remaining and quotients:
        _, index = heapq.heappop(quotients)
        if allocated[index] < caps[index]:
            allocated[index], remaining = allocated[index] + 1, remaining - 1
            heapq.heappush(
                quotients, (-weights[index] / (2 * allocated[index] + 1), index)
            )
    return allocated


def _row_key() -> Column:
    return struct(
        col("source").cast("string").alias("source"), document_key().alias("document")
    )


def _shard_overlaps_in_epoch(number: Column) -> Column:
    """Return the token ranges of a document that overlap each shard's selection in epoch `number`."""
    start = col("offset") + number * col("source_size")
    bounds = col("bounds")

    def compute_overlap(shard: Column) -> Column:
        return struct(
            shard.alias("shard"),
            greatest(bounds[shard] - start, lit(0)).alias("start"),
            least(bounds[shard + 1] - start, "size").alias("end"),
        )

    shards = sequence(_shard_at_offset(start), _shard_at_offset(start + col("size")))
    return F.filter(
        transform(shards, compute_overlap), lambda piece: piece.start < piece.end
    )


def _shard_at_offset(offset: Column) -> Column:
    """Return the last shard whose selection starts at or before `offset`, defaulting to the first shard."""
    return least(
        greatest(count_at_most(col("bounds"), offset) - 1, lit(0)), F.size("bounds") - 2
    )

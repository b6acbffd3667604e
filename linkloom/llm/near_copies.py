"""Candidate pair verification and connected components, shared by the Jaccard join and MinHash.

Both provide their candidates as a materialized `members` table:

- `node`: a unique id; `size`: the set size; `shingles`: the set, or at least the shingles shared with other members;
- `buckets`: blocking keys, of which linked members must share one; `rank`: lower is more representative of its buckets;
- `group`: equal for members with the same buckets, size and rank, which are paired as a unit;
- `parities`: the `parity_bitmap` of `shingles`.

To avoid an all-pairs comparison within a cluster of near-duplicates, each member is first compared with one pivot
per bucket. Only the candidate pairs still in different components are then checked exhaustively.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    explode,
    expr,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    xxhash64,
)

from linkloom.errors import InputError
from linkloom.llm.arrays import RaggedArray, shingle_sets, split_batches
from linkloom.llm.documents import join_on_document_key
from linkloom.operators.components import component_roots
from linkloom.operators.frames import total
from linkloom.operators.skew import grid_join, skew_join
from linkloom.sources.scratch import drop_materialized, keeps_only_result, materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8

PARITY_WORDS = 16
CHEAP_PAIRS_PER_POSTING = 50
EDGES_PER_TASK = 500_000

# Predicate for whether two postings can be similar, given their `size`, `n_shared` and `position` in their bucket lists.
# In any accepted pair, at least one must be a *core* posting: one that passes the filter when paired with itself.
type PairFilter = Callable[[Column, Column], Column]


def exact_threshold(threshold: float) -> Fraction:
    """Convert a decimal threshold to an exact fraction, so comparisons avoid floating-point rounding."""
    if not 0 < threshold <= 1:
        raise InputError("a similarity threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(1_000_000)


def meets_jaccard_threshold(
    overlap: Column, size_sum: Column, threshold: Fraction
) -> Column:
    """Check whether two sets have a Jaccard similarity of at least `threshold`, given their overlap and summed sizes."""
    return (
        overlap.cast("long") * threshold.denominator
        >= (size_sum - overlap).cast("long") * threshold.numerator
    )


def build_shingle_table(
    docs: DataFrame, keys: DataFrame, shingle_words: int
) -> DataFrame:
    """Materialize the `key`, `node` id, `size` and `shingles` of each document in `keys`."""
    texts = join_on_document_key(
        docs.select("doc_id", "text"), keys, "left_semi"
    ).select("key", "row.text")
    schema = f"key {keys.schema['key'].dataType.simpleString()}, size long, shingles array<long>"
    sets = texts.dropDuplicates(["key"]).mapInArrow(
        partial(_shingle_batches, shingle_words=shingle_words), schema
    )
    return materialize(sets.withColumn("node", monotonically_increasing_id()))


def parity_bitmap(shingles: str) -> Column:
    """Build a bitmap in which each shingle flips one bit.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference.
    """
    return arrow_udf(_compute_parity_bitmaps, "array<long>")(shingles)


def find_similar_pairs(
    members: DataFrame, threshold: Fraction, may_link: PairFilter | None = None
) -> DataFrame:
    """Return each similar pair of members once, as `node`, `parent` and their `jaccard` similarity."""
    labelled = _label_components(members, None)
    return _remaining_links(
        members,
        labelled,
        _multi_component_postings(labelled, threshold, may_link),
        threshold,
        may_link,
    )


@keeps_only_result
def member_components(
    members: DataFrame, threshold: Fraction, may_link: PairFilter | None = None
) -> DataFrame:
    """Return the `node` and `component` of each member that is similar to at least one other."""
    postings = _build_postings(_label_components(members, None))
    roots = None
    prev_n_pairs = None
    for iteration in count():
        # The most representative member is the best pivot. Later iterations use random pivots for clusters it missed.
        pivot_order = (
            xxhash64("posting.node", lit(iteration))
            if iteration
            else col("posting.rank")
        )
        roots = _merge_components(
            roots, _pivot_links(members, postings, pivot_order, threshold, may_link)
        )
        drop_materialized(postings)
        labelled = _label_components(members, roots)
        postings = _multi_component_postings(labelled, threshold, may_link)
        n_postings, n_pairs = postings.select(
            F.count("*"), total(expr("int(is_stray) * if(is_core, crowd, cores)"))
        ).first()
        if n_pairs <= CHEAP_PAIRS_PER_POSTING * n_postings or (
            iteration and 4 * n_pairs > 3 * prev_n_pairs
        ):
            break
        prev_n_pairs = n_pairs
    if n_pairs:
        roots = _merge_components(
            roots, _remaining_links(members, labelled, postings, threshold, may_link)
        )
    return roots.union(roots.select("parent", "parent").distinct()).toDF(
        "node", "component"
    )


def with_component_min_key(documents: DataFrame, components: DataFrame) -> DataFrame:
    """Add `first`, the minimum key in the document's component, to rows of (key, size).

    `components` maps the `digest` of each linked text to its `component`. Exact duplicates always share a
    component, unless their shingle set is empty.
    """
    labelled = skew_join(
        documents.select("key", "size", "key.digest"), components, "digest", "left"
    ).selectExpr(
        "key",
        "size",
        "struct(component, if(component IS NULL, digest, NULL), if(size = 0, key, NULL)) AS family",
    )
    min_keys = labelled.groupBy("family").agg(F.min("key").alias("first"))
    return skew_join(labelled, min_keys, "family").select("key", "size", "first")


def _label_components(members: DataFrame, roots: DataFrame | None) -> DataFrame:
    """Label each member with its current `component`, and replace `shingles` with their count, `n_shared`."""
    members = members.withColumn("n_shared", size("shingles")).drop("shingles")
    if roots is None:
        return members.withColumn("component", col("node"))
    return materialize(
        members.join(roots, "node", "left").withColumn(
            "component", coalesce("parent", "node")
        )
    )


def _build_postings(labelled: DataFrame) -> DataFrame:
    """Build one posting per bucket for each (group, component) combination."""
    group_cols = ["group", "component", "size", "n_shared", "rank"]
    subgroups = labelled.groupBy(*group_cols, "buckets").agg(
        F.min("node").alias("node"),
        expr("if(count(*) = 1, first(parities), NULL) AS parities"),
    )
    exploded = subgroups.select(
        *group_cols,
        "node",
        "parities",
        posexplode("buckets").alias("position", "bucket"),
    )
    posting = struct(*group_cols, "node", "position", "parities")
    return exploded.select(
        "bucket", posting.alias("posting"), lit(True).alias("is_stray")
    )


def _multi_component_postings(
    labelled: DataFrame, threshold: Fraction, may_link: PairFilter | None
) -> DataFrame:
    """Return the postings of buckets that span multiple components and contain a core posting.

    `is_stray` marks the postings outside their bucket's largest component.
    """
    posting = col("posting")
    postings = _build_postings(labelled).withColumn(
        "is_core", _passes_pair_filters(posting, posting, threshold, may_link)
    )
    bucket_stats = (
        postings.groupBy("bucket", "posting.component")
        .agg(expr("count(*) AS n"), expr("count_if(is_core) AS cores"))
        .groupBy("bucket")
        .agg(
            expr("max(struct(n, component)) AS largest"),
            expr("sum(n) AS crowd"),
            expr("sum(cores) AS cores"),
        )
        .where("crowd > largest.n AND cores > 0")
    )
    joined = skew_join(postings, bucket_stats, "bucket")
    return materialize(
        joined.withColumn(
            "is_stray", expr("posting.component != largest.component")
        ).drop("largest")
    )


def _pivot_links(
    members: DataFrame,
    postings: DataFrame,
    pivot_order: Column,
    threshold: Fraction,
    may_link: PairFilter | None,
) -> DataFrame:
    postings = postings.where("is_stray").select(
        "bucket", col("posting").dropFields("parities").alias("posting")
    )
    pivots = postings.groupBy("bucket").agg(
        min_by("posting", struct(pivot_order, "posting.node")).alias("pivot")
    )
    pairs = (
        skew_join(postings, pivots, "bucket")
        .where(_passes_pair_filters(col("pivot"), col("posting"), threshold, may_link))
        .selectExpr("pivot.node AS parent", "posting.group")
        .distinct()
    )
    expanded = skew_join(pairs, members.select("group", "node"), "group").where(
        "node != parent"
    )
    return _verified(expanded, members, threshold)


def _remaining_links(
    members: DataFrame,
    labelled: DataFrame,
    postings: DataFrame,
    threshold: Fraction,
    may_link: PairFilter | None,
) -> DataFrame:
    """Pair `is_stray` postings with other components in their bucket, then expand the groups and verify the pairs.

    A core `is_stray` posting is joined with all postings in the bucket, and a non-core one with core postings only.
    """
    minority_postings = postings.where("is_stray").selectExpr(
        "xxhash64(bucket, is_core) AS meeting", "posting AS stray"
    )
    core_flags = explode(
        expr("if(is_core AND cores < crowd, array(true, false), array(true))")
    )
    candidates = postings.withColumn("takes_all", core_flags)
    candidates = candidates.selectExpr(
        "xxhash64(bucket, takes_all) AS meeting", "posting", "is_stray"
    )
    left, right = col("stray"), col("posting")
    pairs = (
        grid_join(minority_postings, candidates, "meeting")
        .where("stray.component < posting.component OR NOT is_stray")
        .where(
            _passes_pair_filters(left, right, threshold, may_link)
            & _passes_bitmap_filter(left, right, threshold)
        )
        .selectExpr(
            "struct(stray.group, stray.component) AS team",
            "struct(posting.group, posting.component) AS other",
        )
        .distinct()
    )
    subgroup_nodes = labelled.selectExpr("struct(group, component) AS team", "node")
    left_expanded = materialize(
        skew_join(pairs, subgroup_nodes, "team").selectExpr(
            "other AS team", "node AS parent"
        )
    )
    return _verified(
        grid_join(left_expanded, subgroup_nodes, "team"), members, threshold
    )


def _passes_pair_filters(
    one: Column, other: Column, threshold: Fraction, may_link: PairFilter | None
) -> Column:
    passes_size_filter = meets_jaccard_threshold(
        least(one.n_shared, other.n_shared), one.size + other.size, threshold
    )
    return passes_size_filter & may_link(one, other) if may_link else passes_size_filter


def _passes_bitmap_filter(one: Column, other: Column, threshold: Fraction) -> Column:
    hamming_dist = sum(
        bit_count(one.parities[word].bitwiseXOR(other.parities[word]))
        for word in range(PARITY_WORDS)
    )
    twice_max_overlap = one.n_shared + other.n_shared - coalesce(hamming_dist, lit(0))
    return meets_jaccard_threshold(
        twice_max_overlap, 2 * (one.size + other.size), threshold
    )


def _verified(pairs: DataFrame, members: DataFrame, threshold: Fraction) -> DataFrame:
    sets = members.select("node", "size", "shingles")
    joined = skew_join(
        skew_join(pairs.select("node", "parent"), sets, "node"),
        sets.toDF("parent", "other_size", "others"),
        "parent",
    )
    overlap = size(array_intersect("shingles", "others"))
    size_sum = col("size") + col("other_size")
    return joined.where(meets_jaccard_threshold(overlap, size_sum, threshold)).select(
        "node", "parent", (overlap / (size_sum - overlap)).alias("jaccard")
    )


def _merge_components(roots: DataFrame | None, links: DataFrame) -> DataFrame:
    links = materialize(links.select("node", "parent"))
    if links.isEmpty():
        return links if roots is None else roots
    edges = links if roots is None else links.union(roots)
    # Coalesce small partitions: the more edges each task contracts locally, the fewer passes are needed.
    return component_roots(
        edges.coalesce(math.ceil(edges.count() / EDGES_PER_TASK))
    ).select("node", "parent")


def _shingle_batches(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        sets = shingle_sets(batch["text"], shingle_words)
        yield pa.record_batch(
            {"key": batch["key"], "size": sets.lengths(), "shingles": sets.to_arrow()}
        )


def _compute_parity_bitmaps(sets: pa.Array) -> pa.Array:
    bits = sets.flatten().to_numpy() % (64 * PARITY_WORDS)
    offsets = np.arange(len(sets) + 1) * PARITY_WORDS
    words = np.zeros(offsets[-1], np.int64)
    np.bitwise_xor.at(
        words,
        np.repeat(offsets[:-1], pc.list_value_length(sets).to_numpy()) + bits // 64,
        1 << bits % 64,
    )
    return RaggedArray(words, offsets).to_arrow()

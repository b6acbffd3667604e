"""Exact Jaccard similarity self-join on word shingles, using grouped prefix filtering (Bouros et al., 2012).

With shingles sorted by ascending frequency, two similar sets must share a shingle in their prefixes. Texts are
grouped by prefix and set size. Pairs of groups go through size and positional filters before they are expanded into
member pairs and verified. Shingles are compared by 64-bit hashes.

For shingles unique to one text, only their count matters. This allows two optimizations that avoid most of the work:

- A text with only unique shingles in its prefix has no matches. This holds for most texts, and counting shingles in
  a fixed part of the hash range proves it. Only the remaining texts have all their shingles counted and sorted.
- Texts that differ only in unique shingles form an equivalence class, which is verified as a single member.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    xxhash64,
)

from linkloom.llm.arrays import shingle_sets, split_batches
from linkloom.llm.documents import corpus_job, document_key, join_on_document_key
from linkloom.llm.near_copies import (
    SHINGLE_WORDS,
    THRESHOLD,
    exact_threshold,
    member_components,
    build_shingle_table,
    parity_bitmap,
    meets_jaccard_threshold,
    find_similar_pairs,
    with_component_min_key,
)
from linkloom.operators.skew import first_per_group, skew_join
from linkloom.sources.scratch import drop_materialized, materialize, materialize_all

# Fraction of the hash range sampled by the prefilter, on top of the prefix fraction (1 - threshold).
PROBE_MARGIN = 0.15


class SimilarPairs(NamedTuple):
    """All similar pairs, stored per equivalence class without expanding duplicates.

    `membership` has `doc_id`, `n_shingles`, `n_links` (the number of matching rows) and `class_id` for each row.
    `pairs` has `class_id`, `other_class_id` and the `jaccard` similarity of any two distinct texts from those classes,
    which may be the same class. Exact duplicates of a non-empty text always match each other; if the text has no
    other match, its class may be null.
    """

    membership: DataFrame
    pairs: DataFrame


class _ShingleIndex(NamedTuple):
    documents: DataFrame
    classes: DataFrame
    members: DataFrame


@corpus_job
def jaccard_components(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Assign each row to a connected component of the Jaccard similarity graph.

    Returns `key`, `doc_id`, `n_shingles`, `first` (the component's smallest key) and `component_id` (that key's id).

    A text shorter than `shingle_words` has a single shingle containing all its words. A null text or one without
    words has no shingles and matches nothing. Duplicate rows get the same result.
    """
    min_jaccard = exact_threshold(threshold)
    index = _build_index(docs, shingle_words, min_jaccard)
    class_components = member_components(
        index.members,
        min_jaccard,
        partial(_passes_positional_filter, threshold=min_jaccard),
    )
    # Texts in a class are connected if the class matches another class, or if they are similar to each other.
    components = skew_join(index.classes, class_components, "node", "left").selectExpr(
        "digest", "coalesce(component, if(is_self_similar, node, NULL)) AS component"
    )
    return with_component_min_key(index.documents, components).selectExpr(
        "key",
        "key.doc_id",
        "size AS n_shingles",
        "first",
        "first.doc_id AS component_id",
    )


def jaccard_pairs(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> SimilarPairs:
    """Return all similar pairs of equivalence classes and the class membership of each row.

    Unlike `jaccard_components`, the output grows quadratically with the number of mutually similar classes.
    """
    min_jaccard = exact_threshold(threshold)
    index = _build_index(docs, shingle_words, min_jaccard)
    inter_class_pairs = find_similar_pairs(
        index.members,
        min_jaccard,
        partial(_passes_positional_filter, threshold=min_jaccard),
    )
    intra_class_pairs = (
        index.classes.where("is_self_similar")
        .groupBy("node", "jaccard")
        .count()
        .where("count > 1")
    )
    pairs = materialize(
        inter_class_pairs.union(intra_class_pairs.select("node", "node", "jaccard"))
    )

    rows = index.documents.select("key.doc_id", "key.digest", "size")
    texts = (
        rows.groupBy("digest")
        .agg(count("*").alias("copies"))
        .join(index.classes, "digest", "left")
    )
    class_sizes = texts.groupBy(col("node").alias("parent")).agg(
        F.sum("copies").alias("rows")
    )
    symmetric_edges = pairs.select("node", "parent").union(
        pairs.where("node != parent").select("parent", "node")
    )
    neighbor_counts = skew_join(symmetric_edges, class_sizes, "parent").groupBy("node")
    neighbor_counts = neighbor_counts.agg(
        F.sum("rows").alias("rows"), expr("bool_or(node = parent) AS includes_own")
    )
    link_counts = skew_join(texts, neighbor_counts, "node", "left").selectExpr(
        "digest",
        "node",
        "coalesce(rows, 0) + if(includes_own, 0, copies) - 1 AS n_links",
    )
    membership = skew_join(rows, link_counts, "digest").selectExpr(
        "doc_id",
        "size AS n_shingles",
        "if(size = 0, 0, n_links) AS n_links",
        "node AS class_id",
    )
    return SimilarPairs(membership, pairs.toDF("class_id", "other_class_id", "jaccard"))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep one row per connected component: the document with the smallest key.

    Texts without words are only deduplicated by document key.
    """
    components = jaccard_components(docs, shingle_words, threshold)
    key_stats = components.groupBy("key").agg(
        expr("bool_and(key = first) AS stays"), count("*").alias("rows")
    )
    duplicate_keys = materialize(
        key_stats.where("NOT stays OR rows > 1").select("key", "stays")
    )
    drop_materialized(components)
    deduplicated = join_on_document_key(docs, duplicate_keys.select("key"), "left_anti")
    keys_to_restore = duplicate_keys.where("stays").select("key")
    if not keys_to_restore.isEmpty():
        deduplicated = deduplicated.unionByName(
            join_on_document_key(docs, keys_to_restore, "left_semi").dropDuplicates(
                ["key"]
            )
        )
    return deduplicated.select("row.*")


def _build_index(
    docs: DataFrame, shingle_words: int, threshold: Fraction
) -> _ShingleIndex:
    """Index each row's shingle count, each candidate text's equivalence class, and one member per class."""
    documents, candidates = _prefilter_documents(docs, shingle_words, threshold)
    shingle_table = build_shingle_table(docs, candidates, shingle_words)
    occurrences = shingle_table.select("node", explode("shingles").alias("shingle"))
    frequencies = occurrences.groupBy("shingle").count().where("count > 1")
    size, n_shared = col("size"), F.size("shingles")
    sorted_sets = materialize(
        skew_join(occurrences, frequencies, "shingle")
        .groupBy("node")
        .agg(
            expr("sort_array(collect_list(struct(count, shingle))).shingle AS shingles")
        )
        .join(shingle_table.select("node", "key.digest", "size"), "node")
        .where(n_shared >= _min_overlap(size, threshold))
        .selectExpr(
            "*", "struct(xxhash64(size, shingles), xxhash64(shingles, size)) AS class"
        )
    )
    drop_materialized(shingle_table, candidates)

    prefix = F.slice(
        "shingles", 1, (n_shared - _min_overlap(size, threshold) + 1).cast("int")
    )
    members = materialize(
        first_per_group(sorted_sets.drop("digest"), ["class"], "node").withColumns(
            {
                "buckets": prefix,
                "rank": 1 - n_shared / size,
                "group": xxhash64(size, prefix),
                "parities": parity_bitmap("shingles"),
            }
        )
    )
    texts = sorted_sets.select(
        "digest",
        "class",
        meets_jaccard_threshold(n_shared, 2 * size, threshold).alias("is_self_similar"),
        (n_shared / (2 * size - n_shared)).alias("jaccard"),
    )
    classes = materialize(
        skew_join(texts, members.select("class", "node"), "class").drop("class")
    )
    drop_materialized(sorted_sets)
    return _ShingleIndex(documents, classes, members.drop("class"))


def _prefilter_documents(
    docs: DataFrame, shingle_words: int, threshold: Fraction
) -> list[DataFrame]:
    """Return (key, size) for all rows, and one key per text with too few unique shingles to rule out a match."""
    texts = docs.select(document_key().alias("key"), "text")
    sample_shingles = partial(
        _sample_shingles,
        shingle_words=shingle_words,
        share=float(1 - threshold) + PROBE_MARGIN,
    )
    schema = f"key {texts.schema['key'].dataType.simpleString()}, size long, probes array<long>"
    samples = materialize(texts.mapInArrow(sample_shingles, schema))
    keyed_samples = samples.withColumn("owner", xxhash64("key.digest"))
    unique_counts = (
        keyed_samples.select("owner", explode("probes").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("owner").alias("owner"), F.max("owner").alias("last_owner"))
        .where("owner = last_owner")
        .groupBy("owner")
        .count()
    )
    distinct_texts = (
        keyed_samples.where("size > 0")
        .groupBy("key.digest", "owner", "size")
        .agg(F.min("key").alias("key"))
    )
    max_overlap = col("size") - coalesce("count", lit(0))
    candidates = distinct_texts.join(unique_counts, "owner", "left").where(
        max_overlap >= _min_overlap(col("size"), threshold)
    )
    tables = materialize_all(samples.select("key", "size"), candidates.select("key"))
    drop_materialized(samples)
    return tables


def _sample_shingles(
    batches: Iterator[pa.RecordBatch], shingle_words: int, share: float
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        sets = shingle_sets(batch["text"], shingle_words)
        samples = sets.where(sets.values < (share - 0.5) * 2.0**64)
        yield pa.record_batch(
            {"key": batch["key"], "size": sets.lengths(), "probes": samples.to_arrow()}
        )


def _min_overlap(size: Column, threshold: Fraction) -> Column:
    """Return the minimum overlap a set needs with any similar set: `ceil(threshold * size)`."""
    return call_function(
        "div",
        size * threshold.numerator + threshold.denominator - 1,
        lit(threshold.denominator),
    )


def _passes_positional_filter(
    one: Column, other: Column, threshold: Fraction
) -> Column:
    """Check that both sets have enough shingles from their first common one onward to reach the threshold."""
    max_overlap = least(one.n_shared - one.position, other.n_shared - other.position)
    return meets_jaccard_threshold(max_overlap, one.size + other.size, threshold)

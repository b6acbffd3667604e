"""Fuzzy matching of mention texts to entity names without a cross join.

Each matcher computes signatures (blocking keys) that similar strings share, joins on the signature, and verifies
the resulting candidate pairs. `texts` has `mention_text` and `entities` has (entity_id, entity_name).
Signature rows carry a hash instead of the text, so long texts are not shuffled once per signature; hash
collisions only add candidates to verify.

The number of false positive candidates grows with the product of the input sizes, so a signature may include a
`sketch`: a bitmap in which each item of the text flips one bit (Sandes et al., 2020). The Hamming distance between
two sketches is a lower bound on the number of differing items, which prunes most false positives during the
signature join, before the pairs are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_count,
    ceil,
    col,
    explode,
    greatest,
    length,
    levenshtein,
    lit,
    row_number,
    sequence,
    size,
    transform,
    xxhash64,
)

from linkloom.functions.text import trigram_set, word_set
from linkloom.operators.frames import explode_rows
from linkloom.operators.sieve import bloom_semi_join, bloom_filter
from linkloom.operators.skew import broadcast_if_small, anti_join, semi_join, skew_join
from linkloom.sources.scratch import materialize, materialize_all

# Shorter texts are within one edit of too many names to be treated as misspellings.
MIN_MISSPELLED_LENGTH = 6

MAX_BLOCKS = 16
MAX_ENUMERATED_WORDS = 8
HOT_BUCKET_THRESHOLD = 64

# The low bits of a sketch store the set size, capped at `_MAX_SKETCH_SIZE`.
_SIZE_BITS = 8
_MAX_SKETCH_SIZE = (1 << _SIZE_BITS) - 1


def find_unmatched_texts(
    mentions: DataFrame, entities: DataFrame, min_length: int = 0
) -> DataFrame:
    """Return the distinct `mention_text` values of at least `min_length` characters that match no entity name."""
    texts = (
        mentions.select("mention_text")
        .where(length("mention_text") >= min_length)
        .distinct()
    )
    return texts.join(
        entities.selectExpr("entity_name AS mention_text").distinct(),
        "mention_text",
        "left_anti",
    )


def find_one_edit_matches(texts: DataFrame, entities: DataFrame) -> DataFrame:
    """Return all (mention_text, entity_id) where the text and name have a Levenshtein distance of one code point.

    Each text is split into short blocks. The edit falls within one block, so the prefix and suffix around that block
    also match the name. Each name gets signatures for all three possible lengths of a matching text.
    """

    def build_signatures(df: DataFrame, lengths_expr: str) -> DataFrame:
        sketch = "aggregate(split(text, ''), 0L, (bits, letter) -> bits ^ shiftleft(1L, ascii(letter) & 63)) AS sketch"
        with_lengths = (
            df.selectExpr("*", sketch)
            .selectExpr("*", f"explode({lengths_expr}) AS length")
            .where("length >= 0")
        )
        width = greatest(ceil(col("length") / MAX_BLOCKS), lit(2)).cast("int")
        blocks = with_lengths.withColumn("width", width).selectExpr(
            "*", "explode(sequence(0, greatest(length - 1, 0), width)) AS start"
        )
        prefix_and_suffix = "left(text, start), right(text, length - start - width)"
        return blocks.selectExpr(
            "id", f"xxhash64(length, start, {prefix_and_suffix}) AS signature", "sketch"
        )

    texts, names = _prepare_join_sides(texts, entities)
    text_signatures = build_signatures(texts, "array(length(text))")
    name_signatures = build_signatures(
        names, "sequence(length(text) - 1, length(text) + 1)"
    )
    name_signatures = bloom_filter(name_signatures, text_signatures.select("signature"))
    pairs = _build_candidate_pairs(
        text_signatures,
        name_signatures,
        texts,
        names,
        "bit_count(text_sketch ^ name_sketch) <= 2",
    )
    matches = pairs.where(levenshtein("mention_text", "entity_name", 1) == 1)
    return (
        skew_join(matches, entities.distinct(), "entity_name")
        .select("mention_text", "entity_id")
        .distinct()
    )


def find_word_overlap_matches(
    texts: DataFrame, entities: DataFrame, threshold: Fraction = Fraction(2, 3)
) -> DataFrame:
    """Return all (mention_text, entity_id, similarity) with a word-set Jaccard similarity of at least `threshold`.

    Short texts are joined on whole word subsets, so a common word such as 'Bank' does not generate candidates by
    itself. Long texts have too many subsets and are joined on their rarest words instead (prefix filtering).
    """
    texts, names = _prepare_join_sides(texts, entities, word_set)
    # Covers sets that are too large to enumerate, and smaller sets that could match them.
    needs_prefix_filter = (
        size("items")
        > MAX_ENUMERATED_WORDS * threshold.numerator // threshold.denominator
    )
    text_prefixes, name_prefixes = _build_prefix_items(
        texts.where(needs_prefix_filter), names.where(needs_prefix_filter), threshold
    )

    # Sets of sizes m and n reach threshold t if and only if they share at least ceil((m + n) * t / (1 + t)) words.
    text_signatures = (
        _enumerate_subsets(texts, threshold)
        .withColumn(
            "partner_size", explode(sequence("subset_size", lit(MAX_ENUMERATED_WORDS)))
        )
        .where(
            col("subset_size")
            == _ceil_fraction(
                col("size") + col("partner_size"), threshold / (1 + threshold)
            )
        )
        .select("id", xxhash64("subset", "partner_size"))
    )
    name_signatures = _enumerate_subsets(names, threshold).select(
        "id", xxhash64("subset", "size")
    )
    pairs = _build_candidate_pairs(
        text_signatures.union(text_prefixes),
        name_signatures.union(name_prefixes),
        texts,
        names,
    )
    return _find_similar_entities(pairs, entities, threshold, word_set)


def find_trigram_matches(
    texts: DataFrame,
    entities: DataFrame,
    threshold: Fraction = Fraction(7, 10),
    bands: int = 22,
    band_size: int = 5,
) -> DataFrame:
    """Return nearly all (mention_text, entity_id, similarity) with a trigram Jaccard similarity of at least `threshold`.

    Uses MinHash LSH bands (Broder, 1997), which miss a pair of similarity s with probability
    (1 - s ** band_size) ** bands: by default 1.8% at 0.7, 0.02% at 0.8 and 0 at 1. Returned similarities are exact.

    Names with a common substring, such as 'University of', create hot buckets. These are split by the rarest
    trigrams of their members, with no loss of recall.
    """
    texts, names = _prepare_join_sides(texts, entities, trigram_set)
    text_signatures, name_signatures = materialize_all(
        *(_compute_minhash_bands(df, bands, band_size) for df in (texts, names))
    )
    hot_buckets = materialize(
        name_signatures.groupBy("signature")
        .count()
        .where(col("count") > HOT_BUCKET_THRESHOLD)
        .drop("count")
    )
    if not hot_buckets.isEmpty():
        hot_buckets = broadcast_if_small(hot_buckets)
        members = materialize_all(
            _get_bucket_members(hot_buckets, texts, text_signatures),
            _get_bucket_members(hot_buckets, names, name_signatures),
        )
        text_prefixes, name_prefixes = _build_prefix_items(*members, threshold)
        text_signatures = _split_hot_buckets(
            text_signatures, hot_buckets, text_prefixes
        )
        name_signatures = _split_hot_buckets(
            name_signatures, hot_buckets, name_prefixes
        )
    pairs = _build_candidate_pairs(
        text_signatures,
        name_signatures,
        texts,
        names,
        _build_sketch_predicate(threshold),
    )
    return _find_similar_entities(pairs, entities, threshold, trigram_set)


def _build_sketch_predicate(threshold: Fraction) -> str:
    """Build the SQL sketch filter: similar sets of sizes m and n differ in at most (m + n)(1 - t) / (1 + t) items."""
    max_diff_ratio = (1 - threshold) / (1 + threshold)
    m, n = (f"({side}_sketch & {_MAX_SKETCH_SIZE})" for side in ("text", "name"))
    hamming_distance = (
        f"bit_count(shiftrightunsigned(text_sketch ^ name_sketch, {_SIZE_BITS}))"
    )
    return f"{hamming_distance} * {max_diff_ratio.denominator}L <= ({m} + {n}) * {max_diff_ratio.numerator} OR greatest({m}, {n}) = {_MAX_SKETCH_SIZE}"


def _get_bucket_members(
    buckets: DataFrame, df: DataFrame, signatures: DataFrame
) -> DataFrame:
    return bloom_semi_join(df, materialize(semi_join(signatures, buckets).select("id")))


def _split_hot_buckets(
    signatures: DataFrame, hot_buckets: DataFrame, prefix_items: DataFrame
) -> DataFrame:
    """Replace each signature in a hot bucket with one signature per prefix item of its set."""
    expanded = skew_join(semi_join(signatures, hot_buckets), prefix_items, "id")
    return anti_join(signatures, hot_buckets).union(
        expanded.select("id", xxhash64("signature", "item"), "sketch")
    )


def _prepare_join_sides(
    texts: DataFrame,
    entities: DataFrame,
    tokenizer: Callable[[str], Column] | None = None,
) -> list[DataFrame]:
    """Return the distinct texts and names as (id, text). With `tokenizer`, add an `items` set and drop empty sets."""
    sides = []
    for df in (texts.select("mention_text"), entities.select("entity_name")):
        df = (
            df.toDF("text")
            .where("text IS NOT NULL")
            .distinct()
            .selectExpr("xxhash64(text) AS id", "text")
        )
        sides.append(df.withColumn("items", tokenizer("text")) if tokenizer else df)
    return [
        df.where("size(items) > 0") if tokenizer else df
        for df in materialize_all(*sides)
    ]


def _build_candidate_pairs(
    text_signatures: DataFrame,
    name_signatures: DataFrame,
    texts: DataFrame,
    names: DataFrame,
    sketch_predicate: str = "true",
) -> DataFrame:
    """Return the distinct (text, name) pairs that share a signature and satisfy `sketch_predicate`."""
    text_signatures, name_signatures = (
        df.toDF(*(f"{side}_id", "signature", f"{side}_sketch")[: len(df.columns)])
        for side, df in (("text", text_signatures), ("name", name_signatures))
    )
    # Force a sort-merge join: Spark estimates the signatures at their source table's size and would broadcast them.
    candidates = skew_join(
        text_signatures, name_signatures.hint("merge"), "signature"
    ).where(sketch_predicate)
    texts = texts.selectExpr("id AS text_id", "text AS mention_text")
    names = names.selectExpr("id AS name_id", "text AS entity_name")
    return skew_join(
        skew_join(candidates.select("text_id", "name_id").distinct(), texts, "text_id"),
        names,
        "name_id",
    )


def _find_similar_entities(
    pairs: DataFrame,
    entities: DataFrame,
    threshold: Fraction,
    tokenizer: Callable[[str], Column],
) -> DataFrame:
    # Sets are much larger than their texts, so recompute rather than shuffle them. The generator evaluates each once.
    pairs = pairs.select(
        "*",
        explode_rows(
            [
                {
                    "text_items": tokenizer("mention_text"),
                    "name_items": tokenizer("entity_name"),
                }
            ]
        ),
    )
    intersection_size = size(array_intersect("text_items", "name_items"))
    similarity = intersection_size / (
        size("text_items") + size("name_items") - intersection_size
    )
    scored_pairs = pairs.select(
        "mention_text", "entity_name", similarity.alias("similarity")
    )
    matches = skew_join(
        scored_pairs.where(col("similarity") >= float(threshold)),
        entities.distinct(),
        "entity_name",
    )
    return matches.groupBy("mention_text", "entity_id").agg(
        F.max("similarity").alias("similarity")
    )


def _ceil_fraction(count: Column, share: Fraction) -> Column:
    return ceil(count * share.numerator / share.denominator)


def _enumerate_subsets(df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return (id, size, subset_size, subset) for each subset of a small set that could be its overlap with a match."""
    sorted_sets = df.selectExpr(
        "id", "sort_array(items) AS items", "size(items) AS size"
    )
    masks = sorted_sets.where(col("size") <= MAX_ENUMERATED_WORDS).selectExpr(
        "*", "explode(sequence(1, shiftleft(1, size) - 1)) AS mask"
    )
    return masks.where(
        bit_count("mask") >= _ceil_fraction(col("size"), threshold)
    ).selectExpr(
        "id",
        "size",
        "bit_count(mask) AS subset_size",
        "filter(items, (item, i) -> bit_get(mask, i) = 1) AS subset",
    )


def _build_prefix_items(
    texts: DataFrame, names: DataFrame, threshold: Fraction
) -> list[DataFrame]:
    """Return (id, item) for both sides, keeping just enough of each set's rarest items that similar sets share one.

    This is the prefix filter of Chaudhuri et al. (2006). Items are ordered by their frequency in `names`.
    """
    text_items, name_items = (
        df.selectExpr("id", "size(items) AS size", "explode(items) AS item")
        for df in (texts, names)
    )
    frequencies = name_items.groupBy("item").count()
    # Each window partition holds only the items of one text.
    rank = row_number().over(Window.partitionBy("id").orderBy("count", "item"))
    return [
        skew_join(items, frequencies, "item", "left")
        .withColumn("place", rank)
        .where(col("place") <= col("size") - _ceil_fraction(col("size"), threshold) + 1)
        .select("id", xxhash64("item").alias("item"))
        for items in (text_items, name_items)
    ]


def _compute_minhash_bands(df: DataFrame, bands: int, band_size: int) -> DataFrame:
    """Return (id, signature, sketch) with one MinHash signature per band."""
    multipliers = np.random.default_rng(0).integers(
        0, 2**64, (bands, band_size), dtype=np.uint64
    ) | np.uint64(1)

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = batch["hashes"].flatten().to_numpy().view(np.uint64)
            offsets = batch["hashes"].offsets.to_numpy()
            bit_masks = np.uint64(1) << (
                hashes % np.uint64(64 - _SIZE_BITS) + np.uint64(_SIZE_BITS)
            )
            bitmaps = np.bitwise_xor.reduceat(
                bit_masks, offsets[:-1] - offsets[0]
            ).view(np.int64)
            sketch = bitmaps | np.minimum(np.diff(offsets), _MAX_SKETCH_SIZE)
            for band in multipliers:
                # Each odd multiplier permutes the hash space; the signature sums the minimum of each permutation.
                min_hashes = np.minimum.reduceat(
                    band[:, None] * hashes, offsets[:-1] - offsets[0], axis=1
                )
                signature = min_hashes.sum(axis=0).view(np.int64)
                yield pa.record_batch(
                    [batch["id"], signature, sketch], ["id", "signature", "sketch"]
                )

    hashed = df.select(
        "id", transform("items", lambda item: xxhash64(item)).alias("hashes")
    )
    return hashed.mapInArrow(compute_signatures, "id long, signature long, sketch long")

"""MinHash fingerprints of word shingles (Broder, 1997) and near-duplicate detection with LSH banding.

Each hash function `a * x + b mod 2^64`, with `a` odd, permutes the shingle hashes. The probability that two sets
have the same minimum under a permutation equals their Jaccard similarity. A fingerprint keeps 16 bits per
permutation, so hash collisions add less than 0.00002 to the estimated similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_list, explode, sort_array

from linkloom.llm.arrays import (
    RaggedArray,
    mix_hashes,
    shingle_sets,
    split_batches,
    iter_slices,
    utf8_bytes,
)
from linkloom.llm.documents import corpus_job, document_key
from linkloom.llm.near_copies import (
    SHINGLE_WORDS,
    THRESHOLD,
    exact_threshold,
    member_components,
    build_shingle_table,
    parity_bitmap,
    with_component_min_key,
)
from linkloom.operators.skew import first_per_group, skew_join
from linkloom.sources.scratch import drop_materialized, materialize, materialize_all

MAX_MISS_RATE = 1e-4

# Text slices of this size keep their shingles in the CPU cache while all permutations are applied.
_CACHE_SLICE_BYTES = 256 << 10


@dataclass(frozen=True)
class MinHasher:
    """MinHash fingerprint generator. Fingerprints are only comparable when computed with the same settings."""

    shingle_words: int = SHINGLE_WORDS
    permutations: int = 128
    seed: int = 0

    def fingerprint(self, text: Column | str) -> Column:
        """Compute a binary fingerprint with two bytes per permutation.

        Null, empty and blank texts share one fingerprint, which is dissimilar to all others.
        """

        @arrow_udf("binary")
        def minhash(texts: pa.Array) -> pa.Array:
            shingle_chunks = (
                shingle_sets(texts[chunk], self.shingle_words)
                for chunk in iter_slices(texts, _CACHE_SLICE_BYTES)
            )
            return pa.array(
                [
                    row.tobytes()
                    for sets in shingle_chunks
                    for row in mix_hashes(self.minima(sets)).astype(">u2")
                ],
                pa.binary(),
            )

        return minhash(text)

    def minima(self, sets: RaggedArray) -> np.ndarray:
        """Return the minimum hash of each set (row) under each permutation (column), or 0 for an empty set."""
        coefficients = mix_hashes(
            mix_hashes(np.array([self.seed]).view(np.uint64))
            + np.arange(1, 2 * self.permutations + 1, dtype=np.uint64)
        )
        shingles = sets.values.view(np.uint64)
        is_nonempty = sets.lengths() > 0
        starts = sets.offsets[:-1][is_nonempty]
        permuted = np.empty_like(shingles)
        minima = np.zeros((len(is_nonempty), self.permutations), np.uint64)
        for column, (multiplier, increment) in enumerate(
            zip(coefficients[0::2] | np.uint64(1), coefficients[1::2], strict=True)
        ):
            np.multiply(shingles, multiplier, out=permuted)
            permuted += increment
            minima[is_nonempty, column] = np.minimum.reduceat(permuted, starts)
        return minima


def estimate_jaccard(fingerprint: Column | str, other: Column | str) -> Column:
    """Estimate Jaccard similarity as the fraction of permutations on which two fingerprints match."""
    return arrow_udf(_fingerprint_match_rate, "double")(fingerprint, other)


def choose_rows_per_band(
    permutations: int, threshold: float, max_miss_rate: float = MAX_MISS_RATE
) -> int:
    """Return the largest band size whose false negative rate at `threshold` is within `max_miss_rate`, or else 1."""
    band_sizes = range(1, permutations + 1)
    return max(
        (
            rows
            for rows in band_sizes
            if (1 - threshold**rows) ** (permutations // rows) <= max_miss_rate
        ),
        default=1,
    )


@corpus_job
def minhash_clusters(
    docs: DataFrame,
    hasher: MinHasher | None = None,
    threshold: float = THRESHOLD,
    max_miss_rate: float = MAX_MISS_RATE,
) -> DataFrame:
    """Cluster near-duplicate documents using MinHash LSH.

    Returns `key`, `doc_id`, `n_shingles`, `first` (the cluster's smallest key) and `cluster_id` (that key's id) for
    each row.

    Texts that match on a whole band are candidates, and are linked if their exact Jaccard similarity reaches
    `threshold`. There are therefore no false positives, and the false negative rate is at most `max_miss_rate`. A
    null text or one without words matches nothing. Duplicate rows get the same result.
    """
    hasher = hasher or MinHasher()
    min_jaccard = exact_threshold(threshold)
    texts = docs.select(document_key().alias("key"), "text")
    to_bands = partial(
        _hash_bands,
        hasher=hasher,
        rows=choose_rows_per_band(hasher.permutations, threshold, max_miss_rate),
    )
    schema = f"key {texts.schema['key'].dataType.simpleString()}, size long, bands array<long>"
    band_hashes = materialize(texts.mapInArrow(to_bands, schema))

    distinct_texts = first_per_group(
        band_hashes.where("size > 0").select("key.digest", "key", "bands"),
        ["digest"],
        "key",
    )
    postings = distinct_texts.select("key", explode("bands").alias("band"))
    shared_bands = postings.groupBy("band").count().where("count > 1")
    candidates = (
        skew_join(postings, shared_bands, "band")
        .groupBy("key")
        .agg(
            sort_array(collect_list("band")).alias("buckets"),
            (-F.sum("count")).alias("rank"),
        )
    )
    documents, candidates = materialize_all(
        band_hashes.select("key", "size"), candidates
    )
    drop_materialized(band_hashes)

    shingle_table = build_shingle_table(
        docs, candidates.select("key"), hasher.shingle_words
    )
    member_columns = {"group": col("node"), "parities": parity_bitmap("shingles")}
    members = materialize(
        shingle_table.join(candidates, "key").withColumns(member_columns)
    )
    drop_materialized(shingle_table, candidates)
    components = member_components(members.drop("key"), min_jaccard).join(
        members.select("node", "key.digest"), "node"
    )
    return with_component_min_key(documents, components.drop("node")).selectExpr(
        "key", "key.doc_id", "size AS n_shingles", "first", "first.doc_id AS cluster_id"
    )


def _hash_bands(
    batches: Iterator[pa.RecordBatch], hasher: MinHasher, rows: int
) -> Iterator[pa.RecordBatch]:
    n_bands = hasher.permutations // rows
    for batch in split_batches(batches, _CACHE_SLICE_BYTES):
        sets = shingle_sets(batch["text"], hasher.shingle_words)
        band_hashes = (
            mix_hashes(hasher.minima(sets)[:, : n_bands * rows])
            .reshape(-1, rows)
            .sum(axis=1)
            .view(np.int64)
        )
        bands = RaggedArray(band_hashes, np.arange(len(batch) + 1) * n_bands)
        yield pa.record_batch(
            {"key": batch["key"], "size": sets.lengths(), "bands": bands.to_arrow()}
        )


def _fingerprint_match_rate(fingerprints: pa.Array, others: pa.Array) -> pa.Array:
    left, right = (
        utf8_bytes(column).values.view(np.uint16).reshape(len(column), -1)
        for column in (fingerprints, others)
    )
    return pa.array((left == right).mean(axis=1))

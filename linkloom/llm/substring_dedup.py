"""Substring deduplication using content-defined chunking.

A rolling gear hash is computed over the bytes of each text. A chunk boundary is placed at every word end whose hash
is the minimum in some window of `max_chunk_words` words. Boundaries depend only on nearby words, so an insertion
does not shift distant ones. Unlike bit-mask chunking, this also limits each chunk to `max_chunk_words` words.

Short chunks locate passage edges precisely, but in a large corpus most of them recur by chance. Each chunk is
therefore hashed together with the following chunks to cover at least `min_words` words. Matching digests identify
a duplicate passage of that length; the first occurrence is kept and the chunks of later occurrences are removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    isnull,
    struct,
    when,
    xxhash64,
)

from linkloom.llm.arrays import (
    RaggedArray,
    mix_hashes,
    lengths_to_offsets,
    ranges,
    split_batches,
    utf8_bytes,
)
from linkloom.llm.documents import corpus_job
from linkloom.operators.skew import skew_join

MAX_CHUNK_WORDS = 10
MIN_WORDS = 24

# One random value per byte value. The hash is 16 bits wide, so a byte is shifted out after 16 more bytes.
GEAR_TABLE = mix_hashes(np.arange(1, 257, dtype=np.uint64)).astype(np.uint16)

SCHEMA = """doc_id long, text string, n_chunks long, repeated_bytes long, removed_bytes long,
    removed_spans array<struct<start: long, end: long>>"""


class Passages(NamedTuple):
    """The chunk sequence starting at each boundary in a batch: its row, index within the row and byte range."""

    rows: np.ndarray
    numbers: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def remove_repeated_passages(
    docs: DataFrame, min_words: int = MIN_WORDS, max_chunk_words: int = MAX_CHUNK_WORDS
) -> DataFrame:
    """Remove passages that occur earlier in the same document or in the corpus.

    Returns one row per input row with `doc_id`, the deduplicated `text` and `n_chunks`. `removed_spans` are ranges
    of the original UTF-8 bytes and `removed_bytes` is their total length. `repeated_bytes` also counts the retained
    first occurrences of duplicate passages. Boundaries fall at word ends; some words at passage edges may remain.

    Every exact duplicate of at least `min_words + 2 * max_chunk_words + 7` words (over 50 by default) is detected,
    and duplicates shorter than `min_words` are never removed. Null and empty texts are unchanged. Identical rows
    are treated as one document and are not deduplicated against each other.
    """
    # `version` distinguishes rows sharing an id. It is shuffled with every digest, so use a short hash if an id exists.
    version = when(isnull("doc_id"), xxhash64("text")).otherwise(F.hash("text"))
    texts = docs.select(col("doc_id").cast("long"), version.alias("version"), "text")
    chunking = {"min_words": min_words, "max_chunk_words": max_chunk_words}
    first_occurrences = _first_occurrences(texts, chunking)
    joined = skew_join(
        texts.withColumn("key", struct("doc_id", "version")),
        first_occurrences,
        "key",
        "left",
    )
    return joined.select("doc_id", "text", "firsts").mapInArrow(
        partial(_rewrite_texts, **chunking), SCHEMA
    )


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute `hash = (hash << 1) + GEAR_TABLE[byte]` at each byte by repeatedly doubling the window size."""
    hashes = GEAR_TABLE[data]
    for window_size in (1, 2, 4, 8):
        hashes[window_size:] += hashes[:-window_size] << window_size
    return hashes


def find_chunk_boundaries(
    texts: RaggedArray, max_chunk_words: int
) -> tuple[RaggedArray, np.ndarray]:
    """Return each text's chunk boundaries, including both endpoints, as byte and word offsets into the batch."""
    n_rows = len(texts.offsets) - 1
    window_size = 8 * GEAR_TABLE.itemsize
    # Pad with spaces so the rolling hash does not carry over from one text to the next.
    data = np.insert(texts.values, np.repeat(texts.offsets, window_size), ord(" "))
    padding_offsets = window_size * np.arange(1, n_rows + 2)
    is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    last_byte_indices = np.flatnonzero(~is_space[:-1] & is_space[1:])
    words = RaggedArray(
        last_byte_indices,
        np.searchsorted(last_byte_indices, texts.offsets + padding_offsets),
    )
    rows = words.rows()
    word_ends = RaggedArray(
        last_byte_indices + 1 - padding_offsets[rows], words.offsets
    )

    is_boundary = np.zeros(len(last_byte_indices), bool)
    if len(last_byte_indices) >= max_chunk_words:
        window_starts = ranges(
            words.offsets[:-1], np.maximum(words.lengths() - max_chunk_words + 1, 0)
        )
        min_positions = sliding_window_view(
            gear_hashes(data)[last_byte_indices], max_chunk_words
        ).argmin(axis=1)
        is_boundary[window_starts + min_positions[window_starts]] = True
    is_boundary &= word_ends.values < texts.offsets[rows + 1]
    interior = word_ends.where(is_boundary)

    def add_endpoints(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.insert(
            values, np.repeat(interior.offsets, 2)[1:-1], np.repeat(bounds, 2)[1:-1]
        )

    boundaries = RaggedArray(
        add_endpoints(interior.values, texts.offsets),
        interior.offsets + 2 * np.arange(n_rows + 1),
    )
    return boundaries, add_endpoints(np.flatnonzero(is_boundary) + 1, words.offsets)


@corpus_job
def _first_occurrences(texts: DataFrame, chunking: dict[str, int]) -> DataFrame:
    """Build per-document bitsets marking which passages are first occurrences and which of those have duplicates.

    Partial aggregation avoids skew: even a passage found in a third of the corpus shuffles only one row per task.
    """
    schema = "high long, low long, doc_id long, version long, number int"
    passages = texts.mapInArrow(partial(_hash_passages, **chunking), schema)
    occurrences = passages.groupBy("high", "low").agg(
        expr("min(struct(doc_id IS NULL, doc_id, version, number)) AS first"),
        expr("count(*) > 1 AS is_repeated"),
    )
    mask = "shiftleft(1L, first.number % 64)"
    return (
        occurrences.groupBy(
            expr("struct(first.doc_id, first.version) AS key"),
            expr("first.number DIV 64 AS word"),
        )
        .agg(
            expr(f"bit_or({mask}) AS is_first"),
            expr(f"bit_or(if(is_repeated, {mask}, 0)) AS is_repeated"),
        )
        .groupBy("key")
        .agg(collect_list(struct("word", "is_first", "is_repeated")).alias("firsts"))
    )


def _build_passages(
    boundaries: RaggedArray, word_offsets: np.ndarray, min_words: int
) -> Passages:
    rows = boundaries.rows()
    last_idx = boundaries.offsets[1:] - 1
    start_idx = np.arange(len(rows))
    end_idx = np.searchsorted(word_offsets, word_offsets + min_words)
    # Assign each text's last boundary the passage ending there, unless already covered, so full copies become empty.
    start_idx[last_idx] = (
        np.searchsorted(word_offsets, word_offsets[last_idx] - min_words, "right") - 1
    )
    end_idx[last_idx] = np.where(
        end_idx[start_idx[last_idx]] < last_idx, last_idx, len(rows)
    )
    valid = np.flatnonzero(
        (start_idx >= boundaries.offsets[rows]) & (end_idx <= last_idx[rows])
    )
    numbers = valid - boundaries.offsets[rows[valid]]
    return Passages(
        rows[valid],
        numbers,
        boundaries.values[start_idx[valid]],
        boundaries.values[end_idx[valid]],
    )


def _hash_passages(
    batches: Iterator[pa.RecordBatch], min_words: int, max_chunk_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        texts = utf8_bytes(batch["text"])
        passages = _build_passages(
            *find_chunk_boundaries(texts, max_chunk_words), min_words
        )
        data, spans = texts.values.tobytes(), zip(
            passages.starts.tolist(), passages.ends.tolist(), strict=True
        )
        digests = np.frombuffer(
            b"".join([xxhash.xxh3_128_digest(data[start:end]) for start, end in spans]),
            "<i8",
        )
        doc_keys = {
            name: batch[name].take(passages.rows) for name in ("doc_id", "version")
        }
        numbers = passages.numbers.astype(np.int32)
        yield pa.record_batch(
            {"high": digests[0::2], "low": digests[1::2], **doc_keys, "number": numbers}
        )


def _rewrite_texts(
    batches: Iterator[pa.RecordBatch], min_words: int, max_chunk_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        texts = utf8_bytes(batch["text"])
        boundaries, word_offsets = find_chunk_boundaries(texts, max_chunk_words)
        passages = _build_passages(boundaries, word_offsets, min_words)
        is_duplicate = ~_lookup_passage_bits(
            batch["firsts"], "is_first", boundaries, passages
        )
        is_repeated = is_duplicate | _lookup_passage_bits(
            batch["firsts"], "is_repeated", boundaries, passages
        )

        removed, repeated = (
            _merge_spans(passages, mask, len(batch))
            for mask in (is_duplicate, is_repeated)
        )
        starts, ends = removed.values.T
        removed_bytes = _covered_bytes(removed)
        offsets = lengths_to_offsets(texts.lengths() - removed_bytes)
        data = np.delete(texts.values, ranges(starts, ends - starts))
        deduped = pa.Array.from_buffers(
            pa.large_string(),
            len(batch),
            [None, pa.py_buffer(offsets), pa.py_buffer(data)],
        )
        text_starts = texts.offsets[removed.rows()]
        spans = pa.StructArray.from_arrays(
            [starts - text_starts, ends - text_starts], ["start", "end"]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": pc.if_else(
                    batch["text"].is_valid(), deduped.cast(batch["text"].type), None
                ),
                "n_chunks": np.where(texts.lengths() > 0, boundaries.lengths() - 1, 0),
                "repeated_bytes": _covered_bytes(repeated),
                "removed_bytes": removed_bytes,
                "removed_spans": RaggedArray(spans, removed.offsets).to_arrow(),
            }
        )


def _lookup_passage_bits(
    bitsets: pa.ListArray, field: str, boundaries: RaggedArray, passages: Passages
) -> np.ndarray:
    """Return whether each passage's bit is set in its document's `field` bitset."""
    offsets = lengths_to_offsets(boundaries.lengths() // 64 + 1)
    entries = bitsets.flatten()
    bit_words = np.zeros(offsets[-1], np.int64)
    doc_offsets = np.repeat(
        offsets[:-1], pc.list_value_length(bitsets).fill_null(0).to_numpy()
    )
    bit_words[doc_offsets + entries.field("word").to_numpy()] = entries.field(
        field
    ).to_numpy()
    return (
        (
            bit_words[offsets[passages.rows] + passages.numbers // 64]
            >> (passages.numbers % 64)
        )
        & 1
    ).astype(bool)


def _merge_spans(passages: Passages, mask: np.ndarray, n_rows: int) -> RaggedArray:
    """Merge adjacent or overlapping passages selected by `mask` into (start, end) spans for each row."""
    rows, _, starts, ends = (column[mask] for column in passages)
    is_break = np.ones(len(rows) + 1, bool)
    is_break[1:-1] = (starts[1:] > ends[:-1]) | (rows[1:] != rows[:-1])
    return RaggedArray.of_rows(
        np.column_stack([starts[is_break[:-1]], ends[is_break[1:]]]),
        rows[is_break[:-1]],
        n_rows,
    )


def _covered_bytes(spans: RaggedArray) -> np.ndarray:
    return np.diff(
        lengths_to_offsets(spans.values[:, 1] - spans.values[:, 0])[spans.offsets]
    )

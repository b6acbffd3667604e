"""Pack token ids into training sequences using best-fit decreasing (Ding et al., 2024).

Only documents longer than a sequence are split. Each task packs its own partition, a bounded number of tokens
at a time, so there is no shuffle and a failed task can simply be retried.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from linkloom.errors import InputError
from linkloom.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    ranges,
    split_batches,
    utf8_bytes,
)
from linkloom.llm.tokenizer import Tokenizer, read_ranks
from linkloom.sources.store import TableStore

SEQUENCE_LENGTH = 2048
TOKENS_PER_PACK = 4_000_000
TOKENS_PER_BATCH = 500_000

SCHEMA = """shard int, sequence long, n_tokens int, id_bytes int, input_ids binary, position_ids binary,
    cu_seqlens array<int>, doc_ids array<long>, doc_numbers array<long>, doc_offsets array<long>"""


class SequenceBatch(NamedTuple):
    """A training batch of sequences. `cu_seqlens` holds the segment boundaries in the flattened, unpadded rows."""

    input_ids: np.ndarray
    position_ids: np.ndarray
    is_token: np.ndarray
    cu_seqlens: np.ndarray


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    sequence_length: int = SEQUENCE_LENGTH,
    tokens_per_pack: int = TOKENS_PER_PACK,
) -> DataFrame:
    """Tokenize and pack `docs` into one row per sequence, numbered from 0 within each `shard` (the partition id).

    - `input_ids`, `position_ids`: `sequence_length` unsigned little-endian integers of `id_bytes` each. Positions
      restart at 0 in each segment. Entries after `n_tokens` are padding: the end-of-text id at position 0.
    - `cu_seqlens`: cumulative segment lengths, starting at 0.
    - Per segment: `doc_ids`; `doc_numbers`, which identify documents within the shard even if ids are null or
      duplicated; and `doc_offsets`, the offset of the segment's first token in its document. These allow every
      text to be reconstructed exactly.

    Every row of `docs` is packed, including duplicates, and ends with the end-of-text id; a null or empty text
    yields only that id. Segments of equal length are placed in input order.
    """
    if sequence_length < 1:
        raise InputError("a sequence must hold at least one token")
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(tokenizer_path))
    pack = partial(
        _pack_partition,
        ranks=ranks,
        length=sequence_length,
        tokens_per_pack=tokens_per_pack,
    )
    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(pack, SCHEMA)


def write_sequences(sequences: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write the `packed_sequences` table and return it. The ids in each file form a row-major matrix."""
    return TableStore(sequences.sparkSession, output_dir).save(
        "packed_sequences", sequences
    )


def as_matrices(sequences: pa.RecordBatch) -> SequenceBatch:
    """Decode one or more stored sequences, as read with `pyarrow.parquet`."""
    dtype = f"<u{sequences['id_bytes'][0].as_py()}"
    ids, positions = (
        utf8_bytes(sequences[name]).values.view(dtype).reshape(len(sequences), -1)
        for name in ("input_ids", "position_ids")
    )
    is_token = np.arange(ids.shape[1]) < sequences["n_tokens"].to_numpy()[:, None]
    return SequenceBatch(
        ids,
        positions,
        is_token,
        np.append(np.flatnonzero(positions[is_token] == 0), is_token.sum()),
    )


def best_fit(lengths: Sequence[int], capacity: int) -> list[int]:
    """Return each item's bin id under best-fit bin packing in input order. Bins are numbered in creation order."""
    open_bins = _CapacityTree(capacity)
    n_bins = 0
    assignments = []
    for length in lengths:
        if remaining := open_bins.least_from(length):
            bin_id = open_bins.remove(remaining)
        else:
            remaining = capacity
            bin_id = n_bins
            n_bins = n_bins + 1
        assignments.append(bin_id)
        if remaining > length:
            open_bins.add(remaining - length, bin_id)
    return assignments


class _CapacityTree:
    """Segment tree of open bins indexed by remaining capacity. Each node stores the maximum in its subtree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._bins: dict[int, list[int]] = {}

    def least_from(self, length: int) -> int:
        """Return the smallest remaining capacity that is at least `length`, or 0 if no open bin fits."""
        if self._largest[1] < length:
            return 0
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        return node - self._leaves

    def add(self, remaining: int, bin_id: int) -> None:
        self._bins.setdefault(remaining, []).append(bin_id)
        self._update(remaining)

    def remove(self, remaining: int) -> int:
        bin_id = self._bins[remaining].pop()
        self._update(remaining)
        return bin_id

    def _update(self, remaining: int) -> None:
        node = self._leaves + remaining
        largest = remaining if self._bins[remaining] else 0
        while node and self._largest[node] != largest:
            self._largest[node] = largest
            node, largest = node // 2, max(largest, self._largest[node ^ 1])


def _pack_partition(
    batches: Iterator[pa.RecordBatch],
    ranks: Broadcast,
    length: int,
    tokens_per_pack: int,
) -> Iterator[pa.RecordBatch]:
    shard = TaskContext.get().partitionId()
    n_docs = 0
    n_sequences = 0
    for doc_ids, tokens in _tokenized_packs(batches, ranks, tokens_per_pack):
        for columns in _build_sequences(doc_ids, tokens, length, n_docs):
            seq_ids = n_sequences + np.arange(len(columns["n_tokens"]))
            yield pa.record_batch(
                {
                    "shard": np.full(len(seq_ids), shard, np.int32),
                    "sequence": seq_ids,
                    **columns,
                }
            )
            n_sequences += len(seq_ids)
        n_docs += len(doc_ids)


def _tokenized_packs(
    batches: Iterator[pa.RecordBatch], ranks: Broadcast, tokens_per_pack: int
) -> Iterator[tuple[pa.Array, RaggedArray]]:
    """Yield the ids and tokens of consecutive documents, flushing whenever the buffer reaches `tokens_per_pack`."""
    tokenizer = Tokenizer(ranks.value)
    id_chunks = []
    token_chunks = []

    def flush() -> tuple[pa.Array, RaggedArray]:
        offsets = lengths_to_offsets(
            np.concatenate([chunk.lengths() for chunk in token_chunks])
        )
        pack = pa.concat_arrays(id_chunks), RaggedArray(
            np.concatenate([chunk.values for chunk in token_chunks]), offsets
        )
        id_chunks.clear()
        token_chunks.clear()
        return pack

    for batch in split_batches(batches, 1 << 20):
        id_chunks.append(pa.concat_arrays([batch["doc_id"]]))
        token_chunks.append(tokenizer.encode(batch["text"]))
        if sum(len(chunk.values) for chunk in token_chunks) >= tokens_per_pack:
            yield flush()
    if token_chunks:
        yield flush()


def _build_sequences(
    doc_ids: pa.Array, tokens: RaggedArray, length: int, first_doc_number: int
) -> Iterator[dict]:
    """Split documents into segments, pack them into sequences, and yield the sequences as columnar batches."""
    segment_counts = -(-tokens.lengths() // length)
    doc_indices = np.repeat(np.arange(len(segment_counts)), segment_counts)
    starts = ranges(np.zeros_like(segment_counts), segment_counts) * length
    sizes = np.minimum(tokens.lengths()[doc_indices] - starts, length)

    desc_order = np.argsort(-sizes, kind="stable")
    bins = np.array(best_fit(sizes[desc_order].tolist(), length))
    packed = RaggedArray(
        desc_order[np.argsort(bins, kind="stable")],
        lengths_to_offsets(np.bincount(bins)),
    )

    dtype = np.promote_types(
        tokens.values.dtype, np.min_scalar_type(length - 1)
    ).newbyteorder("<")
    n_bins = bins.max() + 1
    batch_size = max(TOKENS_PER_BATCH // length, 1)
    for first_bin in range(0, n_bins, batch_size):
        segments, bounds = packed.take(
            np.arange(first_bin, min(first_bin + batch_size, n_bins))
        )
        batch_docs = doc_indices[segments]
        batch_starts = starts[segments]
        segment_sizes = sizes[segments]
        ends = lengths_to_offsets(segment_sizes)
        n_tokens = np.diff(ends[bounds])
        is_token = np.arange(length) < n_tokens[:, None]
        positions = ranges(np.zeros_like(segment_sizes), segment_sizes)
        ids = tokens.values[
            np.repeat(tokens.offsets[batch_docs] + batch_starts, segment_sizes)
            + positions
        ]
        cu_seqlens = np.insert(
            ends[1:] - np.repeat(ends[bounds[:-1]], np.diff(bounds)), bounds[:-1], 0
        )
        yield {
            "n_tokens": n_tokens.astype(np.int32),
            "id_bytes": np.full(len(n_tokens), dtype.itemsize, np.int32),
            "input_ids": _matrix_rows(ids, is_token, tokens.values[-1], dtype),
            "position_ids": _matrix_rows(positions, is_token, 0, dtype),
            "cu_seqlens": RaggedArray(
                cu_seqlens.astype(np.int32), bounds + np.arange(len(bounds))
            ).to_arrow(),
            "doc_ids": RaggedArray(doc_ids.take(batch_docs), bounds).to_arrow(),
            "doc_numbers": RaggedArray(
                first_doc_number + batch_docs, bounds
            ).to_arrow(),
            "doc_offsets": RaggedArray(batch_starts, bounds).to_arrow(),
        }


def _matrix_rows(
    values: np.ndarray, is_token: np.ndarray, pad_value: int, dtype: np.dtype
) -> pa.Array:
    matrix = np.full(is_token.shape, pad_value, dtype)
    matrix[is_token] = values
    return pa.array([row.tobytes() for row in matrix], pa.binary())

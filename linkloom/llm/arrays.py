"""Vectorised text operations on a single Arrow batch: tokenisation, hashing, shingling and ragged arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2 << 20

# Multipliers of the SplitMix64 finaliser.
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


class RaggedArray(NamedTuple):
    """An array of variable-length rows, where row i is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_rows(cls, values: np.ndarray, rows: np.ndarray, n_rows: int) -> RaggedArray:
        """Build a ragged array from values and their row indices, which must be in ascending order."""
        return cls(values, lengths_to_offsets(np.bincount(rows, minlength=n_rows)))

    def lengths(self) -> np.ndarray:
        """Return the length of each row."""
        return np.diff(self.offsets)

    def rows(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths())

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter values by a boolean mask, preserving the number of rows."""
        return RaggedArray(self.values[mask], lengths_to_offsets(mask)[self.offsets])

    def take(self, rows: np.ndarray) -> RaggedArray:
        """Select rows by index. Indices may repeat."""
        lengths = self.lengths()[rows]
        return RaggedArray(
            self.values[ranges(self.offsets[rows], lengths)],
            lengths_to_offsets(lengths),
        )

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of `lengths` with a leading 0."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts to limit task memory. Each exceeds `max_bytes` by at most one text."""
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[
        :-1
    ]
    slice_starts = np.flatnonzero(
        np.diff(byte_offsets // max_bytes, prepend=-1)
    ).tolist()
    return (slice(start, end) for start, end in pairwise([*slice_starts, len(texts)]))


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split each batch by the byte size of its `text` column, using `iter_slices`."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"], max_bytes)
    )


def utf8_bytes(texts: pa.Array) -> RaggedArray:
    """Return the UTF-8 bytes of each text. Nulls produce empty rows."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def dictionary_encode_lists(lists: pa.ListArray) -> tuple[RaggedArray, pa.Array]:
    """Dictionary-encode lists of strings, returning the indices of the non-empty strings and the vocabulary."""
    encoded = lists.flatten().dictionary_encode()
    indices = RaggedArray(
        encoded.indices.to_numpy(),
        lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy()),
    )
    is_empty = pc.binary_length(encoded.dictionary).to_numpy() == 0
    return (
        indices.where(~is_empty[indices.values]) if is_empty.any() else indices
    ), encoded.dictionary


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    byte_strings = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every output bit depends on every input bit."""
    for multiplier, shift in zip(_MIX_MULTIPLIERS, (30, 27), strict=True):
        hashes = (hashes ^ (hashes >> np.uint64(shift))) * np.uint64(multiplier)
    return hashes ^ (hashes >> np.uint64(31))


def hash_ngrams(tokens: RaggedArray, n: int) -> RaggedArray:
    """Hash every n-gram of 64-bit tokens within each row."""
    count = max(len(tokens.values) - n + 1, 0)
    hashes = np.full(count, n, np.uint64)
    for offset in range(n):
        hashes *= np.uint64(_MIX_MULTIPLIERS[0])
        hashes += tokens.values[offset : offset + count]
    lengths = np.maximum(tokens.lengths() - n + 1, 0)
    return RaggedArray(
        mix_hashes(hashes[ranges(tokens.offsets[:-1], lengths)]),
        lengths_to_offsets(lengths),
    )


def shingle_sets(texts: pa.Array, shingle_words: int) -> RaggedArray:
    """Return the distinct word shingles of each text as signed 64-bit hashes in ascending order.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than `shingle_words` words
    produces a single shingle containing all of them. Null texts and texts without words produce no shingles.
    """
    words, vocabulary = dictionary_encode_lists(
        pc.ascii_split_whitespace(pc.ascii_lower(texts))
    )
    lengths = words.lengths()
    offsets = lengths_to_offsets(
        np.where(lengths > 0, np.maximum(lengths, shingle_words), 0)
    )
    padded = np.zeros(offsets[-1], np.uint64)
    padded[ranges(offsets[:-1], lengths)] = hash_strings(vocabulary)[words.values]

    hashes, offsets = hash_ngrams(RaggedArray(padded, offsets), shingle_words)
    hashes = hashes.view(np.int64)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first_occurrence = np.ones(len(hashes) + 1, bool)
    is_first_occurrence[1:-1] = hashes[1:] != hashes[:-1]
    is_first_occurrence[offsets] = True
    return RaggedArray(hashes, offsets).where(is_first_occurrence[:-1])

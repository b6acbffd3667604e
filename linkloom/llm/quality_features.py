"""Feature extraction for the quality classifier's two views. Each feature is a value in [0, 1] quantized to a byte.

The content view is derived from the words. The metadata view uses only categorical metadata and layout statistics,
such as document length, line length and the fractions of uppercase letters, digits and symbols.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linkloom.llm.arrays import (
    RaggedArray,
    dictionary_encode_lists,
    hash_ngrams,
    hash_strings,
    mix_hashes,
    utf8_bytes,
)

WORD_BUCKETS = 256
ENDING_BUCKETS = 128
FACT_BUCKETS = 64

# Byte classes whose frequencies are layout features. Non-ASCII bytes and all remaining bytes form two more classes.
BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n",
    ".",
    ",;:",
    "!?",
    "\"'()-",
)

# Word count thresholds for indicator features, so that a linear model can prefer medium-length documents.
LENGTH_THRESHOLDS = (4, 8, 16, 32, 64, 128, 512, 2048, 8192)


def extract_feature_views(
    texts: pa.Array, category_hashes: pa.ListArray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's content features, metadata features and word count, given its hashed categorical metadata."""
    words, vocabulary = dictionary_encode_lists(pc.ascii_split_whitespace(texts))
    content = _content_features(words, pc.utf8_lower(vocabulary))
    metadata = _metadata(utf8_bytes(texts), words.lengths(), category_hashes)
    return (
        *(
            np.rint(255 * np.clip(view, 0, 1)).astype(np.uint8)
            for view in (content, metadata)
        ),
        words.lengths(),
    )


def _content_features(words: RaggedArray, vocabulary: pa.Array) -> np.ndarray:
    hashes = RaggedArray(hash_strings(vocabulary)[words.values], words.offsets)
    suffixes = pc.utf8_slice_codeunits(vocabulary, -2).dictionary_encode()
    suffix_hashes = hash_strings(suffixes.dictionary)[suffixes.indices.to_numpy()][
        words.values
    ]
    word_freqs = _bucket_frequencies(hashes, WORD_BUCKETS)
    repetition = [
        word_freqs.max(axis=1),
        *(_duplicate_fraction(hash_ngrams(hashes, n)) for n in (1, 2, 4)),
    ]
    suffix_freqs = _bucket_frequencies(
        RaggedArray(suffix_hashes, words.offsets), ENDING_BUCKETS
    )
    return np.column_stack([np.sqrt(word_freqs), np.sqrt(suffix_freqs), *repetition])


def _metadata(
    texts: RaggedArray, n_words: np.ndarray, category_hashes: pa.ListArray
) -> np.ndarray:
    in_class = np.array(
        [
            [chr(byte) in byte_class for byte_class in BYTE_CLASSES]
            for byte in range(256)
        ]
    )
    is_non_ascii = np.arange(256) >= 128
    freqs = _bucket_frequencies(texts, 256) @ np.column_stack(
        [in_class, is_non_ascii, ~in_class.any(axis=1) & ~is_non_ascii]
    )
    n_lines = freqs[:, BYTE_CLASSES.index("\n")] * texts.lengths() + 1
    word_length = texts.lengths() / np.maximum(n_words, 1)
    line_length = n_words / n_lines
    multi_hot = np.zeros((len(category_hashes), FACT_BUCKETS))
    np.put_along_axis(
        multi_hot,
        category_hashes.flatten().to_numpy().reshape(len(category_hashes), -1)
        % FACT_BUCKETS,
        0.25,
        axis=1,
    )
    return np.column_stack(
        [
            np.sqrt(freqs),
            10 * freqs,
            word_length / 16,
            np.log1p(line_length) / 8,
            (n_words[:, None] >= LENGTH_THRESHOLDS) / 2,
            multi_hot,
        ]
    )


def _bucket_frequencies(items: RaggedArray, n_buckets: int) -> np.ndarray:
    """Return the fraction of each row's items that falls into each bucket."""
    lengths = items.lengths()
    indices = items.rows() * n_buckets + items.values.astype(np.int64) % n_buckets
    return (
        np.bincount(indices, minlength=len(lengths) * n_buckets).reshape(-1, n_buckets)
        / np.maximum(lengths, 1)[:, None]
    )


def _duplicate_fraction(hashes: RaggedArray) -> np.ndarray:
    """Return the fraction of each row's hashes that duplicate an earlier hash in the same row."""
    hash_bits = np.uint64(40)
    sorted_keys = np.sort(
        hashes.rows().astype(np.uint64) << hash_bits
        | mix_hashes(hashes.values) >> (np.uint64(64) - hash_bits)
    )
    duplicate_rows = (
        sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]] >> hash_bits
    ).astype(np.int64)
    return np.bincount(duplicate_rows, minlength=len(hashes.lengths())) / np.maximum(
        hashes.lengths(), 1
    )

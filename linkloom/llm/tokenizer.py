"""Batched byte-level BPE tokenization with a pretrained vocabulary."""

from __future__ import annotations

import base64
import os
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from linkloom.errors import InputError
from linkloom.llm.arrays import RaggedArray, lengths_to_offsets, utf8_bytes

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
MAX_CACHED_WORDS = 300_000

# Pre-tokenization pattern that the published rank files expect to be applied before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Load token ranks from a local `.tiktoken` file, defaulting to the vocabulary in `TOKENIZER_DIR`."""
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise InputError(
                f"give a vocabulary file, or set TOKENIZER_DIR to the folder of {DEFAULT_VOCABULARY}"
            )
        path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class Tokenizer:
    """BPE tokenizer that caches word encodings and produces the same ids as the vocabulary's reference encoder.

    No token spans the boundary between a printable ASCII character and a following space or line feed, so texts
    can be split there and the pieces encoded independently.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.encoding = tiktoken.Encoding(
            "corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self.end_of_text = max(ranks.values()) + 1
        self.dtype = np.promote_types(np.uint16, np.min_scalar_type(self.end_of_text))
        self._words = _WordEncodingCache(self.encoding, self.dtype.char)

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Encode each text and append the end-of-text id. Special token strings are treated as ordinary text."""
        data, offsets = utf8_bytes(texts)
        is_split = np.zeros(len(data) + 1, bool)
        is_printable = (data[:-1] > ord(" ")) & (data[:-1] <= ord("~"))
        is_split[1:-1] = is_printable & (
            (data[1:] == ord(" ")) | (data[1:] == ord("\n"))
        )
        is_split[offsets] = True
        splits = np.flatnonzero(is_split)
        words = pa.Array.from_buffers(
            pa.large_binary(),
            len(splits) - 1,
            [None, pa.py_buffer(splits), pa.py_buffer(data)],
        )

        word_dict = words.dictionary_encode()
        encoded = list(
            map(
                self._words.__getitem__,
                word_dict.dictionary.to_numpy(zero_copy_only=False),
            )
        )
        lengths = (
            np.fromiter(map(len, encoded), np.int64, len(encoded))
            // self.dtype.itemsize
        )
        token_ids = RaggedArray(
            np.frombuffer(b"".join(encoded), self.dtype), lengths_to_offsets(lengths)
        ).take(word_dict.indices.to_numpy())
        bounds = token_ids.offsets[np.searchsorted(splits, offsets)]
        return RaggedArray(
            np.insert(token_ids.values, bounds[1:], self.end_of_text),
            bounds + np.arange(len(bounds)),
        )


class _WordEncodingCache(dict):
    """Cache of packed token ids by word. It is cleared when full, which uses half the memory of an LRU cache."""

    def __init__(self, encoding: tiktoken.Encoding, type_code: str):
        super().__init__()
        self._encode = encoding.encode_ordinary
        self._type_code = type_code

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= MAX_CACHED_WORDS:
            self.clear()
        packed_ids = self[word] = array(
            self._type_code, self._encode(word.decode(errors="replace"))
        ).tobytes()
        return packed_ids

import base64
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkloom.llm.packing import as_matrices, best_fit, pack_sequences, write_sequences
from linkloom.llm.tokenizer import Tokenizer, read_ranks
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    make_numbered_documents,
    get_physical_plan,
    generate_text,
    unpack_documents,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    "a",
    "Ab",
    "é",
    "日本",
    "1",
    "'s",
    "'",
    ".",
    " ",
    "  ",
    "\n",
    "\t",
    "\u00a0",
    "\u2003",
    "\x1f",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer(read_ranks())


@settings(deadline=None)
@given(
    st.integers(1, 40).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity), max_size=60)
        )
    )
)
def test_best_fit_picks_bin_with_least_remaining_capacity(case):
    (capacity, lengths), remaining = case, []
    for length, bin_index in zip(lengths, best_fit(lengths, capacity), strict=True):
        if candidates := [space for space in remaining if space >= length]:
            assert remaining[bin_index] == min(candidates)
        else:
            assert bin_index == len(remaining)
            remaining.append(capacity)
        remaining[bin_index] -= length


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, texts):
    expected = [
        [*tokenizer.encoding.encode_ordinary(text or ""), tokenizer.end_of_text]
        for text in texts
    ]
    assert (
        tokenizer.encode(pa.array(texts, pa.string())).to_arrow().to_pylist()
        == expected
    )


def test_edge_case_rows_round_trip_and_only_oversized_documents_are_split(
    spark, tokenizer
):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)).coalesce(2)
    texts = [(row[0], row[1] or "") for row in EDGE_CASE_ROWS]
    expected = [
        (*row, len(tokenizer.encoding.encode_ordinary(row[1])) // 256 + 1)
        for row in texts
    ]
    assert Counter(
        unpack_documents(pack_sequences(docs, sequence_length=256).collect(), tokenizer)
    ) == Counter(expected)
    assert "Exchange" not in get_physical_plan(pack_sequences(docs))


def test_stored_matrices_have_little_padding_and_position_ids_reset_per_segment(
    spark, tokenizer, tmp_path
):
    texts = [generate_text(doc_id, 1 + doc_id * 37 % 150) for doc_id in range(12_000)]
    packed = pack_sequences(
        make_numbered_documents(spark, texts).coalesce(1),
        sequence_length=300,
        tokens_per_pack=100_000,
    )
    rows = write_sequences(packed, str(tmp_path)).orderBy("sequence").collect()
    assert [row.sequence for row in rows] == list(range(len(rows)))
    assert sorted(
        document[:2] for document in unpack_documents(rows, tokenizer)
    ) == list(enumerate(texts))

    (batch,) = (
        pq.read_table(tmp_path / "packed_sequences.parquet")
        .combine_chunks()
        .to_batches()
    )
    matrices = as_matrices(batch)
    lengths = [length for row in rows for length in np.diff(row.cu_seqlens)]
    assert (
        matrices.input_ids.shape == (len(rows), 300) and matrices.is_token.mean() > 0.99
    )
    assert np.diff(matrices.cu_seqlens).tolist() == lengths
    assert np.array_equal(
        matrices.position_ids[matrices.is_token],
        np.concatenate([*map(np.arange, lengths)]),
    )
    assert set(matrices.input_ids[~matrices.is_token]) == {tokenizer.end_of_text}


def test_large_vocabulary_uses_uint32_token_ids(spark, tmp_path):
    # Synthetic vocabulary of single-byte tokens with high IDs.
    path = tmp_path / "bytes.tiktoken"
    path.write_text(
        "".join(
            f"{base64.b64encode(bytes([byte])).decode()} {70_000 + byte}\n"
            for byte in range(256)
        )
    )
    (row,) = pack_sequences(
        make_numbered_documents(spark, ["ab"]), os.fspath(path), sequence_length=4
    ).collect()
    assert (row.id_bytes, row.n_tokens) == (4, 3)
    assert np.frombuffer(row.input_ids, "<u4").tolist() == [
        70_097,
        70_098,
        70_256,
        70_256,
    ]

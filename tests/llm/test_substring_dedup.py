import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from linkloom.llm.arrays import utf8_bytes
from linkloom.llm.substring_dedup import (
    GEAR_TABLE,
    MAX_CHUNK_WORDS,
    find_chunk_boundaries,
    gear_hashes,
    remove_repeated_passages,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    make_numbered_documents,
    generate_text,
    split_words,
    with_conflicting_columns,
)


def chunks(*texts):
    data = utf8_bytes(pa.array(texts, pa.string()))
    boundaries = find_chunk_boundaries(data, MAX_CHUNK_WORDS)[0].to_arrow().to_pylist()
    return [
        [data.values[start:end].tobytes().decode() for start, end in zip(row, row[1:])]
        for row in boundaries
    ]


def deduplicate_passages(spark, texts):
    return (
        remove_repeated_passages(make_numbered_documents(spark, texts).repartition(3))
        .orderBy("doc_id")
        .collect()
    )


@given(st.binary(max_size=80))
def test_gear_hashes_match_recurrence(data):
    expected = [0]
    for byte in data:
        expected.append(((expected[-1] << 1) + int(GEAR_TABLE[byte])) % 2**16)
    assert gear_hashes(np.frombuffer(data, np.uint8)).tolist() == expected[1:]


@settings(deadline=None)
@given(st.lists(st.text("abé  \n", max_size=200), min_size=1, max_size=4))
def test_chunking_is_lossless_size_bounded_and_independent_of_other_rows(texts):
    for text, text_chunks in zip(texts, chunks(*texts), strict=True):
        assert "".join(text_chunks) == text
        assert all(len(split_words(chunk)) <= MAX_CHUNK_WORDS for chunk in text_chunks)
        assert [text_chunks] == chunks(text)


def test_insertion_changes_only_nearby_chunks():
    head = generate_text("head", 500)
    tail = generate_text("tail", 500)
    before, after = chunks(f"{head} {tail}", f"x {head} three more words {tail}")
    assert len(before) > 150
    assert len(set(before) - set(after)) <= 8


def test_removes_duplicate_passages_over_fifty_words_and_keeps_first_occurrence(spark):
    rng = random.Random(1)
    # Single-letter words are the worst case because the rolling hash window spans the most words.
    passages = [
        (
            " ".join(rng.choices("abcdefghijklmnop", k=51))
            if n % 2
            else generate_text(n, 51)
        )
        for n in range(150)
    ]
    texts = [
        f"{generate_text(('head', n), n % 23)}\n{passages[n % 150]} {generate_text(('tail', n), n % 17)}"
        for n in range(300)
    ]
    results = deduplicate_passages(spark, texts)
    for first, text in zip(results[:150], texts):
        assert (first.text, first.removed_bytes) == (
            text,
            0,
        ) and first.repeated_bytes > 0
    for duplicate, text, passage in zip(
        results[150:], texts[150:], passages, strict=True
    ):
        (span,) = duplicate.removed_spans
        assert text[span.start : span.end].strip() in passage
        assert duplicate.text == text[: span.start] + text[span.end :]
        assert (
            duplicate.removed_bytes == duplicate.repeated_bytes == span.end - span.start
        )


def test_preserves_short_duplicates_and_reordered_chunks(spark):
    line = generate_text("line", 23)
    original = generate_text("original", 300)
    texts = [
        f"{generate_text(n, 40)} {line} {generate_text(-n, 40)}" for n in range(1, 30)
    ]
    texts += [original, "".join(reversed(chunks(original)[0]))]
    assert [
        (row.text, row.repeated_bytes) for row in deduplicate_passages(spark, texts)
    ] == [(text, 0) for text in texts]


def test_empties_exact_duplicates_and_deduplicates_within_document(spark):
    texts = [generate_text(n, 30 + 40 * n, "bb") for n in range(20)]
    passage = generate_text("refrain", 60)
    *results, repetitive_doc = deduplicate_passages(
        spark, [*texts, *texts, *texts, " ".join([passage] * 10)]
    )
    assert [row.text for row in results] == texts + [""] * 40
    assert repetitive_doc.text.startswith(passage) and len(
        repetitive_doc.text
    ) < 1.5 * len(passage)


def test_handles_edge_case_rows(spark):
    results = remove_repeated_passages(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    ).collect()
    emptied_rows = [EDGE_CASE_ROWS[3], EDGE_CASE_ROWS[5]]
    expected = [
        (row[0], "" if row in emptied_rows else row[1]) for row in EDGE_CASE_ROWS
    ]
    assert sorted(((row.doc_id, row.text) for row in results), key=repr) == sorted(
        expected, key=repr
    )
    assert remove_repeated_passages(documents(spark, [])).collect() == []

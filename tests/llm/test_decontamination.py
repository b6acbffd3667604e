import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import xxhash64

from linkloom.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_benchmark_items,
    flag_contaminated,
    match_fingerprints,
)
from linkloom.operators.frames import create_local_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    make_numbered_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def benchmark(spark, items):
    return create_local_df(spark, items, "item_id long, text string")


def brute_force_best_matches(texts, items, word_hashes, config):
    """Yield the best match for each (text, item) pair by scanning every window, without indexing or pruning."""

    def simhash(words):
        return sum(
            (2 * sum(word_hashes[word] >> bit & 1 for word in words) > len(words))
            << bit
            for bit in range(64)
        )

    def count_ngrams(words):
        return Counter(zip(*(words[start:] for start in range(config.shingle_words))))

    def sum_idf(shingles):
        return sum(
            n * math.ceil(1000 * math.log1p(len(items) / item_freq.get(key, 1)))
            for key, n in shingles.items()
        )

    item_freq = Counter(shingle for item in items for shingle in count_ngrams(item))
    for doc_id, text in enumerate(texts):
        words = text + [None] * (max(map(len, items)) - len(text))
        for item_id, item in enumerate(items):
            matches = []
            for start in range(len(words) - len(item) + 1):
                window = words[start : start + len(item)]
                similarity = sum_idf(
                    count_ngrams(window) & count_ngrams(item)
                ) / sum_idf(count_ngrams(window) | count_ngrams(item))
                if similarity >= config.threshold:
                    matches.append(
                        (
                            -similarity,
                            start,
                            (simhash(window) ^ simhash(item)).bit_count(),
                        )
                    )
            if within_radius := [
                match for match in matches if match[2] <= config.radius
            ]:
                similarity, start, distance = min(within_radius)
                yield doc_id, item_id, start, len(item), distance, -similarity


@pytest.mark.parametrize(
    "matching",
    [MatchConfig(), MatchConfig(shingle_words=2, threshold=0.3, radius=7, blocks=8)],
)
def test_find_benchmark_items_matches_brute_force(spark, matching):
    rng = random.Random(2)
    vocabulary = [f"W{i}" for i in range(40)]
    template = rng.choices(vocabulary, k=5)
    items = [
        template + rng.choices(vocabulary, k=size) for size in (0, 4, 9, 9, 20, 45)
    ] + [["W1", "W2"] * 6]
    texts = []
    for _ in range(60):
        words = rng.choices(vocabulary, k=rng.choice([0, 3, 70]))
        for item in rng.sample(items, rng.randint(0, 3)):
            edit_rate = rng.choice([0, 0.05, 0.15])
            words += [
                rng.choice(vocabulary) if rng.random() < edit_rate else word
                for word in item
            ]
            words += rng.choices(vocabulary, k=rng.choice([0, 1, 30]))
        texts.append(words)
    texts += [item[:-2] for item in items]

    vocabulary_df = create_local_df(spark, zip([*vocabulary, None]), "word string")
    hashes = dict(vocabulary_df.select("word", xxhash64("word")).collect())
    docs = make_numbered_documents(spark, map(" ".join, texts))
    items_df = benchmark(spark, enumerate(map(" ".join, items)))
    expected = sorted(brute_force_best_matches(texts, items, hashes, matching))
    assert len(expected) > 60 and (65, 5, 0) in [match[:3] for match in expected]
    assert (
        collect_sorted_rows(find_benchmark_items(docs, items_df, matching).drop("key"))
        == expected
    )


def test_block_index_finds_exactly_the_fingerprints_within_hamming_radius(spark):
    rng, config = random.Random(4), MatchConfig()
    bit_flips = [rng.sample(range(64), rng.randint(11, 15)) for _ in range(2000)] + [
        range(13),
        range(51, 64),
    ]
    signed_masks = [
        (sum(1 << bit for bit in bits) + 2**63) % 2**64 - 2**63 for bits in bit_flips
    ]
    windows = create_local_df(
        spark,
        [(n, 9, -99 ^ mask) for n, mask in enumerate(signed_masks)],
        "n int, n_words int, fingerprint long",
    )
    items = create_local_df(
        spark, [(1, 9, -99), (2, 8, -99)], "item long, n_words int, fingerprint long"
    )
    actual = match_fingerprints(windows, items, config).select("n", "item", "distance")
    assert collect_sorted_rows(actual) == [
        (n, 1, len(bits))
        for n, bits in enumerate(bit_flips)
        if len(bits) <= config.radius
    ]


def test_flags_reformatted_edited_and_long_items_but_not_fragments(spark):
    item = "Straße " + generate_text("item", 39)
    long_item = generate_text("long item", 6000)
    snippets = [
        item,
        re.sub(" ", ",\n", item.upper()),
        replace_words(item, 10, 30),
        long_item,
        " ".join(item.split()[:15]),
        "",
    ]
    docs = make_numbered_documents(
        spark,
        [
            f"{generate_text(n, 200)} ({snippet}) {generate_text(-n - 1, 200)}"
            for n, snippet in enumerate(snippets)
        ],
    )
    flags = flag_contaminated(docs, benchmark(spark, [(7, item), (8, long_item)]))
    expected_matches = [
        (0, True, 7, 200),
        (1, True, 7, 200),
        (2, True, 7, 200),
        (3, True, 8, 200),
    ]
    assert collect_sorted_rows(
        flags.select("doc_id", "contaminated", "item_id", "first_word")
    ) == [
        *expected_matches,
        (4, False, None, None),
        (5, False, None, None),
    ]


def test_handles_edge_case_rows(spark):
    leaked_text = generate_text("one", 20)
    items = benchmark(
        spark,
        [
            (1, leaked_text),
            (1, leaked_text),
            (None, generate_text("unnamed", 20)),
            (2, None),
            (3, ""),
            (4, "kalo"),
        ],
    )
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    clean_docs = drop_contaminated(docs, with_conflicting_columns(items))
    assert clean_docs.schema == docs.schema
    assert Counter(row[:5] for row in clean_docs.collect()) == Counter(
        [EDGE_CASE_ROWS[2], *EDGE_CASE_ROWS[5:]]
    )


def test_empty_benchmark_flags_nothing(spark):
    flags = flag_contaminated(documents(spark, EDGE_CASE_ROWS), benchmark(spark, []))
    assert [row.contaminated for row in flags.collect()] == [False] * len(
        EDGE_CASE_ROWS
    )

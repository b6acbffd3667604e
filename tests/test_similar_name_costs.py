"""Text/name pairs that share an LSH band but have low similarity are filtered out before the shuffle."""

from __future__ import annotations

from hashlib import sha256

from linkloom.operators import similarity
from linkloom.operators.frames import create_local_df
from tests.costs import measure_shuffle_rows
from tests.support import collect_sorted_rows

TEXTS, NAMES, BANDS = 1000, 60, 22


def test_trigram_matching_shuffles_mostly_signatures(spark):
    spellings = [
        f"University of {sha256(str(n).encode()).hexdigest()[:7]}"
        for n in range(TEXTS + NAMES)
    ]
    long_name = "".join(sha256(str(n).encode()).hexdigest() for n in range(8))
    texts = [*spellings[:TEXTS], long_name[:-40]]
    names = [*spellings[TEXTS - 1 :], long_name]
    input_dfs = (
        create_local_df(spark, zip(texts), "mention_text string"),
        create_local_df(
            spark, zip(names, names), "entity_id string, entity_name string"
        ),
    )
    actual, shuffle_rows = measure_shuffle_rows(
        spark,
        lambda: collect_sorted_rows(
            similarity.find_trigram_matches(*input_dfs, bands=BANDS)
        ),
    )

    trigrams = {
        text: {text.lower()[n : n + 3] for n in range(len(text) - 2)}
        for text in texts + names
    }
    scored_pairs = (
        (a, b, len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        for a in texts
        for b in names
    )
    assert actual == sorted(pair for pair in scored_pairs if pair[2] >= 0.7)
    assert shuffle_rows < 1.5 * BANDS * (TEXTS + NAMES)

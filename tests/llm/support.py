"""Small synthetic test corpora. All words are generated from random syllables."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from fractions import Fraction
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from linkloom.llm.tokenizer import Tokenizer
from linkloom.operators.frames import create_local_df

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka lo mi tu ne ra si vo pe du".split(),
    "bb": "sch ung ei ber öt zwa ich ge lo mi".split(),
    "cc": "ño que illa ez ár os ción ba ra si".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "key row size score rule host shard slot words digest node first order copies label _key_hash".split()


def words(seed: object, count: int, language: str = "aa") -> list[str]:
    """Generate seeded random words. Different seeds overlap only by chance."""
    rng = random.Random(f"{seed} {language}")
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(count)
    ]


def generate_text(seed: object, count: int, language: str = "aa") -> str:
    return " ".join(words(seed, count, language))


def replace_words(text: str, *positions: int, tag: object = "x") -> str:
    """Replace the words at `positions` with out-of-vocabulary words unique to the tag and position."""
    return " ".join(
        f"{tag}q{i}" if i in positions else word
        for i, word in enumerate(text.split(" "))
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame, padding missing trailing fields with nulls."""
    return create_local_df(
        spark, [(*row, *[None] * (5 - len(row))) for row in rows], SCHEMA
    )


def make_numbered_documents(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return documents(spark, enumerate(texts))


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns(
        {name: lit("mine") for name in [*CONFLICTING_COLUMN_NAMES, "a.b"]}
    )


# Covers nulls in every column, blank and very long texts, duplicate rows and IDs, and boundary ID values.
EDGE_CASE_ROWS = [
    (1, generate_text("one", 80), "aa", "web", 1),
    (1, generate_text("one", 80), "aa", "web", 1),
    (1, generate_text("other", 70, "bb"), "bb", "web", None),
    (2, generate_text("one", 80), None, None, -5),
    (None, generate_text("unnamed", 60), "aa", "news", 0),
    (None, generate_text("other", 70, "bb"), "bb", None, 0),
    (None, None, None, None, None),
    (3, None, "aa", "web", 0),
    (4, "", "aa", "", 0),
    (5, " \t\n ", "bb", "news", 4),
    (6, "12 + 34", "cc", "news", 7),
    (7, "𝒳 e\u0301\u00a0日本語 \x00 😀", "cc", "web", 12),
    (-(2**63), generate_text("long", 60_000), "aa", "books", None),
    (2**63 - 1, "kalo", "aa", "books", 4),
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text: str | None, length: int) -> set[tuple[str, ...]]:
    tokens = split_words(text and text.encode().lower().decode())
    return {
        tuple(tokens[start : start + length])
        for start in range(max(len(tokens) - length + 1, bool(tokens)))
    }


def brute_force_similar_pairs(
    texts: Sequence[str | None], length: int, threshold: str
) -> set[tuple[int, int]]:
    """Compare all pairs of texts and return the index pairs with Jaccard similarity of at least `threshold`."""
    sets = [shingles(text, length) for text in texts]
    return {
        (left, right)
        for left, right in combinations(range(len(texts)), 2)
        if sets[left]
        and Fraction(len(sets[left] & sets[right]), len(sets[left] | sets[right]))
        >= Fraction(threshold)
    }


def label_connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels


def make_near_duplicate_texts() -> list[str | None]:
    """Generate duplicates, chains and near misses of varying similarity, plus unrelated texts sharing a passage."""
    rng = random.Random(7)
    texts = [None, "", "  ", "Kalo mitu", "KALO\tmitu", "kalo", "É a", "é a"]
    for cluster_id in range(12):
        base = generate_text(f"family {cluster_id}", rng.choice([12, 40, 120, 300]))
        num_words = len(base.split())
        texts += [base] * rng.randint(0, 2)
        for variant in range(8):
            positions = rng.sample(
                range(num_words), rng.randint(1, 1 + num_words // 50)
            )
            texts.append(
                replace_words(base, *positions, tag=f"{cluster_id}m{variant % 6}")
            )
        texts += [
            " ".join(base.split()[: num_words - dropped])
            for dropped in (1, num_words // 10, num_words // 5)
        ]
    chain_words = words("chain", 400)
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 4)]
    texts += [
        f"{generate_text('passage', 40)} {generate_text(n, n)}" for n in range(1, 40)
    ]
    rng.shuffle(texts)
    return texts


def unpack_documents(
    sequences: Iterable[Row], tokenizer: Tokenizer
) -> Iterator[tuple[int | None, str, int]]:
    """Decode packed sequences and yield (doc_id, text, segment count) for each document."""
    segments_by_doc = defaultdict(list)
    for row in sequences:
        token_ids = np.frombuffer(row.input_ids, f"<u{row.id_bytes}")
        for i, (start, end) in enumerate(zip(row.cu_seqlens, row.cu_seqlens[1:])):
            segments_by_doc[row.shard, row.doc_numbers[i], row.doc_ids[i]].append(
                (row.doc_offsets[i], token_ids[start:end].tolist())
            )
    for (*_, doc_id), segments in segments_by_doc.items():
        *token_ids, last_token = (
            token for _, segment in sorted(segments) for token in segment
        )
        assert last_token == tokenizer.end_of_text
        yield doc_id, tokenizer.encoding.decode(token_ids), len(segments)


def get_physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()

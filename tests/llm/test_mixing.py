import random
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkloom.errors import InputError
from linkloom.llm.mixing import (
    apply_mix,
    allocate_capped_shares,
    mix_sources,
    plan_sources,
    sainte_lague,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    split_words,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

WEIGHTS = {"web": 1, "news": 2, "books": 4, None: 1}


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(6)
    sources = rng.choices(
        ["web", "news", "books", "spam", None], [12, 7, 1, 1, 4], k=3000
    )
    return documents(
        spark,
        [
            (n, "w " * rng.randint(0, 400), None, source)
            for n, source in enumerate(sources)
        ],
    )


@pytest.fixture(scope="module")
def mix(docs):
    return mix_sources(docs, WEIGHTS, shards=5)


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 30), st.integers(0, 40)), min_size=1, max_size=7),
    st.integers(0, 120),
)
def test_sainte_lague_matches_sequential_allocation(parties, total_seats):
    votes, caps = zip(*parties, strict=True)
    seats = [0] * len(parties)
    for _ in range(total_seats):
        if eligible_parties := [
            party
            for party, vote in enumerate(votes)
            if vote and seats[party] < caps[party]
        ]:
            seats[
                max(
                    eligible_parties,
                    key=lambda party: Fraction(votes[party], 2 * seats[party] + 1),
                )
            ] += 1
    assert sainte_lague(votes, total_seats, caps) == seats


def test_excess_is_redistributed_until_no_source_exceeds_its_cap():
    assert allocate_capped_shares(
        Fraction(120), [Fraction(weight) for weight in (3, 1, 2, 0)], [10, 1000, 60, 9]
    ) == [10, 50, 60, 0]


def test_shards_get_whole_blocks_in_target_proportions():
    plans = plan_sources(
        {"a": 4000, "b": 4000, "c": 2000},
        {"a": 53, "b": 24, "c": 23},
        1,
        2,
        10,
        block_tokens=100,
    )
    assert [sum(plan.quotas) for plan in plans] == [53, 24, 23]
    assert [plan.quotas[0] for plan in plans] == [6, 2, 2]
    assert {
        sum(shard) for shard in zip(*(plan.quotas for plan in plans), strict=True)
    } == {10}
    with pytest.raises(InputError):
        plan_sources({"a": 1}, {"a": -1}, 1, 2, 1)


def test_sources_meet_targets_and_are_upsampled_only_when_exhausted(mix):
    rows = mix.collect()
    total_size = sum(row.size for row in rows)
    books_size = sum(row.size for row in rows if row.source == "books")
    share = (total_size - 2 * books_size) / 4
    for source, target in {
        "web": share,
        "news": 2 * share,
        "books": 2 * books_size,
        "spam": 0,
        None: share,
    }.items():
        source_rows = [row for row in rows if row.source == source]
        assert {(row.target, row.source_size) for row in source_rows} == {
            (target, sum(row.size for row in source_rows))
        }
        assert sum(row.taken for row in source_rows) == pytest.approx(target, rel=0.002)
        epochs = [Fraction(row.taken, row.size) for row in source_rows if row.size]
        assert max(epochs) <= min(min(epochs) + 1, 2)
        assert sum(epoch.denominator > 1 for epoch in epochs) <= 2
        for shard in range(5):
            sampled_size = sum(
                span.end - span.start
                for row in source_rows
                for span in row.pieces
                if span.shard == shard
            )
            assert sampled_size == pytest.approx(target / 5, rel=0.02)


def test_sampling_depends_on_seed_but_not_partitioning(docs, mix):
    def collect_sampled_sizes(plan):
        return collect_sorted_rows(plan.select("doc_id", "taken"))

    assert collect_sampled_sizes(
        mix_sources(docs.repartition(7), WEIGHTS, shards=5)
    ) == collect_sampled_sizes(mix)
    assert collect_sampled_sizes(
        mix_sources(docs, WEIGHTS, shards=5, seed=1)
    ) != collect_sampled_sizes(mix)


def test_apply_mix_replicates_and_drops_whole_rows(docs, mix):
    expected_counts = Counter(
        {
            row.doc_id: int(row.taken / row.size + 0.5)
            for row in mix.collect()
            if row.size
        }
    )
    mixed = apply_mix(docs, mix).collect()
    assert Counter(row.doc_id for row in mixed) == +expected_counts
    assert set(mixed) <= set(docs.collect())


def test_handles_edge_case_rows(spark):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    mix = mix_sources(
        docs, lambda sources: dict.fromkeys(sources, 1), scale=5, shards=1
    )
    sizes = [(row[0], len(split_words(row[1]))) for row in EDGE_CASE_ROWS]
    assert Counter(
        collect_sorted_rows(mix.select("doc_id", "size", "taken"))
    ) == Counter((*row, 2 * row[1]) for row in sizes)
    mixed = apply_mix(docs, mix)
    assert mixed.schema == docs.schema
    assert Counter(row[:5] for row in mixed.collect()) == Counter(
        [row for row in EDGE_CASE_ROWS if split_words(row[1])] * 2
    )

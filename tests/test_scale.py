"""Scalability tests for query plans: hot keys are split across partitions and large-table shuffles are minimized."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from linkloom import REFINED_RULES, Dataset, Linker
from linkloom.operators import cooccurrence, skew
from linkloom.operators.skew import hot_keys, salted_join, skew_join, skew_left_join
from linkloom.plans import knowledge_base, preparation, scoring
from linkloom.sources.filesystem import matching
from linkloom.sources.scratch import get_checkpoint_dir
from tests.support import assert_same_rows, settings

N_ROWS = 90_000
NO_BROADCAST = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
}
# Adaptive query execution (AQE) thresholds, scaled down to match the test data.
LOW_SKEW_THRESHOLDS = NO_BROADCAST | {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows share one hot key."""
    return spark.range(N_ROWS, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 'hot', string(id % 5000)) AS key"
    )


def max_partition_fraction(rows):
    partition_sizes = (
        rows.select(spark_partition_id().alias("task"), "id")
        .toPandas()
        .task.value_counts()
    )
    return partition_sizes.max() / partition_sizes.sum()


def capture_plan(rows, capsys):
    rows.explain()
    return capsys.readouterr().out


def test_skew_join_splits_hot_key_when_right_side_is_grouped_by_join_key(spark, skewed):
    totals_df = skewed.groupBy("key").count().where("count > 1")
    with settings(spark, LOW_SKEW_THRESHOLDS):
        assert max_partition_fraction(skewed.join(totals_df, "key")) > 1 / 3
        assert max_partition_fraction(skew_join(skewed, totals_df, "key")) < 1 / 10


def test_skew_left_join_splits_hot_key_on_right_side(spark, skewed):
    keys_df = spark.sql("VALUES ('hot'), ('1'), ('1'), ('absent'), (NULL) AS keys(key)")
    with settings(spark, LOW_SKEW_THRESHOLDS):
        joined_df = skew_left_join(keys_df, skewed, "key")
        assert max_partition_fraction(joined_df) < 1 / 3
        assert_same_rows(joined_df, keys_df.join(skewed, "key", "left"))


def test_salting_balances_fan_out_join(spark, skewed):
    lookup_df = spark.range(40).selectExpr(
        "if(id < 5, 'hot', string(id)) AS key", "id AS meaning"
    )
    with settings(
        spark, NO_BROADCAST | {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        joined_df = salted_join(
            skewed,
            lookup_df,
            "key",
            *hot_keys((skewed, lookup_df, "key"), rows_per_piece=500),
            "left",
        )
        assert (
            max_partition_fraction(skew_join(skewed, lookup_df, "key", "left")) > 2 / 3
        )
        assert max_partition_fraction(joined_df) < 1 / 10
        assert_same_rows(joined_df, skewed.join(lookup_df, "key", "left"))


def test_hot_key_count_is_capped(skewed, monkeypatch):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 1000)
    assert (
        sum(map(len, hot_keys(*[(skewed, skewed, "key")] * 2, rows_per_piece=1)))
        == 1000
    )


@pytest.fixture
def multiplying_joins(spark, monkeypatch):
    """Record the per-partition output row counts of each salted (potentially fan-out) join as a job builds it."""
    partition_sizes_by_join = []

    def salted_join_spy(*args):
        joined_df = salted_join(*args)
        partition_sizes_by_join.append(count_rows_per_partition(joined_df))
        return joined_df

    for module in (
        "operators.skew",
        "operators.candidates",
        "operators.refinement",
        "proposals",
    ):
        monkeypatch.setattr(f"linkloom.{module}.salted_join", salted_join_spy)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield partition_sizes_by_join


def count_rows_per_partition(rows):
    return [count for _, count in rows.groupBy(spark_partition_id()).count().collect()]


def assert_balanced_partitions(partition_sizes_by_join, expected_count):
    partition_sizes = max(partition_sizes_by_join, key=sum)
    assert (
        sum(partition_sizes) == expected_count
        and max(partition_sizes) <= expected_count / 4
    )


def test_cooccurrence_partitions_are_balanced_for_long_documents(
    spark, multiplying_joins
):
    occurrences_df = spark.range(3000).selectExpr(
        "string(id % 2) AS doc_id", "string(id DIV 2) AS entity_id"
    )
    assert cooccurrence.entity_cooccurrence(occurrences_df).count() == 1500 * 1499 // 2
    assert_balanced_partitions(multiplying_joins, 1500 * 1500)


@pytest.mark.parametrize("n_values", [1, 100])
def test_entity_type_partitions_are_balanced_when_id_repeats_in_all_join_inputs(
    spark, inputs, n_values
):
    features = [
        ("e", feature, str(n % n_values))
        for feature in ("type", "type_formatted")
        for n in range(100)
    ]
    types_df = preparation.build_entity_types(
        spark, inputs(entity=[("e", "Pell")] * 100, entity_feature=features)
    )
    assert_balanced_partitions([count_rows_per_partition(types_df)], 1_000_000)


@pytest.mark.parametrize("job", [knowledge_base.entity_link_rank])
def test_iterative_jobs_keep_only_final_checkpoint(spark, tangled_dir, job):
    existing_paths = set(matching(spark, f"{get_checkpoint_dir(spark)}/*/work-*"))
    result_df = job(spark, tangled_dir)
    assert (
        len(
            set(matching(spark, f"{get_checkpoint_dir(spark)}/*/work-*"))
            - existing_paths
        )
        == 1
        and result_df.count() > 0
    )


def test_mention_preparation_scans_text_column_once(spark, medium_dir, capsys):
    dataset = Dataset(spark, medium_dir)
    with settings(spark, NO_BROADCAST | {"spark.sql.adaptive.enabled": "false"}):
        plan = capture_plan(
            dataset.replace(mention=dataset["mention"]).marked_mentions, capsys
        )
    assert len(re.findall(r"FileScan parquet \[[^]]*word4", plan)) == 1


def refined_marginals(spark, data_dir):
    return Linker(Dataset(spark, data_dir), REFINED_RULES).marginals()


@pytest.mark.parametrize(
    "job",
    [
        refined_marginals,
        scoring.compare_runs,
    ],
)
def test_plans_have_no_cross_joins_or_python_udfs(spark, tangled_dir, capsys, job):
    assert not re.search(
        "Cartesian|NestedLoop|Python|InArrow|InPandas",
        capture_plan(job(spark, tangled_dir), capsys),
    )

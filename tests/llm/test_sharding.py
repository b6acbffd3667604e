import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr

from linkloom.llm.sharding import assign_shards, write_shards
from tests.llm.support import EDGE_CASE_ROWS, documents, with_conflicting_columns


def group_by_shard(assignment):
    shards = defaultdict(list)
    for row in assignment.collect():
        shards[row.shard].append(row)
    for rows in shards.values():
        assert sorted(row.slot for row in rows) == list(range(len(rows)))
    return shards


def test_shards_match_leaves_of_reference_kd_tree(spark):
    rng = random.Random(8)
    xs = rng.sample(range(1000), 300)
    ys = rng.sample(range(1000), 300)
    points = [
        (doc_id, (x, y * y), rng.randint(1, 60))
        for doc_id, (x, y) in enumerate(zip(xs, ys, strict=True))
    ]

    def axis_range(rows, axis):
        return max(row[1][axis] for row in rows) - min(row[1][axis] for row in rows)

    def build_leaves(rows, n_leaves):
        if n_leaves == 1:
            return [{row[0] for row in rows}]
        axis = max(
            (0, 1), key=lambda axis: axis_range(rows, axis) / axis_range(points, axis)
        )
        rows, target_bytes = (
            sorted(rows, key=lambda row: row[1][axis]),
            sum(row[2] + 4 for row in rows) * (n_leaves // 2) / n_leaves,
        )
        split_index = min(
            range(len(rows), -1, -1),
            key=lambda i: abs(sum(row[2] + 4 for row in rows[:i]) - target_bytes),
        )
        return build_leaves(rows[:split_index], n_leaves // 2) + build_leaves(
            rows[split_index:], n_leaves - n_leaves // 2
        )

    docs = documents(
        spark,
        [
            (doc_id, f"{doc_id:03}" + "x" * size, None, str(x), y)
            for doc_id, (x, y), size in points
        ],
    )
    shards = group_by_shard(
        assign_shards(docs, [col("source").cast("int"), "n_chars"], shards=7)
    )
    assert [
        {row.doc_id for row in shards[shard]} for shard in range(7)
    ] == build_leaves(points, 7)


def test_shards_meet_target_size_despite_source_skew_and_many_duplicates(spark):
    rng = random.Random(9)
    rows = [
        (
            n,
            f"{n // 2} " * (1 + n // 2 % 40),
            "aa",
            rng.choice(["hot", "hot", f"s{n % 9}"]),
        )
        for n in range(4000)
    ]
    docs = documents(spark, rows + [(-1, "the same row " * 8, "aa", "hot")] * 2000)
    total_bytes = sum(len(row.text) + 1 for row in docs.collect())
    shards = group_by_shard(
        assign_shards(docs, ["source", "lang"], target_bytes=int(total_bytes / 10.5))
    )
    assert [
        sum(row.size for row in shards[shard]) for shard in range(11)
    ] == pytest.approx([total_bytes / 11] * 11, rel=0.02)
    text_shard_pairs = {
        (row.doc_id // 2, shard)
        for shard, shard_rows in shards.items()
        for row in shard_rows
        if row.doc_id >= 0
    }
    assert len(text_shard_pairs) == 2000


def test_edge_case_rows_are_assigned_and_written_exactly_once(spark, tmp_path):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    edge_case_keys = [
        expr("double(if(n_chars > 1, 'NaN', '-inf'))"),
        expr("date_add(date'2020-01-01', int(n_chars))"),
    ]
    assignment = assign_shards(
        docs, ["lang", "doc_id", "n_chars", *edge_case_keys], shards=4
    )
    actual = Counter(
        (row.doc_id, row.size, row.text_crc32)
        for rows in group_by_shard(assignment).values()
        for row in rows
    )
    encoded = [(row[0], (row[1] or "").encode()) for row in EDGE_CASE_ROWS]
    assert actual == Counter(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded
    )

    assert Counter(
        row[:5] for row in write_shards(docs, assignment, str(tmp_path)).collect()
    ) == Counter(EDGE_CASE_ROWS)
    for file in tmp_path.glob("shards.parquet/shard=*/*.parquet"):
        slots = pq.ParquetFile(file).read()["slot"].to_pylist()
        assert slots == list(range(len(slots)))

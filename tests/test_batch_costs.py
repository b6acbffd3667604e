"""Test that reading an UpsertTable shuffles only requested or potentially updated rows."""

from __future__ import annotations

from linkloom.sources.batches import UpsertTable
from linkloom.sources.store import TableStore
from tests.costs import measure_shuffle_rows
from tests.support import collect_sorted_rows

N_ROWS = 20_000


def test_rows_unaffected_by_upserts_are_not_shuffled(spark, tmp_path):
    table = UpsertTable(
        TableStore(spark, tmp_path),
        "table",
        "a string, b long, version int",
        ["a", "b"],
    )
    table.write(
        spark.range(N_ROWS).selectExpr(
            "string(id DIV 100) AS a", "id AS b", "0 AS version"
        ),
        0,
    )
    updates = table.write(
        spark.sql("VALUES ('0', 1L, 1), ('99', 9900L, 1) AS changes(a, b, version)"), 1
    )
    expected = sorted((str(n // 100), n, int(n in (1, 9900))) for n in range(N_ROWS))

    rows, n_shuffled = measure_shuffle_rows(
        spark, lambda: collect_sorted_rows(table.read())
    )
    assert rows == expected and n_shuffled < N_ROWS / 10
    rows, n_shuffled = measure_shuffle_rows(
        spark, lambda: collect_sorted_rows(table.read(keys=updates))
    )
    assert (
        rows == [row for row in expected if row[0] in ("0", "99")]
        and n_shuffled < N_ROWS / 10
    )

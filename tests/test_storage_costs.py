"""Parquet tables written by jobs use Zstandard compression."""

from __future__ import annotations

from urllib.parse import urlparse

import pyarrow.parquet as pq

from linkloom.sources.batches import AppendTable
from linkloom.sources.scratch import materialize
from linkloom.sources.store import TableStore


def test_materialized_stored_and_batch_tables_use_zstd(spark, tmp_path):
    df = spark.range(100).selectExpr("concat('M', id) AS mention_id")
    store = TableStore(spark, tmp_path)
    written_dfs = (
        materialize(df),
        store.save("ids", df),
        AppendTable(store, "batches", df.schema).write(df, 0),
    )
    for written_df in written_dfs:
        footers = (
            pq.read_metadata(urlparse(uri).path) for uri in written_df.inputFiles()
        )
        assert {footer.row_group(0).column(0).compression for footer in footers} == {
            "ZSTD"
        }

"""Mention preparation shuffles little more than the mention ID hashes."""

from __future__ import annotations

from linkloom.operators import prepare
from tests.costs import measure_shuffle_rows

N_MENTIONS = 20_000


def test_plain_rows_are_not_shuffled(spark):
    mention_df = spark.range(N_MENTIONS).selectExpr(
        "concat('M', greatest(id, 1)) AS mid1",
        "'S' AS sentid2",
        "'d' AS docid3",
        "'Pell' AS word4",
        "id AS doc_time",
    )
    asquery_df = spark.sql("SELECT 'M5' AS mid1, 'EL5' AS qid2")
    result_pdf, shuffle_rows = measure_shuffle_rows(
        spark, lambda: prepare.build_marked_mentions(mention_df, asquery_df).toPandas()
    )
    assert len(result_pdf) == N_MENTIONS and sorted(
        result_pdf[~result_pdf.is_plain].mention_id
    ) == ["M1", "M1", "M5#EL5"]
    assert shuffle_rows < 1.1 * N_MENTIONS
    result_pdf, shuffle_rows = measure_shuffle_rows(
        spark, lambda: prepare.build_queried_mentions(mention_df, asquery_df).toPandas()
    )
    assert list(result_pdf.mention_id) == ["M5#EL5"] and shuffle_rows < 100

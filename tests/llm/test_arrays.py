import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from linkloom.llm.arrays import shingle_sets, iter_slices, utf8_bytes
from linkloom.llm.running_totals import with_offsets
from tests.llm.support import shingles

TEXTS = st.lists(
    st.none() | st.text("abAé \t\n\x0b\x1c\u00a0", max_size=30), min_size=1, max_size=6
)


@settings(deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_shingle_hashing_preserves_set_and_intersection_sizes(texts, length):
    hashed = [
        set(row)
        for row in shingle_sets(pa.array(texts, pa.string()), length)
        .to_arrow()
        .to_pylist()
    ]
    expected = [shingles(text, length) for text in texts]
    assert [[len(a & b) for a in hashed] for b in hashed] == [
        [len(a & b) for a in expected] for b in expected
    ]


@settings(deadline=None)
@given(TEXTS, st.integers(1, 40))
def test_slices_cover_every_byte_exactly_once(texts, max_bytes):
    column = pa.array(texts, pa.string())
    chunks = [
        utf8_bytes(column[row_slice]) for row_slice in iter_slices(column, max_bytes)
    ]
    rows = [
        row.tobytes().decode()
        for chunk in chunks
        for row in np.split(chunk.values, chunk.offsets[1:-1])
    ]
    assert rows == [text or "" for text in texts]
    assert all(chunk.offsets[-2] < max_bytes for chunk in chunks)


def test_offsets_match_window_running_total(spark):
    df = spark.range(5000).selectExpr(
        "id", "least(id % 7, 2) AS team", "xxhash64(id) AS turn", "id % 5 AS amount"
    )
    expected_offset = expr(
        "sum(amount) OVER (PARTITION BY team ORDER BY turn) - amount"
    )
    result = with_offsets(df, "team", "turn", "amount", "offset").withColumn(
        "wanted", expected_offset
    )
    assert result.where("offset = wanted").count() == 5000

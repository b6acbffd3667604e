"""Apply user-defined Python extractors to a DataFrame, for features that built-in expressions cannot compute."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import islice
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Extractor = Callable[[dict[str, Any]], Iterable[Sequence[Any]]]

OUTPUT_BATCH_ROWS = 10_000

PHRASE_SCHEMA = "mention_id string, token_offset int, n_tokens int, phrase string"


def apply_extractor(
    rows: DataFrame, extractor: Extractor, schema: StructType | str
) -> DataFrame:
    """Flat-map `extractor` over the rows. It receives each row as a dict and yields zero or more tuples.

    The job fails if the extractor raises or yields a tuple that does not match `schema`. Input and output are
    transferred in bounded Arrow batches. Every input column is serialized, so select the required ones first.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return rows.mapInArrow(
        partial(_extract, extractor, to_arrow_schema(schema)), schema
    )


def word_phrases(mention: dict[str, Any]) -> Iterator[tuple[str, int, int, str]]:
    """Extract the word bigrams and trigrams of a mention's text as `PHRASE_SCHEMA` tuples."""
    words = (mention["mention_text"] or "").split()
    for length in (2, 3):
        for offset in range(len(words) - length + 1):
            yield mention["mention_id"], offset, length, " ".join(
                words[offset : offset + length]
            )


def _extract(
    extractor: Extractor, schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    outputs = (
        output
        for batch in batches
        for row in batch.to_pylist()
        for output in extractor(row)
    )
    while chunk := list(islice(outputs, OUTPUT_BATCH_ROWS)):
        for output in chunk:
            if not isinstance(output, (tuple, list)) or len(output) != len(schema):
                raise ValueError(
                    f"extractor output {output!r} does not fit the columns {schema.names}"
                )
        columns = [
            _build_validated_column(field, values)
            for field, values in zip(schema, zip(*chunk))
        ]
        yield pa.RecordBatch.from_arrays(columns, schema=schema)


def _build_validated_column(field: pa.Field, values: Sequence[Any]) -> pa.Array:
    try:
        column = pa.array(values, field.type)
    except (pa.ArrowException, OverflowError) as error:
        raise ValueError(
            f"extractor output does not fit the column '{field.name}': {error}"
        ) from error
    # Arrow silently truncates floats to integers and does not enforce non-nullable fields.
    truncated = pa.types.is_integer(field.type) and any(
        isinstance(value, float) for value in values
    )
    if truncated or (column.null_count and not field.nullable):
        raise ValueError(
            f"extractor output does not fit the column '{field.name}' of type {field.type}"
        )
    return column

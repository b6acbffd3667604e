"""Schema definitions for the linker's input tables."""

from __future__ import annotations

from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from linkloom.errors import InputError


def _string_fields(*names: str, nullable: bool = True) -> list[StructField]:
    return [StructField(name, StringType(), nullable) for name in names]


_LINE_NO = StructField("line_no", LongType(), False)

# The raw dumps have no constraints; only the evaluation files have non-nullable fields.
INPUT_SCHEMAS = {
    "mention": StructType(
        [
            *_string_fields("mid1", "sentid2", "docid3", "word4"),
            StructField("doc_time", TimestampType()),
        ]
    ),
    "mention_feature_type": StructType(_string_fields("mid1", "featurevalue2")),
    "asquery": StructType(_string_fields("mid1", "qid2", "word3")),
    "entity": StructType(_string_fields("eid1", "word2")),
    "entity_feature": StructType(
        _string_fields("eid1", "feature_name", "featurevalue2")
    ),
    "page_link": StructType(_string_fields("source_eid", "target_eid", "anchor")),
    "search_result": StructType(_string_fields("query1", "eid2", "rank3")),
    "word_list": StructType(_string_fields("list_name", "word1", "coarse_type")),
    "id_map": StructType(_string_fields("external_id", "entity_id", nullable=False)),
    "eval_query": StructType(
        _string_fields("query_id", "doc_id", "query_text", nullable=False)
    ),
    "answer_key": StructType([_LINE_NO, *_string_fields("line_text", nullable=False)]),
    "submission_line": StructType(
        [_LINE_NO, *_string_fields("run_name", "line_text", nullable=False)]
    ),
    "documents": StructType(
        [StructField("doc_id", LongType(), False), *_string_fields("text")]
    ),
}

# Optional precomputed tables that a knowledge base can supply; otherwise derived from its page links and names.
SIDE_SCHEMAS = {
    "anchors": StructType(
        [*_string_fields("entity_id", "anchor"), StructField("frequency", LongType())]
    ),
    "qualifiers": StructType(_string_fields("entity_id", "qualifier")),
    "qualified_entities": StructType(_string_fields("entity_id")),
}

ANSWER_SCHEMA = StructType(_string_fields("query_id", "answer", nullable=False))


def require_columns(
    table_name: str, expected_schema: StructType, actual_schema: StructType
) -> None:
    """Raise InputError if any expected column is missing from `actual_schema` or has the wrong type."""
    actual_types = {field.name: field.dataType for field in actual_schema}
    mismatched_fields = [
        field.simpleString()
        for field in expected_schema
        if actual_types.get(field.name) != field.dataType
    ]
    if mismatched_fields:
        raise InputError(
            f"table '{table_name}' lacks {', '.join(mismatched_fields)}; it has {actual_schema.simpleString()}"
        )

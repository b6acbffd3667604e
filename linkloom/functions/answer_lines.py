"""Parsing and validation of answer file lines.

Each line has a query id followed by whitespace-separated answer ids: one or more accepted ids in the answer key,
exactly one in a run file. Only the answer key may contain comments. Only ASCII whitespace is recognized.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract_all, when

# Query id format and comment marker.
QUERY_ID_PATTERN = r"\AEL[0-9]+"
COMMENT_PREFIX = "#"


def fields(line: Column) -> Column:
    """Split a well-formed line into its query id and answer ids."""
    return regexp_extract_all(line, lit(r"\S+"), 0)


def is_key_line(line: Column) -> Column:
    """Check whether a line has a query id followed by at least one answer."""
    return line.rlike(rf"{QUERY_ID_PATTERN}\s+\S")


def is_run_line(line: Column) -> Column:
    """Check whether a line has a query id followed by exactly one answer."""
    return line.rlike(rf"{QUERY_ID_PATTERN}\s+\S+\s*\z")


def malformed_reason(line: Column) -> Column:
    """Return the reason code of the first validation check that a malformed line fails."""
    return (
        when(~line.rlike(r"\S"), "blank")
        .when(~line.rlike(rf"{QUERY_ID_PATTERN}(?!\S)"), "bad_query_id")
        .when(~is_key_line(line), "no_answer")
        .otherwise("extra_answer")
    )

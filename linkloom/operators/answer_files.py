"""Parse the answer key and submitted runs from numbered lines."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, min_by, struct, when

from linkloom.errors import MalformedKeyError
from linkloom.functions import answer_lines
from linkloom.functions.identifiers import NIL_ANSWER
from linkloom.operators.skew import anti_join, first_per_group, skew_join


class AnswerKey:
    """The accepted answers for each query, parsed from (line_no, line_text) rows.

    A query may have several lines, whose ids are combined in file order. Ids such as 'NIL4' distinguish
    entities missing from the knowledge base; the answer 'NIL' matches any of them.
    """

    def __init__(self, lines: DataFrame):
        self._lines = lines
        self._is_well_formed = answer_lines.is_key_line(col("line_text"))

    @cached_property
    def well_formed(self) -> DataFrame:
        """Valid answer lines as (line_no, line_text)."""
        return self._lines.where(self._is_well_formed)

    @cached_property
    def ids(self) -> DataFrame:
        """One (line_no, answer_no, query_id, answer) row per raw id in the well-formed lines."""
        parsed = self.well_formed.withColumn(
            "fields", answer_lines.fields(col("line_text"))
        )
        ids = parsed.selectExpr(
            "line_no",
            "fields[0] AS query_id",
            "posexplode(fields) AS (answer_no, answer)",
        )
        return ids.where("answer_no > 0").select(
            "line_no", "answer_no", "query_id", "answer"
        )

    @cached_property
    def malformed(self) -> DataFrame:
        """Malformed lines as (line_no, line_text, reason), excluding comments."""
        line = col("line_text")
        rejected = self._lines.where(
            ~self._is_well_formed & ~line.startswith(answer_lines.COMMENT_PREFIX)
        )
        return rejected.withColumn("reason", answer_lines.malformed_reason(line))

    @cached_property
    def queries(self) -> DataFrame:
        """One row per `query_id` in the answer key.

        `canonical` is the query's first id. `accepts_nil` is true if any id starts with NIL, and `in_kb` if any
        does not. `is_nil`, which determines the query's scoring class, is true if any id contains NIL anywhere.
        """
        has_nil_prefix = col("answer").startswith(NIL_ANSWER)
        return self.ids.groupBy("query_id").agg(
            min_by("answer", struct("line_no", "answer_no")).alias("canonical"),
            bool_or(has_nil_prefix).alias("accepts_nil"),
            bool_or(~has_nil_prefix).alias("in_kb"),
            bool_or(col("answer").contains(NIL_ANSWER)).alias("is_nil"),
        )

    @cached_property
    def accepted(self) -> DataFrame:
        """The distinct (query_id, answer) pairs that count as correct."""
        answer = when(col("answer").startswith(NIL_ANSWER), NIL_ANSWER).otherwise(
            col("answer")
        )
        return self.ids.select("query_id", answer.alias("answer")).distinct()

    def mark_accepted(
        self,
        rows: DataFrame,
        answer_column: str = "answer",
        output_column: str = "correct",
    ) -> DataFrame:
        """Add a Boolean `output_column` indicating whether `answer_column` is accepted for the row's `query_id`."""
        accepted_pairs = self.accepted.selectExpr(
            "query_id", f"answer AS `{answer_column}`", f"true AS `{output_column}`"
        )
        joined = skew_join(rows, accepted_pairs, ["query_id", answer_column], "left")
        return joined.select(
            *rows.columns, col(output_column).isNotNull().alias(output_column)
        )

    def require_well_formed(self) -> None:
        """Raise `MalformedKeyError` for the first malformed line, if any."""
        if line := self.malformed.orderBy("line_no").first():
            raise MalformedKeyError(line.line_no, line.reason, line.line_text)


def parse_run_lines(lines: DataFrame) -> DataFrame:
    """Replace `line_text` with the parsed `query_id` and `answer`. Both are null for malformed lines."""
    line = col("line_text")
    parsed = lines.withColumn(
        "line_text", when(answer_lines.is_run_line(line), answer_lines.fields(line))
    )
    return parsed.withColumns({"query_id": line[0], "answer": line[1]}).drop(
        "line_text"
    )


def malformed_run_lines(lines: DataFrame) -> DataFrame:
    """Return (line_no, run_name, line_text, reason) for submitted lines that fail format validation."""
    line = col("line_text")
    return lines.where(~answer_lines.is_run_line(line)).withColumn(
        "reason", answer_lines.malformed_reason(line)
    )


def refused_runs(malformed: DataFrame) -> DataFrame:
    """Return each run's first malformed line, with its malformed line count as `n_malformed`."""
    return first_per_group(
        malformed, ["run_name"], "line_no", count("*").alias("n_malformed")
    )


def parse_predictions(lines: DataFrame, malformed: DataFrame) -> DataFrame:
    """Return (line_no, run_name, query_id, answer) for runs with no rows in `malformed`."""
    return parse_run_lines(anti_join(lines, malformed.select("run_name")))

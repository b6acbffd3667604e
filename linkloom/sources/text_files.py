"""I/O for headerless UTF-8 text files: TSV, CSV and line-based answer files.

Readers fail fast: a malformed record fails the Spark job that reads it, and the error includes the file path.
A leading byte order mark (BOM) is ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    date_format,
    expr,
    format_string,
    isnotnull,
    length,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_count,
    regexp_extract,
    replace,
    size,
    split,
    when,
)
from pyspark.sql.types import StructField, StructType, TimestampType

from linkloom.errors import InputError
from linkloom.functions.escaping import escape_field, unescape_field
from linkloom.operators.numbering import number_rows
from linkloom.sources.scratch import materialize
from linkloom.sources.store import replace_output

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSSXXXXX"

_CSV_FIELD = r'("(?:[^"]++|"")*+"|[^,"\r\n]*+)'


def write_tsv(rows: DataFrame, path: str) -> None:
    """Write one unquoted TSV line per row, escaped with `functions.escaping`. Overwrites any previous export."""

    def format_field(field: StructField) -> Column:
        is_timestamp = field.dataType == TimestampType()
        return (
            date_format(field.name, TIMESTAMP_FORMAT)
            if is_timestamp
            else col(field.name).cast("string")
        )

    _write_lines(
        rows.select(
            concat_ws(
                "\t", *(escape_field(format_field(field)) for field in rows.schema)
            )
        ),
        path,
    )


def read_tsv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read `write_tsv` output losslessly. Quotes are literal characters, and empty fields are not treated as null."""
    lines_df = spark.read.text(path).select(
        "value", split("value", "\t").alias("fields"), _file()
    )
    error_message = format_string(
        f"expected {len(schema)} fields in %s: %s", "_file", "value"
    )
    records_df = lines_df.withColumn(
        "fields",
        _validate_or_raise(col("fields"), size("fields") == len(schema), error_message),
    )
    columns = (
        unescape_field(col("fields")[index]).cast(field.dataType)
        for index, field in enumerate(schema)
    )
    return _require_fields(
        records_df.select(*columns, "_file").toDF(*schema.names, "_file"), schema
    )


def write_csv(rows: DataFrame, path: str) -> None:
    """Write CSV, quoting fields that are empty or contain a comma, quote, line break or U+FEFF."""

    def format_field(name: str) -> Column:
        value = col(name).cast("string")
        quoted = concat(lit('"'), replace(value, lit('"'), lit('""')), lit('"'))
        return coalesce(
            when(value.rlike(r'\A\z|[,"\r\n\uFEFF]'), quoted), value, lit("")
        )

    _write_lines(rows.select(concat_ws(",", *map(format_field, rows.columns))), path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read `write_csv` output losslessly. Only unquoted empty fields are read as null.

    Records end with LF or CRLF; both are preserved inside quoted fields. Unlike Spark's multiline CSV reader,
    this reader can split a large file across tasks.
    """
    pattern = rf"\A{','.join([_CSV_FIELD] * len(schema))}\r?\z"
    error_message = format_string(
        f"expected {len(schema)} fields in %s: %s", "_file", "text"
    )
    records_df = _assemble_csv_records(_read_lines_with_positions(spark, path)).toDF(
        "_file", "text"
    )
    records_df = records_df.withColumn(
        "text",
        _validate_or_raise(col("text"), col("text").rlike(pattern), error_message),
    )

    def parse_field(index: int) -> Column:
        field = regexp_extract("text", pattern, index + 1)
        unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
        return when(field.startswith('"'), unquoted).when(field != "", field)

    columns = (
        parse_field(index).cast(field.dataType).alias(field.name)
        for index, field in enumerate(schema)
    )
    return _require_fields(records_df.select(*columns, "_file"), schema)


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or directory as (line_no, file, line_text), numbered from 1 by file name, then line order."""
    return number_rows(
        _read_lines_with_positions(spark, path), ["file", "block", "place"], "line_no"
    ).drop("block", "place")


def _read_lines_with_positions(spark: SparkSession, path: str) -> DataFrame:
    """Read each `line_text` with its `file`, input split offset (`block`) and order within the split (`place`)."""
    return spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("place"),
        col("value").alias("line_text"),
    )


def _assemble_csv_records(lines_df: DataFrame) -> DataFrame:
    """Assemble lines into (file, text) records. A line with an odd quote count opens or closes a multiline record.

    The number of such lines in the preceding blocks therefore determines whether a block starts mid-record.
    """
    lines_df = lines_df.withColumn("turns", regexp_count("line_text", lit('"')) % 2)
    blocks_df = materialize(
        lines_df.groupBy("file", "block").agg(F.sum("turns").alias("turns"))
    )
    if blocks_df.where("turns > 0").isEmpty():
        return lines_df.select("file", "line_text")
    if (
        unclosed := blocks_df.groupBy("file")
        .agg(F.sum("turns").alias("turns"))
        .where("turns % 2 = 1")
        .first()
    ):
        raise InputError(f"a quote is not closed in {unclosed.file}")

    preceding_count = F.sum("turns").over(
        Window.partitionBy("file").orderBy("block")
    ) - col("turns")
    running_count = col("earlier") + F.sum("turns").over(
        Window.partitionBy("file", "block").orderBy("place")
    )
    counted_df = lines_df.join(
        blocks_df.select("file", "block", preceding_count.alias("earlier")),
        ["file", "block"],
    )
    counted_df = materialize(counted_df.withColumn("so_far", running_count))
    is_single_line = expr("turns = 0 AND so_far % 2 = 0")
    record_text = expr(
        r"array_join(sort_array(collect_list(struct(block, place, line_text))).line_text, '\n') AS text"
    )
    multiline_df = (
        counted_df.where(~is_single_line)
        .groupBy("file", expr("(so_far + 1) DIV 2"))
        .agg(record_text)
    )
    return (
        counted_df.where(is_single_line)
        .select("file", "line_text")
        .union(multiline_df.select("file", "text"))
    )


def _write_lines(lines_df: DataFrame, path: str) -> None:
    replace_output(lines_df.toDF("value"), path, "text")


def _file() -> Column:
    return col("_metadata.file_path").alias("_file")


def _validate_or_raise(
    value: Column, is_valid: Column, error_message: Column
) -> Column:
    return when(is_valid, value).otherwise(raise_error(error_message))


def _require_fields(records_df: DataFrame, schema: StructType) -> DataFrame:
    required_columns = {
        name: _validate_or_raise(
            col(name), isnotnull(name), concat(lit(f"null {name} in "), "_file")
        )
        for name in (field.name for field in schema if not field.nullable)
    }
    return records_df.withColumns(required_columns).drop("_file")

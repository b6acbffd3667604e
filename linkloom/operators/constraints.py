"""Data quality checks for not-null, unique and foreign key constraints."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, length
from pyspark.sql.types import StringType

from linkloom.errors import InputError
from linkloom.operators.frames import explode_rows, total, union_all, drop_nulls


@dataclass(frozen=True)
class Check:
    """A single-column constraint. Create one with `not_null`, `unique` or `foreign_key`."""

    kind: str
    table: str
    column: str
    parent: tuple[str, str] | None = None


def not_null(table: str, column: str) -> Check:
    """Create a check that counts each null as a violation. Empty strings pass."""
    return Check("not_null", table, column)


def unique(table: str, column: str) -> Check:
    """Create a check that counts each occurrence of a value after the first as a violation."""
    return Check("unique", table, column)


def foreign_key(
    table: str, column: str, parent_table: str, parent_column: str
) -> Check:
    """Create a check that counts each row with no match in the parent column as a violation. Nulls pass."""
    return Check("reference", table, column, (parent_table, parent_column))


def count_violations(
    tables: Mapping[str, DataFrame], checks: Sequence[Check], trim: bool = True
) -> DataFrame:
    """Return (table_name, column_name, check_kind, violations) for every check, including those that pass.

    All not-null checks on a table share one scan. Keys are aggregated to one row per value before any join.
    If `trim` is set, values are trimmed before comparison.
    """

    def count_values(table: str, column: str) -> DataFrame:
        value = F.trim(column) if trim else col(column)
        return drop_nulls(tables[table], column).groupBy(value.alias("value")).count()

    def build_report_row(check: Check, violations: Column) -> dict:
        return dict(
            table_name=check.table,
            column_name=check.column,
            check_kind=check.kind,
            violations=violations,
        )

    reports, null_counts = [], defaultdict(list)
    for check in checks:
        if check.kind == "not_null":
            null_counts[check.table].append(
                build_report_row(check, count_if(isnull(check.column)))
            )
        elif check.kind == "unique":
            report_row = build_report_row(check, total(col("count") - 1))
            reports.append(
                count_values(check.table, check.column).select(
                    explode_rows([report_row])
                )
            )
        else:
            orphans = count_values(check.table, check.column).join(
                count_values(*check.parent), "value", "left_anti"
            )
            reports.append(
                orphans.select(explode_rows([build_report_row(check, total("count"))]))
            )
    return union_all(
        [
            *(
                tables[table].select(explode_rows(rows))
                for table, rows in null_counts.items()
            ),
            *reports,
        ]
    )


def enforce_constraints(
    tables: Mapping[str, DataFrame], checks: Sequence[Check]
) -> None:
    """Raise `InputError` if any check is violated. Values are compared without trimming."""
    failed = (
        count_violations(tables, checks, trim=False).where("violations > 0").collect()
    )
    if failed:
        raise InputError(
            "; ".join(
                "{}.{} breaks its {} check {} time(s)".format(*check)
                for check in failed
            )
        )


def profile_text_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return (table_name, column_name, n_rows, n_null, n_empty, n_chars) to reconcile a load with its source."""

    def profile_column(table: str, column: str) -> dict:
        return dict(
            table_name=table,
            column_name=column,
            n_rows=count("*"),
            n_null=count_if(isnull(column)),
            n_empty=count_if(col(column) == ""),
            n_chars=total(length(column)),
        )

    return union_all(
        df.select(
            explode_rows(
                profile_column(table, field.name)
                for field in df.schema
                if field.dataType == StringType()
            )
        )
        for table, df in tables.items()
    )

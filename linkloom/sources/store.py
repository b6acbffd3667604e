"""Directory-based storage for named tables."""

from __future__ import annotations

import copy
import logging
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from linkloom.concurrency import run_concurrently
from linkloom.errors import InputError, step
from linkloom.sources import filesystem
from linkloom.sources.schemas import require_columns
from linkloom.sources.scratch import (
    COMPRESSION,
    materialize,
    new_scratch_path,
    short_lived_tables,
)

log = logging.getLogger(__name__)

EXPORT_SUFFIX = ".tsv"
TYPED_FORMATS = ("parquet", "orc", "avro")


@short_lived_tables()
def replace_output(
    rows: DataFrame, path: str, file_format: str, partition_by: Sequence[str] = ()
) -> None:
    """Write `rows` to `path`. Existing output is overwritten only after the new rows are fully materialized."""
    if filesystem.exists(rows.sparkSession, path):
        filesystem.require_safe_to_overwrite(rows.sparkSession, path)
        rows = materialize(rows)
    _overwrite(rows, path, file_format, partition_by)


class TableStore:
    """Tables stored as `<folder>/<name>.<format>`. Saving a table overwrites it, so reruns are idempotent.

    `folder` defaults to a new directory under the session's checkpoint directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.folder = (
            str(folder).rstrip("/") if folder else new_scratch_path(spark, "output")
        )
        self.file_format = file_format
        self._saved_schemas: dict[str, StructType] = {}

    def path(self, name: str) -> str:
        """Return the path of a non-table artifact, such as an export or a model."""
        return f"{self.folder}/{name}"

    def table_path(self, name: str) -> str:
        """Return the path of a table."""
        return self.path(f"{name}.{self.file_format}")

    def load(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table, using its stored schema unless `schema` is given."""
        schema = schema or self._saved_schemas.get(name)
        try:
            return self.spark.read.load(self.table_path(name), self.file_format, schema)
        except AnalysisException as error:
            if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise InputError(
                    f"table '{name}' is missing from {self.folder}"
                ) from error
            raise

    def load_declared(self, name: str, schema: StructType) -> DataFrame:
        """Read the columns in `schema`. For typed formats, raise on missing columns, which Spark would read as null."""
        if self.file_format not in TYPED_FORMATS:
            return self.load(name, schema)
        df = self.load(name)
        require_columns(name, schema, df.schema)
        return df if df.columns == schema.names else df.select(schema.names)

    def save(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a table and read it back. The previous version is preserved if computing `rows` fails."""
        path = self.table_path(name)
        with step(f"write {name}"):
            replace_output(rows, path, self.file_format, partition_by)
        log.info("wrote %s", path)
        self._saved_schemas[name] = rows.schema
        return self.load(name)

    def save_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write independent tables concurrently and read them back."""
        writes = (partial(self.save, name, df) for name, df in tables.items())
        return dict(zip(tables, run_concurrently(self.spark, *writes), strict=True))

    def add_empty_partitions(
        self, name: str, column: str, values: Iterable[str]
    ) -> None:
        """Create an empty partition for each value with no rows, so every partition path can be read directly."""
        path = self.table_path(name)
        for partition in {f"{column}={value}" for value in values} - set(
            filesystem.list_directory(self.spark, path)
        ):
            self.load(name).drop(column).limit(0).write.save(
                f"{path}/{partition}", self.file_format
            )

    @contextmanager
    def draft(self) -> Iterator[TableStore]:
        """Yield a staging store for related outputs, and publish them to this store only if the block succeeds.

        DataFrames read from the staging store are invalid after the block. If publishing fails, staged data is kept.
        """
        staging_store = copy.copy(self)
        staging_store.folder, staging_store._saved_schemas = (
            self.path(f"_draft-{uuid.uuid4().hex}"),
            {},
        )
        fs, staging_path = filesystem.resolve_path(self.spark, staging_store.folder)
        try:
            yield staging_store
        except BaseException:
            fs.delete(staging_path, True)
            raise
        self._saved_schemas |= staging_store._saved_schemas
        with step(f"publish {staging_store.folder}"):
            self._publish(staging_store)
        fs.delete(staging_path, True)

    def _publish(self, staging_store: TableStore) -> None:
        names = list(staging_store._contents())
        metadata_files = [
            name
            for name in names
            if filesystem.is_file(self.spark, staging_store.path(name))
        ]
        outputs = [name for name in names if name not in metadata_files]
        for name in outputs:
            filesystem.require_safe_to_overwrite(self.spark, self.path(name))
        # Metadata files mark tables as valid, so invalidate them while old and new tables coexist.
        for name in metadata_files:
            filesystem.write_text_file(self.spark, self.path(name), "")
        run_concurrently(
            self.spark,
            *(partial(self._take_over, staging_store, name) for name in outputs),
        )
        for name in metadata_files:
            filesystem.write_text_file(
                self.spark,
                self.path(name),
                filesystem.read_text_file(self.spark, staging_store.path(name)),
            )

    def _contents(self, prefix: str = "") -> Iterator[str]:
        """Recursively yield the relative paths of the store's tables, exports and metadata files."""
        for name in (
            prefix + name
            for name in filesystem.list_directory(self.spark, self.path(prefix))
        ):
            if name.endswith(
                (f".{self.file_format}", EXPORT_SUFFIX)
            ) or filesystem.is_file(self.spark, self.path(name)):
                yield name
            else:
                yield from self._contents(f"{name}/")

    def _take_over(self, staging_store: TableStore, name: str) -> None:
        """Move a staged output to its target path, or overwrite the target if it already exists."""
        fs, target_path = filesystem.resolve_path(self.spark, self.path(name))
        fs.mkdirs(target_path.getParent())
        if not fs.exists(target_path) and fs.rename(
            filesystem.resolve_path(self.spark, staging_store.path(name))[1],
            target_path,
        ):
            return
        if name.endswith(EXPORT_SUFFIX):
            _overwrite(
                self.spark.read.text(staging_store.path(name)), self.path(name), "text"
            )
            return
        table_name = name.removesuffix(f".{self.file_format}")
        partitions = [
            entry.split("=", 1)
            for entry in filesystem.list_directory(self.spark, staging_store.path(name))
            if "=" in entry
        ]
        partition_columns = list({column for column, _ in partitions})
        _overwrite(
            staging_store.load(table_name),
            self.path(name),
            self.file_format,
            partition_columns,
        )
        for column in partition_columns:
            self.add_empty_partitions(
                table_name, column, (value for _, value in partitions)
            )


def _overwrite(
    rows: DataFrame, path: str, file_format: str, partition_by: Sequence[str] = ()
) -> None:
    writer = (
        rows.write.option("compression", COMPRESSION)
        if file_format == "parquet"
        else rows.write
    )
    # Force static partition overwrite so stale partitions are removed regardless of the session setting.
    writer.save(
        path,
        file_format,
        "overwrite",
        list(partition_by) or None,
        partitionOverwriteMode="static",
    )

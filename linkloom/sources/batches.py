"""Parquet tables updated in numbered batches, so writes are retryable and their cost scales with the batch size.

Before a batch is written, earlier batches are compacted in tiers: four batches are merged into one run, then four
of those runs into a larger one, and so on. A table of n batches is therefore read from O(log n) directories, and
each row is rewritten O(log n) times. A compacted run is sorted into files of about half a batch each and records
their key ranges, so a lookup opens only the files that cover its keys, even for late-arriving data. Superseded
directories are retained for readers that still use them.
"""

from __future__ import annotations

import json
import math
import re
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64
from pyspark.sql.types import StructType

from linkloom.operators.frames import constant_array, count_at_most, create_local_df
from linkloom.operators.sieve import (
    bloom_anti_filter,
    bloom_filter,
    bloom_filter_many_keys,
)
from linkloom.operators.skew import first_per_group, skew_join
from linkloom.sources import filesystem
from linkloom.sources.scratch import COMPRESSION
from linkloom.sources.store import TableStore

# Marks a directory as committed. For a compacted run, it also lists the name, min key and max key of each file.
COMMIT_MARKER = "_COMPLETE"
COMPACTION_FAN_IN = 4
FILES_PER_BATCH = 2
MAX_ROWS_PER_FILE = 2_000_000

_BATCH_COLUMN = "_batch"


class _BatchRange(NamedTuple):
    """A run of batches from `first` to `last` (inclusive), stored in one directory."""

    first: int
    last: int

    @property
    def name(self) -> str:
        return (
            f"batch={self.last}"
            if self.size == 1
            else f"from={self.first}-to={self.last}"
        )

    @property
    def size(self) -> int:
        return self.last - self.first + 1


class AppendTable:
    """An append-only table of committed batches, with lookups on the string or date column `sorted_by`.

    Rewriting the last batch overwrites it, so retrying a failed step creates no duplicates. Readers pass `before`
    to get a snapshot of the table before that batch, regardless of what a previous attempt wrote.
    """

    def __init__(
        self,
        store: TableStore,
        name: str,
        schema: StructType | str,
        sorted_by: str | None = None,
    ):
        self.spark = store.spark
        self.path = store.path(name)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.sorted_by = sorted_by or self.schema.names[0]
        self._columns = [f"`{name}`" for name in self.schema.names]

    def next_batch(self) -> int:
        """Return the ID following the last committed batch."""
        return max((run.last for run in self._runs()), default=-1) + 1

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch and return a DataFrame that reads it back."""
        runs = self._runs(before=batch_id)
        while (
            len(to_merge := runs[-COMPACTION_FAN_IN:]) == COMPACTION_FAN_IN
            and to_merge[0].size <= to_merge[-1].size
        ):
            runs[-COMPACTION_FAN_IN:] = [self._merge_runs(to_merge)]
        batch_dir = f"{self.path}/{_BatchRange(batch_id, batch_id).name}"
        rows.to(self.schema).write.parquet(
            batch_dir, mode="overwrite", compression=COMPRESSION
        )
        filesystem.write_text_file(self.spark, f"{batch_dir}/{COMMIT_MARKER}", "")
        return self._scan([batch_dir]).drop(_BATCH_COLUMN)

    def read(
        self, before: float = math.inf, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, optionally filtered to the `sorted_by` values in the materialized DataFrame `keys`."""
        runs = self._runs(before)
        if keys is None or not runs:
            return self._read(runs)
        # Keys compress so well that Spark's file-size estimate would lead it to broadcast millions of them.
        lookup_keys_df = keys.select(self.sorted_by).distinct().hint("merge")
        return skew_join(
            self._read(runs, keys), lookup_keys_df, self.sorted_by
        ).selectExpr(*self._columns)

    def read_for_join(self, keys: DataFrame) -> DataFrame:
        """Read rows matching `keys`, plus a few possibly stale false positives. Saves a shuffle if a join drops those."""
        return self._read(self._runs(), keys)

    def compact(self) -> None:
        """Compact all batches into one directory. Intended for read-heavy tables."""
        if len(runs := self._runs()) > 1:
            self._merge_runs(runs)

    def _read(
        self, runs: Sequence[_BatchRange], keys: DataFrame | None = None
    ) -> DataFrame:
        if keys is None or not runs:
            df = self._scan([f"{self.path}/{run.name}" for run in runs])
        else:
            keys = keys.select(self.sorted_by)
            # Recent batches are not sorted yet, but min/max statistics still prune most if keys increase over time.
            in_range = col(self.sorted_by).between(
                *keys.select(F.min(self.sorted_by), F.max(self.sorted_by)).first()
            )
            df = bloom_filter_many_keys(
                self._scan(self._paths_with(keys, runs)).where(in_range), keys
            )
        return (self._current(df) if len(runs) > 1 else df).selectExpr(*self._columns)

    def _current(self, rows: DataFrame) -> DataFrame:
        """Return the rows not superseded by a later run. An append-only table keeps all rows."""
        return rows

    def _runs(self, before: float = math.inf) -> list[_BatchRange]:
        """Return the fewest committed runs that cover the batch IDs below `before`, oldest first."""
        markers = filesystem.matching(self.spark, f"{self.path}/*=*/{COMMIT_MARKER}")
        ids_per_dir = (re.findall(r"\d+", marker.split("/")[-2]) for marker in markers)
        runs = []
        for run in sorted(
            (_BatchRange(int(ids[0]), int(ids[-1])) for ids in ids_per_dir),
            key=lambda run: (run.first, -run.last),
        ):
            if run.last < before and (not runs or run.first > runs[-1].last):
                runs.append(run)
        return runs

    def _merge_runs(self, runs: Sequence[_BatchRange]) -> _BatchRange:
        merged_run = _BatchRange(runs[0].first, runs[-1].last)
        df = self._read(runs)
        run_dir = f"{self.path}/{merged_run.name}"
        key = col(self.sorted_by).cast("string")
        n_files = max(
            FILES_PER_BATCH * merged_run.size, math.ceil(df.count() / MAX_ROWS_PER_FILE)
        )
        # The row hash acts as a salt, so a hot key can span multiple files.
        sorted_df = df.repartitionByRange(
            n_files, key, xxhash64(*self._columns)
        ).sortWithinPartitions(key)
        sorted_df.write.parquet(run_dir, mode="overwrite", compression=COMPRESSION)
        by_file = (
            self.spark.read.schema(self.schema)
            .parquet(run_dir)
            .where(key.isNotNull())
            .groupBy("_metadata.file_name")
        )
        filesystem.write_text_file(
            self.spark,
            f"{run_dir}/{COMMIT_MARKER}",
            json.dumps(by_file.agg(F.min(key), F.max(key)).collect()),
        )
        return merged_run

    def _paths_with(self, keys: DataFrame, runs: Sequence[_BatchRange]) -> list[str]:
        """Return the paths to scan: uncompacted directories, and compacted files whose range contains any of `keys`."""
        file_ranges = {
            run: json.loads(
                filesystem.read_text_file(
                    self.spark, f"{self.path}/{run.name}/{COMMIT_MARKER}"
                )
            )
            for run in runs
            if run.size > 1
        }
        # Each file covers the half-open range [min, max + NUL), where `max + NUL` is the next string in sort order.
        bounds = sorted(
            {
                bound
                for files in file_ranges.values()
                for _, low, high in files
                for bound in (low, f"{high}\0")
            }
        )
        buckets_df = keys.select(
            count_at_most(
                constant_array(bounds, "string"), col(self.sorted_by).cast("string")
            )
        )
        matched_bounds = (
            sorted(
                bounds[bucket - 1]
                for (bucket,) in buckets_df.distinct().collect()
                if bucket
            )
            if bounds
            else []
        )

        def get_scan_paths(run: _BatchRange) -> list[str]:
            if run not in file_ranges:
                return [f"{self.path}/{run.name}"]
            matched_files = (
                name
                for name, low, high in file_ranges[run]
                if bisect_left(matched_bounds, low) < bisect_right(matched_bounds, high)
            )
            return [f"{self.path}/{run.name}/{name}" for name in matched_files]

        return [path for run in runs for path in get_scan_paths(run)]

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        """Read the given files or directories, tagging each row with the last batch ID of its run."""
        if not paths:
            return create_local_df(self.spark, [], self.schema).withColumn(
                _BATCH_COLUMN, lit(0)
            )
        df = self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )
        batch_id_expr = (
            "substring_index(substring_index(_metadata.file_path, '=', -1), '/', 1)"
        )
        return df.selectExpr("*", f"bigint({batch_id_expr}) AS {_BATCH_COLUMN}")


class UpsertTable(AppendTable):
    """A table with one row per key, where each batch is applied as an upsert. Keys must not be null."""

    def __init__(
        self,
        store: TableStore,
        name: str,
        schema: StructType | str,
        keys: Sequence[str],
    ):
        super().__init__(store, name, schema, sorted_by=keys[0])
        self.keys = list(keys)

    def _current(self, rows: DataFrame) -> DataFrame:
        """Return the latest row per key, shuffling only rows whose `sorted_by` value appears in multiple runs."""
        hashed_df = rows.withColumn("_hash", xxhash64(self.sorted_by))
        duplicate_flags_df = hashed_df.groupBy("_hash").agg(
            (F.min(_BATCH_COLUMN) < F.max(_BATCH_COLUMN)).alias("recurs")
        )
        duplicate_hashes_df = duplicate_flags_df.where("recurs").select("_hash")
        latest_df = first_per_group(
            bloom_filter(hashed_df, duplicate_hashes_df).drop("_hash"),
            self.keys,
            f"-{_BATCH_COLUMN}",
        )
        return (
            bloom_anti_filter(hashed_df, duplicate_hashes_df)
            .drop("_hash")
            .unionByName(latest_df)
        )

"""Scratch storage for intermediate tables in the checkpoint directory shared by all executors."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import partial, wraps
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from linkloom.concurrency import run_concurrently
from linkloom.sources.filesystem import resolve_path

# Compression codec for Parquet output. IDs and names compress much better with zstd than with Snappy.
COMPRESSION = "zstd"

_cleanup: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)
_removers: WeakKeyDictionary[DataFrame, Callable[[], object]] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. If unset, fall back to a temporary one in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="linkloom-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's subdirectory of the checkpoint directory."""
    app_id = spark.sparkContext.applicationId
    return f"{get_checkpoint_dir(spark)}/linkloom-{app_id}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch table and return a DataFrame that reads it back.

    This truncates the lineage and survives executor loss. Unlike caching, it also allows column pruning for each
    reader and gives the optimizer the actual size. The table is deleted by `drop_materialized`, on exit from the
    enclosing `short_lived_tables` block, or otherwise when the application ends.
    """
    return _store(rows, _cleanup.get())


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return (
        run_concurrently(dfs[0].sparkSession, *(partial(materialize, df) for df in dfs))
        if dfs
        else []
    )


def drop_materialized(*dfs: DataFrame) -> None:
    """Delete tables returned by `materialize`, which must not be read afterwards. Other DataFrames are ignored."""
    for df in dfs:
        if delete_table := _removers.pop(df, None):
            delete_table()


@contextmanager
def short_lived_tables() -> Iterator[None]:
    """Delete the scratch tables created in this scope on exit. Usable as a context manager or decorator."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_cleanup.reset, _cleanup.set(cleanup_stack))
        yield


def keeps_only_result[**P](work: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a function to materialize its result and delete its intermediate scratch tables."""

    @wraps(work)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        outer_cleanup_stack = _cleanup.get()
        with short_lived_tables():
            return _store(work(*args, **kwargs), outer_cleanup_stack)

    return wrapper


def _store(rows: DataFrame, cleanup_stack: ExitStack | None) -> DataFrame:
    spark = rows.sparkSession
    path = new_scratch_path(spark, "work")
    rows.write.parquet(path, mode="errorifexists", compression=COMPRESSION)
    # Safe to delete later: "errorifexists" guarantees that this write created the directory.
    fs, hadoop_path = resolve_path(spark, path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _removers[materialized_df] = partial(fs.delete, hadoop_path, True)
    if cleanup_stack:
        cleanup_stack.callback(_removers[materialized_df])
    else:
        fs.deleteOnExit(hadoop_path)
    return materialized_df

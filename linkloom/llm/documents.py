"""Helpers for reading documents, building their keys and joining them with operator results."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    isnull,
    lit,
    md5,
    regexp_count,
    struct,
    unhex,
)

from linkloom.operators.skew import broadcast_if_small, skew_join
from linkloom.sources.scratch import keeps_only_result
from linkloom.sources.store import TableStore

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_JOB_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load the named table from the input directory."""
    return TableStore(spark, data_dir).load(name)


def text_digest() -> Column:
    """Return the 128-bit MD5 digest of `text`, treating null as an empty string."""
    return unhex(md5(coalesce("text", lit(""))))


def document_key() -> Column:
    """Return a non-null join key that identifies a document and sorts the preferred document first."""
    return struct(
        isnull("doc_id").alias("unnamed"), "doc_id", text_digest().alias("digest")
    )


def word_count() -> Column:
    """Return the number of words in `text`, or 0 if it is null."""
    return coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")


def join_on_document_key(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join documents on `document_key` with a narrow, materialized table that has at most one row per `key`.

    Each input row is wrapped in a `row` struct to avoid column name collisions. Texts are shuffled only if
    `results` is too large to broadcast.
    """
    keyed_docs = docs.select(struct("*").alias("row"), document_key().alias("key"))
    return skew_join(keyed_docs, broadcast_if_small(results), "key", how)


def corpus_job[**P](work: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a multi-step, corpus-scale job to bound its disk and memory usage.

    The result is materialized in the shared directory. Each step's shuffle files are deleted as soon as its table is
    written, rather than at a later garbage collection, and intermediate tables are deleted at the end. Texts are
    sent to Python in small Arrow batches. The session config is overridden only while the job runs.
    """
    materializing_job = keeps_only_result(work)

    @wraps(work)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        conf = SparkSession.active().conf
        original_settings = {name: conf.get(name) for name in _JOB_SETTINGS}
        try:
            for name, value in _JOB_SETTINGS.items():
                conf.set(name, value)
            return materializing_job(*args, **kwargs)
        finally:
            for name, value in original_settings.items():
                conf.set(name, value)

    return wrapper

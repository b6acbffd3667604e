"""Streaming jobs that process the Parquet files arriving in `incoming_dir`, resuming where the last run stopped.

Each job processes the available files and returns its saved result. If `every` is set to a trigger interval,
such as '1 minute', the job runs until terminated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.dataset import Dataset
from linkloom.sources.store import TableStore
from linkloom.streaming.base import Stream
from linkloom.streaming.evaluation import LeaderboardStream, QueryAnswerStream
from linkloom.streaming.mentions import (
    ContextLinkStream,
    DailyEntityCountStream,
    MentionLinkStream,
)


def stream_link_mentions(
    spark: SparkSession,
    data_dir: str,
    incoming_dir: str,
    output_dir: str,
    every: str | None = None,
) -> DataFrame:
    """Link mentions as they arrive, keeping the table of each mention's best entity up to date."""
    return _run_stream(
        MentionLinkStream(
            Dataset(spark, data_dir), incoming_dir, TableStore(spark, output_dir)
        ),
        every,
    )


def stream_context_links(
    spark: SparkSession,
    data_dir: str,
    incoming_dir: str,
    output_dir: str,
    every: str | None = None,
) -> DataFrame:
    """Apply the document-context rule to documents whose mentions may arrive in different micro-batches."""
    return _run_stream(
        ContextLinkStream(
            Dataset(spark, data_dir), incoming_dir, TableStore(spark, output_dir)
        ),
        every,
    )


def stream_daily_entity_counts(
    spark: SparkSession,
    data_dir: str,
    incoming_dir: str,
    output_dir: str,
    every: str | None = None,
) -> DataFrame:
    """Maintain daily mention counts per entity, handling late and duplicate rows."""
    return _run_stream(
        DailyEntityCountStream(
            Dataset(spark, data_dir), incoming_dir, TableStore(spark, output_dir)
        ),
        every,
    )


def stream_answer_queries(
    spark: SparkSession,
    data_dir: str,
    incoming_dir: str,
    output_dir: str,
    marginals_dir: str,
    every: str | None = None,
) -> DataFrame:
    """Answer queries as they arrive, using the probabilities that `link_marginals` saved in `marginals_dir`."""
    data = Dataset(spark, data_dir)
    marginals = TableStore(spark, marginals_dir).load("marginals")
    return _run_stream(
        QueryAnswerStream(data, incoming_dir, TableStore(spark, output_dir), marginals),
        every,
    )


def stream_score_submissions(
    spark: SparkSession,
    data_dir: str,
    incoming_dir: str,
    output_dir: str,
    every: str | None = None,
) -> DataFrame:
    """Update a leaderboard as submission lines arrive."""
    return _run_stream(
        LeaderboardStream(
            Dataset(spark, data_dir), incoming_dir, TableStore(spark, output_dir)
        ),
        every,
    )


def _run_stream(stream: Stream, every: str | None) -> DataFrame:
    if every:
        stream.start(processingTime=every).awaitTermination()
    else:
        stream.catch_up()
    return stream.result()

"""Base classes for streams: file source setup, checkpointing and idempotent handling of replayed batches."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from linkloom.dataset import Dataset
from linkloom.sources.batches import AppendTable
from linkloom.sources.schemas import INPUT_SCHEMAS
from linkloom.sources.scratch import short_lived_tables
from linkloom.sources.store import TableStore

MAX_FILES_PER_BATCH = 1000


class Stream(ABC):
    """Reads new files under `incoming_dir` as the input table `source`; `dataset` provides the static tables.

    Results and checkpoints are both kept in `store`, which must be exclusive to this stream. A new stream on
    the same store resumes from the last checkpoint.
    """

    source: str

    def __init__(self, dataset: Dataset, incoming_dir: str, store: TableStore):
        self.data = dataset
        self.incoming_dir = incoming_dir
        self.store = store

    def start(
        self, max_files_per_batch: int = MAX_FILES_PER_BATCH, **trigger: str | bool
    ) -> StreamingQuery:
        """Start the streaming query, with an optional trigger such as `processingTime="1 minute"`."""
        stream_df = self.data.spark.readStream.load(
            self.incoming_dir,
            "parquet",
            INPUT_SCHEMAS[self.source],
            recursiveFileLookup=True,
            maxFilesPerTrigger=max_files_per_batch,
            # By default, Spark skips files more than a week older than the newest file it has seen.
            maxFileAge="36500d",
        )
        writer = self._writer(stream_df).option(
            "checkpointLocation", self.store.path("progress")
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, max_files_per_batch: int = MAX_FILES_PER_BATCH) -> None:
        """Process all currently available files, then stop."""
        self.start(max_files_per_batch, availableNow=True).awaitTermination()

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the streaming query on `stream_df` and return its writer."""


class BatchStream(Stream):
    """A stream that persists its state in tables and processes each micro-batch with the batch operators.

    Late rows must never be dropped, so the state is unbounded and is better kept in files than on executors.
    Batch plans also benefit from adaptive query execution, which splits hot keys. `output` is written last: a
    batch found there is committed, and any other batch is reprocessed from the state that preceded it.
    """

    output: AppendTable

    def result(self) -> DataFrame:
        return self.output.read()

    def apply_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Process a micro-batch, skipping it if it is already committed."""
        if batch_id >= self.output.next_batch():
            self._static_tables()
            with short_lived_tables():
                self.output.write(self._changes(rows, batch_id), batch_id)

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self.apply_batch)

    @abstractmethod
    def _static_tables(self) -> object:
        """Return the scratch tables shared by all batches, built on first call. Others are deleted after each batch."""

    @abstractmethod
    def _changes(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Persist the state needed by later batches and return this batch's rows for `output`."""

"""Streaming jobs for evaluation queries and submitted answers."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnull, lit, try_divide, when
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from linkloom.dataset import Dataset
from linkloom.operators import decisions
from linkloom.operators.answer_files import AnswerKey, parse_run_lines
from linkloom.operators.sieve import bloom_filter
from linkloom.operators.skew import skew_join
from linkloom.sources.batches import UpsertTable
from linkloom.sources.scratch import materialize
from linkloom.sources.store import TableStore
from linkloom.streaming.base import Stream


class QueryAnswerStream(Stream):
    """Appends (query_id, answer, probability) for each incoming query, using the stored link marginals.

    Answers to every query the mentions can match are precomputed at startup, so each batch is a single lookup.
    """

    source = "eval_query"

    def __init__(
        self,
        dataset: Dataset,
        incoming_dir: str,
        store: TableStore,
        marginals_df: DataFrame,
    ):
        super().__init__(dataset, incoming_dir, store)
        self._marginals = marginals_df

    def result(self) -> DataFrame:
        return self.store.load(
            "answers",
            StructType.fromDDL("query_id string, answer string, probability double"),
        )

    @cached_property
    def _winners(self) -> DataFrame:
        mention_keys_df = decisions.mention_join_keys(
            self.data.queried_mentions
        ).dropna()
        links_df = bloom_filter(self._marginals, mention_keys_df.select("mention_id"))
        best_links_df = skew_join(
            decisions.best_links(links_df), mention_keys_df, "mention_id"
        )
        return materialize(
            decisions.best_links_with_external_ids(
                best_links_df, self.data["id_map"], per=decisions.QUERY_KEY
            )
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        answers_df = decisions.answer_queries(
            decisions.query_join_keys(stream_df), self._winners
        )
        writer = answers_df.select("query_id", "answer", "probability").writeStream
        return writer.format(self.store.file_format).option(
            "path", self.store.table_path("answers")
        )


class LeaderboardStream(Stream):
    """Upserts (run_name, n_lines, n_malformed, n_correct, accuracy) as submission lines arrive.

    Accuracy is the fraction of answer key lines answered correctly so far, or null if the run has a malformed line.
    """

    source = "submission_line"

    def __init__(self, dataset: Dataset, incoming_dir: str, store: TableStore):
        super().__init__(dataset, incoming_dir, store)
        self._key = AnswerKey(dataset["answer_key"])
        schema = "run_name string, n_lines long, n_malformed long, n_correct long, accuracy double"
        self._board = UpsertTable(store, "leaderboard", schema, ["run_name"])

    def result(self) -> DataFrame:
        return self._board.read()

    @cached_property
    def _accepted(self) -> DataFrame:
        return materialize(self._key.accepted.withColumn("is_accepted", lit(True)))

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        lines_df = parse_run_lines(stream_df)
        # Exclude malformed lines from the join: their null join keys would all land in one task and cause skew.
        scored_df = lines_df.where("query_id IS NOT NULL").join(
            self._accepted, ["query_id", "answer"], "left"
        )
        scored_df = scored_df.unionByName(
            lines_df.where("query_id IS NULL"), allowMissingColumns=True
        )
        leaderboard_df = scored_df.groupBy("run_name").agg(
            count("*").alias("n_lines"),
            count_if(isnull("query_id")).alias("n_malformed"),
            count("is_accepted").alias("n_correct"),
        )
        accuracy = try_divide("n_correct", lit(self._key.well_formed.count()))
        leaderboard_df = leaderboard_df.withColumn(
            "accuracy", when(col("n_malformed") == 0, accuracy)
        )
        return leaderboard_df.writeStream.outputMode("update").foreachBatch(
            self._board.write
        )

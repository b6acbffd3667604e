"""The end-to-end pipeline, run as checkpointed, resumable stages."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from linkloom.concurrency import run_concurrently
from linkloom.dataset import Dataset
from linkloom.errors import step
from linkloom.linker import Linker
from linkloom.operators import decisions, scoring
from linkloom.operators.answer_files import AnswerKey
from linkloom.plans import loading
from linkloom.plans.linking import export_answers, write_evidence, write_marginals
from linkloom.plans.preparation import BASE_INPUTS, write_base_tables
from linkloom.plans.scoring import write_report
from linkloom.rules.catalog import DEFAULT_RULES
from linkloom.rules.model import RuleSet
from linkloom.sources import filesystem
from linkloom.sources.schemas import ANSWER_SCHEMA
from linkloom.sources.scratch import short_lived_tables
from linkloom.sources.store import TableStore
from linkloom.sources.text_files import read_tsv

log = logging.getLogger(__name__)


def link_and_score_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: RuleSet = DEFAULT_RULES,
    strict: bool = False,
) -> DataFrame:
    """Prepare the tables, link every query, export the answers and score the export.

    A successful run overwrites all previous outputs; a failed or interrupted run leaves them unchanged. Malformed
    answer key lines are saved to `malformed_key_lines`; in strict mode the first one fails the run.
    """
    data = Dataset(spark, data_dir)
    store = TableStore(spark, output_dir)
    with step("check the output folder"):
        data.require_apart_from(store)
    with store.draft() as staging:
        _link_and_score(
            data, _load_validated_key(data, staging, strict), staging, rules
        )
    return store.load("accuracy")


def run_from_delivered_files(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    rules: RuleSet = DEFAULT_RULES,
    strict: bool = False,
) -> DataFrame:
    """Ingest raw text files and process them as in `link_and_score_run`. The report also counts malformed key lines.

    `source_dir` has a file or directory for each raw table, `id_map`, `eval_query` and `answer_key`, in the formats
    of the `load_*` jobs. Ingested tables are saved under `inputs/`. Invalid input leaves previous outputs unchanged.
    """
    store = TableStore(spark, output_dir)
    with store.draft() as staging:
        data = Dataset(spark, staging.path("inputs"))
        loading.load_answer_key(spark, f"{source_dir}/answer_key", data.folder)
        answer_key = _load_validated_key(data, staging, strict)
        run_concurrently(
            spark,
            partial(loading.load_raw_dumps, spark, source_dir, data.folder),
            partial(loading.load_id_map, spark, f"{source_dir}/id_map", data.folder),
            partial(
                loading.load_queries, spark, f"{source_dir}/eval_query", data.folder
            ),
        )
        _link_and_score(data, answer_key, staging, rules)
    return read_report(store)


def read_report(store: TableStore) -> DataFrame:
    """Return the accuracy report of the last successful run, with an added `n_bad_key_lines` column."""
    n_malformed = store.load("malformed_key_lines").select(count("*")).scalar()
    return store.load("accuracy").withColumn("n_bad_key_lines", n_malformed)


def resume_linking_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: RuleSet = DEFAULT_RULES,
) -> DataFrame:
    """Link every query in checkpointed stages, skipping those that an interrupted run already completed."""
    return StagedRun(
        Dataset(spark, data_dir), TableStore(spark, output_dir), rules
    ).run(resume=True)


class StagedRun:
    """Run the preparation, candidate, inference and answer stages, each reading the previous stage's saved output.

    A stage's completion marker is cleared before it runs and written afterwards, so partial output never counts
    as complete. The marker holds a fingerprint of the inputs and rules; if either has changed, all stages rerun.
    """

    def __init__(
        self, data: Dataset, store: TableStore, rules: RuleSet = DEFAULT_RULES
    ):
        self.data = data
        self.store = store
        self.rules = rules

    def run(self, resume: bool) -> DataFrame:
        """Run all stages, or only the pending ones if `resume` is set, and return the saved answers."""
        stages: dict[str, Callable[[], object]] = {
            "prepared": self._prepare,
            "candidates": self._propose,
            "probabilities": self._infer,
            "answers": self._answer,
        }
        spark = self.data.spark
        fingerprint = self._describe()
        with step("check the inputs of the rules"):
            self.data.verify(*(self.rules.inputs - set(BASE_INPUTS)))

        pending = list(stages)
        while (
            resume
            and pending
            and filesystem.read_text_file(spark, self._record(pending[0]))
            == fingerprint
        ):
            log.info("reusing the stage '%s'", pending.pop(0))
        for name in reversed(pending):
            filesystem.write_text_file(spark, self._record(name), "")
        for name in pending:
            with step(f"stage {name}"), short_lived_tables():
                stages[name]()
            filesystem.write_text_file(spark, self._record(name), fingerprint)
        return self.store.load("answers")

    def _prepare(self) -> None:
        write_base_tables(self.data, self.store)

    def _propose(self) -> None:
        write_evidence(self._linker(), self.store)

    def _infer(self) -> None:
        evidence = self.store.load(
            "refined_candidates" if self.rules.refinement_rules else "candidates"
        )
        write_marginals(evidence, self.rules, self.store)

    def _answer(self) -> None:
        linker = self._linker()
        answers = linker.answers(
            decisions.query_results_of_corpus(
                linker.query_mentions, self.store.load("marginals")
            )
        )
        self.store.save("answers", answers.select(*ANSWER_SCHEMA.names))

    def _linker(self) -> Linker:
        return Linker(self.data.with_base_tables(self.store), self.rules)

    def _record(self, stage: str) -> str:
        return self.store.path(f"stages/{stage}.json")

    def _describe(self) -> str:
        inputs = {
            name: self.data.signature(name)
            for name in sorted(self.rules.inputs | set(BASE_INPUTS))
        }
        return json.dumps(
            {"inputs": inputs, "rules": [repr(rule) for rule in self.rules]}, indent=2
        )


def _load_validated_key(data: Dataset, store: TableStore, strict: bool) -> AnswerKey:
    with step("check the answer key"):
        answer_key = AnswerKey(data["answer_key"])
        if strict:
            answer_key.require_well_formed()
    store.save("malformed_key_lines", answer_key.malformed)
    return answer_key


def _link_and_score(
    data: Dataset, answer_key: AnswerKey, store: TableStore, rules: RuleSet
) -> None:
    export_path = export_answers(StagedRun(data, store, rules).run(resume=False), store)
    evaluated = scoring.evaluate_predictions(
        read_tsv(data.spark, export_path, ANSWER_SCHEMA), answer_key
    )
    write_report(scoring.build_accuracy_report(evaluated, answer_key), store)

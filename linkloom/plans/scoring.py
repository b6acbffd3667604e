"""Jobs that validate answer files and score them against the answer key."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from linkloom.dataset import Dataset
from linkloom.operators import answer_files, bootstrap, scoring
from linkloom.operators.answer_files import AnswerKey
from linkloom.plans import loading
from linkloom.sources.scratch import materialize
from linkloom.sources.store import TableStore
from linkloom.sources.text_files import write_tsv

log = logging.getLogger(__name__)

MAX_LOGGED_REJECTIONS = 20


def read_answer_key(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Parse the answer key into acceptable ids per query. Malformed lines are saved, and raise in strict mode."""
    answer_key = AnswerKey(Dataset(spark, data_dir)["answer_key"])
    TableStore(spark, output_dir).save("malformed_key_lines", answer_key.malformed)
    if strict:
        answer_key.require_well_formed()
    return answer_key.ids


def read_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the submitted runs. A run with any malformed line is excluded and listed in `refused_runs`."""
    lines = Dataset(spark, data_dir)["submission_line"]
    rejected_runs = _report_rejected_runs(
        answer_files.malformed_run_lines(lines), TableStore(spark, output_dir)
    )
    return answer_files.parse_predictions(lines, rejected_runs)


def malformed_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine every malformed line in the answer key and the runs, so they can all be fixed at once."""
    data = Dataset(spark, data_dir)
    key_errors = AnswerKey(data["answer_key"]).malformed.withColumn(
        "file_kind", lit("key")
    )
    run_errors = answer_files.malformed_run_lines(data["submission_line"]).select(
        lit("run").alias("file_kind"), "*"
    )
    return TableStore(spark, output_dir).save(
        "malformed_lines", run_errors.unionByName(key_errors, allowMissingColumns=True)
    )


def score_submissions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Report the micro and macro accuracy of every well-formed run, overall and for in-KB and NIL queries.

    Malformed lines and rejected runs are saved with the report. In strict mode, a malformed key line fails the job.
    """
    data = Dataset(spark, data_dir)
    store = TableStore(spark, output_dir)
    answer_key = AnswerKey(data["answer_key"])
    malformed = malformed_lines(spark, data_dir, store.folder)
    if strict:
        answer_key.require_well_formed()
    rejected_runs = _report_rejected_runs(
        malformed.where("file_kind = 'run'").drop("file_kind"), store
    )
    evaluated = scoring.evaluate_predictions(
        answer_files.parse_predictions(data["submission_line"], rejected_runs),
        answer_key,
    )
    return write_report(
        scoring.build_accuracy_report(evaluated, answer_key, per=["run_name"]), store
    )


def score_answer_files(
    spark: SparkSession,
    key_path: str,
    runs_path: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load an answer key and the answer files at `runs_path` (a file, directory or glob), and score them."""
    store_dir = TableStore(spark, output_dir).folder
    loading.load_answer_key(spark, key_path, store_dir)
    loading.load_submissions(spark, runs_path, store_dir)
    return score_submissions(spark, store_dir, store_dir, strict)


def judge_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each prediction of every well-formed run as correct or incorrect."""
    return scoring.evaluate_predictions(
        *_load_predictions_and_key(Dataset(spark, data_dir))
    )


def entity_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's accuracy per ground-truth entity, to show which entities it gets wrong."""
    return scoring.compute_entity_accuracy(judge_predictions(spark, data_dir))


def accuracy_intervals(
    spark: SparkSession, data_dir: str, confidence: float = 0.95
) -> DataFrame:
    """Compute a bootstrap confidence interval for each run's macro accuracy."""
    return bootstrap.accuracy_intervals(entity_accuracy(spark, data_dir), confidence)


def compare_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of runs on the same queries to assess whether one outperforms the other."""
    return scoring.compare_runs(*_load_predictions_and_key(Dataset(spark, data_dir)))


def write_report(report: DataFrame, store: TableStore) -> DataFrame:
    """Save an accuracy report as the `accuracy` table and export it to `accuracy.tsv`, rounded to four decimals."""
    saved_report = store.save("accuracy", report)
    rounded = saved_report.withColumn(
        "accuracy", col("accuracy").cast("decimal(24, 4)")
    )
    write_tsv(
        rounded.sortWithinPartitions(*saved_report.columns), store.path("accuracy.tsv")
    )
    return saved_report


def _load_predictions_and_key(data: Dataset) -> tuple[DataFrame, AnswerKey]:
    lines = data["submission_line"]
    # Materialize the rejected runs so Spark knows the table is small and can avoid shuffling the lines by run.
    rejected_runs = materialize(
        answer_files.malformed_run_lines(lines).select("run_name").distinct()
    )
    return answer_files.parse_predictions(lines, rejected_runs), AnswerKey(
        data["answer_key"]
    )


def _report_rejected_runs(malformed: DataFrame, store: TableStore) -> DataFrame:
    rejected_runs = store.save("refused_runs", answer_files.refused_runs(malformed))
    for run in rejected_runs.take(MAX_LOGGED_REJECTIONS):
        log.warning(
            "run %r is refused at line %d (%s): %r",
            run.run_name,
            run.line_no,
            run.reason,
            run.line_text,
        )
    return rejected_runs

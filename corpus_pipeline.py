"""Build packed training sequences from raw documents: python corpus_pipeline.py DATA_DIR OUTPUT_DIR.

Each stage takes the SparkSession, the previous stage's output, and the input directory. All stages but the last
return rows from their input with the schema and text unchanged. Empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from linkloom.errors import step
from linkloom.llm.decontamination import drop_contaminated
from linkloom.llm.documents import read_table
from linkloom.llm.jaccard_join import drop_near_duplicates
from linkloom.llm.jobs import plan_training_mix
from linkloom.llm.language import filter_by_language, train_language_model
from linkloom.llm.mixing import apply_mix
from linkloom.llm.packing import pack_sequences, write_sequences
from linkloom.session import build_session
from linkloom.sources.scratch import drop_materialized, keeps_only_result


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently classified as a single language by a model trained on the labeled rows.

    Drops rows whose text is null or has no letters. Rows with a null `lang` are classified like any other.
    """
    return filter_by_language(docs, train_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group (nulls last)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a `benchmark` item, along with their duplicates. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including the null source, to its target. Drops texts with no words."""
    return apply_mix(docs, plan_training_mix(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into fixed-length token id sequences. Null text is treated as empty."""
    return pack_sequences(docs)


STAGES = [
    ("language_id", identify_language),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with step(name):
            docs, previous_docs = keeps_only_result(stage)(spark, docs, sf_dir), docs
        drop_materialized(previous_docs)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="the folder of the tables documents and benchmark"
    )
    parser.add_argument("output_dir", help="where to store the table packed_sequences")
    arguments = parser.parse_args()
    write_sequences(run(build_session(), arguments.data_dir), arguments.output_dir)

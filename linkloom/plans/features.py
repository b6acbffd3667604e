"""Jobs that detect mentions in text and extract features from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from linkloom.dataset import Dataset
from linkloom.operators import extractors, features
from linkloom.operators.tagging import tag_names
from linkloom.sources.schemas import INPUT_SCHEMAS
from linkloom.sources.store import TableStore


def tag_mentions_in_text(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect and classify named entities in raw `documents`, and write the linker's two mention tables."""
    store = TableStore(spark, output_dir)
    tagged = store.save(
        "tagged_names", tag_names(Dataset(spark, data_dir).spread("documents"))
    )
    tables = {
        "mention": tagged.selectExpr(
            "mid",
            "sentence_id",
            "doc_id",
            "mention_text",
            "CAST(NULL AS TIMESTAMP_LTZ)",
        ),
        "mention_feature_type": tagged.select("mid", "mention_type"),
    }
    store.save_all(
        {name: df.toDF(*INPUT_SCHEMAS[name].names) for name, df in tables.items()}
    )
    return tagged


def extract_mention_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute text features for all mentions, and write each to a `feature_<name>` table of (mention_id, value)."""
    store = TableStore(spark, output_dir)
    wide_df = store.save(
        "mention_features",
        features.text_features(_load_repartitioned_mentions(spark, data_dir)),
    )
    feature_tables = {
        name: wide_df.select("mention_id", name) for name in features.TEXT_FEATURES
    }
    feature_tables["unigrams"] = features.unigrams(wide_df)
    store.save_all(
        {
            f"feature_{name}": df.toDF("mention_id", "value")
            for name, df in feature_tables.items()
        }
    )
    return wide_df


def mention_unigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each mention's text into unigrams."""
    return features.unigrams(Dataset(spark, data_dir).mention_rows)


def apply_extractor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    extractor: extractors.Extractor = extractors.word_phrases,
    schema: StructType | str = extractors.PHRASE_SCHEMA,
    name: str = "phrases",
    columns: tuple[str, ...] = ("mention_id", "mention_text"),
) -> DataFrame:
    """Apply a user-defined extractor to `columns` of every mention row, and write its output to `feature_<name>`."""
    extracted = extractors.apply_extractor(
        _load_repartitioned_mentions(spark, data_dir).select(*columns),
        extractor,
        schema,
    )
    return TableStore(spark, output_dir).save(f"feature_{name}", extracted)


def abbreviation_expansions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find expansions for each abbreviation among the longer mentions in the same document."""
    return features.abbreviation_expansions(Dataset(spark, data_dir).phrases)


def _load_repartitioned_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    data = Dataset(spark, data_dir)
    return data.replace(mention=data.spread("mention")).mention_rows

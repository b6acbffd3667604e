"""Coarse type classification of phrases using text and knowledge base features."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    bit_or,
    col,
    concat,
    concat_ws,
    count_if,
    element_at,
    lit,
    regexp_replace,
    sqrt,
    trim,
    try_element_at,
    when,
)

from linkloom.dataset import Dataset
from linkloom.functions.text import lowercase, normal_form, tokenize, word_count
from linkloom.operators.frames import create_local_df, union_all
from linkloom.operators.prepare import COARSE_TYPE, COARSE_TYPES, get_feature_values
from linkloom.operators.skew import skew_join
from linkloom.sources.scratch import materialize

NUM_HASH_FEATURES = 2**18


def typed_phrases(data: Dataset) -> DataFrame:
    """Return one (mid, doc_id, has_words, given_type) row per phrase, using its smallest document id.

    `given_type` is null unless the tagger assigned exactly one of `COARSE_TYPES`.
    """
    types = data.phrase_types.where(col("mention_type").isin(*COARSE_TYPES))
    combined = data.phrases.select("mid", "doc_id", "mention_text").unionByName(
        types, allowMissingColumns=True
    )
    phrases = combined.groupBy("mid").agg(
        F.min("doc_id").alias("doc_id"),
        (count_if(word_count("mention_text") > 0) > 0).alias("has_words"),
        when(
            F.min("mention_type") == F.max("mention_type"), F.min("mention_type")
        ).alias("given_type"),
    )
    return phrases.where("doc_id IS NOT NULL")


def phrase_texts(phrases: DataFrame, data: Dataset) -> DataFrame:
    """Join `typed_phrases` rows to their distinct non-blank texts. Phrases with none get an empty `mention_text`."""
    non_blank_texts = (
        data.phrases.select("mid", "mention_text")
        .where(word_count("mention_text") > 0)
        .distinct()
    )
    blank_phrases = phrases.where("NOT has_words").withColumn("mention_text", lit(""))
    return skew_join(phrases, non_blank_texts, "mid").unionByName(blank_phrases)


def extract_type_features(texts: DataFrame, data: Dataset) -> DataFrame:
    """Return (mention_text, cues) per distinct text, with its tokens, word shape and matching entities' types."""
    aliases = union_all(
        df.toDF("entity_id", "alias")
        for df in (data.real_entities, data.redirects, data.disambiguations)
    )
    types = get_feature_values(data["entity_feature"], COARSE_TYPE, "type").withColumn(
        "type", trim("type")
    )
    alias_type_masks = (
        skew_join(
            aliases,
            types.where(col("type").isin(*COARSE_TYPES)).distinct(),
            "entity_id",
        )
        .groupBy(normal_form("alias").alias("form"))
        .agg(bit_or(F.pow(2, _label_index("type")).cast("int")).alias("known_types"))
    )
    distinct_texts = (
        texts.select("mention_text")
        .distinct()
        .withColumn("form", normal_form("mention_text"))
    )
    tokens = tokenize(lowercase("mention_text"))
    shape = regexp_replace(
        regexp_replace("mention_text", r"\p{Lu}+", "A"), r"[\p{Ll}\p{M}]+", "a"
    )
    first_token, last_token = (try_element_at(tokens, lit(index)) for index in (1, -1))
    scalar_features = {
        "form": "form",
        "known": "known_types",
        "shape": shape,
        "first": first_token,
        "last": last_token,
    }
    features = concat(
        tokens,
        array(
            *(
                concat_ws(" ", lit(f"<{name}>"), value)
                for name, value in scalar_features.items()
            )
        ),
    )
    return skew_join(distinct_texts, alias_type_masks, "form", "left").select(
        "mention_text", features.alias("cues")
    )


def train_type_model(labeled_phrases: DataFrame, features: DataFrame) -> PipelineModel:
    """Fit naive Bayes on phrases with a `given_type`, using one weighted example per (text, type) pair."""
    counts = labeled_phrases.groupBy(
        "mention_text", _label_index("given_type").alias("label")
    ).count()
    # Square-root weighting prevents one very frequent name from dominating features shared by many names.
    examples = counts.join(features, "mention_text").select(
        "cues", "label", sqrt("count").alias("weight")
    )
    # Add one featureless example per type so that every class exists, even if absent from the training data.
    priors = [([], label, 1.0) for label in range(len(COARSE_TYPES))]
    examples = examples.union(
        create_local_df(
            features.sparkSession,
            priors,
            "cues array<string>, label long, weight double",
        )
    )
    hashing_tf = HashingTF(
        inputCol="cues",
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
    )
    return Pipeline(
        stages=[hashing_tf, NaiveBayes(weightCol="weight", smoothing=0.1)]
    ).fit(examples)


def predict_types(
    model: PipelineModel, features: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return (mid, predicted_type), choosing the type with the highest total log score over a phrase's `texts`."""
    scored = materialize(
        model.transform(features).select(
            "mention_text", vector_to_array("rawPrediction").alias("logs")
        )
    )
    log_scores = array(
        *(F.sum(col("logs")[label]) for label in range(len(COARSE_TYPES)))
    )
    best_type = element_at(
        lit(list(COARSE_TYPES)),
        array_position(log_scores, array_max(log_scores)).cast("int"),
    )
    return (
        skew_join(texts, scored, "mention_text")
        .groupBy("mid")
        .agg(best_type.alias("predicted_type"))
    )


def _label_index(type_col: str) -> Column:
    return array_position(lit(list(COARSE_TYPES)), col(type_col)) - 1

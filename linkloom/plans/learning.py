"""Supervised training jobs. Those that use a holdout set split on the last digit of an id."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, right

from linkloom.dataset import Dataset
from linkloom.learning import link_features, mention_types
from linkloom.learning.forest import train_forest
from linkloom.learning.weights import fit_weights
from linkloom.linker import Linker
from linkloom.operators.answer_files import AnswerKey
from linkloom.operators.frames import create_local_df
from linkloom.plans.diagnostics import add_labels
from linkloom.rules.catalog import DEFAULT_RULES, REFINED_RULES
from linkloom.rules.model import RuleSet
from linkloom.rules.storage import save_rules
from linkloom.sources.scratch import materialize
from linkloom.sources.store import TableStore

HELD_OUT_DIGITS = ("8", "9")


def is_held_out(id_column: str) -> Column:
    """Return a boolean column indicating whether a query or document is in the holdout set."""
    return right(col(id_column), lit(1)).isin(*HELD_OUT_DIGITS).alias("held_out")


def learn_rule_weights(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: RuleSet = DEFAULT_RULES,
) -> DataFrame:
    """Fit the candidate rule weights on the full answer key, and save the rule set to `rules.json`."""
    data = Dataset(spark, data_dir)
    return _learn_weights(
        add_labels(Linker(data, rules).query_results(), data),
        rules,
        TableStore(spark, output_dir),
    )


def learn_refined_weights(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: RuleSet = REFINED_RULES,
) -> DataFrame:
    """Jointly fit candidate and refinement weights, excluding held-out queries, and save them to `rules.json`."""
    data = Dataset(spark, data_dir)
    train_df = add_labels(
        Linker(data, rules).query_results().where(~is_held_out("query_id")), data
    )
    return _learn_weights(train_df, rules, TableStore(spark, output_dir))


def learned_query_linker(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a ranker on rule, name, anchor and context features, save it, and use it to answer every query."""
    linker = Linker(Dataset(spark, data_dir), REFINED_RULES)
    links = materialize(
        link_features.link_features(link_features.enrich_query_results(linker))
    )
    train_df = add_labels(links.where(~is_held_out("query_id")), linker.data)
    model = train_forest(
        train_df, link_features.link_feature_names(linker.rules), "is_correct"
    )
    predictions = _save_and_reload_model(
        model, TableStore(spark, output_dir), "link_ranker"
    ).transform(links)
    answers = linker.answers(predictions.withColumn("score", col("estimate")))
    return answers.select("query_id", is_held_out("query_id"), "entity_id", "answer")


def learned_nil_detector(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a model that predicts whether a query's entity is missing from the knowledge base."""
    data = Dataset(spark, data_dir)
    enriched = link_features.enrich_query_results(Linker(data, REFINED_RULES))
    queries = materialize(link_features.query_features(enriched, data))
    train_df = queries.where(~is_held_out("query_id")).join(
        AnswerKey(data["answer_key"]).queries, "query_id"
    )
    model = train_forest(train_df, link_features.QUERY_FEATURES, "accepts_nil")
    predictions = _save_and_reload_model(
        model, TableStore(spark, output_dir), "nil_detector"
    ).transform(queries)
    return predictions.select(
        "query_id", is_held_out("query_id"), col("estimate").alias("nil_probability")
    )


def learned_mention_types(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a coarse type classifier on labelled phrases, and predict a type for every phrase.

    Saves the model, and writes `mention_feature_type` rows for the unlabelled phrases to `predicted_types`.
    """
    data = Dataset(spark, data_dir)
    store = TableStore(spark, output_dir)
    phrases = materialize(mention_types.typed_phrases(data)).withColumn(
        "held_out", is_held_out("doc_id")
    )
    texts = materialize(mention_types.phrase_texts(phrases, data))
    features = materialize(mention_types.extract_type_features(texts, data))
    model = mention_types.train_type_model(
        texts.where("given_type IS NOT NULL AND NOT held_out"), features
    )
    predictions = phrases.join(
        mention_types.predict_types(
            _save_and_reload_model(model, store, "type_classifier"), features, texts
        ),
        "mid",
    )
    predictions = materialize(predictions)
    unlabelled = predictions.where("given_type IS NULL")
    store.save(
        "predicted_types",
        unlabelled.selectExpr("mid AS mid1", "predicted_type AS featurevalue2"),
    )
    return predictions.select("mid", "held_out", "given_type", "predicted_type")


def _learn_weights(train_df: DataFrame, rules: RuleSet, store: TableStore) -> DataFrame:
    fitted_rules, n_examples = fit_weights(train_df, rules)
    save_rules(store.spark, fitted_rules, store.path("rules.json"))
    rows = [(rule.name, rule.weight, n_examples[rule.name]) for rule in fitted_rules]
    return create_local_df(
        store.spark, rows, "rule_name string, weight double, n_examples long"
    )


def _save_and_reload_model(
    model: PipelineModel, store: TableStore, name: str
) -> PipelineModel:
    """Save and reload a model, so that predictions come from the same artifact that downstream jobs will load."""
    model.write().overwrite().save(store.path(name))
    return PipelineModel.load(store.path(name))

"""Built-in and user-defined text features for mentions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, explode

from linkloom.functions import text
from linkloom.operators.frames import drop_nulls
from linkloom.operators.skew import skew_join

TEXT_FEATURES = {
    "abbreviation": text.capitals,
    "text_lc": text.lowercase,
    "alphanumeric": text.alphanumeric,
    "alphanumeric_lc": text.normal_form,
    "num_words": text.word_count,
}


def text_features(mentions: DataFrame) -> DataFrame:
    """Return (mention_id, mention_text) and one column per `TEXT_FEATURES` entry for rows with non-null text."""
    features = (
        feature_fn("mention_text").alias(name)
        for name, feature_fn in TEXT_FEATURES.items()
    )
    return drop_nulls(mentions, "mention_text").select(
        "mention_id", "mention_text", *features
    )


def unigrams(mentions: DataFrame) -> DataFrame:
    """Return one (mention_id, token) row per token occurrence."""
    return mentions.select(
        "mention_id", explode(text.tokenize("mention_text")).alias("token")
    )


def abbreviation_expansions(phrases: DataFrame) -> DataFrame:
    """Match each abbreviation to the texts in the same document whose capital letters spell it.

    Returns (doc_id, short_text, long_text, n_short, n_long), counting the distinct phrases with each text.
    Each expansion maps to only one abbreviation, so the output is never larger than the document.
    """
    abbreviations = (
        phrases.where(col("mention_text").rlike(r"\A[A-Z]{2,}\z"))
        .groupBy("doc_id", col("mention_text").alias("short_text"))
        .agg(count_distinct("mid").alias("n_short"))
    )
    expansions = phrases.where(text.word_count("mention_text") >= 2).select(
        "doc_id",
        text.capitals("mention_text").alias("short_text"),
        col("mention_text").alias("long_text"),
        "mid",
    )
    pairs = skew_join(expansions, abbreviations, ["doc_id", "short_text"])
    return pairs.groupBy("doc_id", "short_text", "long_text", "n_short").agg(
        count_distinct("mid").alias("n_long")
    )

"""Word-level language identification with character n-gram backoff (the HeLI method, Jauhiainen et al., 2016).

A word in any language's vocabulary is scored by its log frequency in each language. An out-of-vocabulary word is
scored by the mean log frequency of its longest character n-grams found in the model. A language that lacks a known
feature gets a fixed penalty for it. The prediction is the language with the highest mean score over a text's words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, desc, expr

from linkloom.llm.arrays import (
    RaggedArray,
    dictionary_encode_lists,
    hash_ngrams,
    hash_strings,
    lengths_to_offsets,
    ranges,
    split_batches,
    iter_slices,
)
from linkloom.operators.skew import broadcast_if_small, skew_join
from linkloom.sources.scratch import materialize, short_lived_tables

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
MAX_FEATURES = 2_000_000
MIN_SCORE = 0.5

_WORD_FEATURE_KIND = 0
_NON_WORD_PATTERN = r"[^\p{L}\p{M}]+"
_LETTER_PATTERN = r"\p{L}"


@dataclass(frozen=True)
class LanguageModel:
    """Model entries sorted by `features` (word or n-gram hashes); `gains` are log frequencies minus the penalty."""

    languages: list[str]
    features: np.ndarray
    language_numbers: np.ndarray
    gains: np.ndarray
    longest_gram: int


@short_lived_tables()
def train_language_model(
    labelled: DataFrame,
    longest_gram: int = MAX_NGRAM_LENGTH,
    max_features: int = MAX_FEATURES,
) -> LanguageModel:
    """Train on the word and n-gram counts of rows with a non-null `text` and `lang`, including duplicate rows.

    The model is broadcast, so it is capped at `max_features` entries, split evenly across (language, feature kind)
    groups. Each group keeps its most frequent features; rarer words are scored as out-of-vocabulary.
    """
    word_counts = materialize(
        labelled.select("lang", "text")
        .where("lang IS NOT NULL AND text IS NOT NULL")
        .mapInArrow(_count_words, "lang string, word string, n long")
        .groupBy("lang", "word")
        .agg(F.sum("n").alias("n"))
    )
    feature_counts = materialize(
        word_counts.mapInArrow(
            partial(_count_features, longest=longest_gram),
            "lang string, kind int, feature long, n long",
        )
        .groupBy("lang", "kind", "feature")
        .agg(F.sum("n").alias("n"))
    )
    entries = _select_top_features(feature_counts, max_features).toArrow()
    languages = pc.unique(entries["lang"]).sort()
    features = entries["feature"].to_numpy().view(np.uint64)
    log_frequencies = entries["log_frequency"].to_numpy()
    # Treat a feature missing from a language as ten times rarer than the rarest known feature.
    penalty = log_frequencies.min(initial=0) - math.log(10)
    order = np.argsort(features)
    return LanguageModel(
        languages.to_pylist(),
        features[order],
        pc.index_in(entries["lang"], languages).to_numpy()[order],
        (log_frequencies - penalty)[order],
        longest_gram,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and a `score` from 0 to 1 to each row, using only its full `text`. Requires no shuffle.

    The score is the predicted language's normalized likelihood for an average word, times the fraction of words with
    at least one letter known to the model, so mixed-language texts and unknown scripts score low. Ties go to the
    first language in code point order. A null text, a text without letters, or an empty model gives `und` and 0.
    """
    prediction = _prediction_column(docs, model)
    return docs.withColumns(
        {"lang_pred": prediction.language, "score": prediction.score}
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = MIN_SCORE,
    languages: list[str] | None = None,
) -> DataFrame:
    """Keep rows whose language is identified with at least `min_score` and is in `languages`, if given.

    A model without languages cannot classify text, so it only drops rows that contain no letters.
    """
    if not model.languages:
        return docs.where(col("text").rlike(_LETTER_PATTERN))
    prediction = _prediction_column(docs, model)
    is_allowed = (
        prediction.language != UNDETERMINED
        if languages is None
        else prediction.language.isin(languages)
    )
    return docs.where(is_allowed & (prediction.score >= min_score))


def _select_top_features(feature_counts: DataFrame, max_features: int) -> DataFrame:
    """Keep the most frequent features per (lang, kind), using histogram cutoffs to avoid sorting the features."""
    histogram = materialize(
        feature_counts.groupBy("lang", "kind", "n").agg(count("*").alias("features"))
    )
    max_per_group = max_features // max(
        histogram.select("lang", "kind").distinct().count(), 1
    )
    window = Window.partitionBy("lang", "kind")
    cutoffs = materialize(
        histogram.withColumn("rank", F.sum("features").over(window.orderBy(desc("n"))))
        .groupBy("lang", "kind")
        .agg(
            expr(f"min(n) FILTER (WHERE rank <= {max_per_group}) AS least"),
            expr("sum(n * features) AS total"),
        )
    )
    top_features = skew_join(
        feature_counts, broadcast_if_small(cutoffs), ["lang", "kind"]
    ).where("n >= least")
    return top_features.selectExpr(
        "lang", "feature", "float(ln(n / total)) AS log_frequency"
    )


def _words(texts: pa.Array) -> tuple[RaggedArray, pa.Array]:
    """Tokenize texts into lowercase runs of letters and marks, returning word indices and the vocabulary.

    Regexes are only evaluated on distinct tokens.
    """
    tokens, distinct_tokens = dictionary_encode_lists(pc.ascii_split_whitespace(texts))
    parts, vocabulary = dictionary_encode_lists(
        pc.split_pattern_regex(pc.utf8_lower(distinct_tokens), _NON_WORD_PATTERN)
    )
    has_letter = pc.match_substring_regex(vocabulary, _LETTER_PATTERN).to_numpy(
        zero_copy_only=False
    )
    words = parts.where(has_letter[parts.values]).take(tokens.values)
    return RaggedArray(words.values, words.offsets[tokens.offsets]), vocabulary


def _features(words: pa.Array, kind: int) -> RaggedArray:
    """Hash each word, or its character n-grams of length `kind`. For `kind` >= 2, pad both ends with a space."""
    if kind == _WORD_FEATURE_KIND:
        return RaggedArray(hash_strings(words), np.arange(len(words) + 1))
    padding = " " * (kind > 1)
    joined = (
        padding + (2 * padding).join(words.to_numpy(zero_copy_only=False)) + padding
    )
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(np.uint64)
    return hash_ngrams(
        RaggedArray(
            code_points,
            lengths_to_offsets(pc.utf8_length(words).to_numpy() + 2 * len(padding)),
        ),
        kind,
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, 8 << 20):
        for language in pc.unique(batch["lang"]):
            words, vocabulary = _words(
                batch["text"].filter(pc.equal(batch["lang"], language))
            )
            counts = np.bincount(words.values, minlength=len(vocabulary))
            columns = {
                "lang": pa.repeat(language, len(vocabulary)),
                "word": vocabulary,
                "n": counts,
            }
            yield pa.record_batch(columns).filter(counts > 0)


def _count_features(
    batches: Iterator[pa.RecordBatch], longest: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for kind in range(longest + 1):
            features = _features(batch["word"], kind)
            rows = pa.table(batch.select(["lang", "n"]).take(features.rows()))
            rows = rows.append_column(
                "feature", pa.array(features.values.view(np.int64))
            )
            counts = rows.group_by(["lang", "feature"], use_threads=False).aggregate(
                [("n", "sum")]
            )
            kinds = np.full(len(counts), kind, np.int32)
            columns = {
                "lang": counts["lang"],
                "kind": kinds,
                "feature": counts["feature"],
                "n": counts["n_sum"],
            }
            yield from pa.table(columns).to_batches()


def _prediction_column(docs: DataFrame, model: LanguageModel) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    @arrow_udf("language string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _predict(texts[chunk], LanguageModel(**broadcast_model.value))
                for chunk in iter_slices(texts)
            ]
        )

    return predict("text")


def _predict(texts: pa.Array, model: LanguageModel) -> pa.StructArray:
    words, vocabulary = _words(texts)
    row_indices = words.rows()
    n_words = words.lengths()
    language_indices = np.full(len(texts), len(model.languages))
    scores = np.zeros(len(texts))

    def mean_per_text(word_values: np.ndarray) -> np.ndarray:
        return np.bincount(
            row_indices, word_values[words.values], len(texts)
        ) / np.maximum(n_words, 1)

    if model.languages:
        gains, is_scored = _score_words(vocabulary, model)
        mean_gains = np.stack(
            [mean_per_text(language_gains) for language_gains in gains]
        )
        language_indices = np.where(
            n_words > 0, mean_gains.argmax(axis=0), language_indices
        )
        scores = mean_per_text(is_scored) / np.exp(
            mean_gains - mean_gains.max(axis=0)
        ).sum(axis=0)
    labels = pa.array([*model.languages, UNDETERMINED]).take(language_indices)
    return pa.StructArray.from_arrays([labels, scores], ["language", "score"])


def _score_words(
    words: pa.Array, model: LanguageModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's score per language, and a mask of the words that matched any model feature."""
    gains = np.zeros((len(model.languages), len(words)), np.float32)
    is_scored = np.zeros(len(words), bool)
    for kind in (_WORD_FEATURE_KIND, *range(model.longest_gram, 0, -1)):
        unscored = np.flatnonzero(~is_scored)
        features = _features(words.take(unscored), kind)
        distinct_features, inverse = np.unique(features.values, return_inverse=True)
        start, end = (
            np.searchsorted(model.features, distinct_features, side)[inverse]
            for side in ("left", "right")
        )
        word_indices = unscored[features.rows()]
        n_matched = np.bincount(word_indices[end > start], minlength=len(words)).astype(
            np.float32
        )
        entries = ranges(start, end - start)
        word_indices = np.repeat(word_indices, end - start)
        np.add.at(
            gains,
            (model.language_numbers[entries], word_indices),
            model.gains[entries] / n_matched[word_indices],
        )
        is_scored |= n_matched > 0
    return gains, is_scored

import math
from collections import Counter

import pytest

from linkloom.llm.language import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    make_numbered_documents,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)

TRAINING = [
    (doc_id, generate_text(doc_id, 60, language), language)
    for doc_id in range(10)
    for language in SYLLABLES
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(documents(spark, TRAINING))


def predict_languages(spark, texts, model):
    return [
        (row.lang_pred, row.score)
        for row in identify_languages(make_numbered_documents(spark, texts), model)
        .orderBy("doc_id")
        .collect()
    ]


def features(word, length):
    padded = f" {word} " if length > 1 else word
    return (
        [padded[start : start + length] for start in range(len(padded) - length + 1)]
        if length
        else [word]
    )


def compute_reference_score(text):
    counts = {
        (language, length): Counter() for language in SYLLABLES for length in range(5)
    }
    for _, sample, language in TRAINING:
        for length in range(5):
            counts[language, length].update(
                ngram for word in sample.split() for ngram in features(word, length)
            )
    log_probs = {
        key: {ngram: math.log(n / freq.total()) for ngram, n in freq.items()}
        for key, freq in counts.items()
    }
    penalty = min(min(table.values()) for table in log_probs.values()) - math.log(10)

    mean_scores = Counter()
    for word in text.split():
        for length in (0, 4, 3, 2, 1):
            if known_ngrams := [
                ngram
                for ngram in features(word, length)
                if any(ngram in log_probs[lang, length] for lang in SYLLABLES)
            ]:
                for lang in SYLLABLES:
                    score = sum(
                        log_probs[lang, length].get(ngram, penalty)
                        for ngram in known_ngrams
                    ) / len(known_ngrams)
                    mean_scores[lang] += score / len(text.split())
                break
    ((best_lang, best_score),) = mean_scores.most_common(1)
    return best_lang, pytest.approx(
        1 / sum(math.exp(mean - best_score) for mean in mean_scores.values()), abs=1e-4
    )


def test_scores_match_reference_ngram_backoff(spark, model):
    texts = [
        TRAINING[0][1].split()[0],
        "lomi rasi",
        "kalomitunerasi",
        "xschx",
        "xñox",
        "xöx",
        generate_text("new", 30, "bb"),
    ]
    assert predict_languages(spark, texts, model) == [
        compute_reference_score(text) for text in texts
    ]


@pytest.mark.parametrize("max_features", [1_000_000, 600])
def test_model_respects_max_features_and_identifies_short_unseen_texts(
    spark, max_features
):
    model = train_language_model(documents(spark, TRAINING), max_features=max_features)
    languages = [*SYLLABLES] * 100
    predictions = predict_languages(
        spark,
        [
            generate_text(f"unseen {n}", 4, lang).upper() + "!"
            for n, lang in enumerate(languages)
        ],
        model,
    )
    assert len(model.features) <= max_features
    assert (
        sum(
            predicted == lang
            for (predicted, _), lang in zip(predictions, languages, strict=True)
        )
        >= 294
    )


def test_prediction_uses_full_text(spark, model):
    assert (
        predict_languages(
            spark,
            [f"{generate_text(1, 20_000, 'aa')} {generate_text(1, 30_000, 'cc')}"],
            model,
        )[0][0]
        == "cc"
    )


def test_filter_drops_unknown_scripts_and_excluded_languages_without_shuffle(
    spark, model
):
    docs = make_numbered_documents(
        spark,
        [
            generate_text(1, 9, "aa"),
            generate_text(2, 9, "bb"),
            "日本語 の 文章",
            "123 \u0301",
            None,
        ],
    )
    assert [row.doc_id for row in filter_by_language(docs, model).collect()] == [0, 1]
    assert [
        row.doc_id
        for row in filter_by_language(docs, model, languages=["bb"]).collect()
    ] == [1]
    assert "Exchange" not in get_physical_plan(filter_by_language(docs, model))


def test_handles_edge_case_rows(spark):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    model = train_language_model(docs)
    results = identify_languages(docs, model).collect()
    assert [
        row.lang_pred for row in results
    ] == "aa aa bb aa aa bb und und und und und cc aa aa".split()
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0 < row.score <= 1
        for row in results
    )
    assert filter_by_language(docs, model).schema == docs.schema


def test_model_without_labels_predicts_und_and_drops_only_texts_without_letters(spark):
    docs = make_numbered_documents(spark, ["some words", "42"])
    model = train_language_model(docs)
    assert predict_languages(spark, ["some words"], model) == [("und", 0)]
    assert [row.doc_id for row in filter_by_language(docs, model).collect()] == [0]

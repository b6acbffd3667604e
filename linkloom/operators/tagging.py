"""Rule-based named entity recognition on raw text, using capitalization and corpus statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    arrays_overlap,
    bool_or,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    get,
    greatest,
    isnotnull,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    when,
    zeroifnull,
)

from linkloom.functions.text import lowercase, tokenize
from linkloom.operators.skew import skew_join
from linkloom.sources.scratch import materialize, materialize_all

# Lowercase cue words for English, German, French and Spanish.
TITLES = "mr mrs ms dr prof sir president senator herr frau mme mlle sr sra".split()
ORGANIZATION_WORDS = """
    agency airlines association bank board club college commission committee company corp corporation council court
    department federation foundation fund group holdings inc industries institute league ltd ministry museum office
    party press school society trust union university works gmbh verein société sociedad
""".split()
LOCATION_WORDS = """
    bay cape city county fort gulf island isle kingdom lake mount port province republic river sea state states
    street valley stadt ville ciudad
""".split()
LOCATION_PREFIXES = (
    "new north south east west upper lower great united saint san santa".split()
)
PARTICLES = "van von der den de del della di da du bin ibn al".split()
BEFORE_PERSON = "by said says told with".split()
AFTER_PERSON = "said says spoke told wrote asked who".split()
BEFORE_ORGANIZATION = "the".split()
BEFORE_LOCATION = "in at near from aus nach à dans desde".split()

# Words that are not names but are capitalized, either always or at the start of a sentence.
WEEKDAYS = "monday tuesday wednesday thursday friday saturday sunday".split()
MONTHS = "january february march april may june july august september october november december".split()
OPENING_WORDS = """
    a an the this that these those it its he she they we you his her their our my your there here
    in on at by for from to of with after before during since until about as if when while although because
    and but or so yet however then now today yesterday tomorrow what who why how where no not nothing all some many
    der die das ein eine und im le la les un une et el los las una en
""".split()

# Weights in a type's score for cues inside a name and cues adjacent to it, respectively.
INNER_VOTES, OUTER_VOTES = 3, 1


def _regex_alternation(words: Sequence[str]) -> str:
    return f"(?:{'|'.join(words)})"


_TITLE = f"(?i:{_regex_alternation(TITLES)})"
# An initial, or a capitalized word other than a title or weekday, optionally with an apostrophe, hyphen or ampersand.
_WORD = (
    r"(?=\p{Lu})(?!(?i:%s)\b).(?:\.|[\p{L}\p{M}\p{N}]*+(?:['’-][\p{L}\p{M}]{2,}+|&\p{Lu}++)*+)"
    % _regex_alternation(TITLES + WEEKDAYS)
)
# A separator between two words of a name. "Of" and "for" are allowed only after an organization or location word.
_CONNECTOR = (
    r"(?:\h(?:&\h|(?:%s\h){1,2})?|(?<=\.)|(?<=\b(?i:%s))\h(?:of|for)(?:\hthe)?\h)"
    % (
        _regex_alternation(PARTICLES),
        _regex_alternation(ORGANIZATION_WORDS + LOCATION_WORDS),
    )
)
_CAPITALIZED_RUN = r"(?=\p{Lu})(?<![\p{L}\p{M}\p{N}.-])%s(?:%s%s)*+" % (
    _WORD,
    _CONNECTOR,
    _WORD,
)
# A URL, email, path or identifier, where capitals do not indicate names. Two words joined only by a slash do not match.
_ADDRESS = r"(?<!\S)(?=[^\s@_=]*+[@_=]|/|[^\s.:]*+[.:][^\s/]*+/)\S*[\p{L}\p{N}]"
# A line break, or whitespace after a sentence. The period after an initial or title does not end a sentence.
_SENTENCE_BREAK = r"\s(?<=\n|[.!?]\s)(?<!(?<!&)\b\p{Lu}\.\h)(?<!\b%s\.\h)\s*+" % _TITLE


def tag_names(documents: DataFrame) -> DataFrame:
    """Extract mentions from (doc_id, text) rows as (mid, doc_id, sentence_id, mention_text, mention_type).

    A mention is a span of capitalized words, optionally connected by particles, "&" and some uses of "of". For
    sentence-initial and single-word spans, corpus statistics determine whether the first word is part of a name.
    Each name is assigned one type, based on cues aggregated over all of its occurrences.
    """
    spans, lowercase_counts = materialize_all(
        _extract_capitalized_runs(documents), _count_lowercase_words(documents)
    )
    mentions = materialize(_strip_leading_common_words(spans, lowercase_counts))
    return skew_join(mentions, _infer_mention_types(mentions), "mention_text").select(
        concat_ws("_", "doc_id", "sentence_no", "run_no").alias("mid"),
        col("doc_id").cast("string"),
        concat(lit("S"), col("sentence_no") + 1).alias("sentence_id"),
        "mention_text",
        "mention_type",
    )


def _extract_capitalized_runs(documents: DataFrame) -> DataFrame:
    """Return each capitalized span's `words`, the words `before` and `after` it, and whether it `opens` a sentence."""
    sentences = split(regexp_replace("text", _ADDRESS, "x"), _SENTENCE_BREAK)
    sentences = documents.select(
        "doc_id", posexplode(sentences).alias("sentence_no", "text")
    )
    spans = sentences.withColumn("gaps", split("text", _CAPITALIZED_RUN)).select(
        "*",
        posexplode(regexp_extract_all("text", lit(_CAPITALIZED_RUN), 0)).alias(
            "run_no", "run"
        ),
    )
    left_context, right_context = (
        get("gaps", col("run_no") + offset) for offset in (0, 1)
    )
    return spans.select(
        "doc_id",
        "sentence_no",
        "run_no",
        tokenize("run").alias("words"),
        lowercase(regexp_extract(left_context, r"(?<!\p{L})(\p{L}++)\.?\h\z", 1)).alias(
            "before"
        ),
        regexp_extract(right_context, r"\A,?\h(\p{Ll}++)", 1).alias("after"),
        ((col("run_no") == 0) & ~left_context.rlike(r"\p{L}")).alias("opens"),
    )


def _count_lowercase_words(documents: DataFrame) -> DataFrame:
    words = regexp_extract_all("text", lit(r"(?<![\p{L}\p{M}])\p{Ll}[\p{L}\p{M}]*+"), 0)
    return (
        documents.select(explode(words).alias("word"))
        .groupBy("word")
        .agg(count("*").alias("n_lower"))
    )


def _strip_leading_common_words(
    spans: DataFrame, lowercase_counts: DataFrame
) -> DataFrame:
    """Strip a leading common word from each span and drop spans that are no longer names.

    A word is common if it is usually lowercase, unless the whole span also occurs mid-sentence. A word that only
    occurs alone at the start of sentences is kept as a name if a cue follows it or it has an internal capital.
    """
    mid_sentence_words = spans.selectExpr(
        "explode(slice(words, if(opens, 2, 1), size(words))) AS word"
    )
    capitalized_counts = mid_sentence_words.groupBy(
        lowercase("word").alias("word")
    ).agg(count("*").alias("n_upper"))
    case_counts = capitalized_counts.join(lowercase_counts, "word", "full")
    mid_sentence_spans = (
        spans.where("NOT opens AND size(words) > 1")
        .selectExpr("words", "true AS is_attested")
        .distinct()
    )
    spans = skew_join(
        spans.withColumn("word", lowercase(get("words", 0))),
        case_counts,
        "word",
        "left",
    )
    spans = skew_join(spans, mid_sentence_spans, "words", "left")

    capitalized_margin = zeroifnull("n_upper") - zeroifnull("n_lower")
    first_word = col("word")
    starts_sentence = col("opens")
    is_single_word = size("words") == 1
    is_name_prefix = first_word.isin(
        LOCATION_PREFIXES + LOCATION_WORDS + ORGANIZATION_WORDS
    )
    is_part_of_name = isnotnull("is_attested") | (is_name_prefix & ~is_single_word)
    has_cue = col("after").isin(AFTER_PERSON) | get("words", 0).rlike(
        r"[\p{Ll}&]\p{Lu}"
    )
    is_ambiguous = (
        starts_sentence & is_single_word & (capitalized_margin == 0) & ~has_cue
    )
    is_common_word = ~is_part_of_name & (
        ((starts_sentence | is_single_word) & (capitalized_margin < 0))
        | (starts_sentence & first_word.isin(OPENING_WORDS))
        | is_ambiguous
    )

    text = array_join("words", " ")
    mentions = spans.withColumns(
        {
            "mention_text": when(
                is_common_word, regexp_replace(text, r"\A\S++\P{Lu}*+", "")
            ).otherwise(text),
            "before": when(is_common_word, first_word).otherwise(col("before")),
        }
    )
    is_name = col("mention_text").rlike(r"\p{L}.*\p{L}") & ~lowercase(
        "mention_text"
    ).isin(MONTHS)
    return mentions.where(is_name).select(
        "doc_id", "sentence_no", "run_no", "mention_text", "before", "after"
    )


def _infer_mention_types(mentions: DataFrame) -> DataFrame:
    """Return (mention_text, mention_type). Without cues, single words default to LOCATION and longer names to PERSON."""
    text = col("mention_text")
    words = array_distinct(tokenize(lowercase("mention_text")))

    def score_type(
        has_internal_cue: Column,
        before_cues: Sequence[str],
        after_cues: Sequence[str],
        is_default: Column,
    ) -> Column:
        context_cue_rate = count_if(
            col("before").isin(before_cues) | col("after").isin(after_cues)
        ) / count("*")
        return (
            INNER_VOTES * has_internal_cue.cast("int")
            + OUTER_VOTES * context_cue_rate
            + is_default.cast("int") / 4
        )

    has_title_or_initial = bool_or(col("before").isin(TITLES)) | text.rlike(
        r"(^| )\p{Lu}\. "
    )
    is_organization = arrays_overlap(words, lit(ORGANIZATION_WORDS)) | text.rlike(
        r"^[\p{Lu}.]+$|&"
    )
    is_location = (
        arrays_overlap(words, lit(LOCATION_WORDS))
        | get(words, 0).isin(LOCATION_PREFIXES)
    ) & ~is_organization
    type_scores = {
        "PERSON": score_type(
            has_title_or_initial & ~is_organization,
            BEFORE_PERSON,
            AFTER_PERSON,
            size(words) > 1,
        ),
        "ORGANIZATION": score_type(
            is_organization, BEFORE_ORGANIZATION, [], lit(False)
        ),
        "LOCATION": score_type(is_location, BEFORE_LOCATION, [], size(words) == 1),
    }
    best_type = greatest(
        *(
            struct(score.alias("votes"), lit(label).alias("type"))
            for label, score in type_scores.items()
        )
    )
    return mentions.groupBy("mention_text").agg(best_type["type"].alias("mention_type"))

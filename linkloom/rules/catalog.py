"""The built-in rules and their default weights."""

from __future__ import annotations

from pyspark.sql import DataFrame

from linkloom.dataset import Scope
from linkloom.functions.identifiers import NIL_ENTITY, is_nil_entity
from linkloom.functions.text import word_count
from linkloom.operators import candidates, refinement, similarity
from linkloom.operators.features import abbreviation_expansions
from linkloom.operators.refinement import PERSON_TYPE
from linkloom.operators.sieve import bloom_filter
from linkloom.rules.model import Facts, Kind, Rule, RuleSet


def _names(scope: Scope) -> DataFrame:
    return candidates.exact_match_links(scope.data.entities, "entity_name")


def _anchor_candidates(scope: Scope) -> DataFrame:
    return candidates.exact_match_links(scope.data.anchors, "anchor")


def _redirect_candidates(scope: Scope) -> DataFrame:
    return candidates.exact_match_links(scope.data.redirects, "title")


def _search_hit_candidates(scope: Scope) -> DataFrame:
    return candidates.search_hits(scope.data["search_result"])


def _normalized_name_candidates(scope: Scope) -> DataFrame:
    spellings = candidates.normalized_spellings(
        scope.mentions, scope.data.real_entities
    )
    return candidates.as_links(
        candidates.normalized_name_links(scope.mentions, spellings)
    )


def _misspelled_name_candidates(scope: Scope) -> DataFrame:
    unmatched_texts = similarity.find_unmatched_texts(
        scope.mentions, scope.data.entities, similarity.MIN_MISSPELLED_LENGTH
    )
    return similarity.find_one_edit_matches(unmatched_texts, scope.data.real_entities)


def _word_overlap_candidates(scope: Scope) -> DataFrame:
    return similarity.find_word_overlap_matches(
        scope.mentions, scope.data.real_entities
    )


def _abbreviation_candidates(scope: Scope) -> DataFrame:
    expansions = abbreviation_expansions(scope.data.phrases)
    return candidates.abbreviation_links(
        scope.mentions, expansions, scope.data.real_entities
    )


def _less_popular_candidate_facts(scope: Scope) -> DataFrame:
    return scope.candidates.where("is_lesser").selectExpr("mention_id", "1 AS n_lesser")


def _non_nil_candidate_facts(scope: Scope) -> DataFrame:
    return scope.candidates.where(~is_nil_entity()).selectExpr(
        "mention_id", "true AS has_candidate"
    )


def _single_word_name_facts(scope: Scope) -> DataFrame:
    return scope.mentions.where(word_count("mention_text") == 1).selectExpr(
        "mention_id", "true AS is_lone_name"
    )


def _context_facts(scope: Scope) -> DataFrame:
    spans = scope.data.qualifier_spans
    candidate_scope, key_expr = (
        (scope.stand_ins.scope, scope.stand_ins.of_row)
        if scope.stand_ins
        else (scope, "mention_id")
    )
    qualifiers = candidate_scope.candidates.selectExpr(
        "mention_id AS stand_in", "explode(qualifiers) AS qualifier"
    )
    mentions = bloom_filter(
        scope.mentions.selectExpr("*", f"{key_expr} AS stand_in"),
        spans.select("doc_id"),
    )
    return refinement.find_supported_qualifiers(
        qualifiers, mentions, spans, "stand_in"
    ).toDF("mention_id", "said_elsewhere")


def _ambiguous_town_facts(scope: Scope) -> DataFrame:
    data = scope.data
    states = data.word_list("usstate")
    ambiguous_states = refinement.find_ambiguous_states(
        states, data.disambiguations, data.fine_types, data.qualified_ids
    )
    return refinement.find_mids_by_query_text(
        data.query_texts, ambiguous_states, trim=True
    ).selectExpr("mid", "true AS is_state_or_town")


def _ambiguous_code_facts(scope: Scope) -> DataFrame:
    matched_mids = refinement.find_mids_by_query_text(
        scope.data.query_texts, scope.data.word_list("ambcode"), trim=False
    )
    return matched_mids.selectExpr("mid", "true AS is_ambiguous_code")


FINE_TYPES = Facts(
    "entity_id", lambda scope: scope.data.fine_types.toDF("entity_id", "fine_types")
)
COARSE_TYPES = Facts(
    "entity_id", lambda scope: scope.data.coarse_types.toDF("entity_id", "coarse_types")
)
POPULARITY = Facts(
    "entity_id", lambda scope: refinement.classify_popularity(scope.data.popularity)
)
QUALIFIERS = Facts(
    "entity_id", lambda scope: scope.data.qualifiers.toDF("entity_id", "qualifiers")
)
MENTION_TYPES = Facts(
    "mid", lambda scope: scope.data.phrase_types.toDF("mid", "mention_types")
)
LESS_POPULAR_CANDIDATES = Facts(
    "mention_id", _less_popular_candidate_facts, from_text=True
)
SINGLE_WORD_NAMES = Facts("mention_id", _single_word_name_facts, from_text=True)
NON_NIL_CANDIDATES = Facts("mention_id", _non_nil_candidate_facts, from_text=True)

_IS_NIL_LINK = f"entity_id = '{NIL_ENTITY}'"


def make_type_penalty(name: str, weight: float, fine_type: str) -> Rule:
    """Create a rule that penalizes links to entities of the given fine type."""
    has_type = f"array_contains(fine_types, {fine_type!r})"
    return Rule(
        name,
        Kind.PENALTY,
        weight,
        reads=("entity_feature",),
        where=has_type,
        facts=(FINE_TYPES,),
    )


# NIL outweighs any single text match, so an entity must match two rules to outscore it. A top search hit matches two.
DEFAULT_RULES = RuleSet(
    "default",
    (
        Rule("everything_nil", Kind.CANDIDATE, 2.8),
        Rule("exact_str_match", Kind.CANDIDATE, 2, _names),
        Rule("wiki_link", Kind.CANDIDATE, 2, _anchor_candidates, ("page_link",)),
        Rule(
            "wiki_redirect",
            Kind.CANDIDATE,
            2,
            _redirect_candidates,
            ("entity_feature",),
        ),
        Rule(
            "top_bing_result",
            Kind.CANDIDATE,
            1,
            _search_hit_candidates,
            ("search_result",),
            where="rank = '1'",
        ),
        Rule(
            "bing_result", Kind.CANDIDATE, 2, _search_hit_candidates, ("search_result",)
        ),
    ),
)

SUPPORT_RULES = (
    Rule("believe_first_round", Kind.SUPPORT, 2),
    Rule(
        "consistent_types",
        Kind.SUPPORT,
        4,
        reads=("mention_feature_type", "entity_feature"),
        where="arrays_overlap(mention_types, coarse_types)",
        facts=(MENTION_TYPES, COARSE_TYPES),
    ),
    Rule(
        "entity_popularity",
        Kind.SUPPORT,
        0.2,
        reads=("entity_feature",),
        # Count competing candidates to avoid a self-join. An entity with both popularity flags must not count itself.
        where="is_top AND n_lesser > int(is_lesser)",
        facts=(POPULARITY, LESS_POPULAR_CANDIDATES),
    ),
    Rule(
        "dont_trust_single_name",
        Kind.SUPPORT,
        3,
        reads=("mention_feature_type",),
        where=f"{_IS_NIL_LINK} AND is_lone_name AND has_candidate AND array_contains(mention_types, '{PERSON_TYPE}')",
        facts=(MENTION_TYPES, SINGLE_WORD_NAMES, NON_NIL_CANDIDATES),
    ),
    Rule(
        "context",
        Kind.SUPPORT,
        2,
        where="arrays_overlap(qualifiers, said_elsewhere)",
        facts=(QUALIFIERS, Facts("mention_id", _context_facts)),
    ),
    Rule(
        "city_town_ambiguous",
        Kind.SUPPORT,
        10,
        reads=("word_list", "entity_feature"),
        where=f"{_IS_NIL_LINK} AND is_state_or_town",
        facts=(Facts("mid", _ambiguous_town_facts),),
    ),
    Rule(
        "state_ambiguous",
        Kind.SUPPORT,
        2,
        reads=("word_list",),
        where=f"{_IS_NIL_LINK} AND is_ambiguous_code",
        facts=(Facts("mid", _ambiguous_code_facts),),
    ),
)

# Entity types that a person, place or organization mention should not link to.
PENALTY_RULES = (
    make_type_penalty("no_social_network_user", 10, "/internet/social_network_user"),
    make_type_penalty("no_time_event", 10, "/time/event"),
    make_type_penalty("no_family_name", 2, "/people/family_name"),
    make_type_penalty("no_given_name", 10, "/base/givennames/given_name"),
    make_type_penalty("no_film", 10, "/base/wfilmbase/film"),
)

REFINED_RULES = RuleSet("refined", (*DEFAULT_RULES, *SUPPORT_RULES, *PENALTY_RULES))

# Fuzzy candidate rules for texts with no exact alias match. A name at edit distance 1 and an abbreviation
# expanded in the same document each outweigh NIL; the other two rules need a second rule to match.
INEXACT_RULES = (
    Rule(
        "normalized_name", Kind.CANDIDATE, 2, _normalized_name_candidates, ("mention",)
    ),
    Rule(
        "misspelled_name", Kind.CANDIDATE, 3, _misspelled_name_candidates, ("mention",)
    ),
    Rule("token_overlap", Kind.CANDIDATE, 1, _word_overlap_candidates, ("mention",)),
    Rule(
        "expanded_abbreviation",
        Kind.CANDIDATE,
        3,
        _abbreviation_candidates,
        ("mention",),
    ),
)

FUZZY_RULES = RuleSet("fuzzy", (*DEFAULT_RULES, *INEXACT_RULES))

# All rules that a configuration may reference.
KNOWN_RULES = RuleSet("known", (*REFINED_RULES, *INEXACT_RULES))

# For corpora without search results or word lists.
SEARCH_FREE_RULES = KNOWN_RULES.configured(
    "search_free",
    {
        "everything_nil": 1.5,
        "exact_str_match": 2,
        "wiki_link": 1,
        "wiki_redirect": 2,
        "believe_first_round": 2,
        "consistent_types": 4,
        "context": 2,
        "no_film": 10,
    },
)

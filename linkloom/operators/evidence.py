"""Build the evidence table: one row per link, with a Boolean column per rule indicating whether it matches.

Candidate rule flags are packed into bitmasks for shuffling, 63 per long. A bitwise OR both deduplicates matches
within a rule and combines different rules, so any number of rules needs only one aggregation.

Refinement batches facts in the same way. All entity facts are merged into one table and all mention facts into
another, so the links are joined twice regardless of the number of rules. For a full corpus, the links are not
joined at all: see `MentionRepresentatives`.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import cache, partial
from itertools import batched
from typing import TYPE_CHECKING, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, expr, lit

from linkloom.concurrency import run_concurrently
from linkloom.functions.identifiers import is_nil_entity
from linkloom.operators.frames import union_all
from linkloom.operators.skew import Grids, detailed_join, salted_join, skew_join
from linkloom.rules.model import Facts, Rule
from linkloom.sources.scratch import materialize

if TYPE_CHECKING:
    from linkloom.dataset import Scope

LINK = ["mention_id", "entity_id"]

_BITS_PREFIX = "_rule_bits"
_HOLDS_PREFIX = "_holds_"
_RULES_PER_WORD = 63
_AGG_FUNCTION_BY_TYPE = {"boolean": "bool_or", "int": "sum", "bigint": "sum"}


class MentionRepresentatives(NamedTuple):
    """A corpus reduced to one representative per group of mentions with the same text and candidates.

    `scope` uses the representatives as its mentions, `members` has a (mention_id, stand_in) row mapping each original
    mention to its representative, and `hot` lists the representatives that produce the most links. Facts are joined
    to the representatives and the members separately, and the two sides are expanded into links last.
    `of_row` is the SQL expression that computes the representative of a mention row.
    """

    scope: Scope
    members: DataFrame
    hot: Grids
    of_row: str


def refine(
    rules: Sequence[Rule], scope: Scope, stand_ins: MentionRepresentatives | None = None
) -> DataFrame:
    """Add a Boolean column per refinement rule to the scope's candidates. No links are added or removed."""
    facts = list(dict.fromkeys(fact for rule in rules for fact in rule.facts))
    links, sources_by_key = run_concurrently(
        scope.data.spark,
        (
            partial(_with_shared_facts, rules, facts, scope, stand_ins)
            if stand_ins
            else partial(_with_facts, rules, facts, scope)
        ),
        partial(_group_rule_sources_by_key, rules, scope, LINK),
    )
    for key, sources in sources_by_key.items():
        join_keys = list(dict.fromkeys([key, "entity_id"]))
        flagged_dfs = [
            df.selectExpr(
                *join_keys, *(f"({rule.where}) AS `{rule.name}`" for rule in group)
            )
            for df, group in sources
        ]
        links = skew_join(
            links, _merge_by_key(flagged_dfs, join_keys), join_keys, "left"
        )
    conditions = {
        rule.name: f"`{rule.name}`" if rule.find else rule.where for rule in rules
    }
    conditions |= {
        name.removeprefix(_HOLDS_PREFIX): name
        for name in links.columns
        if name.startswith(_HOLDS_PREFIX)
    }
    flags = (
        f"({condition}) IS TRUE AS `{name}`" for name, condition in conditions.items()
    )
    return links.selectExpr(
        *(stand_ins.scope if stand_ins else scope).candidates.columns, *flags
    )


def matched_rule_names(rule_names: Sequence[str]) -> Column:
    """Return an array column with the names of the rules that match an evidence row."""
    name_exprs = ", ".join(f"if(`{name}`, '{name}', '')" for name in rule_names)
    return expr(f"array_remove(array({name_exprs}), '')")


def rule_links(evidence: DataFrame, rule_names: Sequence[str]) -> DataFrame:
    """(mention_id, entity_id, rule_name) for each link and each of the named rules that holds for it."""
    return evidence.select(
        *LINK, explode(matched_rule_names(rule_names)).alias("rule_name")
    )


def find_rule_matches(
    rules: Sequence[Rule], scope: Scope, keys: Sequence[str]
) -> dict[str, DataFrame]:
    """Return candidate rule matches with their bitmasks, unioned by the first of `keys` that each source contains."""

    def select_matches(key: str, df: DataFrame, group: Sequence[Rule]) -> DataFrame:
        bitmasks = build_bitmask_columns(
            [rule.name for rule in rules], {rule.name: rule.where for rule in group}
        )
        return (
            df.where(" OR ".join(f"({rule.where})" for rule in group))
            .withColumns(bitmasks)
            .select(key, "entity_id", *bitmasks)
        )

    sources_by_key = _group_rule_sources_by_key(rules, scope, keys)
    return {
        key: union_all(select_matches(key, *source) for source in sources_by_key[key])
        for key in sources_by_key
    }


def build_bitmask_columns(
    rule_names: Sequence[str], conditions: Mapping[str, str]
) -> dict[str, Column]:
    """Build bitmask columns for `rule_names`, setting a rule's bit where its SQL predicate in `conditions` is true."""
    return {
        f"{_BITS_PREFIX}{word_index}": expr(
            " + ".join(
                f"if({conditions.get(name, 'false')}, {1 << bit}L, 0L)"
                for bit, name in enumerate(names)
            )
        )
        for word_index, names in enumerate(batched(rule_names, _RULES_PER_WORD))
    }


def combine_bits(packed_df: DataFrame) -> DataFrame:
    """Merge rows that differ only in their bitmask columns, using bitwise OR."""
    bitmask_cols = [name for name in packed_df.columns if name.startswith(_BITS_PREFIX)]
    group_cols = [name for name in packed_df.columns if name not in bitmask_cols]
    return packed_df.groupBy(*group_cols).agg(
        *(expr(f"bit_or({name}) AS {name}") for name in bitmask_cols)
    )


def pack_bits(evidence: DataFrame, rule_names: Sequence[str]) -> DataFrame:
    """Replace the Boolean rule columns with bitmask columns."""
    return evidence.withColumns(
        build_bitmask_columns(rule_names, {name: f"`{name}`" for name in rule_names})
    ).drop(*rule_names)


def unpack_bits(packed_df: DataFrame, rule_names: Sequence[str]) -> DataFrame:
    """Replace the bitmask columns with one Boolean column per rule."""
    flags = (
        f"bit_get({_BITS_PREFIX}{index // _RULES_PER_WORD}, {index % _RULES_PER_WORD}) = 1 AS `{name}`"
        for index, name in enumerate(rule_names)
    )
    return packed_df.selectExpr(
        *(name for name in packed_df.columns if not name.startswith(_BITS_PREFIX)),
        *flags,
    )


def _group_rule_sources_by_key(
    rules: Sequence[Rule], scope: Scope, keys: Sequence[str]
) -> dict[str, list[tuple[DataFrame, list[Rule]]]]:
    """Pair each `find` result with the rules that share it, grouped by the first of `keys` among its columns."""
    rules_by_finder: dict[Callable, list[Rule]] = defaultdict(list)
    for rule in rules:
        if rule.find:
            rules_by_finder[rule.find].append(rule)
    dfs = run_concurrently(
        scope.data.spark, *(partial(find, scope) for find in rules_by_finder)
    )

    sources_by_key = defaultdict(list)
    for df, group in zip(dfs, rules_by_finder.values(), strict=True):
        key = next((name for name in keys if name in df.columns), None)
        if key is None or "entity_id" not in df.columns:
            raise ValueError(
                f"rule '{group[0].name}' gives {df.columns}, not entity_id and one of {keys}"
            )
        sources_by_key[key].append((df, group))
    return sources_by_key


def _with_facts(
    rules: Sequence[Rule], facts: Sequence[Facts], scope: Scope
) -> DataFrame:
    """Return the candidates with their entity facts, mention facts and the flags from `_precompute_rule_bits`."""
    entity_facts = [fact for fact in facts if fact.about == "entity_id"]
    mention_facts = [fact for fact in facts if fact not in entity_facts]
    enriched_scope = replace(
        scope,
        store_candidates=partial(
            _join_entity_facts, entity_facts, scope, stored=bool(mention_facts)
        ),
    )
    links, mention_facts_df = run_concurrently(
        scope.data.spark,
        lambda: enriched_scope.candidates,
        partial(_merge_facts, mention_facts, enriched_scope),
    )
    if mention_facts_df is None:
        return links
    packed_df, flags = _precompute_rule_bits(
        links, scope, rules, mention_facts_df.columns
    )
    return unpack_bits(
        skew_join(packed_df, mention_facts_df, "mention_id", "left"), flags
    )


def _with_shared_facts(
    rules: Sequence[Rule],
    facts: Sequence[Facts],
    scope: Scope,
    stand_ins: MentionRepresentatives,
) -> DataFrame:
    """Return the same rows as `_with_facts`, shuffling only the mentions and their representatives' links."""
    entity_facts = [fact for fact in facts if fact.about == "entity_id"]
    text_facts = [fact for fact in facts if fact.from_text and fact not in entity_facts]
    mention_facts = [fact for fact in facts if fact not in (*entity_facts, *text_facts)]
    shared_scope = stand_ins.scope

    def materialize_links() -> DataFrame:
        # Sorting makes the representative ids compress well, both here and in every downstream shuffle.
        return materialize(
            _join_entity_facts(
                entity_facts, shared_scope, stored=False
            ).sortWithinPartitions("mention_id")
        )

    enriched_scope = replace(shared_scope, store_candidates=materialize_links)
    get_text_facts = cache(partial(_merge_facts, text_facts, enriched_scope))

    def expand_links(
        members: DataFrame, rules_to_precompute: Sequence[Rule] = ()
    ) -> DataFrame:
        text_facts_df = get_text_facts()
        pending_cols = [
            *members.columns,
            *(() if text_facts_df is None else text_facts_df.columns),
        ]
        links, flags = _precompute_rule_bits(
            enriched_scope.candidates, shared_scope, rules_to_precompute, pending_cols
        )
        join_inputs = [
            df.withColumnRenamed("mention_id", "stand_in")
            for df in (links, text_facts_df)
            if df is not None
        ]
        join = salted_join if text_facts_df is None else detailed_join
        return unpack_bits(
            join(members, *join_inputs, "stand_in", stand_ins.hot).drop("stand_in"),
            flags,
        )

    full_scope = replace(
        scope,
        store_candidates=partial(expand_links, stand_ins.members),
        stand_ins=stand_ins._replace(scope=enriched_scope),
    )
    _, facts_df = run_concurrently(
        scope.data.spark,
        lambda: enriched_scope.candidates,
        partial(_merge_facts, mention_facts, full_scope),
    )
    # Both sides have one row per mention, so there are no hot keys and the merged facts can keep their partitioning.
    return expand_links(
        (
            stand_ins.members
            if facts_df is None
            else stand_ins.members.join(facts_df, "mention_id", "left")
        ),
        rules,
    )


def _precompute_rule_bits(
    links: DataFrame, scope: Scope, rules: Sequence[Rule], pending_cols: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Return a scope's enriched links with their rule flags packed into bitmasks, and the names of those flags.

    Rules that reference none of `pending_cols` are evaluated early, so a single bit is shuffled instead of their
    facts. Their flag names start with `_HOLDS_PREFIX`.
    """
    pending_names = [*pending_cols, *(rule.name for rule in rules)]
    references_pending = re.compile(
        "|".join(map(re.escape, pending_names)), re.IGNORECASE
    ).search
    ready_rules = [
        rule for rule in rules if not rule.find and not references_pending(rule.where)
    ]
    precomputed_cols = {
        f"{_HOLDS_PREFIX}{rule.name}": expr(f"({rule.where}) IS TRUE")
        for rule in ready_rules
    }
    flags = [
        *(name for name, dtype in scope.candidates.dtypes if dtype == "boolean"),
        *precomputed_cols,
    ]
    return pack_bits(links.withColumns(precomputed_cols), flags), flags


def _join_entity_facts(facts: Sequence[Facts], scope: Scope, stored: bool) -> DataFrame:
    """Left join entity facts to the candidates. NIL is a hot key, so its links skip the join unless it has facts."""
    if not facts:
        return scope.candidates

    def materialize_facts() -> tuple[DataFrame, bool]:
        facts_df = materialize(_merge_facts(facts, scope))
        return facts_df, facts_df.where(is_nil_entity()).isEmpty()

    links, (facts_df, no_nil_facts) = run_concurrently(
        scope.data.spark, lambda: scope.candidates, materialize_facts
    )
    skip_join = is_nil_entity() & lit(no_nil_facts)
    joined_df = skew_join(links.where(~skip_join), facts_df, "entity_id", "left")
    enriched_df = joined_df.unionByName(
        links.where(skip_join), allowMissingColumns=True
    )
    return materialize(enriched_df) if stored else enriched_df


def _merge_facts(facts: Sequence[Facts], scope: Scope) -> DataFrame | None:
    """Merge `facts` into one row per entity or per mention. Return None if `facts` is empty."""
    fact_dfs = run_concurrently(
        scope.data.spark, *(partial(fact.find, scope) for fact in facts)
    )
    dfs_by_key = defaultdict(list)
    for fact, df in zip(facts, fact_dfs, strict=True):
        dfs_by_key[fact.about].append(df)
    if "mid" in dfs_by_key:
        dfs_by_key["mention_id"].append(
            scope.by_mention(union_all(dfs_by_key.pop("mid"), fill=True))
        )
    return next((_merge_by_key(dfs, [key]) for key, dfs in dfs_by_key.items()), None)


def _merge_by_key(dfs: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Aggregate to one row per key. Flags and counts go first, as Spark aggregates them much faster than sets."""
    set_dfs = [
        df
        for df in dfs
        if any(dtype not in _AGG_FUNCTION_BY_TYPE for _, dtype in df.drop(*keys).dtypes)
    ]
    if 0 < len(set_dfs) < len(dfs) - 1:
        dfs = [_merge_by_key([df for df in dfs if df not in set_dfs], keys), *set_dfs]
    df = union_all(dfs, fill=True)
    agg_exprs = (
        f"{_AGG_FUNCTION_BY_TYPE.get(dtype, 'collect_set')}(`{name}`) AS `{name}`"
        for name, dtype in df.dtypes
        if name not in keys
    )
    return df.groupBy(*keys).agg(*map(expr, agg_exprs))

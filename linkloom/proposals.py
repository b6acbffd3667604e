"""Build per-mention evidence from the proposals of the candidate rules."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    coalesce,
    col,
    count_if,
    expr,
    isnull,
    least,
    lit,
    struct,
    trim,
    when,
    zeroifnull,
)

from linkloom.concurrency import locked_cached_property
from linkloom.dataset import Scope
from linkloom.functions.identifiers import NIL_ENTITY, is_nil_entity
from linkloom.operators.candidates import nil_links, search_texts
from linkloom.operators.decisions import BEST_FIRST_ORDER
from linkloom.operators.evidence import (
    LINK,
    build_bitmask_columns,
    combine_bits,
    find_rule_matches,
    pack_bits,
    unpack_bits,
)
from linkloom.operators.frames import union_all, drop_nulls
from linkloom.operators.inference import summed_weight
from linkloom.operators.sieve import bloom_anti_filter, bloom_semi_join, bloom_filter
from linkloom.operators.skew import (
    Grids,
    broadcast_if_small,
    first_per_group,
    hot_keys,
    semi_join,
    salted_join,
    skew_join,
)
from linkloom.rules.model import RuleSet
from linkloom.sources.scratch import materialize

# A mention text with more candidates than this is treated as a hot text.
HOT_TEXT_THRESHOLD = 256

_N_LINKS = "count(*) AS n_links"


class Proposals:
    """The merged proposals of a rule set's candidate rules; `operators.candidates` describes their forms.

    They are stored on first use. Unless a rule looks at the mentions, they are as large as the knowledge
    base, and serve any number of batches of mentions. With `texts`, a stored table of `mention_text`, they serve
    only mentions that have those texts.
    """

    def __init__(
        self,
        rules: RuleSet,
        scope: Scope,
        among: DataFrame | None = None,
        texts: DataFrame | None = None,
    ):
        self._rules = rules.candidate_rules
        self._names = [rule.name for rule in self._rules]
        self._proposes_nil = not all(rule.find for rule in self._rules)
        self._nil_bits = build_bitmask_columns(
            self._names, {rule.name: "true" for rule in self._rules if not rule.find}
        )
        self._scope = scope
        self._among = among
        self._texts = texts

    @locked_cached_property
    def _found(self) -> dict[str, DataFrame]:
        matches = find_rule_matches(
            self._rules, self._scope, keys=("mention_id", "mention_text", "search_text")
        )
        if self._texts is not None and "mention_text" in matches:
            matches["mention_text"] = bloom_filter(matches["mention_text"], self._texts)
        return matches

    @property
    def follow_from_text(self) -> bool:
        """Whether `by_text` contains all the evidence for a plain mention, as defined in `operators.prepare`."""
        return "mention_text" in self._found and "mention_id" not in self._found

    @locked_cached_property
    def dictionaries(self) -> dict[str, DataFrame]:
        """One lookup table of proposals per join key, restricted to entities in the knowledge base."""
        if not self._found:
            return {}
        proposals = union_all(
            df.withColumnRenamed(key, "value").withColumn("goes_by", lit(key))
            for key, df in self._found.items()
        )
        entity_ids = self._scope.data.entities.select("entity_id")
        if self._among is None:
            proposals = combine_bits(drop_nulls(proposals))
        else:
            proposals = materialize(
                combine_bits(bloom_filter(drop_nulls(proposals), self._among))
            )
            entity_ids = bloom_semi_join(entity_ids, self._among)
        merged = materialize(semi_join(proposals, entity_ids))
        return {
            key: merged.where(col("goes_by") == key)
            .drop("goes_by")
            .withColumnRenamed("value", key)
            for key in self._found
        }

    def prepare(self) -> object:
        """Materialize the lookup tables eagerly instead of on first use."""
        return self.dictionaries

    @locked_cached_property
    def by_text(self) -> DataFrame:
        """Plain-mention evidence for each known text, keyed by `mention_text` instead of `mention_id`."""
        proposals = self.dictionaries["mention_text"]
        if self._proposes_nil:
            nil_rows = proposals.withColumns(
                {"entity_id": lit(NIL_ENTITY), **self._nil_bits}
            )
            proposals = proposals.where(~is_nil_entity()).union(
                combine_bits(nil_rows.union(proposals.where(is_nil_entity())))
            )
        return unpack_bits(proposals, self._names)

    def of_texts(self, texts: DataFrame) -> DataFrame:
        """Return plain-mention evidence for materialized, distinct `texts` without shuffling either side.

        The result may include a few links for other trimmed texts (Bloom filter false positives).
        """
        proposals = self.dictionaries["mention_text"].where(
            "mention_text = trim(mention_text)"
        )
        if not self._proposes_nil:
            return unpack_bits(bloom_filter(proposals, texts), self._names)
        nil_rows = skew_join(
            texts,
            broadcast_if_small(proposals.where(is_nil_entity())),
            "mention_text",
            "left",
        )
        bitmasks = {
            column: zeroifnull(column).bitwiseOR(nil_mask)
            for column, nil_mask in self._nil_bits.items()
        }
        nil_rows = nil_rows.withColumns({"entity_id": lit(NIL_ENTITY), **bitmasks})
        return unpack_bits(
            bloom_filter(proposals.where(~is_nil_entity()), texts).unionByName(
                nil_rows
            ),
            self._names,
        )

    @locked_cached_property
    def best_by_text(self) -> DataFrame:
        """The top-scoring row of `by_text` for each text, with `n_candidates`. NIL is added only after the shuffle."""

        def add_sort_key(df: DataFrame) -> DataFrame:
            scored = unpack_bits(df, self._names).withColumn(
                "_rank", -summed_weight(self._rules)
            )
            return pack_bits(scored, self._names).withColumn(
                "_link", struct("_rank", "entity_id", *self._nil_bits)
            )

        is_nil = is_nil_entity()
        texts = (
            add_sort_key(self.dictionaries["mention_text"])
            .groupBy("mention_text")
            .agg(
                F.min(when(~is_nil, col("_link"))).alias("_best"),
                count_if(~is_nil).alias("n_candidates"),
                bool_or(is_nil | lit(self._proposes_nil)).alias("_has_nil"),
                *(
                    bit_or(when(is_nil, col(column)).otherwise(0))
                    .bitwiseOR(nil_mask)
                    .alias(column)
                    for column, nil_mask in self._nil_bits.items()
                ),
            )
        )
        best_link = least("_best", when(col("_has_nil"), col("_link")))
        best_per_text = add_sort_key(
            texts.withColumn("entity_id", lit(NIL_ENTITY))
        ).withColumn("_best", best_link)
        best_per_text = best_per_text.select(
            "mention_text", "_best.*", "n_candidates"
        ).drop("_rank")
        return unpack_bits(materialize(best_per_text), self._names)

    def hot_keys(self, scope: Scope) -> dict[str, Grids]:
        """Return the hot keys for each join between a scope's mentions and the proposals, by join column."""
        joins = {}
        if "mention_text" in self.dictionaries:
            joins["mention_text"] = scope.texts, self.dictionaries["mention_text"]
        if "search_text" in self.dictionaries:
            query_texts = scope.data.query_texts.withColumn(
                "search_text", trim("search_text")
            )
            joins |= {
                "mid": (query_texts, query_texts),
                "search_text": (query_texts, self.dictionaries["search_text"]),
            }
        return (
            dict(
                zip(
                    joins,
                    hot_keys(*((*sides, key) for key, sides in joins.items())),
                    strict=True,
                )
            )
            if joins
            else {}
        )

    def evidence(
        self, mentions: DataFrame, salt_grids: dict[str, Grids], few: bool = False
    ) -> DataFrame:
        """Return the evidence for `mentions`, which must include every row of each mention.

        Set `few` for a small, materialized input to prefilter the text proposals with a Bloom filter.
        """
        parts = (
            [nil_links(mentions).withColumns(self._nil_bits)]
            if self._proposes_nil
            else []
        )
        for key, proposals in self.dictionaries.items():
            if key == "mention_text":
                proposals = (
                    bloom_filter(proposals, mentions.select(key)) if few else proposals
                )
                parts.append(
                    salted_join(
                        mentions.select("mention_id", key).distinct(),
                        proposals,
                        key,
                        salt_grids[key],
                    )
                )
            elif key == "search_text":
                texts = search_texts(
                    mentions, self._scope.data.query_texts, salt_grids["mid"]
                )
                parts.append(salted_join(texts, proposals, key, salt_grids[key]))
            else:
                parts.append(semi_join(proposals, mentions.select(key)))
        return unpack_bits(
            combine_bits(
                union_all(part.select(*LINK, *self._nil_bits) for part in parts)
            ),
            self._names,
        )

    def abridged_evidence(
        self, scope: Scope, required_links: DataFrame | None = None
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return a scope's evidence with most hot-text links pruned, and counts of the pruned links, if any.

        'New York' shares its words with every town in that state, so its link count scales with corpus size times
        knowledge base size. A link is pruned if it is proposed only by its mention's hottest text, unless it is
        that text's best link or is in `required_links` (mention_id, entity_id). Retained links keep all their
        evidence. The counts contain `mention_id`, the rule flags and `n_links`, and exclude NIL links.
        """
        hot_proposals = self._crowded_spellings
        if hot_proposals is None:
            return self.evidence(scope.mentions, self.hot_keys(scope)), None
        mention_keys = ["mention_id", "mention_text"]
        scored = unpack_bits(hot_proposals, self._names).withColumn(
            "score", summed_weight(self._rules)
        )
        best_per_text = materialize(
            first_per_group(
                scored.drop(*self._names),
                ["mention_text"],
                BEST_FIRST_ORDER,
                expr(_N_LINKS),
            )
        )
        hot_mentions = skew_join(
            scope.mentions.select(*mention_keys), best_per_text, "mention_text"
        )
        hot_mentions = materialize(
            first_per_group(hot_mentions, ["mention_id"], "-n_links, mention_text")
        )
        hot_mention_ids = hot_mentions.select("mention_id")
        hottest_texts = hot_mentions.select(*mention_keys)

        masked = skew_join(
            scope.mentions,
            hot_mentions.select(*mention_keys, "n_links"),
            mention_keys,
            "left",
        )
        masked = masked.withColumn(
            "mention_text", when(isnull("n_links"), col("mention_text"))
        )
        other_links = materialize(
            pack_bits(
                self.evidence(masked, self.hot_keys(replace(scope, part=masked))),
                self._names,
            )
        )
        affected_links = bloom_filter(other_links, hot_mention_ids)
        lookup_keys = union_all(
            df.select(*LINK)
            for df in (affected_links, hot_mentions, required_links)
            if df is not None
        )
        lookup_keys = skew_join(lookup_keys, hottest_texts, "mention_id").distinct()
        retained = materialize(
            skew_join(lookup_keys, hot_proposals, ["mention_text", "entity_id"]).drop(
                "mention_text"
            )
        )
        links = bloom_anti_filter(other_links, hot_mention_ids).unionByName(
            combine_bits(affected_links.unionByName(retained))
        )

        bitmask_counts = (
            hot_proposals.where(~is_nil_entity())
            .groupBy("mention_text", *self._nil_bits)
            .agg(expr(_N_LINKS))
        )
        decrements = retained.where(~is_nil_entity()).withColumn("n_links", lit(-1))
        pruned_counts = union_all(
            [skew_join(hottest_texts, bitmask_counts, "mention_text"), decrements],
            fill=True,
        )
        pruned_counts = pruned_counts.groupBy("mention_id", *self._nil_bits).agg(
            F.sum("n_links").alias("n_links")
        )
        return unpack_bits(links, self._names), unpack_bits(pruned_counts, self._names)

    @locked_cached_property
    def _crowded_spellings(self) -> DataFrame | None:
        """The materialized proposals for hot texts, or None if there are no hot texts."""
        if (proposals := self.dictionaries.get("mention_text")) is None:
            return None
        hot_texts = materialize(
            proposals.groupBy("mention_text")
            .count()
            .where(col("count") > HOT_TEXT_THRESHOLD)
        )
        return (
            None
            if hot_texts.isEmpty()
            else materialize(semi_join(proposals, hot_texts.drop("count")))
        )

    def look_up(
        self, plain_mentions: DataFrame, lookup_table: DataFrame, hot_texts: Grids
    ) -> DataFrame:
        """Join plain mentions to `by_text` or `best_by_text`. An unmatched text gets only NIL, if NIL is proposed."""
        how = "left" if self._proposes_nil else "inner"
        if not self._proposes_nil:
            plain_mentions = bloom_filter(
                plain_mentions, lookup_table.select("mention_text")
            )
        links = salted_join(
            plain_mentions,
            pack_bits(lookup_table, self._names),
            "mention_text",
            hot_texts,
            how,
        )
        defaults = {"entity_id": lit(NIL_ENTITY), **self._nil_bits}
        return unpack_bits(
            links.withColumns(
                {name: coalesce(name, defaults[name]) for name in defaults}
            ),
            self._names,
        )

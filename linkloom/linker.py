"""Entity linker that applies a rule set to a dataset."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame

from linkloom.concurrency import locked_cached_property, run_concurrently
from linkloom.dataset import Dataset, Scope
from linkloom.operators import decisions, inference
from linkloom.operators.evidence import LINK, MentionRepresentatives, refine
from linkloom.operators.skew import Grids, skew_join
from linkloom.proposals import Proposals
from linkloom.rules.catalog import DEFAULT_RULES
from linkloom.rules.model import Rule, RuleSet
from linkloom.sources.scratch import materialize

BEST_LINK_SCHEMA = "mention_id string, entity_id string, score double, probability double, n_candidates long"

# Representative keys: plain mentions share one per text, and every other mention gets its own.
# No text or id starts with a space, so the space-prefixed keys cannot collide.
_SHARED_STAND_IN = "coalesce(mention_text, '  ')"
_OWN_STAND_IN = "concat(' ', mention_id)"


class Linker:
    """Generates, refines, scores and selects candidate links.

    Methods that take `mentions` operate on those prepared mention rows and default to the full corpus.
    A subset must include every row of its mentions; document context always comes from the full corpus.

    Most mentions are plain: they have one row and no query. Their candidates depend only on their text, so they
    are computed once per distinct text and then looked up. Only the other (special) mentions need link aggregation.

    If `among`, a materialized table of `entity_id`s, is given, candidate sources are restricted to those entities.
    """

    def __init__(
        self,
        data: Dataset,
        rules: RuleSet = DEFAULT_RULES,
        among: DataFrame | None = None,
    ):
        self.data = data
        self.rules = rules
        self._corpus = Scope(data)
        self._among = among
        self.proposals = Proposals(rules, self._corpus, among)

    def for_delivery(self, raw_mentions: DataFrame) -> Linker:
        """Return a linker for a new batch of raw mentions, reusing results that depend only on the knowledge base."""
        linker = Linker(
            self.data.replace(mention=raw_mentions), self.rules, self._among
        )
        linker.proposals = self._proposals_for(linker._corpus)
        return linker

    def candidates(self, mentions: DataFrame | None = None) -> DataFrame:
        """Return the candidate links, with one column per candidate rule."""
        if mentions is not None:
            return self._aggregated(Scope(self.data, mentions))
        self._prepare_corpus(lambda: self._hot_keys)
        if not self.proposals.follow_from_text:
            return self.proposals.evidence(self.data.mentions, self._hot_keys)
        plain_df = self.data.mentions.where("is_plain").select(
            "mention_id", "mention_text"
        )
        plain_candidates = self.proposals.look_up(
            plain_df, self.proposals.by_text, self._hot_keys["mention_text"]
        )
        return self._special_candidates().unionByName(
            plain_candidates.drop("mention_text")
        )

    def refine(
        self, get_candidates: Callable[[], DataFrame], mentions: DataFrame | None = None
    ) -> DataFrame:
        """Add one column per refinement rule to the materialized table returned by `get_candidates`.

        The callback is invoked once, while the rules prepare their own tables.
        """
        return refine(
            self.rules.refinement_rules, Scope(self.data, mentions, get_candidates)
        )

    def refine_corpus(self, rules: Sequence[Rule]) -> DataFrame:
        """Return the candidate links for the full corpus, with a column for each of the given refinement rules."""
        scope = Scope(
            self.data, store_candidates=lambda: materialize(self.candidates())
        )
        return refine(
            rules, scope, self._stand_ins() if self.proposals.follow_from_text else None
        )

    def evidence(self, mentions: DataFrame | None = None) -> DataFrame:
        """Return the candidate links, with a column for every rule."""
        if not self.rules.refinement_rules:
            return self.candidates(mentions)
        if mentions is None:
            return self.refine_corpus(self.rules.refinement_rules)
        return self.refine(lambda: materialize(self.candidates(mentions)), mentions)

    def marginals(self, mentions: DataFrame | None = None) -> DataFrame:
        """Return the evidence with each link's score and probability."""
        return inference.marginals(self.evidence(mentions), self.rules)

    def best_links(self, mentions: DataFrame | None = None) -> DataFrame:
        """(mention_id, entity_id, score, probability, n_candidates): each mention's best link."""
        if mentions is not None or not self._text_decides:
            return self._best(self.evidence(mentions))
        plain_df = self._annotate_plain()
        special_df = self._best(self._special_candidates())
        return special_df.union(plain_df.selectExpr(*special_df.columns))

    def annotated_rows(self) -> DataFrame:
        """Return every mention row in the corpus, joined with that mention's best link."""
        if not self._text_decides:
            return skew_join(self.data.mentions, self.best_links(), "mention_id")
        plain_df = self._annotate_plain()
        special_df = skew_join(
            self._corpus.special_mentions,
            self._best(self._special_candidates()),
            "mention_id",
        )
        return special_df.union(plain_df.selectExpr(*special_df.columns))

    @cached_property
    def query_mentions(self) -> DataFrame:
        """The mapping from queries to their mentions, as (query_id, mention_id)."""
        return decisions.query_mentions(
            self.data["eval_query"], self.data.queried_mentions
        )

    def query_results(self) -> DataFrame:
        """Return the marginals of each query's candidate links."""
        return decisions.query_results(
            self.query_mentions, self._of_queries.marginals(self.data.queried_mentions)
        )

    def abridged_results(
        self, required_links: DataFrame | None = None
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return pruned `query_results` and per-query counts of omitted links; see `Proposals.abridged_evidence`.

        `required_links` lists the (query_id, entity_id) pairs to retain. With refinement rules, nothing is pruned.
        """
        if self.rules.refinement_rules:
            return self.query_results(), None
        self._prepare_queries()
        scope = Scope(self.data, self.data.queried_mentions)
        query_mentions = self.query_mentions
        required_links = (
            None
            if required_links is None
            else skew_join(required_links, query_mentions, "query_id")
        )
        evidence, omitted_counts = self._proposals_for(scope).abridged_evidence(
            scope, required_links
        )
        results = decisions.query_results(
            query_mentions, inference.marginals(evidence, self.rules)
        )
        return results, (
            None
            if omitted_counts is None
            else decisions.query_results(query_mentions, omitted_counts)
        )

    def answers(self, results: DataFrame | None = None) -> DataFrame:
        """Return each query's best link and answer from `results`, defaulting to this linker's `query_results`."""
        if results is None:
            # Pruning is safe unless more evidence can lower a score: no omitted link beats the best one for its text.
            has_negative_weights = any(rule.weight < 0 for rule in self.rules)
            results = (
                self.query_results()
                if has_negative_weights
                else self.abridged_results()[0]
            )
        best_links = decisions.best_links_with_external_ids(
            results, self.data["id_map"]
        )
        return decisions.answer_queries(
            self.data["eval_query"].select("query_id"), best_links
        )

    @property
    def _shares_proposals(self) -> bool:
        return not any("mention" in rule.reads for rule in self.rules.candidate_rules)

    @property
    def _text_decides(self) -> bool:
        return not self.rules.refinement_rules and self.proposals.follow_from_text

    def _proposals_for(self, scope: Scope) -> Proposals:
        return (
            self.proposals
            if self._shares_proposals
            else Proposals(self.rules, scope, self._among)
        )

    @locked_cached_property
    def _of_queries(self) -> Linker:
        """A linker for the queried mentions that generates candidates only for their texts."""
        linker = Linker(self.data, self.rules, self._among)
        texts = self.data.queried_mentions.select("mention_text")
        linker.proposals = Proposals(self.rules, self._corpus, self._among, texts)
        return linker

    @locked_cached_property
    def _hot_keys(self) -> dict[str, Grids]:
        return self.proposals.hot_keys(self._corpus)

    def _prepare_corpus(self, *knowledge_base_tasks: Callable[[], object]) -> None:
        run_concurrently(
            self.data.spark, *knowledge_base_tasks, lambda: self.data.mentions
        )

    def _prepare_queries(self) -> None:
        if self._shares_proposals:
            run_concurrently(
                self.data.spark,
                lambda: self.proposals.dictionaries,
                lambda: self.query_mentions,
            )

    def _aggregated(self, scope: Scope) -> DataFrame:
        proposals = self._proposals_for(scope)
        return proposals.evidence(scope.mentions, proposals.hot_keys(scope))

    def _special_candidates(self) -> DataFrame:
        return self.proposals.evidence(
            self._corpus.special_mentions, self._hot_keys, few=True
        )

    def _stand_ins(self) -> MentionRepresentatives:
        self._prepare_corpus(lambda: self._hot_keys)
        plain_df = self.data.mentions.where("is_plain")
        special_df = self._corpus.special_mentions
        texts = materialize(plain_df.select("mention_text").distinct())
        text_key = f"{_SHARED_STAND_IN} AS mention_id"
        special_links = self._special_candidates().selectExpr(
            f"{_OWN_STAND_IN} AS mention_id", "* EXCEPT (mention_id)"
        )
        links = special_links.unionByName(
            self.proposals.of_texts(texts).selectExpr(
                text_key, "* EXCEPT (mention_text)"
            )
        )
        texts = texts.selectExpr(text_key, "mention_text")
        scope = Scope(
            self.data,
            texts.union(special_df.selectExpr(_OWN_STAND_IN, "mention_text")),
            lambda: links,
        )
        members = plain_df.selectExpr("mention_id", f"{_SHARED_STAND_IN} AS stand_in")
        members = members.union(
            special_df.select("mention_id")
            .distinct()
            .selectExpr("mention_id", _OWN_STAND_IN)
        )
        representative_key = f"if(is_plain, {_SHARED_STAND_IN}, {_OWN_STAND_IN})"
        return MentionRepresentatives(
            scope, members, self._hot_keys["mention_text"], representative_key
        )

    def _best(self, evidence: DataFrame) -> DataFrame:
        return decisions.best_links(
            inference.marginals(evidence, self.rules).selectExpr(
                *LINK, "score", "probability"
            )
        )

    def _annotate_plain(self) -> DataFrame:
        self._prepare_corpus(
            lambda: self.proposals.best_by_text, lambda: self._hot_keys
        )
        plain_df = self.data.mentions.where("is_plain")
        annotated = self.proposals.look_up(
            plain_df, self.proposals.best_by_text, hot_texts={}
        )
        return inference.marginals(annotated.fillna({"n_candidates": 0}), self.rules)

"""Streaming jobs over mention rows. Results are independent of micro-batch order and size."""

from __future__ import annotations

from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, substring_index, trim

from linkloom.concurrency import run_concurrently
from linkloom.dataset import Dataset
from linkloom.functions.dates import utc_day
from linkloom.functions.identifiers import QUERY_SEPARATOR, is_nil_entity
from linkloom.linker import Linker
from linkloom.operators import decisions, inference, prepare, refinement
from linkloom.operators.evidence import LINK
from linkloom.operators.frames import drop_nulls
from linkloom.operators.sieve import bloom_semi_join
from linkloom.operators.skew import semi_join, skew_join
from linkloom.rules.catalog import DEFAULT_RULES
from linkloom.rules.model import RuleSet
from linkloom.sources.batches import AppendTable, UpsertTable
from linkloom.sources.schemas import INPUT_SCHEMAS
from linkloom.sources.scratch import materialize
from linkloom.sources.store import TableStore
from linkloom.streaming.base import BatchStream

# Streaming counts link mention text by spelling only: each matching rule scores 1, and a link needs at least 2.
SPELLING_RULES = DEFAULT_RULES.configured(
    "spelling", {"exact_str_match": 1, "wiki_link": 1, "wiki_redirect": 1}
)
MIN_SPELLING_SCORE = 2


class MentionHistory:
    """Stores all raw mention rows ingested so far. Rows missing a required field are quarantined with a reason."""

    def __init__(self, store: TableStore):
        mention_ddl = INPUT_SCHEMAS["mention"].toDDL()
        self.rows = AppendTable(
            store, "mention_history", f"{mention_ddl}, stem string", sorted_by="stem"
        )
        self.rejected = AppendTable(
            store, "rejected_mentions", f"{mention_ddl}, reason string"
        )

    def add(self, batch_df: DataFrame, batch: int) -> DataFrame:
        """Append a batch and return its valid rows, unioned with historical rows for the same mentions."""
        # All rows of a mention share the same ID prefix, up to the first query separator.
        id_prefix = substring_index(trim("mid1"), QUERY_SEPARATOR, 1).alias("stem")
        rows, _ = run_concurrently(
            self.rows.spark,
            partial(
                self.rows.write,
                drop_nulls(batch_df, *prepare.MENTION_REQUIRED_COLUMNS).select(
                    "*", id_prefix
                ),
                batch,
            ),
            partial(
                self.rejected.write,
                prepare.get_rejected_rows(batch_df, prepare.MENTION_REQUIRED_COLUMNS),
                batch,
            ),
        )
        if batch > 0:
            rows = rows.union(
                materialize(self.rows.read(before=batch, keys=rows.select("stem")))
            )
        return rows.drop("stem")


class MentionLinkStream(BatchStream):
    """Keeps (mention_id, entity_id, score, probability) of each mention's best link up to date.

    A later row of a known mention adds its evidence to that of the earlier ones, and may change the link.
    """

    source = "mention"

    def __init__(
        self,
        data: Dataset,
        incoming_dir: str,
        store: TableStore,
        rules: RuleSet = DEFAULT_RULES,
    ):
        super().__init__(data, incoming_dir, store)
        rules.require_incremental()
        self._linker = Linker(data, rules)
        self.history = MentionHistory(store)
        schema = "mention_id string, entity_id string, score double, probability double"
        self.output = UpsertTable(store, "annotations", schema, ["mention_id"])

    def _static_tables(self) -> object:
        proposals = self._linker.proposals
        return (
            proposals.best_by_text
            if proposals.follow_from_text
            else proposals.dictionaries
        )

    def _changes(self, rows: DataFrame, batch: int) -> DataFrame:
        return self._linker.for_delivery(self.history.add(rows, batch)).best_links()


class ContextLinkStream(BatchStream):
    """Appends each (mention_id, entity_id) of the document-context rule once, as soon as both its rows are there.

    It remembers the links to entities with a qualifier, where their mentions stand, and which qualifiers the
    documents have shown. So a batch is matched against the past without linking any document again.
    """

    source = "mention"

    def __init__(
        self,
        data: Dataset,
        incoming_dir: str,
        store: TableStore,
        rules: RuleSet = DEFAULT_RULES,
    ):
        super().__init__(data, incoming_dir, store)
        rules.require_incremental()
        self._rules = rules
        self.history = MentionHistory(store)
        self._links = AppendTable(
            store, "qualified_links", "mention_id string, entity_id string"
        )
        self._places = AppendTable(
            store, "places", "doc_id string, sentence_id string, mention_id string"
        )
        self._spans = AppendTable(
            store, "spans", "doc_id string, qualifier string, first string, last string"
        )
        self.output = AppendTable(
            store, "context_links", "mention_id string, entity_id string"
        )

    @cached_property
    def _linker(self) -> Linker:
        """Linker restricted to candidate entities with a qualifier, since the rule cannot match any others."""
        qualified_entities, rules = (
            self.data.qualifiers.select("entity_id"),
            self._rules,
        )
        candidate_rule_names = [rule.name for rule in rules if rule.find]
        if candidate_rule_names and qualified_entities.where(is_nil_entity()).isEmpty():
            rules = rules.only(*candidate_rule_names)
        return Linker(self.data, rules, among=qualified_entities)

    def _static_tables(self) -> object:
        return self._linker.proposals.dictionaries

    def _changes(self, rows: DataFrame, batch: int) -> DataFrame:
        linker = self._linker.for_delivery(self.history.add(rows, batch))
        qualifiers = self.data.qualifiers
        new_links, new_spans = run_concurrently(
            self.data.spark,
            partial(
                self._links.write,
                semi_join(linker.candidates(), qualifiers.select("entity_id")),
                batch,
            ),
            partial(
                self._spans.write,
                refinement.qualifier_spans(linker.data.mentions, qualifiers),
                batch,
            ),
        )
        new_locations = self._places.write(
            bloom_semi_join(linker.data.mentions, new_links.select("mention_id")), batch
        )

        # A link can become supported when its mention gets a new row or its document gets a new qualifier occurrence.
        locations = materialize(
            new_locations.union(
                self._places.read(before=batch, keys=new_spans.select("doc_id"))
            )
        )
        spans = materialize(
            self._spans.read(before=batch + 1, keys=locations.select("doc_id"))
        )
        links = self._links.read(before=batch + 1, keys=locations.select("mention_id"))
        qualified_links = materialize(
            skew_join(
                links, semi_join(qualifiers, spans.select("qualifier")), "entity_id"
            )
        )
        matches = refinement.find_supported_qualifiers(
            qualified_links.select("mention_id", "qualifier"), locations, spans
        )
        supported_links = semi_join(qualified_links, matches).select(*LINK)
        existing_links = self.output.read(
            before=batch, keys=locations.select("mention_id")
        )
        return supported_links.distinct().join(existing_links, LINK, "left_anti")


class DailyEntityCountStream(BatchStream):
    """Upserts (doc_day, entity_id, n_mids, n_docs): distinct phrase and document counts per entity and UTC day.

    Late-arriving rows count toward their event date, with no lateness limit. Phrases and documents are
    deduplicated against state, so repeated rows are not double-counted. Rows with a null in any column are dropped.
    """

    source = "mention"

    def __init__(self, data: Dataset, incoming_dir: str, store: TableStore):
        super().__init__(data, incoming_dir, store)
        key_ddl = "doc_day date, entity_id string"
        self._counted = AppendTable(
            store,
            "counted",
            f"{key_ddl}, is_doc boolean, member string",
            sorted_by="member",
        )
        self.output = UpsertTable(
            store,
            "daily_counts",
            f"{key_ddl}, n_mids long, n_docs long",
            ["doc_day", "entity_id"],
        )

    @cached_property
    def _winners(self) -> DataFrame:
        scored = inference.marginals(
            Linker(self.data, SPELLING_RULES).proposals.by_text, SPELLING_RULES
        )
        eligible = scored.where(~is_nil_entity() & (col("score") >= MIN_SPELLING_SCORE))
        return materialize(
            decisions.best_links(eligible, per="mention_text").select(
                "mention_text", "entity_id"
            )
        )

    def _static_tables(self) -> object:
        return self._winners

    def _changes(self, rows: DataFrame, batch: int) -> DataFrame:
        linked = skew_join(
            self._winners, prepare.clean_phrases(drop_nulls(rows)), "mention_text"
        )
        members = linked.withColumn("doc_day", utc_day("doc_time")).selectExpr(
            "doc_day",
            "entity_id",
            "stack(2, false, mid, true, doc_id) AS (is_doc, member)",
        )
        members = materialize(members.distinct())
        new_members = members.join(
            self._counted.read(before=batch, keys=members), members.columns, "left_anti"
        )

        keys = self.output.keys
        increments = self._counted.write(new_members, batch).groupBy(*keys)
        increments = increments.agg(
            count_if(~col("is_doc")).alias("mids"), count_if("is_doc").alias("docs")
        )
        joined = increments.join(
            self.output.read(before=batch, keys=members), keys, "left"
        )
        return joined.selectExpr(
            *keys,
            "mids + zeroifnull(n_mids) AS n_mids",
            "docs + zeroifnull(n_docs) AS n_docs",
        )

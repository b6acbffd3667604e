"""Jobs that incrementally update stored links as documents arrive and the knowledge base changes."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, trim

from linkloom.concurrency import run_concurrently
from linkloom.dataset import Dataset
from linkloom.linker import BEST_LINK_SCHEMA, Linker
from linkloom.operators import inference
from linkloom.operators.evidence import LINK
from linkloom.operators.prepare import REDIRECT
from linkloom.operators.sieve import bloom_semi_join
from linkloom.operators.skew import anti_join, semi_join
from linkloom.rules.catalog import DEFAULT_RULES
from linkloom.rules.model import RuleSet
from linkloom.sources.batches import AppendTable, UpsertTable
from linkloom.sources.schemas import INPUT_SCHEMAS
from linkloom.sources.scratch import keeps_only_result, materialize, short_lived_tables
from linkloom.sources.store import TableStore


@short_lived_tables()
def merge_new_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    delivery: int,
    rules: RuleSet = DEFAULT_RULES,
) -> DataFrame:
    """Link the `mention` table as input batch number `delivery`, upsert the results, and return all stored links."""
    data = Dataset(spark, data_dir)
    links = LinkTable(data, TableStore(spark, output_dir), rules)
    links.merge(data["mention"], delivery)
    return links.read()


def relink_after_kb_update(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    update_dir: str,
    rules: RuleSet = DEFAULT_RULES,
) -> DataFrame:
    """Apply a knowledge base update to the stored annotations, and return the mentions whose link changed.

    `update_dir` contains the tables `redirects` (entity_id, title) and `withdrawn` (entity_id). The first run
    initializes the annotations using the knowledge base in `data_dir`.
    """
    corpus = AnnotatedCorpus(
        Dataset(spark, data_dir), TableStore(spark, output_dir), rules
    )
    update_store = TableStore(spark, update_dir)
    redirects = update_store.load("redirects")
    withdrawn = update_store.load("withdrawn")
    corpus.create()
    return corpus.update(redirects, withdrawn)


class LinkTable:
    """Persistent table of the links from all input batches processed so far.

    Stores per-rule match flags instead of summed scores, so redelivered evidence is not double-counted.
    """

    def __init__(
        self, data: Dataset, store: TableStore, rules: RuleSet = DEFAULT_RULES
    ):
        rules.require_incremental()
        self._linker = Linker(data, rules)
        flags_ddl = "".join(f"`{name}` boolean, " for name in rules.names)
        schema = f"mention_id string, entity_id string, {flags_ddl}first_delivery int"
        self._links = UpsertTable(store, "links", schema, LINK)

    def merge(self, raw_mentions: DataFrame, delivery: int) -> DataFrame:
        """Link raw mention rows, then upsert and return the links that are new or match an additional rule."""
        # The dictionaries are shared across batches, so materialize them outside this batch's temporary table scope.
        self._linker.proposals.prepare()
        with short_lived_tables():
            return self._upsert(raw_mentions, delivery)

    def _upsert(self, raw_mentions: DataFrame, delivery: int) -> DataFrame:
        rule_names = self._linker.rules.names
        batch_id = self._links.next_batch()
        linker = self._linker.for_delivery(raw_mentions)
        incoming = linker.candidates()
        existing = self._links.read_for_join(linker.data.mentions.select("mention_id"))
        joined = incoming.alias("fresh").join(existing.alias("known"), LINK, "left")
        changed = joined.where(
            " OR ".join(
                f"(fresh.`{name}` AND known.`{name}` IS NOT TRUE)"
                for name in rule_names
            )
        )
        flag_exprs = (
            f"fresh.`{name}` OR known.`{name}` IS TRUE AS `{name}`"
            for name in rule_names
        )
        merged = changed.selectExpr(
            *LINK,
            *flag_exprs,
            f"coalesce(first_delivery, {delivery:d}) AS first_delivery",
        )
        return self._links.write(merged, batch_id)

    def read(self) -> DataFrame:
        """(mention_id, entity_id, score, probability, first_delivery) of every stored link."""
        scored = inference.marginals(self._links.read(), self._linker.rules)
        return scored.select(*LINK, "score", "probability", "first_delivery")


class AnnotatedCorpus:
    """A stored knowledge base, together with each mention's best link against it.

    An update writes one batch to each of three tables. The annotations are written last and act as the commit
    marker, so a partially failed update has no effect and is safe to retry.
    """

    def __init__(
        self, data: Dataset, store: TableStore, rules: RuleSet = DEFAULT_RULES
    ):
        rules.require_incremental()
        self._data = data
        self._store = store
        self._rules = rules
        self._features = AppendTable(
            store, "entity_features", INPUT_SCHEMAS["entity_feature"]
        )
        self._withdrawn = AppendTable(store, "withdrawn_entities", "entity_id string")
        self.annotations = UpsertTable(
            store, "annotations", BEST_LINK_SCHEMA, ["mention_id"]
        )

    def create(self) -> None:
        """Write the dataset's knowledge base, mentions and initial annotations. No-op if already initialized."""
        if self.annotations.next_batch() == 0:
            run_concurrently(
                self._data.spark,
                partial(self._store.save, "entity_rows", self._data["entity"]),
                partial(self._store.save, "mentions", self._data.marked_mentions),
                partial(self._features.write, self._data["entity_feature"], 0),
            )
            self.annotations.write(
                Linker(self.dataset(before=1), self._rules).best_links(), 0
            )

    def dataset(self, before: int | None = None) -> Dataset:
        """Return the inputs with the stored knowledge base, either its latest state or that prior to batch `before`."""
        before = self.annotations.next_batch() if before is None else before
        return self._data.replace(
            entity=anti_join(self._entity_rows(), self._withdrawn.read(before)).drop(
                "entity_id"
            ),
            entity_feature=self._features.read(before),
            mentions=self._store.load("mentions"),
        )

    @keeps_only_result
    def update(self, redirects: DataFrame, withdrawn: DataFrame) -> DataFrame:
        """Add redirects (entity_id, title), soft-delete entities (entity_id), and relink the affected mentions.

        Returns (mention_id, old_entity_id, new_entity_id, old_score, new_score) where the linked entity or its score
        changed. Rows already in the stored knowledge base are skipped, so updates are idempotent.
        """
        batch_id = self.annotations.next_batch()
        snapshot = self.dataset()
        features = (
            redirects.dropna()
            .select("entity_id", lit(REDIRECT), "title")
            .toDF(*self._features.schema.names)
        )
        withdrawn_ids = withdrawn.selectExpr("trim(entity_id) AS entity_id").dropna()
        added, removed = run_concurrently(
            self._data.spark,
            partial(self._append_new, self._features, features, batch_id),
            partial(self._append_new, self._withdrawn, withdrawn_ids, batch_id),
        )

        affected = materialize(
            bloom_semi_join(
                snapshot.mentions, self._touched_mentions(snapshot, added, removed)
            )
        )
        new_links = Linker(
            self.dataset(batch_id + 1).replace(mentions=affected), self._rules
        ).best_links()
        old_links = self.annotations.read(keys=affected.select("mention_id"))
        joined = new_links.alias("new").join(old_links.alias("old"), "mention_id")
        has_changed = " OR ".join(
            f"new.{name} != old.{name}"
            for name in ("entity_id", "score", "n_candidates")
        )
        changes = materialize(
            joined.where(has_changed).selectExpr(
                "new.*", "old.entity_id AS was", "old.score AS had"
            )
        )
        self.annotations.write(changes, batch_id)
        return changes.where("entity_id != was OR score != had").selectExpr(
            "mention_id",
            "was AS old_entity_id",
            "entity_id AS new_entity_id",
            "had AS old_score",
            "score AS new_score",
        )

    def _entity_rows(self) -> DataFrame:
        return self._store.load("entity_rows").withColumn("entity_id", trim("eid1"))

    @staticmethod
    def _append_new(table: AppendTable, rows: DataFrame, batch_id: int) -> DataFrame:
        return table.write(
            anti_join(rows.distinct(), table.read(before=batch_id)), batch_id
        )

    def _touched_mentions(
        self, snapshot: Dataset, added: DataFrame, removed: DataFrame
    ) -> DataFrame:
        """Materialize the ids of mentions that match an added title or had a withdrawn entity as a candidate."""
        title_matches = bloom_semi_join(
            snapshot.mentions, added.select(trim("featurevalue2").alias("mention_text"))
        )
        source_rules = self._rules.only(
            *(rule.name for rule in self._rules if rule.find)
        )
        withdrawn_data = snapshot.replace(
            entity=semi_join(self._entity_rows(), removed).drop("entity_id")
        )
        orphaned_links = Linker(withdrawn_data, source_rules).candidates()
        return materialize(
            title_matches.select("mention_id").union(
                orphaned_links.select("mention_id")
            )
        )

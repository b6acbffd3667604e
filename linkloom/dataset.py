"""Input tables for a run, and the prepared views shared by rules and jobs."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trim

from linkloom.concurrency import locked_cached_property, run_concurrently
from linkloom.errors import InputError
from linkloom.functions.identifiers import QUERY_SEPARATOR, is_nil_entity
from linkloom.operators import prepare, refinement
from linkloom.operators.evidence import MentionRepresentatives
from linkloom.operators.knowledge_base import anchors, title_qualifiers
from linkloom.operators.sieve import bloom_filter
from linkloom.operators.skew import skew_join
from linkloom.sources import filesystem
from linkloom.sources.schemas import INPUT_SCHEMAS, SIDE_SCHEMAS
from linkloom.sources.scratch import materialize
from linkloom.sources.store import TableStore

PREPARED_TABLE_SOURCES = {"entities": ("entity",), "mentions": ("mention", "asquery")}


class Dataset:
    """The raw tables defined in `sources.schemas`, backed by a directory, DataFrames, or both.

    Tables are loaded lazily, so a job only needs the tables its rules read. In addition to raw tables,
    `tables` may contain side tables and materialized copies of the prepared `entities` and `mentions`.

    Mentions are by far the largest table, so several views are available, in increasing order of cost:
    `phrases` (cleaned, not joined to queries), `mention_ids`, `queried_mentions` (materialized, only those
    referenced by queries) and `mentions` (all, materialized). Only `mention_rows` lets duplicates in the raw
    tables fan out in the join.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        tables: Mapping[str, DataFrame] | None = None,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.folder = folder
        self.file_format = file_format
        self._tables = dict(tables or {})
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        """Return a raw table. Raises if it is missing or lacks declared columns, which would otherwise read as null."""
        if name in self._tables:
            return self._tables[name]
        if name not in self._opened:
            self._opened[name] = self._store(name).load_declared(
                name, INPUT_SCHEMAS[name]
            )
        return self._opened[name]

    def spread(self, name: str) -> DataFrame:
        """Return a raw table for CPU-heavy work, repartitioned if its file scan has fewer partitions than cores."""
        df = self[name]
        parallelism = self.spark.sparkContext.defaultParallelism
        return (
            df
            if name in self._tables or df.rdd.getNumPartitions() >= parallelism
            else df.repartition(parallelism)
        )

    def replace(self, **tables: DataFrame) -> Dataset:
        """Return a copy with the given tables replaced, invalidating any prepared tables derived from them."""
        retained_tables = {
            name: df
            for name, df in self._tables.items()
            if not tables.keys() & PREPARED_TABLE_SOURCES.get(name, ())
        }
        return Dataset(
            self.spark, self.folder, retained_tables | tables, self.file_format
        )

    def with_base_tables(self, store: TableStore) -> Dataset:
        """Return a copy that reuses the tables saved by `setup_linking_tables` instead of recomputing them."""
        prepared_tables = {
            name: store.load(name) for name in ("entities", "mentions", "id_map")
        }
        return self.replace(eval_query=store.load("queries"), **prepared_tables)

    def with_side_tables(self, store: TableStore) -> Dataset:
        """Return a copy with the `SIDE_SCHEMAS` tables loaded from `store`, for rules to use as is."""
        return self.replace(
            **{
                name: store.load_declared(name, schema)
                for name, schema in SIDE_SCHEMAS.items()
            }
        )

    def verify(self, *names: str) -> None:
        """Open the named tables eagerly so that a job fails fast on invalid input."""
        run_concurrently(
            self.spark, *(partial(self.__getitem__, name) for name in names)
        )

    def require_apart_from(self, store: TableStore) -> None:
        """Raise if `store` points to the input directory, where writes could overwrite input tables."""
        if self.folder and filesystem.qualify_path(
            self.spark, self.folder
        ) == filesystem.qualify_path(self.spark, store.folder):
            raise InputError(
                "the results would replace inputs; write them to another folder"
            )

    def signature(self, name: str) -> list:
        """Return a raw table's path and a fingerprint that changes when the table is rewritten."""
        if name in self._tables:
            # There is no metadata for comparing DataFrame contents, so always treat them as changed.
            return [uuid.uuid4().hex]
        path = self._store(name).table_path(name)
        return [
            filesystem.qualify_path(self.spark, path),
            filesystem.signature(self.spark, path),
        ]

    def _store(self, name: str) -> TableStore:
        if not self.folder:
            raise InputError(f"table '{name}' is missing")
        return TableStore(self.spark, self.folder, self.file_format)

    @cached_property
    def entities(self) -> DataFrame:
        """Entities as (entity_id, entity_name), including NIL."""
        return (
            self._tables["entities"]
            if "entities" in self._tables
            else prepare.build_entities(self["entity"])
        )

    @cached_property
    def real_entities(self) -> DataFrame:
        """Entities as (entity_id, entity_name), excluding NIL."""
        return self.entities.where(~is_nil_entity())

    @cached_property
    def mention_rows(self) -> DataFrame:
        """Prepared mention rows, preserving all duplicates from the raw tables."""
        return prepare.build_mentions(self["mention"], self["asquery"])

    @locked_cached_property
    def mentions(self) -> DataFrame:
        """Prepared mention rows with `is_plain`, materialized on first access because every rule reads them."""
        return (
            self._tables["mentions"]
            if "mentions" in self._tables
            else materialize(self.marked_mentions)
        )

    @property
    def marked_mentions(self) -> DataFrame:
        """Unmaterialized `mentions`, for jobs that write the table themselves."""
        return prepare.build_marked_mentions(self["mention"], self._queries_asked)

    @locked_cached_property
    def queried_mentions(self) -> DataFrame:
        """Mention rows referenced by queries. Only these need to be linked to answer the queries."""
        if "mentions" in self._tables:
            return prepare.queried_mentions(self.mentions)
        return materialize(
            prepare.build_queried_mentions(self["mention"], self["asquery"])
        )

    @cached_property
    def mention_ids(self) -> DataFrame:
        """Mention keys as (mention_id, mid), for single-pass reads that need no other columns."""
        return prepare.build_mention_ids(self["mention"], self._queries_asked)

    @property
    def _queries_asked(self) -> DataFrame:
        """The `asquery` keys, deduplicated to avoid join fan-out. Duplicates do not affect linking."""
        return self["asquery"].select("mid1", "qid2").distinct()

    @cached_property
    def phrases(self) -> DataFrame:
        """Cleaned mention rows that skip the join when query ids are not needed. May contain duplicates."""
        return (
            self._tables["mentions"]
            if "mentions" in self._tables
            else prepare.clean_phrases(self["mention"])
        )

    @cached_property
    def phrase_types(self) -> DataFrame:
        """Phrase types as (mid, mention_type)."""
        return prepare.mention_types(self["mention_feature_type"])

    @cached_property
    def query_texts(self) -> DataFrame:
        """Query search texts as (mid, search_text)."""
        return prepare.query_texts(self["asquery"])

    @property
    def fine_types(self) -> DataFrame:
        """Materialized fine-grained types as (entity_id, raw_type). May contain duplicates."""
        return prepare.get_feature_values(self._types, prepare.FINE_TYPE, "raw_type")

    @property
    def coarse_types(self) -> DataFrame:
        """Materialized coarse types as (entity_id, coarse_type). May contain duplicates."""
        return prepare.get_feature_values(
            self._types, prepare.COARSE_TYPE, "coarse_type"
        )

    @locked_cached_property
    def _types(self) -> DataFrame:
        return materialize(
            prepare.build_type_features(self["entity"], self["entity_feature"])
        )

    @cached_property
    def anchors(self) -> DataFrame:
        """Anchor texts as (entity_id, anchor), from the side table if provided, otherwise from page links."""
        return (
            self._side_table("anchors", "anchor")
            if "anchors" in self._tables
            else anchors(self["page_link"])
        )

    def _side_table(self, name: str, *columns: str) -> DataFrame:
        return self._tables[name].select(
            *(trim(column).alias(column) for column in ("entity_id", *columns))
        )

    @cached_property
    def popularity(self) -> DataFrame:
        """Entity popularity as (entity_id, popularity)."""
        return prepare.get_feature_values(
            self["entity_feature"], prepare.POPULARITY, "popularity"
        )

    @cached_property
    def redirects(self) -> DataFrame:
        """Redirect titles as (entity_id, title)."""
        return prepare.get_feature_values(
            self["entity_feature"], prepare.REDIRECT, "title"
        )

    @cached_property
    def disambiguations(self) -> DataFrame:
        """Disambiguation titles as (entity_id, title)."""
        return prepare.get_feature_values(
            self["entity_feature"], prepare.DISAMBIGUATION, "title"
        )

    @locked_cached_property
    def qualifiers(self) -> DataFrame:
        """Materialized (entity_id, qualifier) pairs, from the side table if provided, otherwise from entity names."""
        if "qualifiers" in self._tables:
            return self._side_table("qualifiers", "qualifier")
        return materialize(title_qualifiers(self.entities))

    @property
    def qualified_ids(self) -> DataFrame:
        """The `entity_id` of each entity treated as having a qualifier. May contain duplicates."""
        if "qualified_entities" in self._tables:
            return self._side_table("qualified_entities")
        return self.qualifiers.select("entity_id")

    @locked_cached_property
    def qualifier_spans(self) -> DataFrame:
        """Materialized qualifier spans for the whole corpus, as (doc_id, qualifier, first, last)."""
        return materialize(refinement.qualifier_spans(self.phrases, self.qualifiers))

    def word_list(self, name: str) -> DataFrame:
        """Return (word, coarse_type) for the named word list, without normalization."""
        words = self["word_list"].where(col("list_name") == name)
        return words.select(col("word1").alias("word"), "coarse_type")


@dataclass(frozen=True)
class Scope:
    """Rule evaluation context: the inputs, the mentions being linked and, for refinement, their candidate links.

    `part` holds all rows of the mentions being linked, or None for the whole corpus. `store_candidates` is
    called lazily on first access to the links, so rules that need them later can prepare their tables
    concurrently. `stand_ins` lets a rule read the links once per group of mentions that share them.
    """

    data: Dataset
    part: DataFrame | None = None
    store_candidates: Callable[[], DataFrame] | None = None
    stand_ins: MentionRepresentatives | None = None

    @locked_cached_property
    def candidates(self) -> DataFrame:
        """Evidence produced by the candidate rules."""
        return self.store_candidates()

    @property
    def links(self) -> DataFrame:
        """The distinct (mention_id, entity_id) of the candidates."""
        return self.candidates.select("mention_id", "entity_id")

    @property
    def mentions(self) -> DataFrame:
        """The mention rows being linked."""
        return self.data.mentions if self.part is None else self.part

    @cached_property
    def special_mentions(self) -> DataFrame:
        """`mentions` excluding rows known to be plain. Includes every phrase referenced by a query."""
        return self.mentions.where("NOT is_plain") if self.part is None else self.part

    @property
    def texts(self) -> DataFrame:
        """The `mention_text` of the rows being linked. Does not block on corpus preparation."""
        return (self.data.phrases if self.part is None else self.part).select(
            "mention_text"
        )

    @property
    def mention_types(self) -> DataFrame:
        """Mention types as (mention_id, mention_type). May contain duplicates and ids with no matching mention."""
        return self.by_mention(self.data.phrase_types)

    def by_mention(self, rows: DataFrame) -> DataFrame:
        """Re-key phrase-level rows from `mid` to `mention_id`. May return ids with no matching mention."""
        mentions_to_join = (
            prepare.queried_mentions(self.mentions) if self.part is None else self.part
        )
        filtered_rows = bloom_filter(rows, mentions_to_join.select("mid")).distinct()
        joined = skew_join(
            mentions_to_join.select("mid", "mention_id").distinct(),
            filtered_rows,
            "mid",
        ).drop("mid")
        if self.part is not None:
            return joined
        # For mentions without a query, mention_id equals mid, so most of the corpus can skip the join.
        return joined.unionByName(
            rows.where(~col("mid").contains(QUERY_SEPARATOR)).withColumnRenamed(
                "mid", "mention_id"
            )
        )

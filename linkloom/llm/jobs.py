"""Jobs that run the corpus operators on a directory of tables with production settings."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, log1p, octet_length

from linkloom.llm.decontamination import flag_contaminated
from linkloom.llm.documents import read_table
from linkloom.llm.jaccard_join import jaccard_components
from linkloom.llm.language import identify_languages, train_language_model
from linkloom.llm.minhash import MinHasher, minhash_clusters
from linkloom.llm.mixing import Source, mix_sources
from linkloom.llm.packing import pack_sequences, write_sequences
from linkloom.llm.quality import score_quality
from linkloom.llm.sharding import assign_shards
from linkloom.llm.substring_dedup import remove_repeated_passages
from linkloom.llm.url_filter import ALLOW, BLOCK, apply_url_rules

# URL allowlist and blocklist for the crawl.
URL_RULES = (
    (ALLOW, "com/"),
    (BLOCK, "example.com/en/"),
    (ALLOW, "www.example.com/en/"),
    (BLOCK, "net/es/"),
    (BLOCK, "net/fr/"),
)

# Source weights (assigned round-robin), mix size relative to the corpus, and maximum epochs per document.
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SCALE = 1.5
MIX_EPOCHS = 2


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long passages that occur earlier in the corpus, and report what was removed from each document."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents"))


def similar_documents(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, threshold: float = 0.9
) -> DataFrame:
    """Return each document's shingle count and the smallest id in its connected component of near duplicates."""
    components = jaccard_components(
        read_table(spark, data_dir, "documents"), shingle_words, threshold
    )
    return components.select("doc_id", "n_shingles", "component_id")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and report each document's best match."""
    return flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a quarter out of training so that accuracy can be evaluated."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    fold = crc32(col("doc_id").cast("string")) % 4
    model = train_language_model(docs.where(fold != 2))
    return identify_languages(docs, model).select(
        "doc_id", fold.eqNullSafe(2).alias("held_out"), "lang_pred", "score"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed or blocked, with the matching rule. Hosts are matched as written."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, URL_RULES, bare_hosts=False).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for the training mix, with its source's size and target."""
    mix = plan_training_mix(read_table(spark, data_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labelled documents and predict the probability that each document is high quality."""
    return score_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )


def document_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Assign each document a shard and slot by language, source and length.

    Shards are balanced by bytes rather than assigned by key, so `grown_shard` (a row's shard after adding one more
    shard) is always null.
    """
    dimensions = ("lang", "source", log1p(octet_length("text")))
    return assign_shards(
        read_table(spark, data_dir, "documents"), dimensions, shards=shards
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MinHash fingerprint of each document."""
    return read_table(spark, data_dir, "documents").select(
        "doc_id", MinHasher().fingerprint("text").alias("fingerprint")
    )


def fingerprint_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using MinHash LSH with exact verification."""
    return minhash_clusters(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_shingles", "cluster_id"
    )


def packed_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Write all documents as packed sequences of token ids and return the sequences."""
    return write_sequences(
        pack_sequences(read_table(spark, data_dir, "documents"), tokenizer_path),
        output_dir,
    )


def plan_training_mix(docs: DataFrame) -> DataFrame:
    """Plan the training mix for `docs` using the production settings."""

    def assign_weights(sources: list[Source]) -> dict[Source, int]:
        return dict(zip(sources, cycle(SOURCE_WEIGHTS)))

    return mix_sources(docs, assign_weights, MIX_SCALE, MIX_EPOCHS)

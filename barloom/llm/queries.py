"""Queries that run each corpus operator with its production settings, given a session and a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.llm import (
    byte_bpe,
    line_dedup,
    mixing,
    near_duplicates,
    quality,
    sharding,
    token_counts,
    token_files,
    url_filter,
    vector_search,
)
from barloom.llm.batches import text_or_empty
from barloom.llm.inputs import read_corpus_table, resolve_tokenizer_path
from barloom.sources.scratch import create_scratch_folder

TOKEN_COUNT_MODEL_FILE = "piece_bpe_32k.model"
BYTE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
STORAGE_TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
CONTEXT_TOKENS = 4096
NUM_SHARDS = 40
RECORD_HEADER_BYTES = 16
QUERY_STRIDE = 20
NUM_NEIGHBOURS = 20
URL_RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts and perplexity, and whether it passes the quality rules."""
    return quality.assess_quality(read_corpus_table(spark, data_dir, "documents"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size in bytes and tokens, and whether it exceeds the context window."""
    counts = token_counts.count_tokens(
        read_corpus_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(TOKEN_COUNT_MODEL_FILE),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot in a deterministic shuffle, with its stored size and checksum."""
    records = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("bigint") + RECORD_HEADER_BYTES).alias(
            "size"
        ),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
    )
    sharded = sharding.assign_shards(records, NUM_SHARDS, order=records.columns)
    law_col = F.lit("rows").alias("law")
    grown_shard_col = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        *records.columns, law_col, "shard", "slot", grown_shard_col, "row_number"
    )


def round_trip_digests(encoded: DataFrame) -> DataFrame:
    """Replace the decoded bytes from ``byte_bpe.round_trip`` with the token count and digests of the ids and bytes."""
    return encoded.select(
        "doc_id",
        F.expr("octet_length(packed_ids) div 4").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "packed_ids",
    )


def byte_bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's byte-level BPE ids and of the bytes they decode to."""
    encoded = byte_bpe.round_trip(
        read_corpus_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(BYTE_RANKS_FILE),
    )
    return round_trip_digests(encoded).drop("packed_ids")


def source_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a source mix that down-weights large sources."""
    return mixing.mix_sources(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "source")
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return near_duplicates.cluster_near_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without later occurrences of duplicate lines, and which lines were removed."""
    return line_dedup.deduplicate_lines(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours by inner product for every twentieth embedding."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    query_vectors = embeddings.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    return vector_search.search_index(
        vector_search.build_index(embeddings), query_vectors, NUM_NEIGHBOURS
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page. URLs that match a rule are the training data for classifying the rest."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    classifier = url_filter.UrlClassifier.fit(url_filter.apply_rules(pages, URL_RULES))
    return url_filter.classify_urls(pages, URL_RULES, classifier).drop("url")


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and return each document's offset, length and checksum."""
    path = create_scratch_folder(spark, "tokens").path
    docs = read_corpus_table(spark, data_dir, "documents")
    token_files.write_token_files(
        docs, path, resolve_tokenizer_path(STORAGE_TOKENIZER_FILE), END_OF_DOCUMENT_ID
    )
    stored = token_files.read_token_files(spark, path)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("packed_ids").alias("ids_crc32")
    )

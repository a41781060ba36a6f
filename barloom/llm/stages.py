"""Stages of the corpus pipeline. Each takes a Spark session, the previous stage's documents and the data directory."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.llm import byte_bpe, line_dedup, mixing, near_duplicates, quality
from barloom.llm.inputs import read_corpus_table, resolve_tokenizer_path
from barloom.llm.queries import BYTE_RANKS_FILE, round_trip_digests
from barloom.llm.staging import stage, unpack_struct

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality.filter_by_quality(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, update ``n_chars``, and drop documents left blank as a result."""
    deduped_df = line_dedup.deduplicate_lines(
        docs.select("doc_id", "text", F.struct("*").alias("row"))
    )
    is_unchanged = F.size("removed_lines") == 0
    retained_df = deduped_df.filter(is_unchanged | F.col("text").rlike(r"\S"))
    n_chars = F.when(is_unchanged, F.col("row.n_chars")).otherwise(F.length("text"))
    return unpack_struct(retained_df, "row", text=F.col("text"), n_chars=n_chars)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Interleave the sources using temperature-scaled weights, dropping documents beyond each source's quota."""
    return mixing.get_mixed_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its packed ids, token count, and digests of the ids and decoded bytes."""
    return round_trip_digests(
        byte_bpe.round_trip(docs, resolve_tokenizer_path(BYTE_RANKS_FILE))
    )


def run_stages(
    spark: SparkSession, data_dir: str, stages: Sequence[tuple[str, Stage]]
) -> DataFrame:
    """Run the named stages on the ``documents`` table, materializing each result in the shared checkpoint directory."""
    docs = read_corpus_table(spark, data_dir, "documents")
    for name, stage_fn in stages:
        docs = stage(stage_fn(spark, docs, data_dir), name)
    return docs

"""Turn raw documents into training tokens: filter, deduplicate, mix sources and tokenize."""

from pyspark.sql import DataFrame, SparkSession

from barloom.llm import stages

STAGES = [
    ("quality_rules", stages.filter_quality),
    ("line_dedup", stages.remove_repeated_lines),
    ("near_dedup", stages.remove_near_duplicates),
    ("source_mixing", stages.mix_to_weights),
    ("byte_bpe", stages.tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the ``documents`` table in ``sf_dir``."""
    return stages.run_stages(spark, sf_dir, STAGES)

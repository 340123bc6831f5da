"""Corpus preprocessing pipeline: toxicity filtering, exact and near deduplication, decontamination and tokenization."""

from pyspark.sql import DataFrame, SparkSession

from wardcast.llm import stages

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("exact_dedup", stages.drop_exact_copies),
    ("near_dedup", stages.drop_near_copies),
    ("decontamination", stages.drop_contaminated),
    ("sentencepiece", stages.encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply ``STAGES`` to the documents in ``sf_dir``, writing each stage's output to ``output_dir``."""
    return stages.run_stages(spark, sf_dir, STAGES, output_dir)

"""Corpus pipeline stages. Each takes a SparkSession, the remaining documents and the data directory.

Filter stages return a subset of their input rows with all columns unchanged. Null text is treated as empty, and empty
input produces empty output. Exclusions are matched by doc_id, so only the toxicity filter can drop rows without one.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from wardcast.llm.corpus import (
    deduplicate_by_id,
    read_corpus_table,
    tokenizer_path,
    exclude_documents,
)
from wardcast.llm.decontamination import find_benchmark_items
from wardcast.llm.exact_dedup import mark_corpus_duplicates
from wardcast.llm.near_dedup import cluster_near_duplicates
from wardcast.llm.pieces import SentencePieceCodec
from wardcast.llm.queries import SENTENCEPIECE_MODEL_FILE, training_labels
from wardcast.llm.toxicity import fit_toxicity_model
from wardcast.sources.warehouse import Warehouse

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Fit a model on the labelled input documents and keep all documents with toxicity probability below 0.5."""
    return fit_toxicity_model(docs, training_labels(spark, data_dir)).keep_clean(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate by doc_id, then by text, keeping the largest doc_id for each text."""
    docs = deduplicate_by_id(docs)
    return exclude_documents(docs, mark_corpus_duplicates(docs).filter("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the smallest doc_id per near-duplicate cluster. Rows with the same doc_id are kept or dropped together."""
    return exclude_documents(docs, cluster_near_duplicates(docs).filter("NOT kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Rows with the same doc_id are kept or dropped together."""
    return exclude_documents(
        docs,
        find_benchmark_items(docs, read_corpus_table(spark, data_dir, "benchmark")),
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode each row as SentencePiece ids, with a round-trip check."""
    return SentencePieceCodec(
        spark, tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    ).encode_documents(docs)


def run_stages(
    spark: SparkSession,
    data_dir: str,
    stages: Iterable[tuple[str, Stage]],
    output_dir: str | None = None,
) -> DataFrame:
    """Apply named stages to the documents. Each result is stored as a Parquet table, which the next stage reads."""
    warehouse = Warehouse(spark, output_dir)
    docs = read_corpus_table(spark, data_dir, "documents")
    for name, stage in stages:
        docs = warehouse.replace(name, stage(spark, docs, data_dir))
    return docs

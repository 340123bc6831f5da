"""Queries that run the corpus operators with production settings on the full tables of a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast.llm.corpus import read_corpus_table, tokenizer_path
from wardcast.llm.decontamination import (
    build_contamination_report,
    find_benchmark_items,
)
from wardcast.llm.exact_dedup import mark_corpus_duplicates
from wardcast.llm.html_extraction import extract_main_text, fit_extractor
from wardcast.llm.licenses import detect_licenses, build_license_report
from wardcast.llm.near_dedup import cluster_near_duplicates
from wardcast.llm.pieces import SentencePieceCodec
from wardcast.llm.token_store import read_token_store, write_token_store
from wardcast.llm.toxicity import fit_toxicity_model
from wardcast.runtime import new_shared_path

WORD_TOKENIZER_FILE = "word_bpe_49k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
END_OF_DOCUMENT_ID = 1


def is_held_out() -> Column:
    """Return whether a row's doc_id is in the 20% holdout split whose labels are reserved for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels in the training split."""
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())


def stored_token_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to a new token store, and read back each one's token offset, size and CRC-32."""
    path = output_dir or new_shared_path(spark)
    documents = read_corpus_table(spark, data_dir, "documents")
    write_token_store(
        documents,
        path,
        tokenizer_path(WORD_TOKENIZER_FILE),
        END_OF_DOCUMENT_ID,
        by_words=True,
    )
    stored_docs = read_token_store(spark, path, packed=True)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"), "stored_bytes"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to its canonical copy: the largest doc_id with identical text."""
    return mark_corpus_duplicates(read_corpus_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, prediction, toxic passages and holdout flag."""
    documents = read_corpus_table(spark, data_dir, "documents")
    scores = fit_toxicity_model(documents, training_labels(spark, data_dir)).score(
        documents
    )
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted", "passages"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, at 75% Jaccard similarity of five-word shingles."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text with a model trained on pages whose markup identifies the main content."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages, fit_extractor(pages))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses detected in each document."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return build_license_report(documents, detect_licenses(documents))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items found in each document, at 75% containment of their five-word shingles."""
    documents = read_corpus_table(spark, data_dir, "documents")
    matches = find_benchmark_items(
        documents, read_corpus_table(spark, data_dir, "benchmark")
    )
    return build_contamination_report(documents, matches)


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    codec = SentencePieceCodec(spark, tokenizer_path(SENTENCEPIECE_MODEL_FILE))
    return codec.encode_documents(read_corpus_table(spark, data_dir, "documents"))

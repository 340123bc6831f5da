"""Helpers for reading corpus tables and selecting documents by integer doc_id without shuffling their text."""

import math
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast.functions.text import quoted
from wardcast.llm.bit_tables import BitTable
from wardcast.operators.joins import (
    fits_in_broadcast,
    find_duplicate_keys,
    sum_text_bytes,
)
from wardcast.runtime import get_advisory_partition_bytes, materialize


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table: documents, labels, benchmark, pages or conversations."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def tokenizer_path(file_name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], file_name)


def text_or_empty(col_name: str) -> Column:
    """Cast column ``col_name`` to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit("")).alias(col_name)


def broadcast_if_small(narrow_df: DataFrame) -> DataFrame:
    """Materialize and count a DataFrame of a few numeric columns, and add a broadcast hint if it is small enough."""
    materialized_df = materialize(narrow_df)
    return (
        F.broadcast(materialized_df)
        if fits_in_broadcast(materialized_df.count())
        else materialized_df
    )


def join_on_doc_id(
    documents_df: DataFrame, narrow_df: DataFrame, array_col: str | None = None
) -> DataFrame:
    """Join documents on doc_id to a DataFrame of a few numeric columns, shuffling as little text as possible.

    A small table is broadcast, with each element of ``array_col`` counted as a row. For a larger one, only its ids are
    broadcast as bitmasks, so only matching documents are shuffled. Failing that, all documents are shuffled evenly.
    """
    materialized_df = materialize(narrow_df)
    (n_entries,) = materialized_df.agg(
        F.sum(F.size(array_col)) if array_col else F.count("*")
    ).first()
    if fits_in_broadcast(n_entries or 0):
        return documents_df.join(F.broadcast(materialized_df), "doc_id")
    id_bitmap = BitTable.of_ids(materialized_df, "doc_id")
    return (id_bitmap.keep(documents_df) if id_bitmap.is_small else documents_df).join(
        materialized_df, "doc_id"
    )


def exclude_documents(documents_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Return the documents whose doc_id is null or not in ``rejected_df``, preserving all columns."""
    return BitTable.of_ids(rejected_df, "doc_id").remove(documents_df)


def deduplicate_by_id(documents_df: DataFrame) -> DataFrame:
    """Deduplicate on doc_id, keeping the row whose text sorts last. All rows with a null doc_id are kept."""
    duplicate_ids_df, n_duplicate_ids = find_duplicate_keys(
        documents_df.filter("doc_id IS NOT NULL"), "doc_id"
    )
    if not n_duplicate_ids:
        return documents_df
    duplicate_ids_df = (
        F.broadcast(duplicate_ids_df)
        if fits_in_broadcast(n_duplicate_ids)
        else duplicate_ids_df
    )
    row_struct = F.struct(*map(quoted, documents_df.columns))
    deduped = documents_df.join(duplicate_ids_df, "doc_id", "left_semi").groupBy(
        "doc_id"
    )
    deduped = deduped.agg(
        F.max_by(
            row_struct, F.struct(text_or_empty("text"), F.to_json(row_struct))
        ).alias("row")
    ).select("row.*")
    return deduped.unionByName(
        documents_df.join(duplicate_ids_df, "doc_id", "left_anti")
    )


def bounded_sample(df: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Deterministically sample at most ``max_rows`` rows for model fitting, using a hash of ``keys``."""
    uniform_hash = F.xxhash64(F.lit("sample"), *keys) / 2.0**64 + 0.5
    # Pre-filter so that the input to the final sort stays on the order of max_rows, regardless of table size.
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return (
        df.filter(uniform_hash <= fraction).orderBy(uniform_hash, *keys).limit(max_rows)
    )


def rebalance_partitions(materialized_df: DataFrame) -> DataFrame:
    """Rebalance a materialized DataFrame with distinct ``text`` values toward the advisory partition size.

    Filtering a large table leaves many small partitions, which are coalesced without a shuffle. The data is
    repartitioned only if a partition exceeds twice the advisory size.
    """
    spark = materialized_df.sparkSession
    advisory_bytes = get_advisory_partition_bytes(spark)
    partition_sizes_df = materialized_df.groupBy(F.spark_partition_id()).agg(
        sum_text_bytes("text").alias("size")
    )
    max_partition_bytes = partition_sizes_df.agg(F.max("size")).first()[0] or 1
    if max_partition_bytes > 2 * advisory_bytes:
        return materialize(materialized_df.repartition("text"))
    n_partitions = math.ceil(
        materialized_df.rdd.getNumPartitions()
        / max(advisory_bytes // max_partition_bytes, 1)
    )
    return materialized_df.coalesce(
        max(n_partitions, spark.sparkContext.defaultParallelism)
    )

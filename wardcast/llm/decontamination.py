"""Detect benchmark contamination with size-partitioned MinHash, using only built-in Spark functions.

A short item has near-zero Jaccard similarity with a long document that contains it. Items are therefore partitioned
by shingle set size, and for each partition the documents are split into blocks no larger than its items.
Consider an item of n shingles, a document containing a fraction t of them, and blocks of b shingles. Under a random
permutation, the item's minimum shingle is in the document with probability t, and if so is the minimum of its block
with probability at least n / (n + b - 1). This bound is independent of document length and shingle positions, and
determines how many permutations each partition needs. Candidate pairs are then verified by exact containment.
"""

import math
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardcast.llm import shingles
from wardcast.operators.joins import lookup_join, union_all
from wardcast.runtime import materialize

MAX_BLOCK_SHINGLES = 16


@dataclass(frozen=True, order=True)
class SizePartition:
    """A bucket of items with ``width``-word shingles and a shingle count in ``[least_size, 2 * least_size)``."""

    width: int
    least_size: int

    @property
    def block(self) -> int:
        """Number of shingles per document block."""
        return min(self.least_size, MAX_BLOCK_SHINGLES)

    def n_permutations(self, min_containment: float, miss_probability: float) -> int:
        """Return the number of permutations needed for a false negative rate of at most ``miss_probability``."""
        if self.least_size == 1:
            return 1
        collision_probability = (
            min_containment * self.least_size / (self.least_size + self.block - 1)
        )
        return math.ceil(
            math.log(miss_probability) / math.log1p(-collision_probability)
        )


def find_benchmark_items(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    *,
    shingle_words: int = 5,
    min_containment: float = 0.75,
    miss_probability: float = 1e-6,
) -> DataFrame:
    """Return (doc_id, item_id, containment) where a document has at least ``min_containment`` of an item's shingles.

    An item with fewer than ``shingle_words`` words must appear in full. Null texts and texts without words never
    match, on either side. Items with identical words are searched once and all reported. Duplicate rows produce one
    pair, documents with a null doc_id are skipped, and other columns are ignored.
    """
    texts_df = documents_df.select(F.col("doc_id").cast("long"), "text").filter(
        "doc_id IS NOT NULL"
    )
    items_df = shingles.with_words(benchmark_df.select("item_id", "text")).filter(
        F.size("words") > 0
    )
    items_df = materialize(items_df.withColumn("pattern", F.xxhash64("words")))
    patterns_df = items_df.selectExpr(
        "pattern", "words", f"least(size(words), {shingle_words}) AS width"
    ).distinct()
    n_shingles = F.size(shingles.shingle_set(F.col("words"), F.col("width")))
    patterns_df = materialize(
        patterns_df.withColumn(
            "least_size", F.pow(2, F.length(F.bin(n_shingles)) - 1).cast("int")
        )
    )

    partitions = sorted(
        SizePartition(*row)
        for row in patterns_df.select("width", "least_size").distinct().collect()
    )
    partitions = partitions or [SizePartition(shingle_words, 1)]
    signature_lengths = {
        partition: partition.n_permutations(min_containment, miss_probability)
        for partition in partitions
    }
    repartitioned_df = shingles.ensure_parallelism(texts_df)
    probes_df = union_all(
        _block_signatures(
            repartitioned_df,
            width,
            {partition: signature_lengths[partition] for partition in width_partitions},
        )
        for width, width_partitions in groupby(
            partitions, lambda partition: partition.width
        )
    )
    candidates_df = shingles.probe_lsh_index(
        probes_df, _item_signatures(patterns_df, signature_lengths)
    )
    matches_df = shingles.compute_exact_containment(
        texts_df, patterns_df, candidates_df
    ).filter(F.col("containment") >= min_containment)
    item_matches_df = lookup_join(
        matches_df, items_df.select("pattern", "item_id"), ["pattern"], "inner"
    )
    return item_matches_df.groupBy("doc_id", "item_id").agg(
        F.max("containment").alias("containment")
    )


def _item_signatures(
    patterns_df: DataFrame, signature_lengths: dict[SizePartition, int]
) -> DataFrame:
    signature_length = F.coalesce(
        *(
            F.when(F.col("least_size") == partition.least_size, n)
            for partition, n in signature_lengths.items()
        )
    )
    hashed_df = patterns_df.withColumn(
        "hashes", shingles.shingle_hashes(F.col("words"), F.col("width"))
    )
    permutations_df = hashed_df.withColumn(
        "number", F.explode(F.sequence(F.lit(0), signature_length - 1))
    )
    block_size = F.least("least_size", F.lit(MAX_BLOCK_SHINGLES))
    lsh_key = shingles.min_hash(F.col("hashes"), F.col("number")).bitwiseXOR(block_size)
    return permutations_df.select(lsh_key.alias("key"), "pattern", "width")


def _block_signatures(
    texts_df: DataFrame, width: int, signature_lengths: dict[SizePartition, int]
) -> DataFrame:
    """Compute LSH keys for all blocks of each text. Smaller blocks nest in the largest and reuse its permuted hashes."""
    block_sizes = sorted({partition.block for partition in signature_lengths})
    windows_df, hashes = shingles.build_shingle_windows(
        texts_df, width, block_sizes[-1], block_sizes[-1]
    )
    windows_df = windows_df.withColumn(
        "number", F.explode(F.lit(list(range(max(signature_lengths.values())))))
    )
    windows_df, permuted_hashes = shingles.project_values(
        windows_df,
        [shingles.permute_hash(hash_col, windows_df.number) for hash_col in hashes],
    )
    lsh_keys = [
        shingles.least_of(permuted_hashes[start : start + block_size]).bitwiseXOR(
            block_size
        )
        for block_size in block_sizes
        for start in range(0, len(permuted_hashes), block_size)
    ]
    return windows_df.select("doc_id", F.explode(F.array(*lsh_keys)).alias("key"))


def build_contamination_report(
    documents_df: DataFrame, matches_df: DataFrame
) -> DataFrame:
    """Return each row's doc_id, contaminated flag, maximum containment (0 if unmatched) and sorted item_ids."""
    doc_matches_df = matches_df.groupBy("doc_id").agg(
        F.max("containment").alias("containment"),
        F.sort_array(F.collect_list("item_id")).alias("item_ids"),
    )
    report_df = documents_df.select("doc_id").join(doc_matches_df, "doc_id", "left")
    return report_df.select(
        "doc_id",
        F.col("containment").isNotNull().alias("contaminated"),
        F.coalesce("containment", F.lit(0.0)).alias("containment"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )

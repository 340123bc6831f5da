"""Exact deduplication against historical data indexed by a minimal perfect hash.

Distinct historical SHA-256 digests are hash-partitioned into shards of bounded size. Each shard is one row holding its
perfect hash and, in slot order, the full digests and each text's canonical doc_id. The index is an ordinary table of
about 40 bytes per text, which can be written once and reused for every incremental load without the historical texts.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardcast.llm.batches import flatten_bytes
from wardcast.llm.corpus import text_or_empty
from wardcast.llm.groups import with_group_aggregates
from wardcast.llm.perfect_hash import PerfectHash
from wardcast.runtime import materialize, ship_package

DIGESTS_PER_SHARD = 200_000

_INDEX_SCHEMA = (
    "shard long, level_sizes array<long>, bits binary, digests binary, winners binary"
)


def compute_text_digests(documents_df: DataFrame) -> DataFrame:
    """Return each row's doc_id and the SHA-256 ``digest`` of its raw UTF-8 text, treating null as empty.

    This is the only scan of the text column.
    """
    return materialize(
        documents_df.select(
            "doc_id", F.unhex(F.sha2(text_or_empty("text"), 256)).alias("digest")
        )
    )


def _shard_id(n_shards: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(n_shards))


def _digests_to_uint64(digests: pa.ChunkedArray) -> np.ndarray:
    return flatten_bytes(digests.combine_chunks())[0].view("<u8").reshape(-1, 4)


def build_history_index(
    history_df: DataFrame, digests_per_shard: int = DIGESTS_PER_SHARD
) -> DataFrame:
    """Index the output of ``compute_text_digests``. Each text's largest doc_id is canonical; null ids are skipped."""
    spark = history_df.sparkSession
    ship_package(spark)
    n_shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_shards = max(
        math.ceil(history_df.count() / digests_per_shard), 4 * n_shuffle_partitions
    )
    canonical_df = (
        history_df.filter("doc_id IS NOT NULL")
        .groupBy("digest")
        .agg(F.max("doc_id").cast("long").alias("winner"))
    )
    shards_df = (
        canonical_df.withColumn("shard", _shard_id(n_shards))
        .groupBy("shard")
        .applyInArrow(_build_shard, _INDEX_SCHEMA)
    )
    return materialize(shards_df.withColumn("n_shards", F.lit(n_shards)))


def _build_shard(entries: pa.Table) -> pa.Table:
    digests = _digests_to_uint64(entries["digest"])
    perfect_hash = PerfectHash.build(digests)
    slot_order = np.argsort(perfect_hash.slots(digests))
    return pa.table(
        {
            "shard": entries["shard"][:1],
            "level_sizes": [perfect_hash.level_sizes],
            "bits": [perfect_hash.bits],
            "digests": [digests[slot_order].tobytes()],
            "winners": [
                entries["winner"].to_numpy()[slot_order].astype("<i8").tobytes()
            ],
        }
    )


def _lookup_historical_ids(groups: pa.Table, index: pa.Table) -> pa.Table:
    if not (groups.num_rows and index.num_rows):
        return groups.append_column(
            "historical_id", pa.nulls(groups.num_rows, pa.int64())
        )
    (shard,) = index.to_pylist()
    digests = _digests_to_uint64(groups["digest"])
    slots = PerfectHash(shard["level_sizes"], shard["bits"]).slots(digests)
    # An unindexed digest can hash to any slot, so compare the full 32 bytes to confirm membership.
    is_member = (
        np.frombuffer(shard["digests"], "<u8").reshape(-1, 4)[slots] == digests
    ).all(axis=1)
    canonical_ids = np.frombuffer(shard["winners"], "<i8")[slots]
    return groups.append_column(
        "historical_id", pa.array(canonical_ids, mask=~is_member)
    )


def mark_duplicates(digests_df: DataFrame, index: DataFrame) -> DataFrame:
    """Flag duplicates in the output of ``compute_text_digests``.

    Returns doc_id, keep_id, group_size, kept, text_sha256 and in_history for each row. For a text in the history
    index, only its canonical historical doc_id is kept. For any other text, the largest doc_id is kept.
    ``group_size`` is the number of rows in ``digests_df`` with that text. Duplicates are counted map-side before
    any shuffle, and each distinct text is looked up once.

    Identical rows get the same result. A null doc_id ranks below any non-null one. An empty index matches
    nothing, and empty input returns no rows.
    """
    ship_package(digests_df.sparkSession)
    n_shards = index.agg(F.max("n_shards")).first()[0] or 1

    def add_historical_ids(groups: DataFrame) -> DataFrame:
        sharded_df = groups.withColumn("shard", _shard_id(n_shards))
        cogrouped = sharded_df.groupBy("shard").cogroup(index.groupBy("shard"))
        return cogrouped.applyInArrow(
            _lookup_historical_ids, f"{sharded_df.schema.toDDL()}, historical_id long"
        ).drop("shard")

    aggregates = [F.max("doc_id").alias("largest_id"), F.count("*").alias("group_size")]
    keep_id = F.coalesce("historical_id", "largest_id")
    return with_group_aggregates(
        digests_df, "digest", "doc_id", aggregates, add_historical_ids
    ).select(
        "doc_id",
        keep_id.alias("keep_id"),
        "group_size",
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        F.col("historical_id").isNotNull().alias("in_history"),
    )


def mark_corpus_duplicates(documents_df: DataFrame) -> DataFrame:
    """Run ``mark_duplicates`` on a (doc_id, text) table that has no history index. Other columns are ignored.

    The upper half of the id range is indexed as the history, since its rows take precedence over all others. This
    halves the index size, and the row with the largest doc_id is kept for each text.
    """
    digests_df = compute_text_digests(documents_df)
    min_id, max_id = digests_df.agg(F.min("doc_id"), F.max("doc_id")).first()
    midpoint = 0 if min_id is None else (min_id + max_id) // 2
    return mark_duplicates(
        digests_df, build_history_index(digests_df.filter(F.col("doc_id") > midpoint))
    )

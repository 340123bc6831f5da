"""Cluster near-duplicate documents using one-permutation MinHash LSH and star graphs of candidate edges.

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Link each shared bucket's most connected member (the centre) to the others (the leaves), so n members produce
   n - 1 candidate edges.
3. Verify each edge by exact Jaccard similarity and compute connected components.
4. A star graph can miss an edge between two leaves. For buckets whose leaves still span multiple components,
   generate additional candidate edges, pruned by an exact upper bound on the overlap.

The components are the same as if all pairs in each bucket were compared, with no cap on bucket size or on
candidates per document.
"""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardcast.llm.batches import prepare_workers, split_batches
from wardcast.llm.components import connected_components
from wardcast.llm.corpus import join_on_doc_id, deduplicate_by_id
from wardcast.llm.groups import salted_join, with_group_aggregates
from wardcast.llm.minhash import MinHasher
from wardcast.runtime import materialize, ensure_min_parallelism

_IS_MIXED_EXPR = "min(component) != max(component) AS is_mixed"


def cluster_near_duplicates(
    documents: DataFrame, min_percent: int = 75, hasher: MinHasher = MinHasher()
) -> DataFrame:
    """Cluster (doc_id, text) rows and return one (doc_id, n_shingles, component_id, kept) row per doc_id.

    Documents are linked if the Jaccard similarity of their shingle sets is at least ``min_percent`` percent.
    ``component_id`` is the smallest doc_id in the connected component, and only that document is marked ``kept``.
    With the default bands, LSH misses a pair with probability 2e-5 at 75% similarity and 7e-11 at 85%.

    Null texts and texts with no words have no shingles and are never linked. For duplicate doc_ids, the text that
    sorts last is used. Rows with a null id and other columns are ignored. Empty input returns no rows.
    """
    prepare_workers(documents.sparkSession)
    texts = deduplicate_by_id(
        documents.select(F.col("doc_id").cast("long"), "text").filter(
            "doc_id IS NOT NULL"
        )
    )
    sketches = materialize(_compute_sketches(ensure_min_parallelism(texts), hasher))
    min_doc_id = F.min("doc_id").alias("node")
    doc_nodes = materialize(
        with_group_aggregates(
            sketches.drop("buckets"), "set_digest", "doc_id", [min_doc_id]
        )
    )
    representatives = sketches.join(
        doc_nodes.filter("doc_id = node"), "doc_id", "left_semi"
    )

    leaves = materialize(_link_to_bucket_centres(representatives))
    roots = connected_components(
        _confirmed(leaves.select("centre", "doc_id"), texts, hasher, min_percent)
    )
    unresolved = materialize(
        join_on_doc_id(texts, _find_unresolved_leaves(leaves, roots))
    )
    candidates = _find_cross_component_edges(
        materialize(_select_prefix_shingles(unresolved, hasher, min_percent)),
        min_percent,
    )
    missed_edges = materialize(
        _confirmed(candidates, unresolved.drop("component"), hasher, min_percent)
    )
    if missed_edges.count():
        roots = connected_components(roots.union(missed_edges))

    component = F.coalesce("root", "node")
    return salted_join(doc_nodes, roots, "node", "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        (F.col("doc_id") == component).alias("kept"),
    )


def _compute_sketches(texts: DataFrame, hasher: MinHasher) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingle_sets = hasher.hashed_sets(batch["text"])
            offsets = np.arange(len(shingle_sets) + 1, dtype=np.int32) * hasher.n_bands
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(hashes) for hashes in shingle_sets],
                    "set_digest": [
                        xxhash.xxh3_128_digest(hashes) for hashes in shingle_sets
                    ],
                    "buckets": pa.ListArray.from_arrays(
                        offsets, hasher.buckets(shingle_sets).ravel()
                    ),
                }
            )

    sketches = texts.mapInArrow(
        sketch_batches,
        "doc_id long, n_shingles long, set_digest binary, buckets array<long>",
    )
    # Give each empty shingle set a unique digest so empty documents are not treated as duplicates.
    return sketches.withColumn(
        "set_digest", F.expr("if(n_shingles > 0, set_digest, binary(string(doc_id)))")
    )


def _link_to_bucket_centres(representatives: DataFrame) -> DataFrame:
    """Pair each leaf of a shared bucket with its centre, the member with the most collisions across all bands."""
    banded = representatives.filter("n_shingles > 0").select(
        "doc_id", F.explode("buckets").alias("bucket")
    )
    bucket_size = F.count("*").alias("size")
    members = with_group_aggregates(
        banded, "bucket", "doc_id", [bucket_size], lambda df: df.filter("size > 1")
    )
    n_collisions = F.sum(F.col("size") - 1).over(Window.partitionBy("doc_id"))
    members = materialize(
        members.select("bucket", "doc_id", n_collisions.alias("mates"))
    )
    centre = F.min(F.struct(-F.col("mates"), "doc_id"))["doc_id"].alias("centre")
    return (
        with_group_aggregates(members, "bucket", "doc_id", [centre])
        .filter("doc_id != centre")
        .drop("mates")
    )


def _confirmed(
    edges: DataFrame, texts: DataFrame, hasher: MinHasher, min_percent: int
) -> DataFrame:
    """Return the distinct (centre, doc_id) edges whose exact Jaccard similarity meets ``min_percent``.

    Only texts referenced by a candidate edge are shuffled.
    """
    edges = materialize(edges.distinct())
    endpoint_ids = edges.select(
        F.explode(F.array("centre", "doc_id")).alias("doc_id")
    ).distinct()
    texts = materialize(
        join_on_doc_id(texts, endpoint_ids).selectExpr("doc_id", "binary(text) AS text")
    )
    text_pairs = salted_join(
        edges, texts.toDF("centre", "centre_text"), "centre", "doc_id"
    ).join(texts, "doc_id")

    def verify_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_centre_shingles = lru_cache(maxsize=8)(hasher.shingles)
        for batch in batches:
            is_similar = []
            for centre_text, text in zip(batch["centre_text"], batch["text"]):
                centre_set = get_centre_shingles(centre_text.as_py())
                leaf_set = hasher.shingles(text.as_py())
                overlap = len(centre_set & leaf_set)
                is_similar.append(
                    100 * overlap
                    >= min_percent * (len(centre_set) + len(leaf_set) - overlap)
                )
            yield batch.select(["centre", "doc_id"]).filter(
                pa.array(is_similar, pa.bool_())
            )

    return text_pairs.mapInArrow(verify_edges, "centre long, doc_id long")


def _filter_mixed_groups(groups: DataFrame) -> DataFrame:
    return groups.filter("is_mixed").drop("is_mixed")


def _find_unresolved_leaves(leaves: DataFrame, roots: DataFrame) -> DataFrame:
    """Return (doc_id, component) for leaves that share a bucket with a leaf from another component."""
    members = leaves.join(roots.toDF("doc_id", "root"), "doc_id", "left")
    members = materialize(
        members.select(
            "bucket", "doc_id", F.coalesce("root", "doc_id").alias("component")
        )
    )
    unresolved = with_group_aggregates(
        members, "bucket", "doc_id", [F.expr(_IS_MIXED_EXPR)], _filter_mixed_groups
    )
    return unresolved.select("doc_id", "component").distinct()


def _select_prefix_shingles(
    texts: DataFrame, hasher: MinHasher, min_percent: int
) -> DataFrame:
    """Apply prefix filtering to the shingles of each (doc_id, text, component) row.

    Keeps shingles that could be the rarest one shared by a similar cross-component pair. ``reach`` is an upper bound
    on that pair's overlap: the shingle itself plus the document's more frequent shingles. Shingles found in only one
    component are excluded, which prunes the many documents that collide only because of a common passage.
    """

    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingle_sets = [
                hashes.view(np.int64) for hashes in hasher.hashed_sets(batch["text"])
            ]
            yield batch.select(["doc_id", "component"]).append_column(
                "shingles", shingle_sets
            )

    docs = texts.mapInArrow(
        compute_shingles, "doc_id long, component long, shingles array<long>"
    )
    postings = docs.selectExpr(
        "doc_id",
        "component",
        "bigint(size(shingles)) AS size",
        "explode(shingles) AS shingle",
    )
    aggs = [F.expr(_IS_MIXED_EXPR), F.count("*").alias("n_uses")]
    max_overlap = (
        F.row_number()
        .over(Window.partitionBy("doc_id").orderBy(F.desc("n_uses"), "shingle"))
        .cast("long")
    )
    shared = (
        with_group_aggregates(postings, "shingle", "doc_id", aggs, _filter_mixed_groups)
        .withColumn("reach", max_overlap)
        .drop("n_uses")
    )
    return shared.filter(f"100 * reach >= {min_percent} * size")


def _find_cross_component_edges(prefixes: DataFrame, min_percent: int) -> DataFrame:
    """Return cross-component candidate edges that pass the positional filter of Xiao et al. (2008).

    The filter has no false negatives. For each shingle, documents outside its largest component act as centres.
    The filter depends only on a neighbour's ``size`` and ``reach``, so each centre is tested once per distinct
    profile rather than once per document.
    """
    counts = prefixes.groupBy("shingle", "component").count()
    largest = counts.groupBy("shingle").agg(
        F.max(F.struct("count", "component")).component.alias("largest")
    )
    centres = materialize(
        salted_join(prefixes, largest, "shingle", "doc_id").filter(
            "component != largest"
        )
    )
    neighbours = prefixes.selectExpr(
        "struct(shingle, size, reach) AS profile", "doc_id", "component AS other"
    )
    profiles = neighbours.select("profile.shingle", "profile").distinct()
    max_overlap = "least(reach, profile.reach)"
    matches = salted_join(centres, profiles, "shingle", "doc_id").filter(
        f"100 * {max_overlap} >= {min_percent} * (size + profile.size - {max_overlap})"
    )
    matches = materialize(
        matches.selectExpr("profile", "doc_id AS centre", "component")
    )
    return (
        salted_join(matches, neighbours, "profile", "centre")
        .filter("component != other")
        .select("centre", "doc_id")
    )

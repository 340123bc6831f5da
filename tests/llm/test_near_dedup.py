"""Test that near-duplicate clusters match a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_matches_reference_sql
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_words,
)
from wardcast.llm import near_dedup
from wardcast.llm.components import connected_components
from wardcast.llm.minhash import MinHasher
from wardcast.llm.near_dedup import cluster_near_duplicates
from wardcast.llm.queries import near_duplicates


def brute_force_clusters(texts):
    shingle_sets = [MinHasher().shingles((text or "").encode()) for text in texts]
    cluster_ids = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if (
            left
            and cluster_ids[i] != cluster_ids[j]
            and 100 * len(left & right) >= 75 * len(left | right)
        ):
            min_id, max_id = sorted((cluster_ids[i], cluster_ids[j]))
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return {
        n: (n, len(shingle_sets[n]), cluster_id, n == cluster_id)
        for n, cluster_id in enumerate(cluster_ids)
    }


def apply_random_edits(words, seed, n_edits):
    words = list(words)
    for index, word in zip(
        random.Random(seed).sample(range(len(words)), n_edits),
        generate_words(seed, n_edits),
    ):
        words[index] = word
    return words


def test_corpus_clusters_match_reference_sql(spark, tiny_data):
    assert_matches_reference_sql(
        near_duplicates(spark, tiny_data), "near_duplicates", tiny_data
    )


def test_clusters_match_brute_force_for_edits_overlaps_and_edge_cases(spark):
    original = generate_words(1, 200)
    passage = generate_words(2, 70)
    long_text = generate_words(3, 25_000)
    word_lists = [
        *(apply_random_edits(original, 100 + n, n % 9) for n in range(120)),
        *(generate_words(4, 900)[start : start + 100] for start in range(0, 800, 13)),
        *(passage + generate_words(300 + n, 1 + n % 45) for n in range(250)),
        long_text,
        long_text[:20_000],
        long_text[:18_000] + generate_words(5, 7000),
        *(generate_words(6, 8)[:n] for n in (6, 7, 8)),
    ]
    texts = [
        *map(" ".join, word_lists),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE\n",
        "éclair",
        "Éclair",
    ]
    random.Random(0).shuffle(texts)
    assert collect_by_id(
        cluster_near_duplicates(make_documents_df(spark, enumerate(texts)))
    ) == brute_force_clusters(texts)


def test_links_similar_documents_when_neither_matches_bucket_centre(spark):
    hasher = MinHasher(n_bands=1, band_rows=1)
    passage = generate_words(2, 100)
    suffixes = [
        generate_words(10, 40),
        generate_words(11, 40),
        [*generate_words(11, 40), "more"],
        generate_words(12, 40),
    ]
    texts = [" ".join(passage + suffix) for suffix in suffixes]
    assert (
        len(set(hasher.buckets(hasher.hashed_sets(pa.array(texts[:3]))).ravel())) == 1
    )
    actual = collect_by_id(
        cluster_near_duplicates(
            make_documents_df(spark, enumerate(texts)), hasher=hasher
        )
    )
    assert [actual[n].component_id for n in range(4)] == [0, 1, 1, 3]


def test_comparison_count_stays_linear_with_shared_passage(spark, monkeypatch):
    comparison_counts = []
    original_confirmed = near_dedup._confirmed

    def count_comparisons(edges_df, *args):
        comparison_counts.append(edges_df.distinct().count())
        return original_confirmed(edges_df, *args)

    monkeypatch.setattr(near_dedup, "_confirmed", count_comparisons)
    texts = [
        " ".join(generate_words(1, 80) + generate_words(10 + n, 5 if n % 2 else 22))
        for n in range(1500)
    ]
    assert collect_by_id(
        cluster_near_duplicates(make_documents_df(spark, enumerate(texts)))
    ) == brute_force_clusters(texts)
    assert sum(comparison_counts) < 5 * len(texts)


def test_handles_duplicate_ids_null_ids_and_empty_input(spark):
    rows = [(1, "a b"), (1, "a b"), (2, "a"), (2, "a b"), (None, "a b")]
    assert sorted(
        cluster_near_duplicates(make_documents_df(spark, rows)).collect()
    ) == [(1, 1, 1, True), (2, 1, 1, False)]
    assert cluster_near_duplicates(make_documents_df(spark, [])).count() == 0


@pytest.mark.parametrize("size", [4, 40, 2000])
def test_densified_signatures_estimate_jaccard_similarity(size):
    unions = np.random.default_rng(size).integers(0, 2**64, (300, size), np.uint64)
    full_signatures, subset_signatures = (
        MinHasher().signatures(list(np.sort(sets)))
        for sets in (unions, unions[:, : size * 3 // 4])
    )
    assert (full_signatures == subset_signatures).mean() == pytest.approx(
        0.75, abs=0.015
    )


def test_connected_components_handles_paths_stars_and_pairs_across_tasks(spark):
    path = random.Random(1).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((900, n) for n in range(200, 500)),
        (1000, 1001),
        (1001, 1000),
        (2000, 2000),
    ]
    random.Random(2).shuffle(edges)
    roots = connected_components(
        spark.createDataFrame(edges, "a long, b long"), edges_per_task=60
    ).collect()
    expected = (
        dict.fromkeys(range(1, 100), 0)
        | dict.fromkeys([*range(201, 500), 900], 200)
        | {1001: 1000}
    )
    assert sorted(roots) == sorted(expected.items())

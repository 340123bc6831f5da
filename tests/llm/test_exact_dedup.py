"""Test that exact deduplication matches SQL grouping and the history index separates seen from unseen documents."""

import numpy as np
import pytest

from tests.comparing import assert_matches_reference_sql
from tests.llm.samples import EDGE_CASE_TEXTS, collect_by_id, make_documents_df
from wardcast.llm.exact_dedup import (
    build_history_index,
    mark_duplicates,
    mark_corpus_duplicates,
    compute_text_digests,
)
from wardcast.llm.perfect_hash import PerfectHash
from wardcast.llm.queries import exact_duplicates


@pytest.mark.parametrize("n_keys", [0, 1, 2, 20_000])
def test_perfect_hash_is_minimal_and_uses_few_bits_per_key(n_keys):
    digests = np.random.default_rng(n_keys).integers(0, 2**64, (n_keys, 4), np.uint64)
    perfect_hash = PerfectHash.build(digests)
    assert sorted(perfect_hash.slots(digests)) == list(range(n_keys))
    assert 8 * len(perfect_hash.bits) <= 4 * n_keys + 256


def test_perfect_hash_rejects_duplicate_digests():
    with pytest.raises(ValueError, match="not distinct"):
        PerfectHash.build(np.ones((2, 4), np.uint64))


def test_exact_duplicates_match_reference_sql(spark, small_data):
    assert_matches_reference_sql(
        exact_duplicates(spark, small_data), "exact_duplicates", small_data
    )


def test_deduplicates_against_persisted_history_and_within_batch(spark, tmp_path):
    history_df = make_documents_df(spark, [(n, f"old {n % 500}") for n in range(1000)])
    build_history_index(
        compute_text_digests(history_df), digests_per_shard=20
    ).write.parquet(str(tmp_path / "index"))
    batch_df = make_documents_df(
        spark, [(5000, "old 7"), *((6000 + n, f"new {n // 2}") for n in range(1000))]
    )
    actual = collect_by_id(
        mark_duplicates(
            compute_text_digests(batch_df), spark.read.parquet(str(tmp_path / "index"))
        )
    )
    duplicate = actual.pop(5000)
    assert (duplicate.keep_id, duplicate.kept, duplicate.in_history) == (
        507,
        False,
        True,
    )
    assert all(
        (row.keep_id, row.group_size, row.in_history) == (doc_id | 1, 2, False)
        for doc_id, row in actual.items()
    )


def test_handles_edge_case_rows_and_skewed_group(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (None, "one"),
        (50, "One"),
        *((n, "hot") for n in range(100, 3100)),
    ]
    actual = mark_corpus_duplicates(make_documents_df(spark, rows)).collect()
    results_by_id = {
        row.doc_id: (row.keep_id, row.group_size, row.kept) for row in actual
    }
    assert len(actual) == len(rows)
    assert [results_by_id[n] for n in (0, 1, 2)] == [
        (1, 2, False),
        (1, 2, True),
        (2, 1, True),
    ]
    assert [results_by_id[n] for n in (3, None, 50)] == [
        (3, 3, True),
        (3, 3, False),
        (50, 1, True),
    ]
    assert results_by_id[100] == (3099, 3000, False)


def test_empty_input_returns_no_rows(spark):
    assert mark_corpus_duplicates(make_documents_df(spark, [])).count() == 0

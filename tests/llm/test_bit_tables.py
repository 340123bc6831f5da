"""Test that bitmask filters match ID-list filters and avoid a shuffle even when the list is too large to broadcast."""

import pytest
from pyspark.sql import functions as F

from tests.llm.samples import make_documents_df
from wardcast.llm.bit_tables import BitTable
from wardcast.llm.corpus import join_on_doc_id, exclude_documents
from wardcast.operators import joins

BOUNDARY_IDS = [-(2**63), -65, -64, -1, 0, 1, 31, 32, 63, 64, 2**32, 2**63 - 1]


@pytest.fixture
def broadcast_limit(monkeypatch, spark_setting):
    spark_setting("spark.sql.autoBroadcastJoinThreshold", -1)
    return lambda n_rows: monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", n_rows)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("limit", [0, 100])
@pytest.mark.parametrize(
    "listed", [[], BOUNDARY_IDS[::2], [None, 63, *BOUNDARY_IDS[1::2], 63]]
)
def test_excludes_only_listed_documents(spark, broadcast_limit, limit, listed):
    broadcast_limit(limit)
    docs_df = make_documents_df(
        spark, [(doc_id, "text") for doc_id in [None, 0, *BOUNDARY_IDS]]
    )
    docs_df = docs_df.selectExpr("0 AS slot", "*", "1 AS mask")
    filtered_df = exclude_documents(
        docs_df, make_documents_df(spark, [(doc_id, None) for doc_id in listed])
    )
    expected = [
        row
        for row in docs_df.collect()
        if row.doc_id is None or row.doc_id not in listed
    ]
    assert filtered_df.columns == docs_df.columns
    assert sorted(filtered_df.collect(), key=str) == sorted(expected, key=str)


def test_exclusion_avoids_shuffle_when_bitmasks_fit_broadcast_limit(
    spark, broadcast_limit
):
    broadcast_limit(100)
    docs_df = spark.range(6400).selectExpr("id AS doc_id", "string(id) AS text")
    filtered_df = exclude_documents(docs_df, docs_df.filter("doc_id % 4 > 0"))
    assert "Exchange hashpartitioning" not in get_executed_plan(filtered_df)
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(
        range(0, 6400, 4)
    )


@pytest.mark.parametrize(
    ("limit", "n_broadcasts", "n_shuffles"), [(1600, 1, 0), (100, 1, 2), (99, 0, 2)]
)
def test_join_on_doc_id_is_consistent_across_join_strategies(
    spark, broadcast_limit, limit, n_broadcasts, n_shuffles
):
    broadcast_limit(limit)
    docs_df = spark.range(6400).selectExpr("id AS doc_id", "string(id) AS text")
    joined_df = join_on_doc_id(
        docs_df, spark.range(1600).selectExpr("4 * id AS doc_id", "id AS fact")
    )
    assert get_executed_plan(joined_df).count("BroadcastHashJoin") == n_broadcasts
    assert get_executed_plan(joined_df).count("Exchange hashpartitioning") == n_shuffles
    assert sorted(joined_df.collect()) == [(4 * n, str(4 * n), n) for n in range(1600)]


@pytest.mark.parametrize(
    ("members_per_mask", "most_strangers"), [(2, 0.003), (10, 0.08)]
)
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, broadcast_limit, members_per_mask, most_strangers
):
    broadcast_limit(1000)
    n_members = 1000 * members_per_mask
    n_non_members = 100_000
    keys_df = spark.range(-n_members, n_non_members).withColumn("key", F.xxhash64("id"))
    filtered_df = BitTable.bloom_filter(keys_df.filter("id < 0"), "key").keep(keys_df)
    assert "Exchange hashpartitioning" not in get_executed_plan(filtered_df)
    assert filtered_df.filter("id < 0").count() == n_members
    assert filtered_df.filter("id >= 0").count() < most_strangers * n_non_members

"""Test that the maximal segment search is exact and the toxicity classifier generalizes to held-out documents."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_words,
    table,
    generate_text,
)
from tests.shuffles import counting_shuffles
from wardcast.llm.corpus import rebalance_partitions, read_corpus_table
from wardcast.llm.queries import is_held_out, toxicity_scores, training_labels
from wardcast.llm.segments import find_maximal_segments
from wardcast.llm.toxicity import fit_toxicity_model

# Made-up words that stand in for insults.
TOXIC_PHRASE = "zorblax quux grimble"


def reference_maximal_segments(scores, start, stop):
    spans = [
        (sum(scores[a:b]), a - b, -a)
        for a in range(start, stop)
        for b in range(a + 1, stop + 1)
    ]
    if not spans or max(spans)[0] <= 0:
        return []
    total, neg_length, neg_start = max(spans)
    a, b = -neg_start, -neg_start - neg_length
    return [
        *reference_maximal_segments(scores, start, a),
        (a, b, total),
        *reference_maximal_segments(scores, b, stop),
    ]


@given(st.lists(st.sampled_from([-2, -2, -2, 1, 2, 3, 7]), max_size=30))
def test_maximal_segments_match_brute_force(scores):
    positive_scores = [
        (position, score) for position, score in enumerate(scores) if score > 0
    ]
    assert find_maximal_segments(positive_scores, -2) == reference_maximal_segments(
        scores, 0, len(scores)
    )


def make_labels_df(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), toxic=pa.int32())


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        " ".join(
            [
                *generate_words(n, 60),
                TOXIC_PHRASE * (n % 5 == 0),
                *generate_words(999, 40),
            ]
        )
        for n in range(300)
    ]
    labels = [
        *((n, int(n % 5 == 0)) for n in range(300)),
        (1, None),
        (None, 1),
        (300, 0),
        (0, 1),
    ]
    return fit_toxicity_model(
        make_documents_df(spark, [*enumerate(texts), (300, None)]),
        make_labels_df(spark, labels),
    )


def test_locates_all_toxic_passages_in_long_text(spark, model):
    text = f"Ünï {generate_text(1000, 5000)} {TOXIC_PHRASE}! {generate_text(1001, 9000)}\n{TOXIC_PHRASE.upper()}"
    (row,) = model.score(make_documents_df(spark, [(1, text)])).collect()
    assert [text[passage.start : passage.stop] for passage in row.passages] == [
        TOXIC_PHRASE,
        TOXIC_PHRASE.upper(),
    ]
    assert row.predicted == 1


def test_scores_edge_case_and_duplicate_rows_as_non_toxic(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "one")]
    scored_rows = model.score(make_documents_df(spark, rows)).collect()
    assert [
        (0 <= row.score < 0.5, row.predicted, row.passages) for row in scored_rows
    ] == [(True, 0, [])] * len(rows)
    assert model.score(make_documents_df(spark, [])).count() == 0


@pytest.mark.parametrize("marks", [[], [(0, 0), (3, 0)]])
def test_predicts_non_toxic_without_positive_labels(spark, marks):
    documents_df = make_documents_df(spark, enumerate(EDGE_CASE_TEXTS))
    assert {
        row.predicted
        for row in collect_by_id(
            fit_toxicity_model(documents_df, make_labels_df(spark, marks)).score(
                documents_df
            )
        ).values()
    } == {0}


def test_fit_shuffles_small_fraction_of_input_bytes(spark):
    # Use long synthetic texts with a small vocabulary so the aggregated token counts are negligible in size.
    rng = random.Random(0)
    vocabulary = generate_words(0, 200)
    texts = [" ".join(rng.choices(vocabulary, k=10_000)) for _ in range(100)]
    with counting_shuffles(spark) as shuffle_metrics:
        fit_toxicity_model(
            make_documents_df(spark, enumerate(texts)),
            make_labels_df(spark, [(n, n % 2) for n in range(100)]),
        )
    assert 0 < shuffle_metrics.n_bytes < sum(map(len, texts)) / 10


def test_fit_deduplicates_by_text_and_resolves_label_conflicts_as_toxic(spark):
    texts = [
        *(
            " ".join([*generate_words(n, 30), TOXIC_PHRASE * (n % 5 == 0)])
            for n in range(60)
        ),
        "",
    ]
    labels = [(n, int(n % 5 == 0 and n < 60)) for n in range(61)]
    expected = fit_toxicity_model(
        make_documents_df(spark, enumerate(texts)), make_labels_df(spark, labels)
    )

    mislabelled_duplicates = [(100, texts[0]), (101, texts[5])]
    rows_with_id_collision = [
        (1 if n == 2 else n, text) for n, text in enumerate(texts)
    ]
    rows = [
        *mislabelled_duplicates,
        *rows_with_id_collision * 2,
        (102, texts[10]),
        (103, None),
        (None, TOXIC_PHRASE),
    ]
    actual = fit_toxicity_model(
        make_documents_df(spark, rows),
        make_labels_df(spark, [*labels, *((n, 0) for n in range(100, 104))]),
    )

    assert "zorblax" in expected.lexicon.value.entries
    assert list(actual.lexicon.value.entries) == list(expected.lexicon.value.entries)
    assert (
        actual.lexicon.value.log_odds.tolist()
        == expected.lexicon.value.log_odds.tolist()
    )
    assert (actual.chance, actual.intercept, actual.slope) == (
        expected.chance,
        expected.intercept,
        expected.slope,
    )


@pytest.mark.parametrize(
    ("rows_per_partition", "is_shuffled"), [(2, False), (20, False), (40, True)]
)
def test_rebalance_coalesces_small_partitions_and_shuffles_only_when_oversized(
    spark, spark_setting, rows_per_partition, is_shuffled
):
    spark_setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    n_rows = 40 * spark.sparkContext.defaultParallelism
    spark_setting("spark.sql.shuffle.partitions", n_rows // 10)
    spark_setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = spark.range(n_rows, numPartitions=n_rows // rows_per_partition).selectExpr(
        "lpad(id, 100, 'x') AS text"
    )
    with counting_shuffles(spark) as shuffle_metrics:
        rebalanced_rows = (
            rebalance_partitions(df)
            .selectExpr("spark_partition_id() AS task", "text")
            .collect()
        )
    assert sorted(row.text for row in rebalanced_rows) == sorted(
        row.text for row in df.collect()
    )
    assert 10 <= max(Counter(row.task for row in rebalanced_rows).values()) <= 20
    assert (shuffle_metrics.n_rows >= n_rows) == is_shuffled


def test_held_out_recall_and_false_positive_rate(spark, medium_data):
    assert training_labels(spark, medium_data).filter(is_held_out()).count() == 0
    held_out_df = toxicity_scores(spark, medium_data).filter("held_out")
    labelled_df = held_out_df.join(
        read_corpus_table(spark, medium_data, "labels"), "doc_id"
    )
    positive_rate_by_label = dict(
        labelled_df.groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] > 0.9
    assert positive_rate_by_label[0] < 0.01

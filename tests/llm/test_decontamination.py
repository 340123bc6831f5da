"""Test the n-gram containment search against a brute-force comparison of all benchmark items and documents."""

import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_words,
    uses_python_worker,
    table,
    generate_text,
)
from wardcast.llm.decontamination import (
    build_contamination_report,
    find_benchmark_items,
)
from wardcast.llm.queries import benchmark_contamination
from wardcast.operators import joins


def split_words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def expected_containment_pairs(documents, items):
    pairs = {}
    for doc_id, text in documents:
        words = split_words(text)
        doc_ngrams = {
            ngram_size: set(zip(*(words[n:] for n in range(ngram_size))))
            for ngram_size in range(6)
        }
        for item_id, item_text in items:
            ngram_size = min(len(split_words(item_text)), 5)
            item_ngrams = set(
                zip(*(split_words(item_text)[n:] for n in range(ngram_size)))
            )
            if item_ngrams and len(item_ngrams & doc_ngrams[ngram_size]) >= 0.75 * len(
                item_ngrams
            ):
                pairs[doc_id, item_id] = pytest.approx(
                    len(item_ngrams & doc_ngrams[ngram_size]) / len(item_ngrams)
                )
    return pairs


def make_benchmark_df(spark, rows):
    return table(spark, rows, item_id=pa.int64(), text=pa.string())


def test_corpus_contamination_matches_brute_force(spark, tiny_data):
    documents, items = (
        [
            tuple(row.values())[:2]
            for row in pq.read_table(f"{tiny_data}/{name}.parquet").to_pylist()
        ]
        for name in ("documents", "benchmark")
    )
    actual = collect_by_id(benchmark_contamination(spark, tiny_data))
    pairs = {
        (doc_id, item_id) for doc_id, row in actual.items() for item_id in row.item_ids
    }
    assert pairs == set(expected_containment_pairs(documents, items))
    assert len(actual) == len(documents)
    assert 0 < sum(row.contaminated for row in actual.values()) < len(documents) / 10


@pytest.mark.parametrize("broadcast_rows", [joins.MAX_BROADCAST_ROWS, 50])
def test_detects_exact_truncated_split_and_reformatted_items_of_any_length(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    sizes = (1, 2, 4, 5, 6, 8, 12, 20, 36, 70, 400)
    items = [(n, generate_text(n, size)) for n, size in enumerate(sizes)]
    items += [(50, generate_text(9, 70).upper()), (51, None), (52, "?!")]
    texts = [*EDGE_CASE_TEXTS, f"{generate_text(100, 30_000)} {items[6][1]}"]
    for n, size in enumerate(sizes):
        words = generate_words(n, size)
        texts += [
            " ".join(generate_words(200 + step, step) + words[: size * step // 20])
            for step in range(12, 21)
        ]
        texts += [
            ",\n".join(words).title(),
            " ".join(
                [*words[size // 2 :], *generate_words(300, 99), *words[: size // 2]]
            ),
        ]
    matches_df = find_benchmark_items(
        make_documents_df(spark, enumerate(texts)), make_benchmark_df(spark, items)
    )
    pairs = {(row.doc_id, row.item_id): row.containment for row in matches_df.collect()}
    assert pairs == expected_containment_pairs(enumerate(texts), items)
    assert not uses_python_worker(matches_df)


def test_handles_duplicate_rows_null_ids_and_empty_inputs(spark):
    item_text = generate_text(1, 20)
    docs_df = make_documents_df(
        spark, [(1, item_text), (1, item_text), (2, "clean"), (None, item_text)]
    )
    matches_df = find_benchmark_items(
        docs_df,
        make_benchmark_df(spark, [(7, item_text), (7, item_text), (None, item_text)]),
    )
    report_rows = (
        build_contamination_report(docs_df, matches_df).orderBy("doc_id").collect()
    )
    assert report_rows == [
        (None, False, 0, []),
        (1, True, 1, [7]),
        (1, True, 1, [7]),
        (2, False, 0, []),
    ]
    assert find_benchmark_items(docs_df, make_benchmark_df(spark, [])).count() == 0
    assert (
        find_benchmark_items(
            make_documents_df(spark, []), make_benchmark_df(spark, [(7, item_text)])
        ).count()
        == 0
    )

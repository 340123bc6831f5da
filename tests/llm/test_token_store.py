"""Test that the token store round-trips token IDs exactly and rejects mismatched or truncated files."""

import shutil
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from tokenizers import Tokenizer

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
)
from wardcast.llm.corpus import tokenizer_path
from wardcast.llm.queries import WORD_TOKENIZER_FILE, stored_token_ids
from wardcast.llm.token_shards import ShardReader, write_shard
from wardcast.llm.token_store import read_token_store, write_token_store


def reference_token_ids(texts, file_name=WORD_TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(tokenizer_path(file_name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]


@pytest.mark.parametrize(
    ("file_name", "by_words"),
    [(WORD_TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)],
)
def test_edge_case_and_long_texts_round_trip_in_doc_id_order(
    spark, tmp_path, file_name, by_words
):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 60_000)]
    rows = [(None, "no id"), (-5, "twice"), (-5, "twice"), *enumerate(texts)]
    write_token_store(
        make_documents_df(spark, rows[::-1]),
        str(tmp_path),
        tokenizer_path(file_name),
        1,
        by_words=by_words,
    )
    stored_rows = read_token_store(spark, str(tmp_path)).orderBy("start").collect()
    expected = reference_token_ids([text for _, text in rows], file_name)
    assert [(row.doc_id, row.ids) for row in stored_rows] == [
        (row[0], ids) for row, ids in zip(rows, expected)
    ]
    assert [row.start for row in stored_rows] == [0, *accumulate(map(len, expected))][
        :-1
    ]


def test_stores_full_corpus_and_dictionary_improves_compression(spark, small_data):
    texts = (
        pq.read_table(f"{small_data}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    stored_rows = stored_token_ids(spark, small_data).orderBy("doc_id").collect()
    expected = reference_token_ids(texts)
    assert [row.ids_crc32 for row in stored_rows] == [
        zlib.crc32(np.array(ids, "<u4").tobytes()) for ids in expected
    ]
    assert [row.start + row.n_tokens for row in stored_rows] == list(
        accumulate(map(len, expected))
    )
    bytes_without_dictionary = sum(
        len(zstandard.compress(np.array(ids, "<u2").tobytes())) for ids in expected
    )
    assert sum(row.stored_bytes for row in stored_rows) < 0.9 * bytes_without_dictionary


def test_reads_documents_by_id_and_ignores_orphaned_shards(spark, tmp_path):
    texts = [generate_text(seed, 20) for seed in range(50)]
    write_token_store(
        make_documents_df(spark, enumerate(texts)),
        str(tmp_path),
        tokenizer_path(WORD_TOKENIZER_FILE),
        1,
    )
    shutil.copy(
        next(tmp_path.glob("*.tokens")), tmp_path / "from-0-lost-attempt.tokens"
    )
    actual = collect_by_id(
        read_token_store(spark, str(tmp_path), doc_ids=[3, 4, 41, 999])
    )
    assert {doc_id: row.ids for doc_id, row in actual.items()} == {
        n: reference_token_ids(texts)[n] for n in (3, 4, 41)
    }
    assert read_token_store(spark, str(tmp_path)).count() == 50


def test_empty_input_produces_empty_store(spark, tmp_path):
    write_token_store(
        make_documents_df(spark, []),
        str(tmp_path),
        tokenizer_path(WORD_TOKENIZER_FILE),
        1,
    )
    assert read_token_store(spark, str(tmp_path)).count() == 0


def test_reader_rejects_mismatched_dictionary_and_truncated_shard():
    sink = pa.BufferOutputStream()
    write_shard(
        sink, [(7, np.array([70_000, 1]))], b"some dictionary", id_bytes=4, level=3
    )
    shard = sink.getvalue()
    assert ShardReader(pa.BufferReader(shard), b"some dictionary").read(0, 1)[
        0
    ].tolist() == [70_000, 1]
    with pytest.raises(ValueError, match="another dictionary"):
        ShardReader(pa.BufferReader(shard), b"other dictionary")
    with pytest.raises(ValueError, match="not a complete"):
        ShardReader(pa.BufferReader(shard[:-3]), b"some dictionary")

"""Test that the streaming encoder matches SentencePiece, commits token IDs incrementally, and round-trips text."""

import math
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_words,
    generate_text,
)
from wardcast.llm import piece_lattice
from wardcast.llm.corpus import tokenizer_path
from wardcast.llm.piece_lattice import PieceLattice
from wardcast.llm.pieces import BatchCodec, SentencePieceCodec
from wardcast.llm.queries import SENTENCEPIECE_MODEL_FILE, sentence_piece_ids

fragments = st.sampled_from(
    [
        " ",
        "   ",
        "\n",
        "the",
        "ing",
        "er",
        "a",
        "e",
        "s",
        "==",
        "-",
        "é",
        "▁",
        "🦜",
        "<s>",
        "1",
    ]
)


def read_model_bytes():
    return Path(tokenizer_path(SENTENCEPIECE_MODEL_FILE)).read_bytes()


@cache
def both_codecs():
    return BatchCodec(read_model_bytes()), SentencePieceProcessor(
        model_proto=read_model_bytes()
    )


@settings(max_examples=500, deadline=None)
@given(st.lists(fragments | st.text(max_size=3), max_size=60).map("".join))
def test_bpe_encoding_matches_sentencepiece(text):
    codec, reference = both_codecs()
    ids = codec.encode(pa.array([text]))
    assert ids.to_pylist() == [reference.encode(text)]
    assert codec.decode(ids).to_pylist() == [text.replace("▁", " ")]


def test_unigram_encoding_matches_sentencepiece():
    model = ModelProto.FromString(read_model_bytes())
    model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    for rank, piece in enumerate(model.pieces):
        piece.score = -math.log(rank + 1)
    text = f"{generate_text(1, 80)} 🦜 {''.join(generate_words(2, 40))}"
    actual = BatchCodec(model.SerializeToString()).encode(pa.array([text])).to_pylist()
    assert actual == [
        SentencePieceProcessor(model_proto=model.SerializeToString()).encode(text)
    ]


def test_commits_ids_incrementally_for_text_without_spaces(monkeypatch):
    original_commit = piece_lattice._commit
    commit_sizes = []

    def record_commit_size(boundary):
        commit_sizes.append(len(ids := original_commit(boundary)))
        return ids

    monkeypatch.setattr(piece_lattice, "_commit", record_commit_size)
    text = "".join(generate_words(1, 3000))
    assert list(PieceLattice(read_model_bytes()).encode(f" {text}")) == both_codecs()[
        1
    ].encode(text)
    assert max(commit_sizes) < 40


def test_corpus_encoding_matches_sentencepiece(spark, small_data):
    actual = collect_by_id(sentence_piece_ids(spark, small_data))
    for row in pq.read_table(f"{small_data}/documents.parquet").to_pylist():
        expected_ids = both_codecs()[1].encode(row["text"])
        assert actual[row["doc_id"]][1:] == (expected_ids, len(expected_ids), True)


def test_edge_case_rows_round_trip(spark):
    codec = SentencePieceCodec(spark, tokenizer_path(SENTENCEPIECE_MODEL_FILE))
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, generate_text(1, 30_000))]
    documents_df = make_documents_df(spark, rows)
    decoded_rows = documents_df.select(
        "text", codec.decode(codec.encode(F.col("text")))
    ).collect()
    assert all((text or "") == decoded_text for text, decoded_text in decoded_rows)
    assert codec.encode_documents(documents_df).filter("round_trips").count() == len(
        rows
    )
    assert (
        not codec.encode_documents(make_documents_df(spark, [(1, "a▁b")]))
        .first()
        .round_trips
    )
    assert codec.encode_documents(make_documents_df(spark, [])).count() == 0


def test_decode_handles_nulls_control_tokens_and_invalid_utf8():
    codec, reference = both_codecs()
    id_lists = [
        None,
        [1, *reference.encode("hi"), None, 2],
        [reference.piece_to_id("<0xFF>")],
    ]
    assert codec.decode(pa.array(id_lists, pa.list_(pa.int32()))).to_pylist() == [
        "",
        "hi",
        "�",
    ]


def test_rejects_model_that_normalizes_input():
    model = ModelProto.FromString(read_model_bytes())
    model.normalizer_spec.remove_extra_whitespaces = True
    with pytest.raises(ValueError, match="rewrite"):
        PieceLattice(model.SerializeToString())

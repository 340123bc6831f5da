"""SentencePiece encoding and decoding as column expressions. Neither needs a shuffle."""

from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast.llm.batches import (
    CachingEncoder,
    flatten_bytes,
    prepare_workers,
    split_batches,
    iter_text_slices,
)
from wardcast.llm.corpus import text_or_empty
from wardcast.llm.piece_lattice import SPACE_SYMBOL, PieceLattice
from wardcast.runtime import ensure_min_parallelism

MAX_CACHED_WORDS = 170_000

_LISTS_PER_SLICE = 256


class BatchCodec:
    """Encodes and decodes Arrow arrays with a SentencePiece model."""

    def __init__(self, serialized_model: bytes):
        lattice = PieceLattice(serialized_model)
        # Two bytes that are never adjacent within a piece force a token boundary, so the text can be split there.
        split_mask = np.ones((256, 256), bool)
        split_mask[:, 0x80:0xC0] = False
        for pair in {
            pair
            for piece in map(str.encode, lattice.scores)
            for pair in zip(piece, piece[1:])
        }:
            split_mask[pair] = False
        self._encoder = CachingEncoder(
            split_mask, lambda parts: map(lattice.encode, parts), MAX_CACHED_WORDS
        )
        self._surfaces = pa.array(lattice.surfaces, pa.large_binary())
        self._lead = " " if lattice.adds_leading_space else ""

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        texts = pc.replace_substring(texts, SPACE_SYMBOL, " ")
        prefixed_texts = pc.binary_replace_slice(texts, 0, 0, self._lead)
        return self._encoder.encode(
            pc.if_else(pc.equal(texts, ""), texts, prefixed_texts)
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        data, offsets = flatten_bytes(self._surfaces.take(id_lists.flatten()))
        offsets = offsets[
            np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())
        ].tolist()
        texts = (
            str(data[start:stop], "utf-8", "replace")
            for start, stop in zip([0, *offsets], offsets)
        )
        return pa.array([text.removeprefix(self._lead) for text in texts], pa.string())


@lru_cache(maxsize=1)
def _batch_codec(serialized_model: bytes) -> BatchCodec:
    return BatchCodec(serialized_model)


class SentencePieceCodec:
    """Loads a SentencePiece model on the driver and broadcasts it. Token ids match the sentencepiece library's."""

    def __init__(self, spark: SparkSession, model_file: str):
        prepare_workers(spark)
        serialized_model = Path(model_file).read_bytes()
        # Fail fast on the driver if the model is unsupported, rather than in every task.
        _batch_codec(serialized_model)
        self._model = spark.sparkContext.broadcast(serialized_model)

    def encode(self, text: Column) -> Column:
        """Encode a text column as arrays of token ids. Null or empty text produces an empty array."""
        broadcast_model = self._model

        @F.arrow_udf("array<int>")
        def encode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = _batch_codec(broadcast_model.value)
            return (
                codec.encode(texts[row_slice])
                for texts in batches
                for row_slice in iter_text_slices(texts)
            )

        return encode_pieces(text)

    def decode(self, ids: Column) -> Column:
        """Decode arrays of token ids to text. An id outside the vocabulary raises an error.

        Null arrays, null ids and control pieces decode to empty text. Invalid UTF-8 is replaced with U+FFFD.
        """
        broadcast_model = self._model

        @F.arrow_udf("string")
        def decode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = _batch_codec(broadcast_model.value)
            for id_lists in batches:
                for offset in range(0, len(id_lists), _LISTS_PER_SLICE):
                    yield codec.decode(id_lists.slice(offset, _LISTS_PER_SLICE))

        return decode_pieces(ids)

    def encode_documents(self, documents: DataFrame) -> DataFrame:
        """Encode each (doc_id, text) row as doc_id, ids, n_tokens and round_trips (whether ids decode to the text).

        Only text containing U+2581 fails to round-trip, as that is the model's space marker and decodes to a space.
        Null text is treated as empty, duplicate rows and null doc_ids are preserved, and other columns are ignored.
        """
        broadcast_model = self._model

        def encode_and_verify(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            codec = _batch_codec(broadcast_model.value)
            for batch in split_batches(batches):
                ids = codec.encode(batch["text"])
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "ids": ids,
                        "n_tokens": ids.value_lengths().cast(pa.int64()),
                        "round_trips": pc.equal(codec.decode(ids), batch["text"]),
                    }
                )

        texts = ensure_min_parallelism(
            documents.select(F.col("doc_id").cast("long"), text_or_empty("text"))
        )
        return texts.mapInArrow(
            encode_and_verify,
            "doc_id long, ids array<int>, n_tokens long, round_trips boolean",
        )

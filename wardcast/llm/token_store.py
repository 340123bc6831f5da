"""On-disk storage for token ids, compressed per document with a shared zstandard dictionary.

Short documents compress poorly on their own. A dictionary trained on serialized id arrays compensates for this,
so each document can have its own frame and be read independently.

A store is a directory with the dictionary, the shards (see ``token_shards``) and a Parquet manifest. Each task attempt
writes a uniquely named shard and Spark commits the manifest last, so readers never see files from failed attempts.
"""

import uuid
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wardcast.llm.batches import (
    SLICE_BYTES,
    CachingEncoder,
    prepare_workers,
    split_batches,
)
from wardcast.llm.corpus import bounded_sample, text_or_empty
from wardcast.llm.token_shards import (
    NULL_DOC_ID,
    ShardReader,
    resolve_filesystem,
    write_shard,
)
from wardcast.llm.tokenizing import text_encoder
from wardcast.runtime import repartition_by_keys
from wardcast.sources import files

# The dictionary mainly benefits short documents, so it is trained only on those up to this size.
SHORT_DOCUMENT_BYTES = 8192

_SHARD_SCHEMA = (
    "shard string, first_doc_id long, last_doc_id long, n_documents long, n_tokens long"
)


def _encode_documents(
    encoder: CachingEncoder, texts: pa.Array, eos_id: int
) -> Iterator[np.ndarray]:
    encoded = encoder.encode(texts)
    ids = encoded.values.to_numpy()
    return (
        np.append(ids[start:stop], eos_id)
        for start, stop in pairwise(encoded.offsets.to_pylist())
    )


def train_dictionary(samples: list[bytes], max_bytes: int) -> bytes:
    """Train a zstandard dictionary on ``samples``, falling back to their concatenation if there are too few."""
    try:
        return zstandard.train_dictionary(max_bytes, samples, k=256, d=6).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:max_bytes]


def write_token_store(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    eos_id: int,
    *,
    by_words: bool = False,
    dictionary_bytes: int = 110_000,
    dictionary_samples: int = 2000,
    level: int = 3,
) -> DataFrame:
    """Encode each (doc_id, text), append ``eos_id`` and write a new store at ``path``; return its manifest.

    ``by_words`` encodes each distinct word once, which is several times faster. Use it with tokenizers that drop
    whitespace and split punctuation from letters. The dictionary is trained on at most ``dictionary_samples``
    documents and affects only file size. Raises an error if a store already exists at ``path``.

    Null or empty text is stored as ``eos_id`` alone. Rows with the same doc_id are all stored, sorted by text, and
    null doc_ids sort first. Empty input produces a store with no shards. Other columns are ignored.
    """
    spark = documents.sparkSession
    prepare_workers(spark)
    texts = documents.select(
        F.coalesce(F.col("doc_id"), F.lit(NULL_DOC_ID)).alias("doc_id"),
        text_or_empty("text"),
    )
    tokenizer_json = Path(tokenizer_file).read_text("utf-8")
    id_bytes = (
        2
        if max(eos_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()) < 2**16
        else 4
    )

    sample = bounded_sample(texts, dictionary_samples, "doc_id").filter(
        F.octet_length("text") <= SHORT_DOCUMENT_BYTES
    )
    sample_texts = pa.array([row.text for row in sample.collect()], pa.string())
    encoded_samples = _encode_documents(
        text_encoder(tokenizer_json, by_words), sample_texts, eos_id
    )
    dictionary = train_dictionary(
        [ids.astype(f"<u{id_bytes}").tobytes() for ids in encoded_samples],
        dictionary_bytes,
    )
    files.write_bytes(spark, f"{path}/dictionary.zstd", dictionary)
    broadcast_tokenizer = spark.sparkContext.broadcast(tokenizer_json)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(broadcast_tokenizer.value, by_words)
        encoded_docs = chain.from_iterable(
            zip(
                batch["doc_id"].to_pylist(),
                _encode_documents(encoder, batch["text"], eos_id),
            )
            for batch in split_batches(batches)
        )
        if (first_doc := next(encoded_docs, None)) is None:
            return
        shard_name = f"from-{first_doc[0]}-{uuid.uuid4().hex}.tokens"
        filesystem, store_dir = resolve_filesystem(path)
        with filesystem.open_output_stream(
            f"{store_dir}/{shard_name}", buffer_size=SLICE_BYTES
        ) as sink:
            index = write_shard(
                sink, chain([first_doc], encoded_docs), dictionary, id_bytes, level
            )
        yield pa.record_batch(
            {
                "shard": [shard_name],
                "first_doc_id": [first_doc[0]],
                "last_doc_id": [int(index["doc_id"][-1])],
                "n_documents": [len(index)],
                "n_tokens": [int(index["n_tokens"].sum())],
            }
        )

    shards = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    shards = shards.mapInArrow(write_partition, _SHARD_SCHEMA)
    # The unpartitioned window is safe because there is only one row per task.
    token_offset = F.sum("n_tokens").over(Window.orderBy("first_doc_id")) - F.col(
        "n_tokens"
    )
    shards.withColumn("start", token_offset).write.parquet(f"{path}/manifest")
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read a store's manifest: each shard's doc_id range, document and token counts, and token offset (``start``)."""
    return spark.read.schema(f"{_SHARD_SCHEMA}, start long").parquet(f"{path}/manifest")


def read_token_store(
    spark: SparkSession,
    path: str,
    doc_ids: Sequence[int] | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read the stored documents as doc_id, start (global token offset), n_tokens, stored_bytes and ids.

    If ``doc_ids`` is given, only those documents' frames are read. ``packed`` returns the ids as little-endian
    unsigned 32-bit integers in one binary value instead of an array.
    """
    prepare_workers(spark)
    shards = read_manifest(spark, path)
    if doc_ids is not None:
        requested_ids = F.lit(list(doc_ids)).cast("array<long>")
        shards = shards.filter(
            F.exists(
                requested_ids,
                lambda doc_id: doc_id.between(shards.first_doc_id, shards.last_doc_id),
            )
        )
    dictionary = spark.sparkContext.broadcast(
        files.read_bytes(spark, f"{path}/dictionary.zstd")
    )
    schema = f"doc_id long, start long, n_tokens long, stored_bytes long, ids {'binary' if packed else 'array<int>'}"
    return repartition_by_keys(shards, "shard").mapInArrow(
        partial(_read_shards, path, dictionary, doc_ids, packed), schema
    )


def _read_shards(
    path: str,
    dictionary: Broadcast,
    doc_ids: Sequence[int] | None,
    packed: bool,
    manifest: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    filesystem, store_dir = resolve_filesystem(path)
    for shard in chain.from_iterable(batch.to_pylist() for batch in manifest):
        with filesystem.open_input_file(f"{store_dir}/{shard['shard']}") as source:
            reader = ShardReader(source, dictionary.value)
            token_counts = reader.index["n_tokens"].astype(np.int64)
            token_offsets = shard["start"] + np.cumsum(token_counts) - token_counts
            for start, stop in _plan_read_ranges(
                reader.index["doc_id"], token_offsets, doc_ids
            ):
                entries, id_arrays = reader.index[start:stop], reader.read(start, stop)
                values = [
                    ids.astype("<u4").tobytes() if packed else ids.astype(np.int32)
                    for ids in id_arrays
                ]
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            entries["doc_id"], mask=entries["doc_id"] == NULL_DOC_ID
                        ),
                        "start": token_offsets[start:stop],
                        "n_tokens": [len(ids) for ids in id_arrays],
                        "stored_bytes": entries["n_bytes"].astype(np.int64),
                        "ids": values,
                    }
                )


def _plan_read_ranges(
    stored_ids: np.ndarray, token_offsets: np.ndarray, doc_ids: Sequence[int] | None
) -> list[tuple[int, int]]:
    """Group the requested entries of a shard's index into contiguous ranges, each small enough for one batch."""
    positions = (
        np.arange(len(stored_ids))
        if doc_ids is None
        else np.flatnonzero(np.isin(stored_ids, doc_ids))
    )
    split_points = (
        np.flatnonzero(
            (np.diff(positions) > 1)
            | (np.diff(token_offsets[positions] * 4 // SLICE_BYTES) > 0)
        )
        + 1
    )
    return [
        (int(chunk[0]), int(chunk[-1]) + 1)
        for chunk in np.split(positions, split_points)
        if len(chunk)
    ]

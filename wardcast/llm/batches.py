"""Memory-bounded processing of Arrow text batches, with words deduplicated to avoid repeated work."""

import string
from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from wardcast.runtime import ship_package

SLICE_BYTES = 2 << 20
MAX_CACHED_CHARS = 40

# Added to each text's byte length so that slices of very short texts also have a bounded row count.
_ROW_OVERHEAD_BYTES = 1024
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the executors and cap the Arrow batch size at a few slices unless already configured.

    The JVM and the Python worker each buffer several batches off-heap, so large batches use a lot of memory.
    """
    ship_package(spark)
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, 4 * SLICE_BYTES)


def make_byte_mask(characters: str) -> np.ndarray:
    """Build a boolean lookup table, indexed by byte value, that marks the given ASCII characters."""
    return np.isin(np.arange(256), list(characters.encode()))


WHITESPACE_MASK = make_byte_mask(string.whitespace)


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive row slices, each limited to roughly ``SLICE_BYTES`` plus the size of one text."""
    cumulative_bytes = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES
    )
    boundaries = np.flatnonzero(np.diff(cumulative_bytes // SLICE_BYTES)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(texts)])
        if stop > start
    )


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each record batch into smaller batches by applying ``iter_text_slices`` to its ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"])
    )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their offsets. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def as_list(values: pa.Array) -> list:
    """Convert a string or binary array to a Python list. Several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def split_texts(
    texts: pa.Array, boundary_table: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts wherever ``boundary_table[left byte, right byte]`` is true and dictionary-encode the parts.

    Returns the distinct parts, the dictionary index of every part, and each text's offset into those indices.
    """
    data, offsets = flatten_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = boundary_table.take(data[:-1].astype(np.uint16) << 8 | data[1:])
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    parts = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    ).dictionary_encode()
    return (
        parts.dictionary,
        parts.indices.to_numpy(),
        np.searchsorted(boundaries, offsets),
    )


class CachingEncoder:
    """Encodes texts to token IDs part by part. The tokenizer must not use context across the given boundaries.

    Caches the token IDs of the first ``max_cached`` short parts, which in practice include the frequent words.
    """

    def __init__(
        self,
        boundary_table: np.ndarray,
        encode_parts: Callable[[list[str]], Iterable[Iterable[int]]],
        max_cached: int,
    ):
        self._max_cached = max_cached
        self._cut_between = boundary_table
        self._encode_parts = encode_parts
        self._known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs for each text. Null texts produce an empty list."""
        distinct_parts, part_indices, text_offsets = split_texts(
            texts, self._cut_between
        )
        packed = pa.array(self._packed_ids(as_list(distinct_parts)), pa.large_binary())
        data, byte_offsets = flatten_bytes(packed.take(part_indices))
        return pa.ListArray.from_arrays(
            pa.array(byte_offsets[text_offsets] // 4, pa.int32()), data.view(np.int32)
        )

    def _packed_ids(self, parts: list[str]) -> list[bytes]:
        packed = list(map(self._known.get, parts))
        cache_misses = [
            index for index, token_ids in enumerate(packed) if token_ids is None
        ]
        for index, token_ids in zip(
            cache_misses, self._encode_parts([parts[index] for index in cache_misses])
        ):
            packed[index] = array("i", token_ids).tobytes()
            if (
                len(self._known) < self._max_cached
                and len(parts[index]) <= MAX_CACHED_CHARS
            ):
                self._known[parts[index]] = packed[index]
        return packed

"""The shard file format of a token store. All numbers are little-endian.

A shard contains, in order:

- one zstandard frame per document: its token ids as unsigned integers, compressed with the store's dictionary
- the index, with one ``INDEX_ENTRY_DTYPE`` record per document, sorted by ascending doc_id
- a footer: the dictionary's SHA-256, the document count, the bytes per token id and the magic bytes

This allows random access to a document with three small reads, without decompressing any other frame.
"""

import hashlib
import re
import struct
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem

INDEX_ENTRY_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("offset", "<i8"), ("n_bytes", "<u4"), ("n_tokens", "<u4")]
)
NULL_DOC_ID = -(2**63)

_INDEX_ENTRY_STRUCT = struct.Struct("<qqII")
_FOOTER_STRUCT = struct.Struct("<32sQB7s")
_MAGIC = b"WCTOKS1"


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve an absolute path or URI to a filesystem and the path within it."""
    return FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", path))


def write_shard(
    sink: pa.NativeFile,
    documents: Iterable[tuple[int, np.ndarray]],
    dictionary: bytes,
    id_bytes: int,
    level: int,
) -> np.ndarray:
    """Write (doc_id, token ids) pairs and return the shard's index. Input must be sorted by ascending doc_id."""
    compressor = zstandard.ZstdCompressor(
        level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
    )
    index, offset = bytearray(), 0
    for doc_id, ids in documents:
        frame = compressor.compress(ids.astype(f"<u{id_bytes}").tobytes())
        sink.write(frame)
        index += _INDEX_ENTRY_STRUCT.pack(doc_id, offset, len(frame), len(ids))
        offset += len(frame)
    sink.write(index)
    sink.write(
        _FOOTER_STRUCT.pack(
            hashlib.sha256(dictionary).digest(),
            len(index) // INDEX_ENTRY_DTYPE.itemsize,
            id_bytes,
            _MAGIC,
        )
    )
    return np.frombuffer(index, INDEX_ENTRY_DTYPE)


class ShardReader:
    """Random-access reader for an open shard. Validates that ``dictionary`` matches the one used to write it."""

    def __init__(self, source: pa.NativeFile, dictionary: bytes):
        footer_offset = source.size() - _FOOTER_STRUCT.size
        if footer_offset < 0 or not (
            footer := source.read_at(_FOOTER_STRUCT.size, footer_offset)
        ).endswith(_MAGIC):
            raise ValueError("the file is not a complete token shard")
        dictionary_hash, n_documents, id_bytes, _ = _FOOTER_STRUCT.unpack(footer)
        if dictionary_hash != hashlib.sha256(dictionary).digest():
            raise ValueError("the shard was written with another dictionary")
        index_bytes = n_documents * INDEX_ENTRY_DTYPE.itemsize
        self.index = np.frombuffer(
            source.read_at(index_bytes, footer_offset - index_bytes), INDEX_ENTRY_DTYPE
        )
        self._source = source
        self._id_type = f"<u{id_bytes}"
        self._decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(dictionary)
        )

    def read(self, start: int, stop: int) -> list[np.ndarray]:
        """Return the token ids of the documents in ``index[start:stop]``, fetched in a single read."""
        entries = self.index[start:stop]
        base_offset = int(entries["offset"][0])
        frames = memoryview(
            self._source.read_at(int(entries["n_bytes"].sum()), base_offset)
        )
        return [
            np.frombuffer(
                self._decompressor.decompress(frames[offset - base_offset :][:n_bytes]),
                self._id_type,
            )
            for _, offset, n_bytes, _ in entries.tolist()
        ]

"""A file format that stores token ids in fixed-size blocks, transposed into bit or byte planes and compressed.

A plane holds the same bit or byte of every id in a block. High-order planes have low entropy, so they
compress better when separated from the low-order ones. All numbers are little-endian. File layout:

1. data blocks: each block's planes, least significant first, with one zstandard frame per plane;
2. chunk index: the start offset of every frame and the end offset of the last, as 64-bit integers;
3. document metadata: each document's id, a null flag for the id, and its token count;
4. trailer: the token and document counts, the `Layout`, and the magic bytes.
"""

from __future__ import annotations

import struct
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard

from eventweir.llm.task_files import AtomicFile

_MAGIC = b"IDPLANE1"
_TRAILER_FORMAT = "<QQIBB8s"
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?"), ("n_tokens", "<i8")])


class Layout(NamedTuple):
    """Block layout: `block_ids` ids per block and `id_bits` bits per id, split into planes of `plane_bits` (1 or 8)."""

    block_ids: int
    id_bits: int
    plane_bits: int

    @property
    def shifts(self) -> range:
        return range(0, self.id_bits, self.plane_bits)


class PlaneWriter:
    """Appends documents to a file, buffering less than one block of ids between calls."""

    def __init__(self, file: AtomicFile, layout: Layout, level: int):
        self._file, self._layout = file, layout
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._pending = np.zeros(0, np.int32)
        self._index = [0]
        self._documents = []
        self.n_ids = self.n_documents = 0

    def add(self, doc_ids: pa.Array, ids: np.ndarray, n_tokens: np.ndarray) -> None:
        fields = [
            doc_ids.fill_null(0).to_numpy(),
            doc_ids.is_null().to_numpy(zero_copy_only=False),
            n_tokens,
        ]
        self._documents.append(
            np.rec.fromarrays(fields, dtype=_DOCUMENT_DTYPE).tobytes()
        )
        self.n_ids += len(ids)
        self.n_documents += len(doc_ids)
        pending = np.concatenate([self._pending, ids])
        block_size = self._layout.block_ids
        *blocks, self._pending = np.split(
            pending, range(block_size, len(pending) + 1, block_size)
        )
        for block in blocks:
            self._write_block(block)

    def finish(self) -> None:
        if len(self._pending):
            self._write_block(self._pending)
        self._file.write(np.array(self._index, "<i8").tobytes())
        self._file.write(b"".join(self._documents))
        self._file.write(
            struct.pack(
                _TRAILER_FORMAT, self.n_ids, self.n_documents, *self._layout, _MAGIC
            )
        )

    def _write_block(self, ids: np.ndarray) -> None:
        for shift in self._layout.shifts:
            plane = (ids >> shift).astype(np.uint8)
            packed = np.packbits(plane & 1) if self._layout.plane_bits == 1 else plane
            self._file.write(self._compressor.compress(packed))
            self._index.append(self._file.size)


class PlaneReader:
    """Reads any range of token ids, decompressing only the blocks needed. Raises an error on corrupt data."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        trailer_offset = file.size() - struct.calcsize(_TRAILER_FORMAT)
        trailer = file.read_at(struct.calcsize(_TRAILER_FORMAT), max(trailer_offset, 0))
        if trailer_offset < 0 or not trailer.endswith(_MAGIC):
            raise ValueError("not a whole file of token id planes")
        self.n_ids, n_documents, *layout, _ = struct.unpack(_TRAILER_FORMAT, trailer)
        self.layout = Layout(*layout)
        index_bytes = 8 * (
            -(-self.n_ids // self.layout.block_ids) * len(self.layout.shifts) + 1
        )
        footer_bytes = index_bytes + n_documents * _DOCUMENT_DTYPE.itemsize
        footer = file.read_at(footer_bytes, trailer_offset - footer_bytes)
        self._index = np.frombuffer(footer[:index_bytes], "<i8")
        documents = np.frombuffer(footer[index_bytes:], _DOCUMENT_DTYPE)
        self.doc_ids = pa.array(
            documents["doc_id"].copy(), mask=documents["is_null"].copy()
        )
        self.n_tokens = documents["n_tokens"].copy()

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return this file's token ids from position `start` (inclusive) to `stop` (exclusive)."""
        block_size = self.layout.block_ids
        blocks = [
            self._read_block(block_index)
            for block_index in range(start // block_size, -(-stop // block_size))
        ]
        return np.concatenate([np.zeros(0, np.int32), *blocks])[start % block_size :][
            : stop - start
        ]

    def _read_block(self, block_index: int) -> np.ndarray:
        shifts = self.layout.shifts
        block_size = self.layout.block_ids
        offsets = self._index[block_index * len(shifts) :][: len(shifts) + 1]
        frames = memoryview(self._file.read_at(offsets[-1] - offsets[0], offsets[0]))
        ids = np.zeros(min(block_size, self.n_ids - block_index * block_size), np.int32)
        for shift, (start, stop) in zip(shifts, pairwise(offsets - offsets[0])):
            plane = np.frombuffer(
                self._decompressor.decompress(frames[start:stop]), np.uint8
            )
            unpacked = (
                np.unpackbits(plane, count=len(ids))
                if self.layout.plane_bits == 1
                else plane
            )
            ids |= unpacked.astype(np.int32) << shift
        return ids

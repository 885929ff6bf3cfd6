"""Binary files that tasks write to and read from shared storage."""

from __future__ import annotations

from uuid import uuid4

import pyarrow as pa
import xxhash
from pyarrow import fs


def open_file(location: str) -> pa.NativeFile:
    """Open a file for reading at any offset. Its bytes come as they are, whatever its name ends in."""
    system, path = _resolve_filesystem(location)
    return system.open_input_file(path)


class AtomicFile:
    """A file that appears under its final name only when it is whole.

    Callers put its `checksum` into that name. An attempt that repeats a lost task then either
    makes the same file again or another one, and never changes what a committed index points at.
    """

    def __init__(self, folder: str):
        self._system, self._folder = _resolve_filesystem(folder)
        self._system.create_dir(self._folder)
        self._draft = f"{self._folder}/.{uuid4().hex}.draft"
        self._stream = self._system.open_output_stream(
            self._draft, compression=None, buffer_size=1024**2
        )
        self._hash = xxhash.xxh3_64()
        self.size = 0

    def __enter__(self) -> AtomicFile:
        return self

    def __exit__(self, *_) -> None:
        if not self._stream.closed:
            self._stream.close()
            self._system.delete_file(self._draft)

    @property
    def checksum(self) -> str:
        return self._hash.hexdigest()

    def write(self, data: bytes) -> None:
        self._stream.write(data)
        self._hash.update(data)
        self.size += len(data)

    def publish(self, name: str) -> str:
        self._stream.close()
        self._system.move(self._draft, f"{self._folder}/{name}")
        return name


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Arrow's file system and path for a location as Hadoop spells it."""
    scheme, _, rest = location.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else location)

"""Files that tasks write and range-read themselves, in a folder that all executors share."""

from __future__ import annotations

import posixpath
import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSystem

_GZIP_WBITS = 31


class GzipMember(NamedTuple):
    """Where one gzip member lies. It can be read without touching the rest of its file."""

    file: str
    offset: int
    length: int


class GzipMemberWriter:
    """Appends gzip members to one file."""

    def __init__(self, name: str, stream: pa.NativeFile) -> None:
        self._name, self._stream = name, stream

    def append(self, content: bytes) -> GzipMember:
        """Compress the content by itself and tell where it went."""
        offset = self._stream.tell()
        return GzipMember(
            self._name,
            offset,
            self._stream.write(zlib.compress(content, wbits=_GZIP_WBITS)),
        )


class SharedFolder:
    """A folder, given by its full URI, on a file system that PyArrow supports."""

    def __init__(self, uri: str) -> None:
        self._file_system, self._root = FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
        self._open_name, self._open_file = None, None

    @contextmanager
    def create(self, name: str) -> Iterator[GzipMemberWriter]:
        """Write a file that gets its name only when it is complete.

        A lost executor thus leaves no half-written file, and as a task's attempts all write the
        same bytes, it does not matter which of them finishes last.
        """
        path = posixpath.join(self._root, name)
        attempt = posixpath.join(
            posixpath.dirname(path), f".attempt-{uuid.uuid4().hex}"
        )
        self._file_system.create_dir(posixpath.dirname(path))
        with self._file_system.open_output_stream(attempt, compression=None) as stream:
            yield GzipMemberWriter(name, stream)
        self._file_system.move(attempt, path)

    def read(self, member: GzipMember) -> bytes:
        """The content of a member, by one range read. The latest file stays open for the next."""
        if member.file != self._open_name:
            path = posixpath.join(self._root, member.file)
            self._open_name, self._open_file = (
                member.file,
                self._file_system.open_input_file(path),
            )
        return zlib.decompress(
            self._open_file.read_at(member.length, member.offset), _GZIP_WBITS
        )

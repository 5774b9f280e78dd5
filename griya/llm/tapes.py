"""Sequential scratch storage for a task: each pass reads the previous pass's output and writes its replacement."""

import io
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

from pyarrow.fs import FileSystem


class MemoryTape:
    """Sequential storage backed by an in-memory buffer."""

    def __init__(self) -> None:
        self._content = b""

    @contextmanager
    def rewrite(self) -> Iterator[tuple[BinaryIO, BinaryIO]]:
        """Yield a reader for the current content and a writer for its replacement."""
        writer = io.BytesIO()
        yield io.BytesIO(self._content), writer
        self._content = writer.getvalue()

    def take(self) -> bytes:
        """Return the content and clear the buffer."""
        content, self._content = self._content, b""
        return content


class FileTape:
    """Sequential storage backed by files under a folder URI. At most two files exist at a time.

    No appends or seeks are needed, so any PyArrow filesystem works. File names are unique, so a
    retried task cannot collide with files left by a failed attempt.
    """

    def __init__(self, folder_uri: str) -> None:
        self._files, self._folder = FileSystem.from_uri(folder_uri)
        self._path: str | None = None

    def _open(self) -> BinaryIO:
        return (
            self._files.open_input_stream(self._path, compression=None)
            if self._path
            else io.BytesIO()
        )

    def _move_on(self, path: str | None) -> None:
        if self._path:
            self._files.delete_file(self._path)
        self._path = path

    @contextmanager
    def rewrite(self) -> Iterator[tuple[BinaryIO, BinaryIO]]:
        """Yield a reader for the current content and a writer for its replacement."""
        path = f"{self._folder}/{uuid.uuid4().hex}"
        with self._open() as reader, self._files.open_output_stream(
            path, compression=None
        ) as writer:
            yield reader, writer
        self._move_on(path)

    def take(self) -> bytes:
        """Return the content and delete the backing file."""
        with self._open() as stream:
            content = stream.read()
        self._move_on(None)
        return content


Tape = MemoryTape | FileTape

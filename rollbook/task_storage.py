"""Storage as Python code in a task reaches it: through Arrow's file systems.

These know nothing of the session's Hadoop settings, and not every kind of store. So whatever fails
here is tried again through Hadoop by the caller, and is never taken for damage to a file.
"""

import io
import time
from collections.abc import Callable
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs

from rollbook.shipping import register_module_by_value

register_module_by_value(__name__)

# What Arrow raises for a store that it cannot reach or does not know.
STORAGE_FAILURES = (OSError, pa.ArrowException)

_SECONDS_BEFORE_ATTEMPT = (0.0, 0.2, 1.0)
_BUFFER_BYTES = 1 << 20


class StorageError(Exception):
    """The storage did not deliver a file's bytes, which says nothing about those bytes."""


def resolve(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a Hadoop URI, and the path that it has there."""
    return fs.FileSystem.from_uri(
        quote(unquote(uri), safe="/:@").replace("s3a://", "s3://", 1)
    )


def open_file(uri: str) -> io.BufferedReader:
    """A seekable file whose failed requests are repeated, and then raise ``StorageError``."""
    return io.BufferedReader(_RetryingFile(uri), _BUFFER_BYTES)


class _RetryingFile(io.RawIOBase):
    def __init__(self, uri: str):
        self._uri = uri
        self._file = None
        self._position = 0
        self._size = self._request(lambda file: file.size())

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self._position, self._size)[whence]
        if position < 0:
            raise ValueError("the file points to a place before its start")
        self._position = position
        return position

    def readinto(self, buffer: memoryview) -> int:
        size = min(len(buffer), self._size - self._position)
        if size <= 0:
            return 0
        data = self._request(lambda file: file.read_at(size, self._position))
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)

    def _request(self, action: Callable):
        for pause in _SECONDS_BEFORE_ATTEMPT:
            time.sleep(pause)
            try:
                if self._file is None:
                    store, path = resolve(self._uri)
                    self._file = store.open_input_file(path)
                return action(self._file)
            except STORAGE_FAILURES as error:
                self._file, failure = None, error
        raise StorageError(f"cannot read {self._uri}: {failure}") from failure


class TaskFileSystem:
    """The operations of ``FileSystem`` that publishing needs; ``root`` is the path of ``uri``."""

    def __init__(self, uri: str):
        self._store, self.root = resolve(uri)

    def exists(self, path: str) -> bool:
        """Whether a file or folder is there."""
        return self._store.get_file_info(path).type != fs.FileType.NotFound

    def paths_below(self, folder: str) -> list[str]:
        """The visible files in a folder and its subfolders; none if it is absent."""
        below = fs.FileSelector(folder, allow_not_found=True, recursive=True)
        found = self._store.get_file_info(below)
        return [
            entry.path
            for entry in found
            if entry.is_file and entry.base_name[0] not in "._"
        ]

    def first_line(self, path: str) -> str:
        """The first line of a small UTF-8 file."""
        with self._store.open_input_stream(path) as file:
            return file.read().decode().partition("\n")[0]

    def make_folder(self, path: str) -> None:
        """Create a folder with its parents, unless it exists."""
        self._store.create_dir(path)

    def write_text(self, path: str, text: str) -> None:
        """Write a small file."""
        with self._store.open_output_stream(path) as file:
            file.write(text.encode())

    def move(self, source: str, target: str) -> None:
        """Give a finished file its final name."""
        self._store.move(source, target)

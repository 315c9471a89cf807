"""File operations built on the Hadoop FileSystem API, so they work on any store Spark can read."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from typing import NamedTuple
from urllib.parse import unquote
from uuid import uuid4

from py4j.java_gateway import is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

# Writer options that disable checksum files, which double the local file count; no-op elsewhere.
NO_LOCAL_CHECKSUMS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
# Reader options that skip corrupt or missing files. Callers must account for every file.
SKIP_FAILED_READS = {"ignoreCorruptFiles": True, "ignoreMissingFiles": True}

_GLOB_CHARACTERS = "\\*?[]{}"
_PARALLEL_REQUESTS = 8


def literal_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return "".join("\\" + char if char in _GLOB_CHARACTERS else char for char in path)


def build_name_glob(names: Iterable[str]) -> str:
    """Build a glob pattern for one path segment that matches exactly the given names."""
    return (
        "{" + ",".join(literal_glob(name).replace(",", "\\,") for name in names) + "}"
    )


def to_reader_paths(uris: Iterable[str]) -> list[str]:
    """Deduplicate and sort URIs, and convert them to glob-escaped paths for Spark readers."""
    return [literal_glob(unquote(uri)) for uri in sorted(set(uris))]


def parallel_map(func: Callable, items: Iterable) -> list:
    """Apply ``func`` to each item using a small thread pool. Intended for I/O-bound work."""
    with ThreadPoolExecutor(_PARALLEL_REQUESTS) as pool:
        return list(pool.map(func, items))


class StoredFile(NamedTuple):
    """Metadata for a listed file. ``uri`` has the same format as Spark's ``_metadata.file_path``.

    ``modified`` is in milliseconds, and ``name`` is the path relative to the listed folder.
    """

    uri: str
    n_bytes: int
    modified: int
    name: str

    @property
    def path(self) -> str:
        """The file's full, percent-decoded path."""
        return unquote(self.uri)


class FileSystem:
    """Client for the file system containing ``location``: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str):
        self._gateway = spark.sparkContext._gateway
        self._hadoop = self._gateway.jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        with _reraise_as_os_error(f"cannot reach {location}"):
            self._store = self._path(location).getFileSystem(self._settings)
        if is_instance_of(self._gateway, self._store, self._hadoop.LocalFileSystem):
            # Avoid writing checksum files: a stale checksum makes an edited file unreadable.
            self._store = self._store.getRawFileSystem()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists."""
        return self._store.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the file size in bytes."""
        return self._store.getFileStatus(self._path(path)).getLen()

    def matches(self, pattern: str) -> bool:
        """Return whether any path matches a Hadoop glob pattern."""
        return bool(self._store.globStatus(self._path(pattern)))

    def files(self, pattern: str) -> list[str]:
        """Return the sorted file paths matching a Hadoop glob pattern, excluding folders."""
        matches = self._store.globStatus(self._path(pattern)) or []
        return sorted(
            status.getPath().toString() for status in matches if status.isFile()
        )

    def uri(self, path: str) -> str:
        """Return the fully qualified, percent-encoded URI for a path."""
        return self._uri(self._store.makeQualified(self._path(path)))

    def walk(self, path: str) -> Iterator[StoredFile]:
        """Recursively yield the files at or under ``path`` that are visible to Spark readers.

        Yields nothing if the path does not exist. Listings are paginated and no files are opened.
        """
        with _reraise_as_os_error(f"cannot list {path}"):
            if self.exists(path):
                yield from self._walk(self._path(path), "")

    def paths_below(self, folder: str) -> list[str]:
        """Return the paths of the files found by ``walk``."""
        return [file.path for file in self.walk(folder)]

    def tail(self, file: StoredFile, n_bytes: int) -> bytes:
        """Read the last ``n_bytes`` of a file, or the entire file if it is shorter."""
        with _reraise_as_os_error(f"cannot read {file.path}"):
            with closing(self._store.open(self._path(file.path))) as stream:
                stream.seek(max(file.n_bytes - n_bytes, 0))
                return bytes(stream.readNBytes(min(n_bytes, file.n_bytes)))

    def first_line(self, path: str) -> str | None:
        """Return the first line of a UTF-8 file, or None if the file is empty."""
        java_io = self._gateway.jvm.java.io
        stream = self._store.open(self._path(path))
        try:
            return java_io.BufferedReader(
                java_io.InputStreamReader(stream, "UTF-8")
            ).readLine()
        finally:
            stream.close()

    def make_folder(self, path: str) -> None:
        """Create a folder and its parents if they do not exist."""
        with _reraise_as_os_error(f"cannot create {path}"):
            if not self._store.mkdirs(self._path(path)):
                raise OSError(f"cannot create {path}")

    def write_text(self, path: str, text: str) -> None:
        """Write a small file, such as a marker."""
        with _reraise_as_os_error(f"cannot write {path}"):
            stream = self._store.create(self._path(path), True)
            try:
                stream.write(text.encode())
            finally:
                stream.close()

    def move(self, source: str, target: str) -> None:
        """Move a completed file or folder to its final path, overwriting any existing file."""
        source_path = self._path(source)
        target_path = self._path(target)
        try:
            if self._store.rename(source_path, target_path):
                return
        except Py4JJavaError as error:
            if not self._store.exists(target_path):
                raise OSError(
                    f"cannot write {target}: {error.java_exception}"
                ) from error
        # HDFS and object stores require an explicit overwrite to rename onto an existing file.
        rename_enum = getattr(self._hadoop, "Options$Rename")
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        with _reraise_as_os_error(f"cannot write {target}"):
            context = self._hadoop.FileContext.getFileContext(
                self._store.getUri(), self._settings
            )
            context.rename(source_path, target_path, options)

    @contextmanager
    def staging_folder(self, parent: str) -> Iterator[str]:
        """Create a uniquely named staging folder under ``parent`` and delete it on exit."""
        folder = f"{parent}/_staging-{uuid4().hex}"
        self.make_folder(folder)
        try:
            yield folder
        finally:
            self._store.delete(self._path(folder), True)

    def _walk(self, folder, prefix: str) -> Iterator[StoredFile]:
        entries = self._store.listStatusIterator(folder)
        while entries.hasNext():
            entry = entries.next()
            uri = self._uri(path := entry.getPath())
            name = unquote(uri.rpartition("/")[2])
            if name.startswith((".", "_")):
                continue
            if entry.isDirectory():
                yield from self._walk(path, f"{prefix}{name}/")
            else:
                yield StoredFile(
                    uri, entry.getLen(), entry.getModificationTime(), prefix + name
                )

    def _uri(self, path) -> str:
        return self._path(path.toString()).toUri().toString()


@contextmanager
def _reraise_as_os_error(message: str) -> Iterator[None]:
    try:
        yield
    except Py4JJavaError as error:
        raise OSError(f"{message}: {error.java_exception}") from error
    except PySparkException as error:
        raise OSError(f"{message}: {error}") from error

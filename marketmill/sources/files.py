"""Helpers for paths and small metadata files on any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from marketmill.errors import UnreadableInputError


@contextmanager
def opening(content: str, path: str) -> Iterator[None]:
    """Re-raise Spark errors from opening an input as ``UnreadableInputError``, with the path in the message."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        raise UnreadableInputError(
            f"cannot read {content} at {path}: {error}"
        ) from error


class FileEntry(NamedTuple):
    """An entry in a directory listing. ``size`` is None for directories."""

    name: str
    size: int | None


class Folder:
    """A directory on a Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._to_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _entry(self, name: str = ""):
        return self._to_path(f"{self.path}/{name}")

    def qualified_path(self) -> str:
        """Return the absolute path, including the file system scheme."""
        return self._system.makeQualified(self._entry()).toString()

    def exists(self, name: str = "") -> bool:
        """Return whether the named entry (by default, the directory itself) exists."""
        return self._system.exists(self._entry(name))

    def is_file(self) -> bool:
        """Return whether the path points to a file rather than a directory."""
        return self._system.isFile(self._entry())

    def size(self, name: str = "") -> int:
        """Return the total size in bytes of the named entry (by default, the directory), or 0 if it does not exist."""
        return (
            self._system.getContentSummary(self._entry(name)).getLength()
            if self.exists(name)
            else 0
        )

    def entries(self, name: str = "") -> list[FileEntry]:
        """List the immediate children of the directory or of the named subdirectory."""
        statuses = self._system.listStatus(self._entry(name))
        return [
            FileEntry(
                status.getPath().getName(), status.getLen() if status.isFile() else None
            )
            for status in statuses
        ]

    def move(self, name: str, target: "Folder") -> None:
        """Move an entry to another directory on the same file system."""
        target.create()
        if not self._system.rename(self._entry(name), target._entry(name)):
            raise OSError(f"cannot move {name} from {self.path} to {target.path}")

    def create(self) -> None:
        """Create the directory if it does not exist."""
        if not self.exists():
            self._system.mkdirs(self._entry())

    def read_bytes(self, name: str) -> bytes:
        """Read a small file as bytes, returning empty bytes if it does not exist."""
        if not self.exists(name):
            return b""
        stream = self._system.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Read a small file as text, returning an empty string if it does not exist."""
        return self.read_bytes(name).decode()

    def write_text(self, name: str, text: str) -> None:
        """Create or overwrite a small text file."""
        stream = self._system.create(self._entry(name), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_note(self, name: str) -> dict:
        """Read JSON metadata saved by ``write_note``, returning an empty dict if the file is missing or truncated."""
        try:
            return json.loads(self.read_text(name))
        except json.JSONDecodeError:
            return {}

    def write_note(self, name: str, content: dict) -> None:
        """Write metadata to a small JSON file."""
        self.write_text(name, json.dumps(content))


class StagingFolder(Folder):
    """A staging directory for the current run, hidden from Spark's readers. Only this kind of folder can be deleted.

    It gets a random name, unless ``name`` is given for a fixed directory that the run is about to overwrite.
    """

    def __init__(self, spark: SparkSession, parent: str, name: str | None = None):
        super().__init__(spark, f"{parent}/{name or f'_staged-{uuid.uuid4().hex}'}")

    def discard(self) -> None:
        """Recursively delete the directory and its staged files."""
        self._system.delete(self._entry(), True)

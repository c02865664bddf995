"""Lightweight metadata operations on any Hadoop-compatible file system."""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession


class FileInfo(NamedTuple):
    """A file's full path, URI (as in Spark's `_metadata.file_path`), size and modification time."""

    path: str
    uri: str
    size: int
    modified: int


class TemporaryFolder:
    """A randomly named temporary folder, deleted on application exit if not removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/playlog-{uuid4().hex}"
        self._filesystem, self._location = _get_filesystem_and_path(spark, self.path)
        if self._filesystem.exists(self._location):
            raise FileExistsError(self.path)
        self._filesystem.mkdirs(self._location)
        self._filesystem.deleteOnExit(self._location)

    def __enter__(self) -> "TemporaryFolder":
        return self

    def __exit__(self, *_: object) -> None:
        self.remove()

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._filesystem.delete(self._location, True)
        self._filesystem.cancelDeleteOnExit(self._location)


def _get_jvm_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, f"org.apache.{name}")


def _hadoop_path(spark: SparkSession):
    return _get_jvm_class(spark, "hadoop.fs.Path")


def _get_filesystem_and_path(spark: SparkSession, path: str):
    jvm_path = _hadoop_path(spark)(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    filesystem, jvm_path = _get_filesystem_and_path(spark, path)
    return filesystem.exists(jvm_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of `path`, including its scheme, as Spark reports it."""
    filesystem, jvm_path = _get_filesystem_and_path(spark, path)
    return filesystem.makeQualified(jvm_path).toString()


def literal(path: str) -> str:
    """Escape a path so that Spark's readers do not interpret it as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    filesystem, jvm_path = _get_filesystem_and_path(spark, path)
    filesystem.mkdirs(jvm_path)


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted names in `folder` that match a glob, or [] if the folder does not exist."""
    filesystem, glob_path = _get_filesystem_and_path(
        spark, f"{literal(folder)}/{pattern}"
    )
    paths = _get_jvm_class(spark, "hadoop.fs.FileUtil").stat2Paths(
        filesystem.globStatus(glob_path)
    )
    if not paths:
        return []
    # Concatenate in the JVM, since a Py4J call per path would take far longer than the listing.
    path_iterator = _get_jvm_class(
        spark, "commons.collections4.IteratorUtils"
    ).getIterator(paths)
    joined_paths = _get_jvm_class(spark, "commons.lang3.StringUtils").join(
        path_iterator, "\0\0"
    )
    return sorted(path.rpartition("/")[2] for path in joined_paths.split("\0\0"))


def walk(
    spark: SparkSession, path: str, enters: Callable[[str], bool]
) -> Iterator[FileInfo]:
    """Yield the files at or under `path`, recursing into subfolders whose name passes `enters`."""
    filesystem, jvm_path = _get_filesystem_and_path(spark, path)
    if not filesystem.exists(jvm_path):
        raise FileNotFoundError(path)
    path_class = _hadoop_path(spark)
    pending_paths = [jvm_path]
    while pending_paths:
        for status in filesystem.listStatus(pending_paths.pop()):
            entry_path = status.getPath()
            if status.isFile():
                full_path = entry_path.toString()
                uri = path_class(full_path).toUri().toString()
                yield FileInfo(
                    full_path, uri, status.getLen(), status.getModificationTime()
                )
            elif enters(entry_path.getName()):
                pending_paths.append(entry_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, raising `FileExistsError` if `target` already exists."""
    filesystem, source_path = _get_filesystem_and_path(spark, source)
    target_path = _hadoop_path(spark)(target)
    if filesystem.exists(target_path):
        raise FileExistsError(target)
    filesystem.mkdirs(target_path.getParent())
    if not filesystem.rename(source_path, target_path):
        raise OSError(f"could not rename {source} to {target}")


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    filesystem, jvm_path = _get_filesystem_and_path(spark, path)
    stream = filesystem.open(jvm_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    temp_path = f"{path}.{uuid4().hex[:8]}.draft"
    filesystem, jvm_path = _get_filesystem_and_path(spark, temp_path)
    stream = filesystem.create(jvm_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename(spark, temp_path, path)

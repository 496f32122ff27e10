"""Helpers for small-file I/O and directory listings using the Hadoop FileSystem API."""

import json
from collections.abc import Iterator
from typing import Any

from pyspark.sql import SparkSession

from holdfast.errors import MissingInputError


def _get_fs_and_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a path exists or a glob pattern has any matches."""
    fs, path = _get_fs_and_path(spark, location)
    return bool(fs.globStatus(path))


def require_exists(spark: SparkSession, location: str) -> str:
    """Return ``location``, or raise :class:`MissingInputError` if it does not exist."""
    if not exists(spark, location):
        raise MissingInputError(f"Input not found: {location}")
    return location


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified absolute path, including its scheme."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.makeQualified(path).toString()


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is a single file rather than a directory or glob pattern."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.isFile(path)


def has_data_files(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is, or directly contains, a file that Spark would not skip as hidden."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.exists(path) and any(
        status.isFile() and not status.getPath().getName().startswith(("_", "."))
        for status in fs.listStatus(path)
    )


def iter_names_descending(spark: SparkSession, directory: str) -> Iterator[str]:
    """Iterate over the names in a directory in descending order, fetching each lazily from the JVM."""
    fs, pattern = _get_fs_and_path(spark, f"{directory}/*")
    return (
        status.getPath().getName() for status in reversed(fs.globStatus(pattern) or [])
    )


def size_in_bytes(spark: SparkSession, location: str) -> int:
    """Return the total size of a file, a directory or all matches of a glob pattern."""
    fs, path = _get_fs_and_path(spark, location)
    return sum(
        fs.getContentSummary(status.getPath()).getLength()
        for status in fs.globStatus(path)
    )


def fingerprint(spark: SparkSession, location: str) -> str:
    """Return a fingerprint that changes when files at ``location`` are added or replaced."""
    fs, path = _get_fs_and_path(spark, require_exists(spark, location))
    return ";".join(
        f"{status.getPath()}:{status.getModificationTime()}:{fs.getContentSummary(status.getPath()).getLength()}"
        for status in fs.globStatus(path)
    )


def write_json(spark: SparkSession, location: str, document: Any) -> None:
    """Write a small JSON document, overwriting any existing file."""
    content = json.dumps(document, indent=2, default=str).encode()
    fs, path = _get_fs_and_path(spark, location)
    stream = fs.create(path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_json(spark: SparkSession, location: str) -> Any:
    """Read a document written by :func:`write_json`."""
    fs, path = _get_fs_and_path(spark, require_exists(spark, location))
    stream = fs.open(path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()

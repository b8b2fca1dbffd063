"""Utilities for working with individual files on any supported file system.

The driver uses Spark's Hadoop client, while executor tasks use Arrow's file systems.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from urllib.parse import quote, unquote, urlsplit

import pyarrow.fs
from pyspark.sql import SparkSession

from tonebridge.plans.workspace import scratch_path


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI that resolves the same way on every node."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def qualified_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, like ``qualified_uri`` but without percent-encoding."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_directory(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


@contextmanager
def temp_directory(spark: SparkSession, name: str) -> Iterator[str]:
    """Create a temporary directory in the shared scratch directory and delete it recursively on exit."""
    path = scratch_path(spark, name)
    make_directory(spark, path)
    try:
        yield path
    finally:
        fs, hadoop_path = resolve_hadoop_path(spark, path)
        fs.delete(hadoop_path, True)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory. Raises ``OSError`` if the destination exists or the rename fails."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if exists(spark, new_path) or not fs.rename(
        hadoop_path, resolve_hadoop_path(spark, new_path)[1]
    ):
        raise OSError(f"cannot rename {path} to {new_path}")


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def write_json(spark: SparkSession, path: str, document: dict) -> None:
    """Write a small JSON document, overwriting any existing file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(document, indent=2).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict | None:
    """Read a JSON document, returning None if it is missing or malformed (e.g. after an interrupted write)."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


def resolve_arrow_uri(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the Arrow file system and path for ``uri``, for use in executor tasks."""
    parts = urlsplit(uri)
    if parts.scheme == "file":
        return pyarrow.fs.LocalFileSystem(), unquote(parts.path)
    return pyarrow.fs.FileSystem.from_uri(
        parts._replace(scheme="s3").geturl() if parts.scheme == "s3a" else uri
    )


def resolve_arrow_path(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Percent-encode a path from ``qualified_path`` and resolve it with ``resolve_arrow_uri``."""
    return resolve_arrow_uri(quote(path, safe="/:@"))

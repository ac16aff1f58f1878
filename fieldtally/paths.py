"""Path utilities for any file system that Spark can read."""

from __future__ import annotations

import re
from typing import Any

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters, since Spark's readers treat every path as a glob."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def find_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the existing paths that match a glob, sorted."""
    return sorted(
        status.getPath().toString() for status in _glob_status(spark, pattern)
    )


def count_paths(spark: SparkSession, pattern: str) -> int:
    """Count the paths that match a glob without transferring their names from the JVM."""
    return len(_glob_status(spark, pattern))


def is_folder(spark: SparkSession, location: str) -> bool:
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.isDirectory(path)


def is_file(spark: SparkSession, location: str) -> bool:
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.isFile(path)


def get_local_path(spark: SparkSession, location: str) -> str | None:
    """Return the local file system path for a location, or None if it is not local."""
    file_system, path = resolve_hadoop_path(spark, location)
    uri = file_system.makeQualified(path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def resolve_hadoop_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _glob_status(spark: SparkSession, pattern: str) -> Any:
    file_system, path = resolve_hadoop_path(spark, pattern)
    return file_system.globStatus(path) or ()

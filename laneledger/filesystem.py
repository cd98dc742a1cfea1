"""Path and file utilities for the file system configured in the Spark session."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

# Unless `maxFileAge` is raised, a file stream skips files over a week older than its newest file.
ANY_FILE_AGE = "36500d"


def literal_path(path: str) -> str:
    """Escape glob metacharacters in `path`, since Spark readers treat paths as glob patterns."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def resolve_uri(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI, including the file system scheme."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toUri().toASCIIString()


def list_matching_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the basename of every path under `folder` that matches the glob `pattern`."""
    return [
        status.getPath().getName() for status in _glob_status(spark, folder, pattern)
    ]


def contains_only_matches(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Return whether all direct children of `folder`, if any, match the glob `pattern`."""
    entry_count = len(_glob_status(spark, folder, "*"))
    return entry_count == 0 or entry_count == len(_glob_status(spark, folder, pattern))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, which appears atomically on every file system."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    filesystem.createNewFile(hadoop_path)


def resolve_arrow_path(spark: SparkSession, path: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path for `path`, usable on the driver and in tasks."""
    return FileSystem.from_uri(
        re.sub(r"\As3[an]://", "s3://", resolve_uri(spark, path))
    )


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop `FileSystem` and `Path` for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def _glob_status(spark: SparkSession, folder: str, pattern: str) -> Sequence:
    filesystem, path = resolve_hadoop_path(spark, f"{literal_path(folder)}/{pattern}")
    return filesystem.globStatus(path) or ()

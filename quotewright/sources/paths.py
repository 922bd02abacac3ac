"""File utilities built on the Hadoop FileSystem API, so they work on any storage that Spark can read."""

from __future__ import annotations

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of the file at ``path``, or the total size of all files under it."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not already exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths matching a glob ``pattern``. They are concatenated in the JVM to avoid a Py4J call per path."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path)
    if not statuses:
        return []
    matched_paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        statuses
    )
    return (
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(matched_paths)
        .mkString("\n")
        .split("\n")
    )

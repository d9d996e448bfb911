"""Questions about paths on any storage that Spark can reach."""

from __future__ import annotations

from pyspark.sql import SparkSession


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders directly below ``path``; none if it doesn't exist."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return []
    return sorted(status.getPath().getName() for status in files.listStatus(folder))


def has_rows(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table at ``path`` has any file."""
    return any(name.endswith(".parquet") for name in child_names(spark, path))


def file_versions(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Name, size and time of change of a file, or of the files directly in a folder."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    found = folder.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(folder)
    return sorted((file.getPath().toString(), file.getLen(), file.getModificationTime()) for file in found)

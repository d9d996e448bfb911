"""Tables kept as versions: a version counts once it is complete, and earlier ones stay readable."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from railpulse.sources.paths import child_names

MARKS = "_published"


def published_versions(spark: SparkSession, root: str) -> list[int]:
    """The numbers of the complete versions below ``root``, oldest first."""
    return sorted(int(name) for name in child_names(spark, os.path.join(root, MARKS)) if name.isdigit())


def publish(df: DataFrame, root: str) -> int:
    """Write ``df`` as the next version below ``root`` and mark it once all of it is written.

    A write that fails leaves no mark, so readers keep the version before. Its number isn't used again.
    """
    spark = df.sparkSession
    written = [int(name.partition("=")[2]) for name in child_names(spark, root) if name.startswith("version=")]
    number = max(written, default=0) + 1
    df.write.parquet(_path(root, number))
    mark = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(root, MARKS, str(number)))
    mark.getFileSystem(spark._jsc.hadoopConfiguration()).create(mark, False).close()
    return number


def _path(root: str, number: int) -> str:
    return os.path.join(root, f"version={number}")


def current_table(spark: SparkSession, root: str) -> DataFrame:
    """The newest complete version."""
    return spark.read.parquet(_path(root, published_versions(spark, root)[-1]))


def all_versions(spark: SparkSession, root: str) -> DataFrame | None:
    """The rows of all complete versions together, or None before the first one."""
    paths = [_path(root, number) for number in published_versions(spark, root)]
    return spark.read.parquet(*paths) if paths else None

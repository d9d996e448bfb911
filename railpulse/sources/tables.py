"""Named Parquet tables of the delay service, read from one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

TABLE_NAMES = (
    "stations",
    "zones",
    "routes",
    "departure_payloads",
    "station_responses",
    "real_delays",
    "observations",
    "cache_ops",
    "run_logs",
    "forecast_requests",
)


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``. Column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(base_dir, name))


def read_csv_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read exported CSV files with a header as the types of ``schema``; empty text is null.

    Values are cast from text, which keeps microseconds, and may hold quotes and line breaks.
    """
    rows = spark.read.csv(path, header=True, multiLine=True, escape='"')
    types = StructType.fromDDL(schema)
    return rows.select(*(F.when(F.col(f.name) != "", F.col(f.name)).cast(f.dataType).alias(f.name) for f in types))


def matrix_to_long(matrix: DataFrame, row_col: str, row_name: str = "row", col_name: str = "column", value_name: str = "value") -> DataFrame:
    """A row-labelled matrix (one column per label) in long form ``(row, column, value)``."""
    value_cols = [c for c in matrix.columns if c != row_col]
    return matrix.unpivot([row_col], value_cols, col_name, value_name).withColumnRenamed(row_col, row_name)

"""Helpers shared by operators: checked broadcast, null-safe conversions, time arithmetic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension (in rows) that is broadcast to every task; larger ones use a shuffle join.
BROADCAST_MAX_ROWS = 200_000


def broadcast_checked(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` only when it has at most ``max_rows`` rows.

    The count is run on the (small) dimension itself; beyond the bound the plain frame is
    returned and the optimizer picks a shuffle join instead.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def nan_to_null(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.when(F.isnan(col), F.lit(None).cast("double")).otherwise(col)


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Microseconds from ``start`` to ``end`` for naive timestamps, independent of the session time zone."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MICROSECOND", s, e)


def epoch_seconds_ntz(ts: str | Column) -> Column:
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), t)


def interval_micros(text: str) -> int:
    """Microseconds of a simple interval such as ``'10 minutes'`` or ``'300 seconds'``."""
    qty, unit = text.split()
    unit = unit.lower().rstrip("s")
    factor = {"microsecond": 1, "millisecond": 1_000, "second": 1_000_000, "minute": 60_000_000, "hour": 3_600_000_000, "day": 86_400_000_000}[unit]
    return int(float(qty) * factor)


def spread_for_parsing(df: DataFrame) -> DataFrame:
    """Round-robin a batch input that has fewer partitions than the cluster has cores.

    Body parsing is CPU-bound per row; a landed table stored as one large row group would
    otherwise parse in a single task. Inputs that already span the cluster, and streaming
    frames, are returned unchanged, so large scans pay no extra shuffle.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)

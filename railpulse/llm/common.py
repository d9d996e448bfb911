"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: str | Column) -> Column:
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def byte_texts(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The texts of a batch as UTF-8, nulls as empty.

    ``bytes.split()`` and ``bytes.lower()`` know only ASCII white space and letters, which is
    how words are defined here.
    """
    return [text or b"" for text in batch.column(column).cast(pa.binary()).to_pylist()]


def with_row_id(rows: DataFrame) -> DataFrame:
    """Number the rows in a ``row`` column and store them, so that the numbers stay as they are.

    Rows can then be told apart even where identifiers repeat or are missing.
    """
    from railpulse.session import checkpoint_root

    checkpoint_root(rows.sparkSession)
    return rows.withColumn("row", F.monotonically_increasing_id()).checkpoint()


def stretch_count(rows: int) -> int:
    """Stretches for :func:`running_totals` over groups of at most so many rows: a power of two, 256 at least."""
    return max(256, 1 << (rows >> 20).bit_length())


def running_totals(rows: DataFrame, group: str, part: str, order: list[str], value: str, total: str) -> DataFrame:
    """Add to each row the sum of ``value`` over the earlier rows of its group.

    ``part`` numbers consecutive stretches of the order within a group. Each stretch is summed
    on its own and then shifted by the sums of the stretches before it, so a group that holds
    most of the rows is still spread over as many tasks as it has stretches.
    """
    sums = rows.groupBy(group, part).agg(F.sum(value).alias("_sum"))
    before = Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    shifts = sums.select(group, part, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_shift"))
    earlier = Window.partitionBy(group, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.withColumn("_within", F.coalesce(F.sum(value).over(earlier), F.lit(0)))
        .join(shifts, [group, part])
        .withColumn(total, F.col("_within") + F.col("_shift"))
        .drop("_within", "_shift")
    )


def small_batches(batches: Iterator[pa.RecordBatch], most_bytes: int = 8 << 20, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that each has a few MB of text or a single row, for work that needs many times their size."""
    for batch in batches:
        sizes = np.array([len(text) for text in byte_texts(batch, column)], np.int64)
        part = (np.cumsum(sizes) - sizes) // most_bytes
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(sizes)]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)

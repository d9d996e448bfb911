"""Bundles of texts that ask the tasks of key ranges what the whole corpus holds."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

#: Text for each key range. One task counts a range at a time, a few million keys.
RANGE_BYTES = 32 << 20

#: Key ranges at least, so that small corpora are counted in parallel too.
LEAST_RANGES = 32

#: Partitions of a shuffle at most, as Spark's driver keeps track of every pair of tasks on both
#: sides of it. Beyond this number a task takes several ranges or bundles one after the other.
MOST_PARTITIONS = 20_000


def in_partitions(rows: DataFrame, wanted: int, key: str, *then: str) -> DataFrame:
    """Bring the rows of each ``key`` together in one of ``wanted`` partitions, sorted by it."""
    return rows.repartition(min(max(1, wanted), MOST_PARTITIONS), key).sortWithinPartitions(key, *then)


def range_count(size: int) -> int:
    """Key ranges for a corpus of ``size`` bytes."""
    return max(LEAST_RANGES, -(-size // RANGE_BYTES))


def ranges_of(keys: np.ndarray, ranges: int) -> tuple[np.ndarray, np.ndarray]:
    """The ranges that rising keys fall into, and where each begins."""
    return np.unique(((keys >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32), return_index=True)


def different_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys in rising order, and the place of each key among them."""
    codes, found = pd.factorize(keys)
    order = np.argsort(found)
    place = np.empty(len(found), np.int64)
    place[order] = np.arange(len(found))
    return found[order], place[codes]


def packed_keys(keys: np.ndarray) -> bytes:
    """Rising keys as the steps between them, whose upper bytes are mostly zero and stand together."""
    steps = np.diff(keys, prepend=np.uint64(0)).astype("<u8")
    return zstandard.compress(steps.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpacked_keys(data: bytes) -> np.ndarray:
    steps = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T
    return np.cumsum(np.ascontiguousarray(steps).view("<u8").ravel(), dtype=np.uint64)


def bundled(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unbundled(data: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(data).read_next_batch()


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield tuple(column[i].as_py() for column in batch.columns)

"""Whitening of embeddings with covariances that are exact up to their last division."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railpulse.session import scratch_path

#: Entries of a batch that are worked on at a time.
CHUNK = 1 << 20

#: Larger entries are taken for this one, so that whole numbers of 64 bits hold them.
LARGEST = float(1 << 40)


def fixed_point(vector: str | Column, steps: int, origin: int) -> Column:
    """A vector in whole steps of ``1 / steps``, counted from ``-origin``."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    bounded = lambda entry: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), entry.cast("double")))
    return F.transform(vector, lambda entry: F.floor(bounded(entry) * steps) + F.lit(origin).cast("long"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], number: str) -> np.ndarray:
    """Totals of ``part``, a row of numbers for each chunk of vectors, over all vectors."""
    exact = number.startswith("decimal")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            matrix = _matrix(batch.column(0))
            height = max(1, CHUNK // max(1, matrix.shape[1]))
            for start in range(0, len(matrix), height):
                found = part(matrix[start : start + height])
                total = total + (found.astype(object) if exact else found)
        if isinstance(total, np.ndarray):
            totals = pa.array([Decimal(int(x)) for x in total], pa.decimal128(38, 0)) if exact else pa.array(total)
            yield pa.record_batch([pa.array(np.arange(len(total))), totals], ["entry", "total"])

    rows = vectors.mapInArrow(run, f"entry long, total {number}").groupBy("entry").agg(F.sum("total").alias("total")).orderBy("entry").collect()
    return np.array([int(r.total) if exact else r.total for r in rows], dtype=object if exact else float)


def squared_sums(centred: np.ndarray) -> np.ndarray:
    """Sums of squares of every dimension, then of every sum of two dimensions, as whole numbers."""
    if len(centred) and len(centred) * (2.0 * np.abs(centred).max()) ** 2 >= 2.0**62:
        centred = centred.astype(object)
    squares = lambda entries: (entries * entries).sum(axis=0)
    dimensions = centred.shape[1]
    return np.concatenate([squares(centred), *(squares(centred[:, i : i + 1] + centred[:, i + 1 :]) for i in range(dimensions - 1))])


def polarised_covariance(squares: np.ndarray, sums: np.ndarray, n: int) -> np.ndarray:
    """The covariance matrix from the squares of single dimensions and of sums of two.

    ``cov(a, b) = (var(a + b) - var(a) - var(b)) / 2``. All of it is done in whole numbers, and the
    one division at the end is rounded once. ``sums`` are the plain sums of the dimensions.
    """
    d = len(sums)
    upper = np.triu_indices(d, 1)
    variance = n * squares[:d] - sums * sums  # n * n times the variance
    of_sums = n * squares[d:] - (sums[upper[0]] + sums[upper[1]]) ** 2
    covariance = np.zeros((d, d))
    covariance[upper] = [int(x) / (2 * n * n) for x in of_sums - variance[upper[0]] - variance[upper[1]]]
    return covariance + covariance.T + np.diag([int(x) / (n * n) for x in variance])


def _components(covariance: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit vectors as columns, without those that are zero but for rounding."""
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:most], vectors[:, ::-1][:, :most]
    real = values > len(covariance) * np.finfo(float).eps * max(values.max(initial=0), 0)
    values, vectors = values[real], vectors[:, real]
    if len(values):
        vectors = vectors * np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(values))])
    return values, vectors


def whiten(vectors: DataFrame, components: int = 16, steps: int = 64, origin: int = 0, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Project vectors on their principal components, each scaled to a variance of one.

    Vectors are taken in whole steps of ``1 / steps``. Every different one counts once for the mean
    and the covariance, so copies carry no weight. Squares of centred entries are summed for every
    dimension and every sum of two dimensions, without rounding, and their differences give all
    covariances. What reaches Spark's driver are these sums, whose number depends on the
    dimensions alone.

    Returns for each vector and component ``vec_id``; ``component``, from 1 by falling eigenvalue;
    ``n``, the different vectors; ``deviation``, the squared distance from the mean times ``n * n``, exact,
    or null beyond 64 bits; ``whitened``; ``explained``, the component's share of the variance; and
    ``identity_error``, the largest difference between the covariance of the different whitened
    vectors and the identity matrix.

    Vectors that are missing or hold a missing or non-finite entry are left out, as are those whose
    length is not the commonest one (of equally common ones the largest). Entries beyond 2^40 count
    as 2^40. Repeated and missing identifiers are kept. Components without any spread are left out,
    so equal vectors, and tables without usable ones, give no rows.
    """
    spark = vectors.sparkSession
    usable = F.forall("vector", lambda entry: entry.isNotNull() & ~F.isnan(entry) & (F.abs(entry) < float("inf")))
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("vector")).where(F.col("vector").isNotNull() & usable)
    rows = rows.select("vec_id", fixed_point("vector", steps, origin).alias("vector"))
    schema = f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, component int, deviation long, whitened double"

    path = scratch_path(spark, "whitening")
    rows.select("vector").distinct().write.parquet(path)
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    dimensions = sizes["size"] if sizes else 0
    fit = spark.read.parquet(path).where(F.size("vector") == dimensions)
    n = fit.count() if dimensions else 0
    if not n:
        return _described(spark.createDataFrame([], schema), 0, np.zeros(0), 0.0)

    sums = _summed(fit, lambda x: x.astype(object).sum(axis=0) if np.abs(x).max() > 2**40 else x.sum(axis=0), "decimal(38,0)")
    centre = np.array([int(s) // n for s in sums], np.int64)
    rest = np.array([int(s) - n * int(c) for s, c in zip(sums, centre)], object)  # what the rounded centre leaves
    covariance = polarised_covariance(_summed(fit, lambda x: squared_sums(x - centre), "decimal(38,0)"), rest, n)
    values, directions = _components(covariance, components)
    if not len(values):
        return _described(spark.createDataFrame([], schema), 0, np.zeros(0), 0.0)
    directions, shift, k = directions / np.sqrt(values), rest.astype(float) / n, len(values)

    project = lambda x: (x - centre - shift) @ directions
    moments = _summed(fit, lambda x: np.concatenate([(w := project(x)).sum(axis=0), (w.T @ w).ravel()]), "double") / n
    identity_error = np.abs(moments[k:].reshape(k, k) - np.outer(moments[:k], moments[:k]) - np.eye(k)).max()
    small_rest = np.array([int(r) for r in rest], np.int64)

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column("vector"))
            whole = n * (x - centre) - small_rest
            deviation = (whole * whole).sum(axis=1)  # wraps beyond 64 bits, where it is left out
            fits = ((float(n) * (x - centre) - small_rest) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
            repeated = np.repeat(np.arange(len(x)), k)
            columns = [
                batch.column("vec_id").take(pa.array(repeated)),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(deviation[repeated], mask=~fits[repeated]),
                pa.array(project(x).ravel()),
            ]
            yield pa.record_batch(columns, ["vec_id", "component", "deviation", "whitened"])

    found = rows.where(F.size("vector") == dimensions).mapInArrow(projected, schema)
    return _described(found, n, values / np.trace(covariance), float(identity_error))


def _described(found: DataFrame, n: int, explained: np.ndarray, identity_error: float) -> DataFrame:
    share = F.get(F.array(*map(F.lit, map(float, explained))).cast("array<double>"), F.col("component") - 1)
    return found.select(
        "vec_id", "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened", share.alias("explained"), F.lit(identity_error).alias("identity_error")
    )

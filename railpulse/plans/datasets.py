"""Training-set jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from railpulse.operators import datasets as ops
from railpulse.operators import feeds as feed_ops
from railpulse.session import scratch_path
from railpulse.sources.tables import read_table


def read_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """All training snapshots in the full schema with their snapshot time."""
    return ops.read_observations(read_table(spark, base_dir, "observations"))


def merge_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The training set of distinct observations."""
    return ops.merge_observations(read_table(spark, base_dir, "observations"))


def load_training_csvs(spark: SparkSession, csv_dir: str, fresh: DataFrame | None = None, out_dir: str | None = None) -> DataFrame:
    """Freshly collected observations if there are any, otherwise the snapshots kept as CSV files.

    Records that can't be read are written to ``unread`` below ``out_dir`` or a fresh folder.
    """
    if fresh is not None and not fresh.isEmpty():
        return fresh
    read, unread = ops.read_snapshot_csvs(spark, csv_dir)
    unread.write.mode("overwrite").parquet(os.path.join(out_dir or scratch_path(spark, "training_csvs"), "unread"))
    return read


def real_quota(spark: SparkSession, base_dir: str, n_samples: int = 1000, real_ratio: float = 0.3) -> DataFrame:
    """The allowed number of fused real observations, earliest polls first."""
    fused = feed_ops.fused_observations(read_table(spark, base_dir, "departure_payloads"))
    return ops.real_quota(fused, n_samples, real_ratio).select("rank", "station", "poll_id", "poll_time", "delay_minutes")


def augment_training_set(spark: SparkSession, base_dir: str, n: int | None = None, seed: int = 42) -> DataFrame:
    """The training set topped up with seeded synthetic observations."""
    return ops.augment_training_set(merge_observations(spark, base_dir), n, seed)


def collect_training_snapshot(
    spark: SparkSession,
    base_dir: str,
    n_samples: int = 1000,
    real_ratio: float = 0.3,
    seed: int = 42,
    out_dir: str | None = None,
    collected_at=None,
) -> DataFrame:
    """One training snapshot: a quota of fused real rows plus synthetic rows.

    The snapshot is written under its collection time (``training_data_YYYYMMDD_HHMMSS``,
    by default the latest poll time it uses) and published as the current training table, which
    :func:`railpulse.sources.versions.current_table` reads. A failed write leaves the one before.
    """
    import os

    from pyspark.sql import functions as F

    from railpulse.session import scratch_path
    from railpulse.sources.sinks import write_table
    from railpulse.sources.versions import publish

    fused = feed_ops.fused_observations(read_table(spark, base_dir, "departure_payloads"))
    snap = ops.training_snapshot(fused, n_samples, real_ratio, seed)
    root = out_dir or scratch_path(spark, "training")
    when = collected_at or snap.agg(F.max("poll_time")).first()[0]
    name = "training_data_" + (when.strftime("%Y%m%d_%H%M%S") if when is not None else "00000000_000000")
    path = write_table(snap, os.path.join(root, "snapshots", f"snapshot={name}"))
    written = spark.read.parquet(path)
    publish(written, os.path.join(root, "current"))
    return written


def split_dataset(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """The training set split into train, validation and test."""
    return ops.split_dataset(merge_observations(spark, base_dir), seed)


def engineer_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model features and label of the training set."""
    return ops.engineer_features(merge_observations(spark, base_dir))


# Reference SQL (DuckDB) over the tables registered as views under their names.

READ_OBSERVATIONS_SQL = r"""
SELECT snapshot,
       try_strptime(nullif(regexp_extract(snapshot, '^training_data_(\d{8}_\d{6})$', 1), ''), '%Y%m%d_%H%M%S') AS snapshot_time,
       CASE WHEN distance_km::VARCHAR ILIKE '%nan%' THEN NULL ELSE distance_km END AS distance_km, time_of_day, day_of_week,
       is_peak_hour, is_cologne_bottleneck, CASE WHEN delay_minutes::VARCHAR ILIKE '%nan%' THEN NULL ELSE delay_minutes END AS delay_minutes,
       source, "timestamp"
FROM observations
"""

MERGE_OBSERVATIONS_SQL = """
SELECT DISTINCT CASE WHEN distance_km::VARCHAR ILIKE '%nan%' THEN NULL ELSE distance_km END AS distance_km, time_of_day, day_of_week,
       is_peak_hour, is_cologne_bottleneck, CASE WHEN delay_minutes::VARCHAR ILIKE '%nan%' THEN NULL ELSE delay_minutes END AS delay_minutes,
       source, "timestamp"
FROM observations
"""

ENGINEER_FEATURES_SQL = (
    "WITH m AS ("
    + MERGE_OBSERVATIONS_SQL
    + """)
SELECT distance_km, time_of_day, day_of_week, is_peak_hour, is_cologne_bottleneck,
       2.0 * is_cologne_bottleneck AS cologne_effect, 1.5 * is_peak_hour AS peak_effect,
       exp(-(distance_km * distance_km) / 5000.0) AS distance_decay,
       (2.0 * is_cologne_bottleneck) * (1.5 * is_peak_hour) AS cologne_peak_interaction,
       2.0 * is_cologne_bottleneck AS cologne_kernel, delay_minutes AS label
FROM m
"""
)

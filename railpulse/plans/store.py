"""Delay-store jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railpulse.operators import store as ops
from railpulse.sources.tables import read_table


def validate_delay_store(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every stored delay and station row that breaks a table constraint, with its rules.

    The stored delays are checked in one pass and written once, split by validity into
    ``delays/valid=true`` and the quarantine ``delays/valid=false``; the per-rule violation
    counts go to ``rule_counts``. The result reads the (small) quarantine back.
    """
    import os

    from pyspark.sql import functions as F

    from railpulse.session import scratch_path
    from railpulse.sources.sinks import write_table

    delays, stations = read_table(spark, base_dir, "real_delays"), read_table(spark, base_dir, "stations")
    root = out_dir or scratch_path(spark, "validation")
    checked = ops.delay_violations(delays, stations).withColumn("valid", F.size("violations") == 0)
    checked.write.mode("overwrite").partitionBy("valid").parquet(os.path.join(root, "delays"))
    bad = spark.read.parquet(os.path.join(root, "delays")).filter(~F.col("valid").cast("boolean"))
    delay_rows = bad.select(F.lit("real_delays").alias("table_name"), F.col("id").alias("row_id"), "violations")
    station_rows = ops.station_violations(stations).filter(F.size("violations") > 0).select(
        F.lit("stations").alias("table_name"), F.col("id").alias("row_id"), "violations"
    )
    result = delay_rows.unionByName(station_rows)
    write_table(ops.violation_counts(result), os.path.join(root, "rule_counts"))
    return result


def remove_stations(spark: SparkSession, base_dir: str, ids: DataFrame | None = None, out_dir: str | None = None) -> DataFrame:
    """Remove stations (``ids`` has their ``id``) together with their stored delays.

    By default, stations without an EVA number go, as no timetable can name them. Both tables are
    written anew into one fresh folder, ``out_dir`` if given, and the stored ones are never
    touched, so a failed run leaves them as they were. The result lists the removed stations.
    """
    import os

    from railpulse.session import scratch_path

    stations, delays = read_table(spark, base_dir, "stations"), read_table(spark, base_dir, "real_delays")
    kept_stations, kept_delays, removed = ops.without_stations(stations, delays, stations.where("eva is null") if ids is None else ids)
    root = out_dir or scratch_path(spark, "without_stations")
    kept_delays.write.parquet(os.path.join(root, "real_delays.parquet"))
    kept_stations.write.parquet(os.path.join(root, "stations.parquet"))
    return removed


def dedupe_delay_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored delays with repeated inserts removed, earliest insert kept."""
    return ops.dedupe_delay_store(read_table(spark, base_dir, "real_delays"))


def late_delay_rows(spark: SparkSession, base_dir: str, watermark: str = "10 minutes") -> DataFrame:
    """Stored delays inserted later than the watermark after their reading."""
    return ops.late_delay_rows(read_table(spark, base_dir, "real_delays"), watermark)


def ordered_history(spark: SparkSession, base_dir: str, limit: int | None = None) -> DataFrame:
    """Stored delays oldest first with positions."""
    return ops.ordered_history(read_table(spark, base_dir, "real_delays"), limit)


def read_delay_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored delays in the training observation schema."""
    return ops.read_delay_table(read_table(spark, base_dir, "real_delays"))


# Reference SQL (DuckDB) over the tables registered as views under their names.

DEDUPE_DELAY_STORE_SQL = """
SELECT min(id) AS id, station_id, distance_km, time_of_day, day_of_week, is_peak_hour, is_cologne_bottleneck,
       delay_minutes, source, api_timestamp, arg_min(created_at, id) AS created_at, count(*)::BIGINT AS copies
FROM real_delays
GROUP BY station_id, distance_km, time_of_day, day_of_week, is_peak_hour, is_cologne_bottleneck,
         delay_minutes, source, api_timestamp
"""

LATE_DELAY_ROWS_SQL = """
SELECT id, station_id, api_timestamp, created_at,
       ((epoch_us(created_at) - epoch_us(api_timestamp)) // 1000000)::BIGINT AS lateness_seconds
FROM real_delays
WHERE api_timestamp IS NOT NULL AND epoch_us(created_at) - epoch_us(api_timestamp) > 600000000
"""

ORDERED_HISTORY_SQL = """
SELECT row_number() OVER (ORDER BY api_timestamp ASC NULLS LAST, id)::BIGINT AS position,
       id, station_id, delay_minutes, source, api_timestamp, created_at
FROM real_delays
"""

READ_DELAY_TABLE_SQL = """
SELECT id, station_id, distance_km::DOUBLE AS distance_km, time_of_day, day_of_week,
       is_peak_hour::INT AS is_peak_hour, is_cologne_bottleneck::INT AS is_cologne_bottleneck,
       delay_minutes::DOUBLE AS delay_minutes, coalesce(source, 'real') AS source, api_timestamp AS timestamp
FROM real_delays
"""

VALIDATE_DELAY_STORE_SQL = """
WITH d AS (
  SELECT 'real_delays' AS table_name, r.id AS row_id,
         list_sort(list_filter([
           CASE WHEN r.time_of_day NOT BETWEEN 0 AND 23 THEN 'hour_range' END,
           CASE WHEN r.day_of_week NOT BETWEEN 0 AND 6 THEN 'weekday_range' END,
           CASE WHEN r.station_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stations s WHERE s.id = r.station_id) THEN 'orphan_station' END,
           CASE WHEN length(r.source) > 20 THEN 'source_width' END], lambda x: x IS NOT NULL)) AS violations
  FROM real_delays r
), s AS (
  SELECT 'stations' AS table_name, id AS row_id,
         list_sort(list_filter([
           CASE WHEN name IS NULL OR name = '' THEN 'name_missing' END,
           CASE WHEN length(name) > 100 THEN 'name_width' END,
           CASE WHEN length(eva) > 10 THEN 'eva_width' END,
           CASE WHEN length(ds100) > 5 THEN 'ds100_width' END,
           CASE WHEN name IS NOT NULL AND count(*) OVER (PARTITION BY name) > 1 THEN 'name_repeated' END,
           CASE WHEN eva IS NOT NULL AND count(*) OVER (PARTITION BY eva) > 1 THEN 'eva_repeated' END], lambda x: x IS NOT NULL)) AS violations
  FROM stations
)
SELECT * FROM d WHERE len(violations) > 0
UNION ALL
SELECT * FROM s WHERE len(violations) > 0
"""

REMOVE_STATIONS_SQL = """
SELECT s.id AS station_id, s.name, count(r.id)::BIGINT AS removed_delays
FROM stations s LEFT JOIN real_delays r ON r.station_id = s.id WHERE s.eva IS NULL GROUP BY s.id, s.name
"""

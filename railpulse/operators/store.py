"""Operators over the stored delay table and the station dimension as stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railpulse.config import WATERMARK
from railpulse.operators.common import interval_micros, micros_between
from railpulse.operators.ranking import global_positions

DELAY_DATA_COLUMNS = (
    "station_id",
    "distance_km",
    "time_of_day",
    "day_of_week",
    "is_peak_hour",
    "is_cologne_bottleneck",
    "delay_minutes",
    "source",
    "api_timestamp",
)


def _flag_int(c: str):
    return F.when(F.col(c).isNull(), F.lit(None).cast("int")).otherwise(F.col(c).cast("int"))


def read_delay_table(delays: DataFrame) -> DataFrame:
    """Stored delays in the observation schema used for training (flags 0/1, source defaulting to 'real')."""
    return delays.select(
        "id",
        "station_id",
        F.col("distance_km").cast("double").alias("distance_km"),
        "time_of_day",
        "day_of_week",
        _flag_int("is_peak_hour").alias("is_peak_hour"),
        _flag_int("is_cologne_bottleneck").alias("is_cologne_bottleneck"),
        F.col("delay_minutes").cast("double").alias("delay_minutes"),
        F.coalesce(F.col("source"), F.lit("real")).alias("source"),
        F.col("api_timestamp").alias("timestamp"),
    )


def dedupe_delay_store(delays: DataFrame) -> DataFrame:
    """Keep the smallest id of each group of repeated inserts, with the group size as ``copies``.

    Repeats are equal in every column except ``id`` and ``created_at`` (grouping treats nulls as
    equal). Groups are small, so the partial aggregate carries one row per departure.
    """
    g = delays.groupBy(*DELAY_DATA_COLUMNS).agg(
        F.min_by(F.struct("id", "created_at"), "id").alias("k"), F.count("*").alias("copies")
    )
    return g.select(
        F.col("k.id").alias("id"), *DELAY_DATA_COLUMNS, F.col("k.created_at").alias("created_at"), "copies"
    )


def late_delay_rows(delays: DataFrame, watermark: str = WATERMARK) -> DataFrame:
    """Stored delays inserted more than ``watermark`` after their departure reading."""
    lateness = micros_between("api_timestamp", "created_at")
    return (
        delays.filter(F.col("api_timestamp").isNotNull() & (lateness > F.lit(interval_micros(watermark))))
        .select("id", "station_id", "api_timestamp", "created_at", F.expr("timestampdiff(MICROSECOND, api_timestamp, created_at) div 1000000").alias("lateness_seconds"))
    )


def ordered_history(delays: DataFrame, limit: int | None = None, top_k_max: int = 1_000_000) -> DataFrame:
    """Stored delays oldest first by reading time (nulls last, then id) with their 1-based position.

    A positive ``limit`` up to ``top_k_max`` is a top-k (``TakeOrderedAndProject``); all rows or a
    larger limit use distributed global positions.
    """
    cols = ["id", "station_id", "delay_minutes", "source", "api_timestamp", "created_at"]
    order = [F.col("api_timestamp").asc_nulls_last(), F.col("id").asc()]
    base = delays.select(*cols)
    if limit and 0 < limit <= top_k_max:
        top = base.orderBy(*order).limit(int(limit))
        ranked = top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
        return ranked.select("position", *cols)
    ranked = global_positions(base, order)
    if limit and limit > 0:
        ranked = ranked.filter(F.col("position") <= limit)
    return ranked.select("position", *cols)


DELAY_RULES = ("hour_range", "weekday_range", "orphan_station", "source_width")
STATION_RULES = ("name_missing", "name_width", "eva_width", "ds100_width", "name_repeated", "eva_repeated")


def _violations(checks: dict) -> F.Column:
    arr = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks.items()])
    return F.array_sort(F.filter(arr, lambda x: x.isNotNull()))


def delay_violations(delays: DataFrame, stations: DataFrame) -> DataFrame:
    """Each stored delay with the array of constraint rules it breaks (empty when valid)."""
    ids = stations.select(F.col("id").alias("_sid")).distinct()
    j = delays.join(ids, F.col("station_id") == F.col("_sid"), "left")
    checks = {
        "hour_range": F.coalesce(~F.col("time_of_day").between(0, 23), F.lit(False)),
        "weekday_range": F.coalesce(~F.col("day_of_week").between(0, 6), F.lit(False)),
        "orphan_station": F.col("station_id").isNotNull() & F.col("_sid").isNull(),
        "source_width": F.coalesce(F.length("source") > 20, F.lit(False)),
    }
    return j.withColumn("violations", _violations(checks)).drop("_sid")


def station_violations(stations: DataFrame) -> DataFrame:
    """Each station row with the array of constraint rules it breaks (empty when valid).

    Rows without a name or code can't repeat one. They are spread by ``id``, not counted in one task.
    """
    by_name, by_eva = (Window.partitionBy(c, F.when(F.col(c).isNull(), F.col("id"))) for c in ("name", "eva"))
    s = stations.withColumn("_nn", F.count("*").over(by_name)).withColumn("_ne", F.count("*").over(by_eva))
    checks = {
        "name_missing": F.col("name").isNull() | (F.col("name") == ""),
        "name_width": F.coalesce(F.length("name") > 100, F.lit(False)),
        "eva_width": F.coalesce(F.length("eva") > 10, F.lit(False)),
        "ds100_width": F.coalesce(F.length("ds100") > 5, F.lit(False)),
        "name_repeated": F.col("name").isNotNull() & (F.col("_nn") > 1),
        "eva_repeated": F.col("eva").isNotNull() & (F.col("_ne") > 1),
    }
    return s.withColumn("violations", _violations(checks)).drop("_nn", "_ne")


def validate_delay_store(delays: DataFrame, stations: DataFrame) -> DataFrame:
    """Every violating row of both tables: ``(table_name, row_id, violations)``."""
    dv = delay_violations(delays, stations).filter(F.size("violations") > 0).select(
        F.lit("real_delays").alias("table_name"), F.col("id").alias("row_id"), "violations"
    )
    sv = station_violations(stations).filter(F.size("violations") > 0).select(
        F.lit("stations").alias("table_name"), F.col("id").alias("row_id"), "violations"
    )
    return dv.unionByName(sv)


def violation_counts(violations: DataFrame) -> DataFrame:
    """Rows breaking each rule, per table."""
    return violations.select("table_name", F.explode("violations").alias("rule")).groupBy("table_name", "rule").agg(F.count("*").alias("rows"))


def without_stations(stations: DataFrame, delays: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Both tables without the stations whose ``id`` is in ``ids``, and the removed stations.

    Returns ``(stations, delays, removed)``; ``removed`` has each station's number of removed
    delays. Delays without a station, or of one that the dimension does not know, stay.
    """
    gone = stations.join(ids.select("id").distinct(), "id", "left_semi").select(F.col("id").alias("station_id"), "name")
    counts = delays.join(gone, "station_id", "left_semi").groupBy("station_id").agg(F.count("*").alias("removed_delays"))
    removed = gone.join(counts, "station_id", "left").select("station_id", "name", F.coalesce("removed_delays", F.lit(0)).alias("removed_delays"))
    kept_stations = stations.join(gone, stations["id"] == gone["station_id"], "left_anti")
    return kept_stations, delays.join(gone, "station_id", "left_anti").select(*delays.columns), removed

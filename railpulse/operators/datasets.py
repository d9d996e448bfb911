"""Training-set operators: snapshot reading, merging, quotas, seeded augmentation, splits and features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.functions import seeded_exponential, seeded_normal, seeded_uniform
from railpulse.operators.common import nan_to_null

OBSERVATION_COLUMNS = (
    "distance_km",
    "time_of_day",
    "day_of_week",
    "is_peak_hour",
    "is_cologne_bottleneck",
    "delay_minutes",
    "source",
    "timestamp",
)
OBSERVATION_TYPES = {
    "distance_km": "double",
    "time_of_day": "int",
    "day_of_week": "int",
    "is_peak_hour": "int",
    "is_cologne_bottleneck": "int",
    "delay_minutes": "double",
    "source": "string",
    "timestamp": "timestamp_ntz",
}
FEATURE_COLUMNS = (
    "distance_km",
    "time_of_day",
    "day_of_week",
    "is_peak_hour",
    "is_cologne_bottleneck",
    "cologne_effect",
    "peak_effect",
    "distance_decay",
    "cologne_peak_interaction",
)
KERNEL_FEATURE_COLUMNS = FEATURE_COLUMNS + ("cologne_kernel",)

# Synthetic delay law: Exp(mean 3) scaled by 1.5 at peak and 2 through the bottleneck, plus N(0, 0.5).
SYNTHETIC_MEAN = 3.0
SYNTHETIC_NOISE_SD = 0.5
SYNTHETIC_PEAK_P = 0.15
SYNTHETIC_BOTTLENECK_P = 0.10
SYNTHETIC_DISTANCE = (10.0, 100.0)


def observation_schema_frame(df: DataFrame) -> DataFrame:
    """Any snapshot frame in the full eight-column schema: missing columns null, NaN as null."""
    return df.select(*_full_cols(df))


def read_observations(observations: DataFrame) -> DataFrame:
    """Training snapshots in the full schema plus ``snapshot`` and its parsed ``snapshot_time``."""
    stamp = F.regexp_extract("snapshot", r"^training_data_(\d{8}_\d{6})$", 1)
    part = lambda a, b: F.substring(stamp, a, b).cast("int")
    # Built from its digits, so the naive time does not pass through the session time zone.
    when = F.when(stamp != "", F.try_make_timestamp_ntz(part(1, 4), part(5, 2), part(7, 2), part(10, 2), part(12, 2), part(14, 2)))
    return observations.select("snapshot", when.alias("snapshot_time"), *_full_cols(observations))


def _full_cols(df: DataFrame):
    out = []
    for c in OBSERVATION_COLUMNS:
        t = OBSERVATION_TYPES[c]
        if c in df.columns:
            v = F.col(c).cast(t)
            out.append((nan_to_null(v) if t == "double" else v).alias(c))
        else:
            out.append(F.lit(None).cast(t).alias(c))
    return out


def read_snapshot_csvs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Training snapshots kept as CSV in ``folder/snapshot=<name>/``, and the records that can't be read.

    Files differ in their columns by age, so each value is found through the header of its own
    file, and columns that a file lacks are null. Empty fields are null. A record with text in
    a number or time column, or beyond the header's last column, or of a file without a header
    is returned in the second table as its ``snapshot`` and ``fields``.
    """
    places = [f"c{i}" for i in range(len(OBSERVATION_COLUMNS) + 1)]
    schema = ", ".join(f"{c} string" for c in [*places, "snapshot"])
    raw = spark.read.csv(folder, schema=schema, escape='"', multiLine=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    rows = raw.select("snapshot", F.col("_metadata.file_path").alias("file"), F.array(*[F.nullif(F.col(c), F.lit("")) for c in places]).alias("fields"))
    is_header = F.array_contains("fields", "distance_km")
    # One row per file, which the planner broadcasts if it is small.
    headers = rows.where(is_header).select("file", F.array_compact("fields").alias("header")).dropDuplicates(["file"])
    records = rows.where(~F.coalesce(is_header, F.lit(False))).join(headers, "file", "left")
    text = {c: F.get("fields", F.nullif(F.array_position("header", c), F.lit(0)).cast("int") - 1) for c in OBSERVATION_COLUMNS}
    value = {c: text[c].try_cast(OBSERVATION_TYPES[c]) for c in OBSERVATION_COLUMNS}
    unread = F.col("header").isNull() | F.exists(F.slice("fields", F.size("header") + 1, len(places)), lambda field: field.isNotNull())
    for c in OBSERVATION_COLUMNS:
        unread = unread | (text[c].isNotNull() & value[c].isNull())
    read = records.where(~unread).select("snapshot", *[value[c].alias(c) for c in OBSERVATION_COLUMNS])
    return read, records.where(unread).select("snapshot", "fields")


def merge_observations(observations: DataFrame) -> DataFrame:
    """Distinct observations over the eight data columns (nulls equal, NaN as null); idempotent."""
    return observation_schema_frame(observations).dropDuplicates(list(OBSERVATION_COLUMNS))


def synthetic_observations(spark, count: int, seed: int, start_id: int = 0) -> DataFrame:
    """``count`` seeded synthetic observations following the delay law.

    Each row's draws hash ``(seed, stream, id)``, so the rows do not depend on partitioning.
    """
    ids = spark.range(start_id, start_id + max(int(count), 0))
    lo, hi = SYNTHETIC_DISTANCE
    peak = (seeded_uniform(seed, 4, "id") < SYNTHETIC_PEAK_P).cast("int")
    neck = (seeded_uniform(seed, 5, "id") < SYNTHETIC_BOTTLENECK_P).cast("int")
    base = seeded_exponential(SYNTHETIC_MEAN, seed, 6, "id")
    scaled = base * F.when(peak == 1, 1.5).otherwise(1.0) * F.when(neck == 1, 2.0).otherwise(1.0) + seeded_normal(SYNTHETIC_NOISE_SD, seed, 7, "id")
    delay = F.bround(F.when(scaled < 0, F.lit(0.0)).otherwise(scaled), 1)
    return ids.select(
        (F.lit(lo) + F.lit(hi - lo) * seeded_uniform(seed, 1, "id")).alias("distance_km"),
        F.floor(seeded_uniform(seed, 2, "id") * 24).cast("int").alias("time_of_day"),
        F.floor(seeded_uniform(seed, 3, "id") * 7).cast("int").alias("day_of_week"),
        peak.alias("is_peak_hour"),
        neck.alias("is_cologne_bottleneck"),
        delay.alias("delay_minutes"),
        F.lit("synthetic").alias("source"),
        F.lit(None).cast("timestamp_ntz").alias("timestamp"),
    )


def augment_training_set(training: DataFrame, n: int | None = None, seed: int = 42) -> DataFrame:
    """All input rows plus ``n - count`` synthetic rows (default ``n`` twice the input)."""
    have = training.count()
    target = 2 * have if n is None else int(n)
    extra = synthetic_observations(training.sparkSession, max(target - have, 0), seed)
    return observation_schema_frame(training).unionByName(extra)


def real_quota(fused: DataFrame, n_samples: int = 1000, real_ratio: float = 0.3) -> DataFrame:
    """The first ``floor(n_samples * real_ratio)`` fused rows by poll time, station, poll id, ranked."""
    from railpulse.operators.ranking import global_positions

    k = int(n_samples * real_ratio)
    order = [F.col("poll_time").asc(), F.col("station").asc(), F.col("poll_id").asc()]
    if k <= 0:
        return fused.limit(0).withColumn("rank", F.lit(None).cast("bigint"))
    if k <= 1_000_000:
        from pyspark.sql import Window

        top = fused.orderBy(*order).limit(k)
        return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    return global_positions(fused, order, position_col="rank").filter(F.col("rank") <= k)


def training_snapshot(fused: DataFrame, n_samples: int = 1000, real_ratio: float = 0.3, seed: int = 42) -> DataFrame:
    """One snapshot: the real quota of fused rows topped up with seeded synthetic rows to ``n_samples``."""
    real = real_quota(fused, n_samples, real_ratio)
    cols = ["poll_time", "distance_km", "time_of_day", "day_of_week", "is_peak_hour", "is_cologne_bottleneck", "delay_minutes", "source"]
    k = real.count()
    synth = synthetic_observations(fused.sparkSession, n_samples - k, seed).select(
        F.lit(None).cast("timestamp_ntz").alias("poll_time"), *cols[1:]
    )
    return real.select(*cols).unionByName(synth)


def split_dataset(training: DataFrame, seed: int = 42, fractions=(0.70, 0.15, 0.15)) -> DataFrame:
    """Assign each row to train, validation or test by a seeded hash of its values.

    The hash depends only on the seed and the eight data columns, so the split does not
    change with partitioning, ordering or reruns.
    """
    u = seeded_uniform(seed, 0, *OBSERVATION_COLUMNS)
    a, b = fractions[0], fractions[0] + fractions[1]
    split = F.when(u < a, F.lit("train")).when(u < b, F.lit("validation")).otherwise(F.lit("test"))
    return observation_schema_frame(training).withColumn("split", split)


def engineer_features(training: DataFrame) -> DataFrame:
    """The nine model features, the ridge member's ``cologne_kernel`` and the label."""
    neck = F.col("is_cologne_bottleneck")
    peak = F.col("is_peak_hour")
    d = F.col("distance_km")
    cols = [c for c in training.columns if c not in OBSERVATION_COLUMNS]
    return training.select(
        *cols,
        "distance_km",
        "time_of_day",
        "day_of_week",
        "is_peak_hour",
        "is_cologne_bottleneck",
        (F.lit(2.0) * neck).alias("cologne_effect"),
        (F.lit(1.5) * peak).alias("peak_effect"),
        F.exp(-(d * d) / F.lit(5000.0)).alias("distance_decay"),
        ((F.lit(2.0) * neck) * (F.lit(1.5) * peak)).alias("cologne_peak_interaction"),
        (F.lit(2.0) * neck).alias("cologne_kernel"),
        *([F.col("delay_minutes").cast("double").alias("label")] if "delay_minutes" in training.columns else []),
    )

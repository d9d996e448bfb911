"""Daily punctuality as it was known on each day, disruptions, and how heavy delays are distributed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railpulse.config import HOLD_ABOVE, ON_TIME_MINUTES
from railpulse.operators.store import DELAY_DATA_COLUMNS, dedupe_delay_store
from railpulse.sources.versions import all_versions, publish

REVISION_SCHEMA = (
    "station_id bigint, service_day date, published_on date, revision int, added bigint, departures bigint, on_time_pct double, mean_delay double"
)


def real_departures(delays: DataFrame) -> DataFrame:
    """Stored delays of real trains that name their station, time and delay."""
    known = "station_id is not null and api_timestamp is not null and delay_minutes is not null"
    return delays.filter(known).filter(F.coalesce("source", F.lit("real")) == "real")


def punctuality_revisions(delays: DataFrame, after=None) -> DataFrame:
    """Each station's daily punctuality as known at the end of every date on which departures of that day were inserted.

    Repeated inserts count once, when first inserted. With ``after``, only revisions of later dates are
    returned, and only the days are read that rows inserted since belong to.
    """
    departures = real_departures(delays).withColumn("service_day", F.to_date("api_timestamp"))
    if after is not None:
        touched = departures.filter(F.to_date("created_at") > F.lit(after)).select("station_id", "service_day").distinct()
        departures = departures.join(touched, ["station_id", "service_day"], "left_semi")
    once = departures.groupBy(*DELAY_DATA_COLUMNS, "service_day").agg(F.to_date(F.min("created_at")).alias("published_on"))
    delay = F.col("delay_minutes").cast("double")
    per_date = once.groupBy("station_id", "service_day", "published_on").agg(
        F.count("*").alias("added"), F.count_if(delay <= ON_TIME_MINUTES).alias("_on_time"), F.sum(delay).alias("_minutes")
    )
    so_far = Window.partitionBy("station_id", "service_day").orderBy("published_on")
    total = F.sum("added").over(so_far)
    revisions = per_date.select(
        "station_id", "service_day", "published_on",
        F.row_number().over(so_far).alias("revision"),
        "added",
        total.alias("departures"),
        (100 * F.sum("_on_time").over(so_far) / total).alias("on_time_pct"),
        (F.sum("_minutes").over(so_far) / total).alias("mean_delay"),
    )
    return revisions if after is None else revisions.filter(F.col("published_on") > F.lit(after))


def publish_punctuality(spark: SparkSession, delays: DataFrame, out_dir: str) -> DataFrame:
    """Publish the revisions since the last published date below ``out_dir`` and return all of them.

    What was published stays as it is. ``is_latest`` marks each station's and day's last revision.
    """
    before = all_versions(spark, out_dir)
    after = before.agg(F.max("published_on")).first()[0] if before is not None else None
    fresh = punctuality_revisions(delays, after)
    if before is None or not fresh.isEmpty():
        publish(fresh, out_dir)
    last = Window.partitionBy("station_id", "service_day")
    return all_versions(spark, out_dir).withColumn("is_latest", F.col("revision") == F.max("revision").over(last))


def _runs(rows: DataFrame, keys: list[str], start: str, end: str, gap: Column) -> DataFrame:
    """Number the runs of rows in which each begins at most ``gap`` after all before it have ended."""
    in_order = Window.partitionBy(*keys).orderBy(start, end)
    ended = F.max(end).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = (ended.isNull() | (F.col(start) > ended + gap)).cast("int")
    return rows.withColumn("_begins", begins).withColumn("_run", F.sum("_begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))


def delay_disruptions(delays: DataFrame, gap: str = "30 minutes", heavy_above: float = HOLD_ABOVE) -> DataFrame:
    """Spells of two or more heavily delayed departures of a station, each at most ``gap`` after the one before.

    Runs are found within each day first and then joined over midnight, so that a busy station's
    history is no single task. Its departures are counted by the hour: spells are a gap apart, so
    only a few touch any hour.
    """
    departures = dedupe_delay_store(real_departures(delays)).select("station_id", "api_timestamp", F.col("delay_minutes").cast("double").alias("delay"))
    wide = F.expr(f"interval {gap}")
    heavy = departures.filter(F.col("delay") > heavy_above).withColumn("day", F.to_date("api_timestamp"))
    figures = lambda start, end, n, most, lost: [
        F.min(start).alias("started_at"), F.max(end).alias("ended_at"), F.sum(n).alias("heavy"), F.max(most).alias("max_delay"), F.sum(lost).alias("lost_minutes")
    ]
    daily = _runs(heavy.withColumn("one", F.lit(1)), ["station_id", "day"], "api_timestamp", "api_timestamp", wide)
    daily = daily.groupBy("station_id", "day", "_run").agg(*figures("api_timestamp", "api_timestamp", "one", "delay", "delay")).drop("_run", "day")
    spells = _runs(daily, ["station_id"], "started_at", "ended_at", wide).groupBy("station_id", "_run")
    spells = spells.agg(*figures("started_at", "ended_at", "heavy", "max_delay", "lost_minutes")).filter("heavy > 1").drop("_run")

    hour = lambda time: F.timestamp_diff("HOUR", F.lit("1970-01-01").cast("timestamp_ntz"), time)
    hourly = spells.select("station_id", "started_at", "ended_at", F.explode(F.sequence(hour(F.col("started_at")), hour(F.col("ended_at")))).alias("hour"))
    during = departures.withColumn("hour", hour(F.col("api_timestamp"))).join(hourly, ["station_id", "hour"]).filter("api_timestamp between started_at and ended_at")
    counts = during.groupBy("station_id", "started_at").agg(F.count("*").alias("departures"))
    return spells.join(counts, ["station_id", "started_at"]).select("station_id", "started_at", "ended_at", "heavy", "departures", "max_delay", "lost_minutes")


def delay_tail_fit(delays: DataFrame, start: float = HOLD_ABOVE) -> DataFrame:
    """Whether delays above ``start`` fall off exponentially or as a power law, per station and, without one, over all.

    Both densities are fitted by maximum likelihood, for which counts and sums suffice.
    """
    x = F.col("delay_minutes").cast("double")
    heavy = delays.filter((F.coalesce("source", F.lit("real")) == "real") & (x > start))
    per_station = heavy.groupBy("station_id").agg(F.count("*").alias("rows"), F.sum(x - start).alias("excess"), F.sum(F.log(x / start)).alias("logs"))
    total = per_station.agg(F.lit(None).cast("bigint").alias("station_id"), *[F.sum(c).alias(c) for c in ("rows", "excess", "logs")])
    sums = per_station.filter("station_id is not null").union(total.filter("rows > 0"))
    mean, exponent = F.col("excess") / F.col("rows"), 1 + F.col("rows") / F.col("logs")
    fitted = sums.select("station_id", "rows", mean.alias("mean_excess"), exponent.alias("exponent"))
    m, a = F.col("mean_excess"), F.col("exponent")
    fitted = fitted.withColumn("log_ratio", F.log((a - 1) / start) - a / (a - 1) + 1 + F.log(m))
    return fitted.withColumn("tail", F.when(F.col("log_ratio") > 0, "power_law").otherwise("exponential"))

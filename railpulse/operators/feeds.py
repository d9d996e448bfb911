"""Departure-feed operators: failover, provider readings, fusion, normalisation and feed health.

Input shapes:

- landed payloads ``(payload_id, session_id, poll_id, provider, station, polled_at, landed_at, status, body)``;
- parsed departures from :func:`railpulse.sources.payloads.parse_departure_payloads`.

Landed copies of one payload share ``payload_id`` and are identical; operators that need one
row per payload de-duplicate on that key after projecting away the raw body.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railpulse.config import (
    BACKUP_PROVIDER,
    DEFAULT_DISTANCE_KM,
    OTHER_PROVIDER_WEIGHT,
    PRIMARY_PROVIDER,
    PROVIDER_WEIGHTS,
    WATERMARK,
)
from railpulse.functions import bottleneck_flag, departure_delay_minutes, floor_minutes, hour_as_written, peak_flag, weekday_monday0
from railpulse.operators.common import broadcast_checked, interval_micros, micros_between, spread_for_parsing
from railpulse.operators.stats import exact_percentiles
from railpulse.sources.payloads import (
    departure_body_malformed,
    extract_xml_delay,
    first_element,
    first_timetable_delay,
    parse_departure_body,
    parse_timetable_body,
)


def departure_failover(departures: DataFrame, primary: str = PRIMARY_PROVIDER, backup: str = BACKUP_PROVIDER) -> DataFrame:
    """Per (station, poll_id) all primary departures if there are any, else all backup departures.

    A window over (station, poll_id) flags rounds with a primary departure; parsed departures
    arrive hash-partitioned on those keys, so the window adds no shuffle, and the busiest
    station is spread over its many rounds.
    """
    rnd = Window.partitionBy("station", "poll_id")
    has_primary = F.max((F.col("provider") == primary).cast("int")).over(rnd) == 1
    flagged = departures.filter(F.col("provider").isin(primary, backup)).withColumn("_p", has_primary)
    keep = F.when(F.col("_p"), F.col("provider") == primary).otherwise(F.col("provider") == backup)
    return flagged.filter(keep).drop("_p")


def provider_weight(provider_col: str = "provider", weights: dict | None = None, other: float = OTHER_PROVIDER_WEIGHT):
    """The fusion weight of a provider as a literal CASE expression (no join needed)."""
    weights = PROVIDER_WEIGHTS if weights is None else weights
    expr = None
    for name, w in weights.items():
        expr = (F.when(F.col(provider_col) == name, F.lit(float(w)))) if expr is None else expr.when(F.col(provider_col) == name, F.lit(float(w)))
    return F.lit(float(other)) if expr is None else expr.otherwise(F.lit(float(other)))


def provider_readings(payloads: DataFrame) -> DataFrame:
    """One reading per (station, poll_id, provider) as the multi-provider collector reads them.

    JSON providers read ``floor(delay / 60)`` of the first departure only; IRIS reads the first
    timetable arrival with a delay. When several payloads exist for the key, the smallest
    ``payload_id`` is used, and a null reading there means no reading at all.
    """
    return choose_readings(payload_readings(payloads))


def payload_readings(payloads: DataFrame) -> DataFrame:
    """Per status-200 payload its reading, null when it has none (a narrow, per-row step)."""
    is_xml = F.col("provider") == "iris"
    reading = F.when(is_xml, first_timetable_delay(F.when(is_xml, F.col("body")))).otherwise(
        floor_minutes(F.try_element_at(parse_departure_body("body")["body"]["departures"], F.lit(1))["delay"])
    )
    ok = spread_for_parsing(payloads.filter(F.col("status") == 200))
    return ok.select("station", "poll_id", "provider", "payload_id", "polled_at", reading.alias("reading"))


def choose_readings(per_payload: DataFrame) -> DataFrame:
    """The smallest payload_id's reading per (station, poll_id, provider); rounds without one are dropped.

    Landed copies share payload_id and values, so the smallest payload_id picks one payload.
    """
    chosen = per_payload.groupBy("station", "poll_id", "provider").agg(
        F.min_by("reading", "payload_id").alias("reading"), F.min_by("polled_at", "payload_id").alias("polled_at")
    )
    return chosen.select("station", "poll_id", "provider", "polled_at", "reading").filter(F.col("reading").isNotNull())


def fuse_readings(readings: DataFrame, weights: dict | None = None, other: float = OTHER_PROVIDER_WEIGHT) -> DataFrame:
    """Weighted fusion ``sum(w * x) / sum(w)`` per (station, poll_id); 0 when the weights sum to 0.

    Output rows are fused observations of source ``real_fused``: distance 50, no bottleneck,
    hour and weekday of the earliest poll time used. Delays are not clamped.
    """
    w = provider_weight("provider", weights, other)
    # One reading per provider and round, so the array is bounded by the provider count; summing
    # it in provider order makes the result independent of partitioning.
    agg = readings.groupBy("station", "poll_id").agg(
        F.array_sort(F.collect_list(F.struct(F.col("provider"), w.alias("w"), F.col("reading").cast("double").alias("x")))).alias("r"),
        F.min("polled_at").alias("poll_time"),
    )
    wsum = F.aggregate("r", F.lit(0.0), lambda acc, e: acc + e["w"] * e["x"])
    weight = F.aggregate("r", F.lit(0.0), lambda acc, e: acc + e["w"])
    agg = agg.withColumn("wsum", wsum).withColumn("weight", weight)
    delay = F.when(F.col("weight") == 0, F.lit(0.0)).otherwise(F.col("wsum") / F.col("weight"))
    hour = F.hour("poll_time").cast("int")
    return agg.select(
        "station",
        "poll_id",
        "poll_time",
        F.lit(DEFAULT_DISTANCE_KM).alias("distance_km"),
        hour.alias("time_of_day"),
        weekday_monday0("poll_time").alias("day_of_week"),
        peak_flag(hour).alias("is_peak_hour"),
        F.lit(0).alias("is_cologne_bottleneck"),
        delay.alias("delay_minutes"),
        F.lit("real_fused").alias("source"),
    )


def fused_observations(payloads: DataFrame, weights: dict | None = None) -> DataFrame:
    return fuse_readings(provider_readings(payloads), weights)


def normalize_departures(kept: DataFrame, stations: DataFrame, routes: DataFrame, default_km: float = DEFAULT_DISTANCE_KM):
    """Departures to stored observations; returns ``(observations, unknown_station_rows)``.

    The route distance is a directed exact lookup on ``(station, lower(direction))`` with a
    default; the station id is the stations row of exactly equal name (smallest id if repeated).
    Both dimensions are broadcast only after their size is checked.
    """
    station_ids = stations.filter(F.col("name").isNotNull()).groupBy(F.col("name").alias("station")).agg(F.min("id").alias("station_id"))
    route_km = routes.dropDuplicates(["from_station", "to_city"]).select(
        F.col("from_station").alias("station"), F.col("to_city").alias("to_city"), F.col("distance_km").alias("route_km")
    )
    hour = hour_as_written("when_text")
    base = kept.select(
        "payload_id",
        "pos",
        "station",
        "polled_at",
        F.lower(F.col("direction")).alias("to_city"),
        departure_delay_minutes("delay", "delay_in_minutes").alias("delay_minutes"),
        hour.alias("time_of_day"),
        weekday_monday0("polled_at").alias("day_of_week"),
        bottleneck_flag("direction").alias("is_cologne_bottleneck"),
    )
    with_km = base.join(broadcast_checked(route_km), ["station", "to_city"], "left")
    ids = broadcast_checked(station_ids)
    obs = with_km.join(ids, "station", "inner").select(
        "payload_id",
        "pos",
        "station_id",
        F.coalesce(F.col("route_km"), F.lit(float(default_km))).cast("double").alias("distance_km"),
        "time_of_day",
        "day_of_week",
        peak_flag("time_of_day").alias("is_peak_hour"),
        "is_cologne_bottleneck",
        "delay_minutes",
        F.lit("real").alias("source"),
        F.col("polled_at").alias("api_timestamp"),
    )
    unknown = kept.join(ids, "station", "left_anti").select(
        "payload_id", "pos", "station", "poll_id", "polled_at", F.lit("unknown_station").alias("reason")
    )
    return obs, unknown


def carried_streaks(summary: DataFrame, threshold: int = 3) -> DataFrame:
    """Carry failure streaks from chunk to chunk of each (session, provider).

    ``summary`` says for each ``chunk`` whether it had a success (``has_s``), the failures before it (``f0``), the
    streak at its end (``tail``) and the highest one after a success (``max_after``). Adds the streak
    carried into the chunk (``carry``), that at its end (``end``) and whether the threshold was ``reached`` in it.
    """
    key = ["session_id", "provider"]
    by_chunk = Window.partitionBy(*key).orderBy("chunk")
    upto = by_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summary = summary.withColumn("grp", F.sum(F.col("has_s").cast("int")).over(upto))
    in_grp = Window.partitionBy(*key, "grp").orderBy("chunk").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    contrib = F.when(F.col("has_s"), F.col("tail")).otherwise(F.col("f0"))
    summary = summary.withColumn("end", F.sum(contrib).over(in_grp))
    summary = summary.withColumn("carry", F.coalesce(F.lag("end").over(by_chunk), F.lit(0)).cast("int"))
    return summary.withColumn("reached", (F.col("carry") + F.col("f0") >= threshold) | (F.col("max_after") >= threshold))


def feed_health(payloads: DataFrame, threshold: int = 3, chunk: str = "1 hour") -> DataFrame:
    """Consecutive-failure streak and disabled flag per request, within (session_id, provider).

    Status 200 resets the streak; 429 is neutral for v6 and iris but a failure for vbb; any
    other status adds one. The streak is a reset-scan, computed as a two-level prefix scan so
    that one long session never lands in a single task:

    1. Requests are cut into time chunks. Within each (session, provider, chunk) the running
       count of successes numbers the islands and the running count of failures inside an
       island is the local streak.
    2. Each chunk is summarised (had a success, failures before its first success, streak at
       its end, highest streak after its first success). A window over these few summary rows
       per session carries the streak into every chunk and whether the threshold was reached
       in an earlier chunk.
    3. A request's streak is its local streak plus the carried streak while it is still before
       its chunk's first success; ``disabled`` holds from the first streak at the threshold on.
    """
    chunk_s = interval_micros(chunk) // 1_000_000
    key = ["session_id", "provider"]
    reqs = payloads.select("payload_id", "session_id", "provider", "polled_at", "status").dropDuplicates(["payload_id"])
    success = (F.col("status") == 200).cast("int")
    failure = (
        F.when(F.col("status") == 200, 0)
        .when((F.col("status") == 429) & F.col("provider").isin("v6", "iris"), 0)
        .otherwise(1)
    )
    epoch = F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("polled_at"))
    order = ["polled_at", "payload_id"]
    running = Window.partitionBy(*key, "chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    step = (
        reqs.withColumn("chunk", F.floor(epoch / F.lit(chunk_s)).cast("bigint"))
        .withColumn("ok", success)
        .withColumn("fail", failure)
        .withColumn("island", F.sum("ok").over(running))
    )
    in_island = Window.partitionBy(*key, "chunk", "island").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = step.withColumn("local", F.sum("fail").over(in_island).cast("int"))

    summary = local.groupBy(*key, "chunk").agg(
        (F.max("ok") == 1).alias("has_s"),
        F.coalesce(F.max(F.when(F.col("island") == 0, F.col("local"))), F.lit(0)).alias("f0"),
        F.max_by("local", F.struct(*order)).alias("tail"),
        F.coalesce(F.max(F.when(F.col("island") > 0, F.col("local"))), F.lit(0)).alias("max_after"),
    )
    summary = carried_streaks(summary, threshold)
    by_chunk = Window.partitionBy(*key).orderBy("chunk")
    summary = summary.withColumn(
        "disabled_before", F.coalesce(F.max("reached").over(by_chunk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(False))
    ).select(*key, "chunk", "carry", "disabled_before")

    rows = local.join(summary, [*key, "chunk"], "inner")
    streak = (F.col("local") + F.when(F.col("island") == 0, F.col("carry")).otherwise(F.lit(0))).cast("int")
    rows = rows.withColumn("streak", streak)
    disabled = F.col("disabled_before") | F.max(F.col("streak") >= threshold).over(running)
    return rows.withColumn("disabled", disabled).select("payload_id", "session_id", "provider", "polled_at", "status", "streak", "disabled")


def station_coverage(payloads: DataFrame, kept_departures: DataFrame) -> DataFrame:
    """Per station: polls seen, polls served after failover, coverage and failed requests."""
    polls = payloads.select("station", "poll_id").distinct().groupBy("station").agg(F.count("*").alias("polls"))
    served = kept_departures.select("station", "poll_id").distinct().groupBy("station").agg(F.count("*").alias("served"))
    failed = (
        payloads.filter(F.col("status") != 200)
        .select("station", "payload_id")
        .distinct()
        .groupBy("station")
        .agg(F.count("*").alias("failed_requests"))
    )
    out = polls.join(served, "station", "left").join(failed, "station", "left")
    return out.select(
        "station",
        "polls",
        F.coalesce("served", F.lit(0)).cast("bigint").alias("served"),
        (F.coalesce("served", F.lit(0)) / F.col("polls")).alias("coverage"),
        F.coalesce("failed_requests", F.lit(0)).cast("bigint").alias("failed_requests"),
    )


def unknown_station_report(payloads: DataFrame, stations: DataFrame) -> DataFrame:
    """Queried station names that the station dimension does not know, with volumes."""
    names = stations.select(F.col("name").alias("station")).filter(F.col("station").isNotNull()).distinct()
    unknown = payloads.select("station", "payload_id", "polled_at").join(names, "station", "left_anti")
    return unknown.groupBy("station").agg(
        F.count_distinct("payload_id").alias("payloads"),
        F.min("polled_at").alias("first_polled"),
        F.max("polled_at").alias("last_polled"),
    )


def landing_latency(payloads: DataFrame, late_after: str = "10 minutes") -> DataFrame:
    """Time from poll to landing in seconds per provider and hour of day, to size the streaming watermark.

    ``p50``, ``p90`` and ``p99`` are latencies that occur; ``late_share`` is the share above ``late_after``.
    """
    group = ["provider", "polled_hour"]
    once = payloads.select("payload_id", "provider", "polled_at", "landed_at").dropDuplicates(["payload_id"])
    latency = once.select("provider", F.hour("polled_at").alias("polled_hour"), micros_between("polled_at", "landed_at").alias("micros"))
    whole = latency.groupBy(*group).agg(
        F.count("*").alias("payloads"),
        (F.max("micros") / 1e6).alias("max_latency"),
        (F.count_if(F.col("micros") > interval_micros(late_after)) / F.count("*")).alias("late_share"),
    )
    shares = exact_percentiles(latency, "micros", [0.5, 0.9, 0.99], group, interpolate=False)
    percentiles = [(F.col(f"p{i}") / 1e6).alias(name) for i, name in enumerate(("p50", "p90", "p99"))]
    return whole.join(shares, group).select(*group, "payloads", *percentiles, "max_latency", "late_share")


def payload_quality_report(payloads: DataFrame, late_after: str = "10 minutes") -> DataFrame:
    """Volumes, duplicates, empty, unparseable, departure-less and late payloads per (provider, status)."""
    body = F.col("body")
    is_empty = body.isNull() | body.rlike(r"^\s*$")
    json_p = parse_departure_body(body)
    xml_p = parse_timetable_body(body)
    is_xml = F.col("provider") == "iris"
    malformed = F.when(is_xml, first_element(F.when(is_xml, body), "s", ()).isNull()).otherwise(departure_body_malformed(json_p))
    no_deps = F.when(is_xml, F.coalesce(F.size(xml_p["s"]), F.lit(0)) == 0).otherwise(
        F.coalesce(F.size(json_p["body"]["departures"]), F.lit(0)) == 0
    )
    late = micros_between("polled_at", "landed_at") > F.lit(interval_micros(late_after))
    flags = spread_for_parsing(payloads).select(
        "payload_id",
        "provider",
        "status",
        is_empty.alias("empty"),
        (~is_empty & malformed).alias("unparseable"),
        (~is_empty & ~malformed & no_deps).alias("no_departures"),
        late.alias("late"),
    )
    per_payload = flags.groupBy("payload_id", "provider", "status").agg(
        F.count("*").alias("copies"),
        F.max("empty").alias("empty"),
        F.max("unparseable").alias("unparseable"),
        F.max("no_departures").alias("no_departures"),
        F.max("late").alias("late"),
    )
    return per_payload.groupBy("provider", "status").agg(
        F.count("*").alias("payloads"),
        (F.sum("copies") - F.count("*")).alias("duplicate_rows"),
        F.count_if("empty").alias("empty"),
        F.count_if("unparseable").alias("unparseable"),
        F.count_if("no_departures").alias("no_departures"),
        F.count_if("late").alias("late"),
    )


def provider_reliability(readings: DataFrame, fused: DataFrame) -> DataFrame:
    """Per provider: polls with any reading, its own readings, coverage and mean |reading - fused|."""
    joined = readings.join(fused.select("station", "poll_id", F.col("delay_minutes").alias("fused")), ["station", "poll_id"], "inner")
    per = joined.groupBy("provider").agg(
        F.count("*").alias("readings"),
        F.avg(F.abs(F.col("reading") - F.col("fused"))).alias("mean_abs_dev"),
    )
    # A one-row scalar (the number of fused polls) attached to each provider row.
    total = F.broadcast(fused.agg(F.count("*").alias("polls")))
    return per.crossJoin(total).select(
        "provider",
        "polls",
        "readings",
        (F.col("readings") / F.col("polls")).alias("coverage"),
        "mean_abs_dev",
    )


def approx_distinct_directions(departures: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact departure count and HyperLogLog++ estimate of distinct directions per station."""
    return departures.groupBy("station").agg(
        F.count("*").alias("departures"),
        F.approx_count_distinct("direction", rsd).alias("directions"),
    )


def late_payload(landed_col: str = "landed_at", polled_col: str = "polled_at", watermark: str = WATERMARK):
    """True when a payload landed more than the watermark after it was polled."""
    return micros_between(polled_col, landed_col) > F.lit(interval_micros(watermark))


__all__ = [
    "approx_distinct_directions",
    "departure_failover",
    "departure_body_malformed",
    "extract_xml_delay",
    "feed_health",
    "fuse_readings",
    "fused_observations",
    "late_payload",
    "normalize_departures",
    "payload_quality_report",
    "provider_readings",
    "provider_reliability",
    "provider_weight",
    "station_coverage",
    "unknown_station_report",
]

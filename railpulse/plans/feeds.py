"""Departure-feed jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.operators import connections, trains
from railpulse.operators import feeds as ops
from railpulse.sources import payloads as parse
from railpulse.sources.tables import read_table

DEPARTURE_COLUMNS = ["payload_id", "provider", "station", "poll_id", "pos", "delay", "delay_in_minutes", "when_text", "direction"]
STORED_COLUMNS = [
    "payload_id",
    "pos",
    "station_id",
    "distance_km",
    "time_of_day",
    "day_of_week",
    "is_peak_hour",
    "is_cologne_bottleneck",
    "delay_minutes",
    "source",
    "api_timestamp",
]
FUSED_COLUMNS = [
    "station",
    "poll_id",
    "poll_time",
    "distance_km",
    "time_of_day",
    "day_of_week",
    "is_peak_hour",
    "is_cologne_bottleneck",
    "delay_minutes",
    "source",
]


def _payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "departure_payloads")


def parse_departure_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per departure of the landed v6 and vbb bodies, with its raw fields."""
    return parse.parse_departure_payloads(_payloads(spark, base_dir))


def departure_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status-200 departure payloads whose body does not parse."""
    return parse.departure_rejects(_payloads(spark, base_dir))


def departure_failover(spark: SparkSession, base_dir: str) -> DataFrame:
    """Primary-provider departures per station and poll, else the backup provider's."""
    return ops.departure_failover(parse.parse_departure_payloads(_payloads(spark, base_dir))).select(*DEPARTURE_COLUMNS)


def extract_xml_delay(spark: SparkSession, base_dir: str) -> DataFrame:
    """First timetable delay of each IRIS payload, in whole minutes."""
    return parse.extract_xml_delay(_payloads(spark, base_dir))


def provider_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """One reading per station, poll and provider."""
    return ops.provider_readings(_payloads(spark, base_dir))


def fused_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weighted fusion of provider readings per station and poll."""
    return ops.fused_observations(_payloads(spark, base_dir)).select(*FUSED_COLUMNS)


def ingest(spark: SparkSession, base_dir: str, materialize: bool = False):
    """Parse, fail over, normalise and attach stations; returns ``(stored_rows, rejects)``.

    With ``materialize`` the parsed payloads are checkpointed first, so that the stored rows,
    the unparseable bodies and the unknown stations all come from one scan and one parse of
    the landed table.
    """
    from railpulse.session import checkpoint_root

    parsed = parse.parse_payload_bodies(_payloads(spark, base_dir))
    if materialize:
        checkpoint_root(spark)
        parsed = parsed.checkpoint(eager=True)
    kept = ops.departure_failover(parse.explode_departures(parsed))
    obs, unknown = ops.normalize_departures(kept, read_table(spark, base_dir, "stations"), read_table(spark, base_dir, "routes"))
    bad_bodies = parse.body_rejects(parsed).select("payload_id", F.lit(None).cast("int").alias("pos"), "station", "poll_id", "polled_at", "reason")
    rejects = bad_bodies.unionByName(unknown)
    return obs.select(*STORED_COLUMNS), rejects


def ingest_departure_feeds(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Landed departure responses as stored delay observations.

    The rows are appended to the stored delay table under ``store_dir`` (flags as booleans,
    keyed by payload and position so a rerun appends nothing twice) and the rejects, bodies
    that do not parse and departures of unknown stations, go to its quarantine folder.
    """
    from railpulse.session import scratch_path
    from railpulse.sources.sinks import append_new_rows, oversized_delays, stored_delay_rows, write_table

    obs, rejects = ingest(spark, base_dir, materialize=True)
    root = store_dir or scratch_path(spark, "delay_store")
    append_new_rows(stored_delay_rows(obs), os.path.join(root, "real_delays"), ["payload_id", "pos"], time_col="api_timestamp")
    write_table(rejects.unionByName(oversized_delays(obs), allowMissingColumns=True), os.path.join(root, "quarantine"))
    return obs


def unknown_station_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Queried station names the dimension does not know."""
    return ops.unknown_station_report(_payloads(spark, base_dir), read_table(spark, base_dir, "stations"))


def feed_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failure streak and disabled flag per request."""
    return ops.feed_health(_payloads(spark, base_dir))


def station_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Polls, served polls, coverage and failed requests per station."""
    p = _payloads(spark, base_dir)
    kept = ops.departure_failover(parse.parse_departure_payloads(p))
    return ops.station_coverage(p, kept)


def payload_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality counts of the landed feed per provider and status."""
    return ops.payload_quality_report(_payloads(spark, base_dir))


def provider_landing_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distribution of the time from poll to landing per provider and hour."""
    return ops.landing_latency(_payloads(spark, base_dir))


def connections_to_hold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Departures that passengers of a heavily delayed arrival would miss."""
    return connections.connections_to_hold(_payloads(spark, base_dir))


def provider_reliability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coverage and mean deviation from the fused value per provider."""
    p = _payloads(spark, base_dir)
    readings = ops.provider_readings(p)
    return ops.provider_reliability(readings, ops.fuse_readings(readings))


def approx_distinct_directions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Departures and estimated distinct directions per station."""
    return ops.approx_distinct_directions(parse.parse_departure_payloads(_payloads(spark, base_dir)))


def final_train_delays(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every train once, with its first, last and largest delay."""
    return trains.final_train_delays(ops.departure_failover(parse.parse_departure_payloads(_payloads(spark, base_dir), with_trips=True)))


def estimate_route_distances(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """A distance for every route seen; the completed route table is published for later ingests."""
    from railpulse.session import scratch_path
    from railpulse.sources.versions import current_table, publish

    kept = ops.departure_failover(parse.parse_departure_payloads(_payloads(spark, base_dir)))
    root = out_dir or scratch_path(spark, "route_distances")
    publish(trains.estimate_route_distances(kept, *(read_table(spark, base_dir, name) for name in ("stations", "zones", "routes"))), root)
    return current_table(spark, root)


def live_departure_board(spark: SparkSession, base_dir: str, stations=None, limit: int = 3, seed: int = 42) -> DataFrame:
    """Latest departures of chosen stations as ``Station, slot, Time, Delay``; gaps get synthetic rows.

    The default stations are the first three distinct names in payload order. A station's
    latest poll is the one with the greatest poll time among its payloads.
    """
    from pyspark.sql import Window

    from railpulse.functions import departure_delay_minutes, hour_as_written, seeded_exponential, seeded_normal, seeded_uniform

    p = _payloads(spark, base_dir)
    if stations is None:
        chosen = p.groupBy("station").agg(F.min("payload_id").alias("_first")).orderBy("_first").limit(3).select("station")
    else:
        chosen = spark.createDataFrame([(s,) for s in stations], "station string")
    latest = p.join(chosen, "station", "left_semi").groupBy("station").agg(F.max_by("poll_id", F.struct("polled_at", "poll_id")).alias("poll_id"))
    board = ops.departure_failover(parse.parse_departure_payloads(p.join(latest, ["station", "poll_id"], "left_semi")))
    w = Window.partitionBy("station").orderBy("provider", "pos", "payload_id")
    real = (
        board.withColumn("slot", F.row_number().over(w).cast("int"))
        .filter(F.col("slot") <= limit)
        .select(
            F.col("station").alias("Station"),
            "slot",
            hour_as_written("when_text").alias("Time"),
            departure_delay_minutes("delay", "delay_in_minutes").alias("Delay"),
            F.lit("real").alias("source"),
        )
    )
    missing = chosen.join(real.select(F.col("Station").alias("station")), "station", "left_anti")
    filler = missing.select("station", F.explode(F.sequence(F.lit(1), F.lit(3))).alias("slot"))
    raw = seeded_exponential(3.0, seed, 11, "station", "slot") + seeded_normal(0.5, seed, 12, "station", "slot")
    synth = filler.select(
        F.col("station").alias("Station"),
        F.col("slot").cast("int").alias("slot"),
        F.floor(seeded_uniform(seed, 10, "station", "slot") * 24).cast("int").alias("Time"),
        F.bround(F.when(raw < 0, F.lit(0.0)).otherwise(raw), 1).alias("Delay"),
        F.lit("synthetic").alias("source"),
    )
    return real.unionByName(synth)


# Reference SQL (DuckDB) over the tables registered as views under their names.

UNKNOWN_STATION_REPORT_SQL = """
SELECT station, count(DISTINCT payload_id)::BIGINT AS payloads, min(polled_at) AS first_polled, max(polled_at) AS last_polled
FROM departure_payloads p
WHERE NOT EXISTS (SELECT 1 FROM stations s WHERE s.name = p.station)
GROUP BY station
"""

FEED_HEALTH_SQL = """
WITH r AS (SELECT DISTINCT payload_id, session_id, provider, polled_at, status FROM departure_payloads),
s AS (
  SELECT *, (status = 200)::INT AS ok,
         CASE WHEN status = 200 THEN 0 WHEN status = 429 AND provider IN ('v6', 'iris') THEN 0 ELSE 1 END AS fail
  FROM r
), i AS (
  SELECT *, sum(ok) OVER (PARTITION BY session_id, provider ORDER BY polled_at, payload_id ROWS UNBOUNDED PRECEDING) AS island FROM s
), k AS (
  SELECT *, (sum(fail) OVER (PARTITION BY session_id, provider, island ORDER BY polled_at, payload_id ROWS UNBOUNDED PRECEDING))::INT AS streak FROM i
)
SELECT payload_id, session_id, provider, polled_at, status, streak,
       bool_or(streak >= 3) OVER (PARTITION BY session_id, provider ORDER BY polled_at, payload_id ROWS UNBOUNDED PRECEDING) AS disabled
FROM k
"""

PARSE_DEPARTURE_PAYLOADS_SQL = r"""
WITH p AS (
  SELECT DISTINCT payload_id, provider, station, poll_id, polled_at, regexp_replace(body, '^\s+', '') AS b
  FROM departure_payloads WHERE status = 200 AND provider IN ('v6', 'vbb')
), j AS (
  SELECT *, CASE WHEN left(b, 1) = '{' AND json_valid(b) THEN json_extract(b, '$.departures')
                 WHEN left(b, 1) = '[' AND json_valid(b) THEN b::JSON END AS arr
  FROM p
), e AS (
  SELECT payload_id, provider, station, poll_id, polled_at, arr, unnest(range(json_array_length(arr)::BIGINT)) AS pos
  FROM j WHERE json_type(arr) = 'ARRAY'
), d AS (SELECT *, json_extract(arr, '$[' || pos || ']') AS dep FROM e)
SELECT payload_id, provider, station, poll_id, polled_at, pos::INT AS pos,
       CASE WHEN json_type(dep, '$.delay') IN ('BIGINT', 'UBIGINT') THEN json_extract(dep, '$.delay')::BIGINT END AS delay,
       CASE WHEN json_type(dep, '$.delayInMinutes') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(dep, '$.delayInMinutes')::DOUBLE END AS delay_in_minutes,
       json_extract_string(dep, '$.when') AS when_text,
       json_extract_string(dep, '$.direction') AS direction,
       json_extract_string(dep, '$.line.name') AS line
FROM d
"""

DEPARTURE_FAILOVER_SQL = (
    "WITH dp AS ("
    + PARSE_DEPARTURE_PAYLOADS_SQL
    + """), v6 AS (SELECT DISTINCT station, poll_id FROM dp WHERE provider = 'v6')
SELECT payload_id, provider, station, poll_id, pos, delay, delay_in_minutes, when_text, direction FROM dp
WHERE provider = 'v6'
   OR (provider = 'vbb' AND NOT EXISTS (SELECT 1 FROM v6 WHERE v6.station = dp.station AND v6.poll_id = dp.poll_id))
"""
)

INGEST_DEPARTURE_FEEDS_SQL = (
    "WITH k AS ("
    + DEPARTURE_FAILOVER_SQL.replace("SELECT payload_id, provider, station, poll_id, pos, delay,", "SELECT payload_id, provider, station, poll_id, polled_at, pos, delay,")
    + r"""), n AS (
  SELECT k.*,
         greatest(0.0, coalesce(floor(delay / 60)::DOUBLE, delay_in_minutes, 0.0)) AS delay_minutes,
         CASE WHEN when_text IS NULL OR when_text = '' THEN 0
              WHEN regexp_matches(when_text, '^\d{4}-\d{2}-\d{2}$') THEN 0
              WHEN regexp_matches(when_text, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?$')
                   THEN substr(when_text, 12, 2)::INT
              ELSE 12 END AS time_of_day,
         (isodow(polled_at) - 1)::INT AS day_of_week,
         (contains(lower(coalesce(direction, '')), 'köln') OR contains(lower(coalesce(direction, '')), 'cologne'))::INT AS is_cologne_bottleneck
  FROM k
), s AS (SELECT name, min(id) AS station_id FROM stations WHERE name IS NOT NULL GROUP BY name),
r AS (SELECT DISTINCT from_station, to_city, distance_km FROM routes)
SELECT n.payload_id, n.pos, s.station_id, coalesce(r.distance_km, 50.0)::DOUBLE AS distance_km, n.time_of_day, n.day_of_week,
       (n.time_of_day BETWEEN 7 AND 9 OR n.time_of_day BETWEEN 16 AND 18)::INT AS is_peak_hour,
       n.is_cologne_bottleneck, n.delay_minutes, 'real' AS source, n.polled_at AS api_timestamp
FROM n JOIN s ON s.name = n.station
LEFT JOIN r ON r.from_station = n.station AND r.to_city = lower(n.direction)
"""
)

STATION_COVERAGE_SQL = (
    "WITH k AS ("
    + DEPARTURE_FAILOVER_SQL
    + """), polls AS (SELECT station, count(DISTINCT poll_id) AS polls FROM departure_payloads GROUP BY station),
served AS (SELECT station, count(DISTINCT poll_id) AS served FROM k GROUP BY station),
failed AS (SELECT station, count(DISTINCT payload_id) AS failed FROM departure_payloads WHERE status <> 200 GROUP BY station)
SELECT p.station, p.polls::BIGINT AS polls, coalesce(s.served, 0)::BIGINT AS served,
       coalesce(s.served, 0) / p.polls AS coverage, coalesce(f.failed, 0)::BIGINT AS failed_requests
FROM polls p LEFT JOIN served s ON s.station = p.station LEFT JOIN failed f ON f.station = p.station
"""
)

PROVIDER_LANDING_LATENCY_SQL = """
WITH p AS (
  SELECT payload_id, any_value(provider) AS provider, hour(any_value(polled_at))::INT AS polled_hour,
         (epoch_us(any_value(landed_at)) - epoch_us(any_value(polled_at))) / 1e6 AS latency
  FROM departure_payloads GROUP BY payload_id
)
SELECT provider, polled_hour, count(*)::BIGINT AS payloads, quantile_disc(latency, 0.5) AS p50, quantile_disc(latency, 0.9) AS p90,
       quantile_disc(latency, 0.99) AS p99, max(latency) AS max_latency, count(*) FILTER (latency > 600) / count(*) AS late_share
FROM p GROUP BY ALL
"""

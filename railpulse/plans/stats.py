"""Delay statistics jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railpulse.operators import punctuality
from railpulse.operators import stats as ops
from railpulse.session import scratch_path
from railpulse.sources.tables import read_table


def analyze_delay_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Overall delay statistics and peak, bottleneck and combined impact of the training observations."""
    return ops.analyze_delay_statistics(read_table(spark, base_dir, "observations"))


def describe_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summary statistics per numeric training column."""
    return ops.describe_observations(read_table(spark, base_dir, "observations"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training rows and share per source."""
    return ops.source_mix(read_table(spark, base_dir, "observations"))


def impact_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean delay for every peak and bottleneck flag combination, with subtotals."""
    return ops.impact_cube(read_table(spark, base_dir, "real_delays"))


def punctuality_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline punctuality figures of the stored delays."""
    return ops.punctuality_kpis(read_table(spark, base_dir, "real_delays"))


def station_punctuality_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly punctuality per station, with the trend that shows which stations get worse."""
    return ops.station_punctuality_trend(read_table(spark, base_dir, "real_delays"), read_table(spark, base_dir, "stations"))


def synthetic_delay_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the synthetic delays that models learn from are from stored real ones."""
    return ops.synthetic_delay_gap(read_table(spark, base_dir, "observations"), read_table(spark, base_dir, "real_delays"))


def delay_disruptions(spark: SparkSession, base_dir: str, gap: str = "30 minutes") -> DataFrame:
    """Spells of heavily delayed departures per station."""
    return punctuality.delay_disruptions(read_table(spark, base_dir, "real_delays"), gap)


def delay_tail_fit(spark: SparkSession, base_dir: str, start: float = 10.0) -> DataFrame:
    """Whether heavy delays fall off exponentially or as a power law."""
    return punctuality.delay_tail_fit(read_table(spark, base_dir, "real_delays"), start)


def publish_daily_punctuality(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily punctuality per station with all its revisions, published below ``out_dir`` or a fresh folder."""
    return punctuality.publish_punctuality(spark, read_table(spark, base_dir, "real_delays"), out_dir or scratch_path(spark, "punctuality"))


def delay_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean delay per station in 15-minute windows."""
    return ops.delay_history(read_table(spark, base_dir, "real_delays"))


def station_delay_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-station delay profile with names."""
    return ops.station_delay_profile(read_table(spark, base_dir, "real_delays"), read_table(spark, base_dir, "stations"))


def hourly_delay_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean stored delay by weekday and hour."""
    return ops.hourly_delay_profile(read_table(spark, base_dir, "real_delays"))


def top_delays_per_station(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The largest stored delays of each station."""
    from pyspark.sql import functions as F

    from railpulse.operators.ranking import top_k_per_group

    d = read_table(spark, base_dir, "real_delays").filter(F.col("delay_minutes").isNotNull()).select(
        "station_id", "id", F.col("delay_minutes").cast("double").alias("delay_minutes"), "api_timestamp"
    )
    top = top_k_per_group(d, ["station_id"], [F.col("delay_minutes").desc(), F.col("id").asc()], k, salt_col="id")
    return top.select("station_id", "rank", "id", "delay_minutes", "api_timestamp")


def approx_delay_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch-based delay percentiles per station."""
    return ops.approx_delay_quantiles(read_table(spark, base_dir, "real_delays"))


# Reference SQL (DuckDB) over the tables registered as views under their names.

ANALYZE_DELAY_STATISTICS_SQL = """
WITH o AS (
  SELECT CASE WHEN delay_minutes::VARCHAR ILIKE '%nan%' THEN NULL ELSE delay_minutes END AS d,
         is_peak_hour AS peak, is_cologne_bottleneck AS neck
  FROM observations
), a AS (
  SELECT count(*)::BIGINT AS rows, avg(d) AS mean_delay, median(d) AS median_delay,
         max(d) AS max_delay, min(d) AS min_delay,
         avg(d) FILTER (WHERE peak = 1) AS peak_mean, avg(d) FILTER (WHERE peak = 0) AS offpeak_mean,
         avg(d) FILTER (WHERE neck = 1) AS bottleneck_mean, avg(d) FILTER (WHERE neck = 0) AS clear_mean,
         avg(d) FILTER (WHERE peak = 1 AND neck = 1) AS both_mean,
         avg(d) FILTER (WHERE peak = 0 AND neck = 0) AS neither_mean
  FROM o
)
SELECT rows, mean_delay, median_delay, max_delay, min_delay, peak_mean, offpeak_mean,
       CASE WHEN offpeak_mean = 0 THEN NULL ELSE peak_mean / offpeak_mean END AS peak_ratio,
       bottleneck_mean, clear_mean,
       CASE WHEN clear_mean = 0 THEN NULL ELSE bottleneck_mean / clear_mean END AS bottleneck_ratio,
       both_mean, neither_mean,
       CASE WHEN neither_mean = 0 THEN NULL ELSE both_mean / neither_mean END AS combined_ratio
FROM a
"""

DESCRIBE_OBSERVATIONS_SQL = """
WITH v AS (
  SELECT 'distance_km' AS column_name, CASE WHEN distance_km::VARCHAR ILIKE '%nan%' THEN NULL ELSE distance_km END AS value FROM observations
  UNION ALL SELECT 'time_of_day', time_of_day::DOUBLE FROM observations
  UNION ALL SELECT 'day_of_week', day_of_week::DOUBLE FROM observations
  UNION ALL SELECT 'is_peak_hour', is_peak_hour::DOUBLE FROM observations
  UNION ALL SELECT 'is_cologne_bottleneck', is_cologne_bottleneck::DOUBLE FROM observations
  UNION ALL SELECT 'delay_minutes', CASE WHEN delay_minutes::VARCHAR ILIKE '%nan%' THEN NULL ELSE delay_minutes END FROM observations
)
SELECT column_name, (SELECT count(*) FROM observations)::BIGINT AS total_rows, count(value)::BIGINT AS count,
       avg(value) AS mean, CASE WHEN count(value) >= 2 THEN stddev_samp(value) END AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
       max(value) AS max
FROM v GROUP BY column_name
"""

SOURCE_MIX_SQL = """
SELECT source, count(*)::BIGINT AS rows, count(*) / (SELECT count(*) FROM observations) AS share
FROM observations GROUP BY source
"""

IMPACT_CUBE_SQL = """
SELECT is_peak_hour, is_cologne_bottleneck, all_peak, all_bottleneck, rows, mean_delay, max_delay FROM (
  SELECT is_peak_hour, is_cologne_bottleneck,
         grouping(is_peak_hour) = 1 AS all_peak, grouping(is_cologne_bottleneck) = 1 AS all_bottleneck,
         count(*)::BIGINT AS rows, avg(delay_minutes::DOUBLE) AS mean_delay, max(delay_minutes::DOUBLE) AS max_delay
  FROM real_delays WHERE delay_minutes IS NOT NULL
  GROUP BY CUBE (is_peak_hour, is_cologne_bottleneck)
) WHERE (all_peak OR is_peak_hour IS NOT NULL) AND (all_bottleneck OR is_cologne_bottleneck IS NOT NULL)
"""

PUNCTUALITY_KPIS_SQL = """
WITH h AS (
  SELECT time_of_day, avg(delay_minutes::DOUBLE) AS m FROM real_delays
  WHERE delay_minutes IS NOT NULL AND time_of_day BETWEEN 0 AND 23 GROUP BY time_of_day
), w AS (
  SELECT coalesce(list(time_of_day ORDER BY m DESC, time_of_day)[1:3], []::INT[]) AS worst_hours FROM h
)
SELECT count(*)::BIGINT AS trains,
       100.0 * count(*) FILTER (WHERE delay_minutes <= 5) / nullif(count(delay_minutes), 0) AS on_time_pct,
       avg(delay_minutes::DOUBLE) AS mean_delay,
       CASE WHEN sum(delay_minutes::DOUBLE) = 0 THEN NULL
            ELSE coalesce(sum(delay_minutes::DOUBLE) FILTER (WHERE is_cologne_bottleneck), 0) / sum(delay_minutes::DOUBLE) END AS bottleneck_share,
       (SELECT worst_hours FROM w) AS worst_hours
FROM real_delays
"""

DELAY_HISTORY_SQL = """
SELECT station_id, time_bucket(INTERVAL 15 MINUTE, api_timestamp) AS window_start,
       time_bucket(INTERVAL 15 MINUTE, api_timestamp) + INTERVAL 15 MINUTE AS window_end,
       count(*)::BIGINT AS rows, avg(delay_minutes::DOUBLE) AS mean_delay, max(delay_minutes::DOUBLE) AS max_delay
FROM real_delays WHERE api_timestamp IS NOT NULL AND delay_minutes IS NOT NULL
GROUP BY ALL
"""

STATION_DELAY_PROFILE_SQL = """
WITH s AS (SELECT id, min(name) AS name FROM stations GROUP BY id)
SELECT d.station_id, s.name, count(*)::BIGINT AS rows, avg(delay_minutes::DOUBLE) AS mean_delay,
       median(delay_minutes::DOUBLE) AS median_delay, max(delay_minutes::DOUBLE) AS max_delay,
       avg(delay_minutes::DOUBLE) FILTER (WHERE is_peak_hour) AS peak_mean,
       avg(delay_minutes::DOUBLE) FILTER (WHERE NOT is_peak_hour) AS offpeak_mean
FROM real_delays d LEFT JOIN s ON d.station_id = s.id
GROUP BY d.station_id, s.name
"""

HOURLY_DELAY_PROFILE_SQL = """
SELECT day_of_week, time_of_day, count(*)::BIGINT AS rows, avg(delay_minutes::DOUBLE) AS mean_delay,
       count(*) FILTER (WHERE delay_minutes > 5) / count(*) AS share_over_5
FROM real_delays
WHERE delay_minutes IS NOT NULL AND time_of_day BETWEEN 0 AND 23 AND day_of_week BETWEEN 0 AND 6
GROUP BY day_of_week, time_of_day
"""

TOP_DELAYS_PER_STATION_SQL = """
SELECT station_id, rank, id, delay_minutes, api_timestamp FROM (
  SELECT station_id, row_number() OVER (PARTITION BY station_id ORDER BY delay_minutes DESC, id)::INT AS rank,
         id, delay_minutes::DOUBLE AS delay_minutes, api_timestamp
  FROM real_delays WHERE delay_minutes IS NOT NULL
) WHERE rank <= 5
"""

STATION_PUNCTUALITY_TREND_SQL = """
WITH w AS (
  SELECT station_id, date_trunc('week', api_timestamp)::DATE AS week_start, count(*)::BIGINT AS rows,
         100.0 * count(*) FILTER (delay_minutes <= 5) / count(*) AS on_time_pct, avg(delay_minutes::DOUBLE) AS mean_delay
  FROM real_delays WHERE station_id IS NOT NULL AND api_timestamp IS NOT NULL AND delay_minutes IS NOT NULL GROUP BY ALL
), t AS (
  SELECT station_id, count(*) AS weeks, regr_slope(on_time_pct, date_diff('day', DATE '2026-01-05', week_start) / 7) AS slope FROM w GROUP BY station_id
)
SELECT station_id, week_start, name, rows, on_time_pct, mean_delay,
       CASE WHEN weeks > 1 THEN CASE WHEN abs(slope) < 1e-9 THEN 0 ELSE slope END END AS on_time_slope
FROM w JOIN t USING (station_id) LEFT JOIN stations s ON s.id = station_id
"""

SYNTHETIC_DELAY_GAP_SQL = """
WITH b AS (
  SELECT is_peak_hour, is_cologne_bottleneck, delay_minutes AS d, 1 AS syn FROM observations WHERE source = 'synthetic'
  UNION ALL
  SELECT is_peak_hour::INT, is_cologne_bottleneck::INT, delay_minutes::DOUBLE, 0 FROM real_delays WHERE source IS NULL OR source = 'real'
), u AS (
  SELECT * FROM b WHERE d IS NOT NULL AND NOT isnan(d) AND d::VARCHAR != 'nan' AND is_peak_hour IN (0, 1) AND is_cologne_bottleneck IN (0, 1)
), c AS (
  SELECT *, sum(syn) OVER (w ORDER BY d) AS s, sum(1 - syn) OVER (w ORDER BY d) AS r, sum(syn) OVER w AS ns, sum(1 - syn) OVER w AS nr
  FROM u WINDOW w AS (PARTITION BY is_peak_hour, is_cologne_bottleneck)
)
SELECT is_peak_hour, is_cologne_bottleneck, max(ns)::BIGINT AS synthetic_rows, max(nr)::BIGINT AS real_rows,
       avg(d) FILTER (syn = 1) AS synthetic_mean, avg(d) FILTER (syn = 0) AS real_mean,
       CASE WHEN max(ns) > 0 AND max(nr) > 0 THEN max(abs(s / ns - r / nr)) END AS gap
FROM c GROUP BY ALL
"""

DELAY_DISRUPTIONS_SQL = """
WITH d AS (
  SELECT DISTINCT ON (station_id, distance_km, time_of_day, day_of_week, is_peak_hour, is_cologne_bottleneck, delay_minutes, source, api_timestamp)
         station_id, api_timestamp AS t, delay_minutes::DOUBLE AS delay
  FROM real_delays
  WHERE coalesce(source, 'real') = 'real' AND station_id IS NOT NULL AND api_timestamp IS NOT NULL AND delay_minutes IS NOT NULL
), h AS (
  SELECT *, CASE WHEN t <= lag(t) OVER w + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS begins FROM d WHERE delay > 10 WINDOW w AS (PARTITION BY station_id ORDER BY t)
), r AS (SELECT *, sum(begins) OVER (PARTITION BY station_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS run FROM h),
s AS (SELECT station_id, min(t) AS started_at, max(t) AS ended_at, count(*) AS heavy, max(delay) AS max_delay, sum(delay) AS lost_minutes
      FROM r GROUP BY station_id, run HAVING count(*) > 1)
SELECT s.station_id, started_at, ended_at, heavy,
       (SELECT count(*) FROM d WHERE d.station_id = s.station_id AND d.t BETWEEN s.started_at AND s.ended_at) AS departures, max_delay, lost_minutes
FROM s
"""

DELAY_TAIL_FIT_SQL = """
WITH h AS (SELECT station_id, delay_minutes::DOUBLE AS x FROM real_delays WHERE coalesce(source, 'real') = 'real' AND delay_minutes > 10),
b AS (SELECT station_id, x FROM h WHERE station_id IS NOT NULL UNION ALL SELECT NULL, x FROM h),
f AS (SELECT station_id, count(*) AS rows, avg(x - 10) AS mean_excess, 1 + count(*) / sum(ln(x / 10)) AS exponent FROM b GROUP BY station_id),
r AS (SELECT b.station_id, avg(ln((exponent - 1) / 10 * pow(x / 10, -exponent)) - ln(exp(-(x - 10) / mean_excess) / mean_excess)) AS log_ratio
      FROM b JOIN f ON b.station_id IS NOT DISTINCT FROM f.station_id GROUP BY b.station_id)
SELECT f.station_id, rows, mean_excess, exponent, log_ratio, CASE WHEN log_ratio > 0 THEN 'power_law' ELSE 'exponential' END AS tail
FROM f JOIN r ON f.station_id IS NOT DISTINCT FROM r.station_id
"""

PUBLISH_DAILY_PUNCTUALITY_SQL = """
WITH d AS (
  SELECT station_id, api_timestamp::DATE AS service_day, min(created_at)::DATE AS published_on, any_value(delay_minutes)::DOUBLE AS delay
  FROM real_delays
  WHERE coalesce(source, 'real') = 'real' AND station_id IS NOT NULL AND api_timestamp IS NOT NULL AND delay_minutes IS NOT NULL
  GROUP BY station_id, distance_km, time_of_day, day_of_week, is_peak_hour, is_cologne_bottleneck, delay_minutes, source, api_timestamp
), p AS (SELECT station_id, service_day, published_on, count(*) AS added FROM d GROUP BY ALL),
a AS (SELECT p.station_id, p.service_day, p.published_on, p.added, count(*) AS departures, 100 * avg((delay <= 5)::INT) AS on_time_pct, avg(delay) AS mean_delay
      FROM p JOIN d ON p.station_id = d.station_id AND p.service_day = d.service_day AND d.published_on <= p.published_on GROUP BY ALL)
SELECT station_id, service_day, published_on, row_number() OVER w::INT AS revision, added, departures, on_time_pct, mean_delay,
       published_on = max(published_on) OVER (PARTITION BY station_id, service_day) AS is_latest
FROM a WINDOW w AS (PARTITION BY station_id, service_day ORDER BY published_on)
"""

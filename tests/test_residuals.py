"""Forecast residuals on the tables, against SQL that pairs every request with its departures."""

import pytest
from pyspark.sql import functions as F

from railpulse.operators.journeys import forecast_residuals
from tests.compare import assert_same, duckdb_views

PAIRED_SQL = """
WITH q AS (
  SELECT *, (day_of_week - (isodow(requested_at) - 1) + 7) % 7 AS ahead,
         (SELECT min(id) FROM stations s WHERE s.name = f.station) AS station_id
  FROM forecast_requests f
), t AS (
  SELECT *, CASE WHEN day_of_week BETWEEN 0 AND 6 AND time_of_day BETWEEN 0 AND 23 THEN
         requested_at::DATE + (CASE WHEN ahead = 0 AND time_of_day < hour(requested_at) THEN 7 ELSE ahead END)::INT END AS target_date
  FROM q
)
SELECT request_id, any_value(target_date) AS target_date, 2.0::DOUBLE AS forecast, count(r.id) AS departures, avg(delay_minutes::DOUBLE) AS actual_delay,
       avg(delay_minutes::DOUBLE) - 2 AS residual, avg(delay_minutes::DOUBLE) BETWEEN 1 AND 4 AS covered
FROM t LEFT JOIN real_delays r ON r.station_id = t.station_id AND r.time_of_day = t.time_of_day AND r.api_timestamp::DATE = t.target_date
  AND r.created_at > t.requested_at AND (r.source IS NULL OR r.source = 'real') AND r.delay_minutes IS NOT NULL
GROUP BY request_id
"""


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_residuals_match_pairing(spark, tables, request):
    folder = request.getfixturevalue(tables)
    requests, delays, stations = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("forecast_requests", "real_delays", "stations"))
    flat = requests.select("request_id", F.lit(2.0).alias("forecast"), F.lit(1.0).alias("lower"), F.lit(4.0).alias("upper"))
    found = forecast_residuals(requests, flat, delays, stations).drop("lower", "upper")
    assert found.where("departures > 0").count() > 0
    assert_same(found, duckdb_views(folder), PAIRED_SQL)

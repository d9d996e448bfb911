"""Trains, route distances and published punctuality, on rows made up for the tests."""

import datetime as dt
import math

import pytest

from railpulse.operators.feeds import departure_failover
from railpulse.operators.punctuality import publish_punctuality
from railpulse.operators.trains import estimate_route_distances, final_train_delays
from railpulse.sources.versions import published_versions

T0 = dt.datetime(2026, 3, 10, 8, 0, 0)
M = dt.timedelta(minutes=1)


def test_route_distances(spark):
    stations = spark.createDataFrame([(2, "A Hbf", 51.0, 7.0), (1, "a hbf", 50.0, 7.0), (3, "B", 0.0, 0.0), (4, "C", 52.0, 7.0)], "id bigint, name string, latitude double, longitude double")
    zones = spark.createDataFrame([("B", 51.0, 8.0, 10)], "zone string, lat double, lon double, population bigint")
    routes = spark.createDataFrame([("A Hbf", "c", 300.0), ("A Hbf", "nowhere", 9.0)], "from_station string, to_city string, distance_km double")
    seen = [("A Hbf", "C"), ("A Hbf", "c"), ("A Hbf", "B"), ("A Hbf", "b hbf"), ("C", "Nowhere"), ("A Hbf", "nowhere"), ("A Hbf", None)]
    found = {(r.station, r.destination): r for r in estimate_route_distances(spark.createDataFrame(seen, "station string, direction string"), stations, zones, routes).collect()}
    degree = 2 * math.pi * 6371 / 360
    assert {k: (r.departures, r.basis) for k, r in found.items()} == {
        ("A Hbf", "c"): (2, "route"), ("A Hbf", "b"): (1, "estimated"), ("A Hbf", "b hbf"): (1, "estimated"), ("C", "nowhere"): (1, "default"), ("A Hbf", "nowhere"): (1, "route")
    }
    assert found["A Hbf", "c"].straight_km == pytest.approx(2 * degree)
    assert found["A Hbf", "b"].distance_km == pytest.approx(found["A Hbf", "b"].straight_km * 300 / (2 * degree))
    assert found["C", "nowhere"].distance_km == 50 and found["A Hbf", "nowhere"].distance_km == 9


def test_punctuality_is_published_date_by_date(spark, sf001, tmp_path):
    delays = spark.read.parquet(f"{sf001}/real_delays.parquet").cache()
    days = sorted(r[0] for r in delays.selectExpr("to_date(created_at)").distinct().collect())
    in_order = lambda rows: sorted((tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in rows.collect()))
    whole = in_order(publish_punctuality(spark, delays, str(tmp_path / "whole")))
    root = str(tmp_path / "parts")
    for until in (days[len(days) // 3], days[len(days) // 2], days[-1], days[-1]):
        found = publish_punctuality(spark, delays.where(f"to_date(created_at) <= '{until}'"), root)
    assert in_order(found.select("station_id", "service_day", "published_on", "revision", "added", "departures", "on_time_pct", "mean_delay", "is_latest")) == whole
    assert published_versions(spark, root) == [1, 2, 3] and sum(r[-1] for r in whole) < len(whole)

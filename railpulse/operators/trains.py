"""Trains and routes as the departure feed shows them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.config import DEFAULT_DISTANCE_KM
from railpulse.functions import departure_delay_minutes, haversine_km
from railpulse.operators.common import broadcast_checked
from railpulse.operators.zones import located_stations


def final_train_delays(departures: DataFrame) -> DataFrame:
    """One row per train with its first, last and largest stated delay; every poll that shows a train repeats it.

    ``departures`` are those that count after the failover between providers, with their ``trip_id``.
    """
    order = F.when(F.col("delay").isNotNull() | F.col("delay_in_minutes").isNotNull(), F.struct("polled_at", "payload_id", "pos"))
    trains = departures.filter("trip_id != ''").select("station", "trip_id", "poll_id", "polled_at", order.alias("stated"), departure_delay_minutes("delay", "delay_in_minutes").cast("double").alias("minutes"))
    return trains.groupBy("station", "trip_id").agg(
        F.count_distinct("poll_id").alias("polls"),
        F.min_by("minutes", "stated").alias("first_delay"),
        F.max_by("minutes", "stated").alias("final_delay"),
        F.max(F.when(F.col("stated").isNotNull(), F.col("minutes"))).alias("max_delay"),
        F.max("polled_at").alias("last_seen"),
    )


def _places(stations: DataFrame, zones: DataFrame) -> DataFrame:
    """Coordinates by lower-case name: a station's own, else the centre of the zone that it is named after."""
    named = located_stations(stations).join(stations.select(F.col("id").alias("station_id"), F.lower("name").alias("place")), "station_id")
    own = named.select("place", F.struct(F.lit(0).alias("rank"), F.col("station_id").alias("id"), "latitude", "longitude").alias("at"))
    names = F.explode(F.array(F.lower("zone"), F.concat(F.lower("zone"), F.lit(" hbf"))))
    centres = zones.select(names.alias("place"), F.struct(F.lit(1).alias("rank"), F.lit(0).cast("bigint").alias("id"), F.col("lat").alias("latitude"), F.col("lon").alias("longitude")).alias("at"))
    return own.union(centres).filter("place is not null").groupBy("place").agg(F.min("at").alias("at"))


def estimate_route_distances(departures: DataFrame, stations: DataFrame, zones: DataFrame, routes: DataFrame, default_km: float = DEFAULT_DISTANCE_KM) -> DataFrame:
    """A distance for every route seen in the departures: the known one, else the great circle with the usual detour.

    The detour is that of the known routes whose ends are both located. ``basis`` says where a distance comes from.
    """
    places = broadcast_checked(_places(stations, zones))
    start, end = (places.select(F.col("place").alias(f"_{side}"), F.col("at").alias(side)) for side in ("start", "end"))

    def located(rows: DataFrame, station: str, destination: str) -> DataFrame:
        rows = rows.join(start, F.lower(station) == F.col("_start"), "left").join(end, F.lower(destination) == F.col("_end"), "left")
        straight = haversine_km("start.latitude", "start.longitude", "end.latitude", "end.longitude")
        return rows.withColumn("straight_km", straight).drop("start", "end", "_start", "_end")

    known = routes.dropDuplicates(["from_station", "to_city"])
    sums = located(known, "from_station", "to_city").filter("straight_km is not null").agg(F.sum("distance_km").alias("km"), F.sum("straight_km").alias("straight")).first()
    detour = sums["km"] / sums["straight"] if sums["straight"] else 1.0

    seen = departures.filter("direction is not null").groupBy("station", F.lower("direction").alias("destination")).agg(F.count("*").alias("departures"))
    listed = known.select(F.col("from_station").alias("station"), F.col("to_city").alias("destination"), F.col("distance_km").alias("route_km"))
    found = located(seen, "station", "destination").join(broadcast_checked(listed), ["station", "destination"], "left")
    estimated = F.lit(float(detour)) * F.col("straight_km")
    return found.select(
        "station", "destination", "departures", "straight_km",
        F.coalesce("route_km", estimated, F.lit(float(default_km))).alias("distance_km"),
        F.when(F.col("route_km").isNotNull(), "route").when(F.col("straight_km").isNotNull(), "estimated").otherwise("default").alias("basis"),
    )

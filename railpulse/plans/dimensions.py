"""The station dimension and the zone tables from CSV backups, for when the database can't be reached."""

from __future__ import annotations

import os
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.operators.stations import default_stations
from railpulse.sources.paths import child_names
from railpulse.sources.tables import matrix_to_long, read_csv_table

STATION_COLUMNS = (
    "id bigint, name string, eva string, ds100 string, latitude decimal(10,8), longitude decimal(11,8), "
    "created_at timestamp_ntz, updated_at timestamp_ntz"
)

RESTORED_STATIONS_SQL = """
SELECT id, nullif(name, '') AS name, nullif(eva, '') AS eva, nullif(ds100, '') AS ds100, latitude, longitude, created_at, updated_at
FROM stations
"""


class Dimensions(NamedTuple):
    """Stations, the influence of each zone on each station, and the interaction of each zone pair."""

    stations: DataFrame
    zone_influence: DataFrame
    zone_interactions: DataFrame


def restore_dimensions(spark: SparkSession, folder: str) -> Dimensions:
    """Load ``stations``, ``zone_features`` and ``zone_matrix`` from CSV files or folders of these names.

    The matrix has the zone names as its first column, which has no name. Without a station
    file every zone gets its placeholder station, which has no id.
    """
    stations, influence, matrix = (os.path.join(folder, f"{name}.csv") for name in ("stations", "zone_features", "zone_matrix"))
    wide = spark.read.csv(matrix, header=True, multiLine=True, escape='"')
    zone = wide.columns[0]
    pairs = matrix_to_long(wide, zone, zone, "zone2", "interaction_strength").select(
        F.col(zone).alias("zone1"), "zone2", F.col("interaction_strength").cast("double").alias("interaction_strength")
    )
    if "stations.csv" in child_names(spark, folder):
        found = read_csv_table(spark, stations, STATION_COLUMNS)
    else:
        placeholders = default_stations(pairs.select(F.col("zone1").alias("zone")).distinct())
        given = {"name", "latitude", "longitude"}
        columns = [column.strip().split(" ") for column in STATION_COLUMNS.split(", ")]
        found = placeholders.select(*((F.col(c) if c in given else F.lit(None)).cast(kind).alias(c) for c, kind in columns))
    return Dimensions(found, spark.read.csv(influence, header=True, multiLine=True, escape='"'), pairs)

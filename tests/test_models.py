"""Ensemble weighting, intervals, ridge closed form and persistence."""

import math

import numpy as np
from pyspark.sql import functions as F
from railpulse.operators.journeys import recommend_action, route_label_distance


def test_actions(spark):
    df = spark.createDataFrame([(5.0,), (5.04,), (5.1,), (10.0,), (10.1,)], "f double")
    assert [r[0] for r in df.select(recommend_action(F.col("f"))).collect()] == ["normal", "normal", "monitor", "monitor", "hold_connections"]


def test_route_labels(spark):
    df = spark.createDataFrame([(1, "Dortmund → Cologne"), (2, "Cologne - Düsseldorf via Dortmund"), (3, "Bochum to Essen"), (4, "cologne to dortmund"), (5, None)], "request_id bigint, route_label string")
    got = {r.request_id: (r.distance_km, r.rule_index) for r in route_label_distance(df).collect()}
    assert got == {1: (70.0, 1), 2: (40.0, 0), 3: (15.0, 2), 4: (50.0, None)}

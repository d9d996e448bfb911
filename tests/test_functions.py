import math

from pyspark.sql import functions as F

from railpulse.functions import bottleneck_flag, departure_delay_minutes, floor_minutes, hour_as_written, peak_flag


def test_delay_minutes_edge_cases(spark):
    rows = [(119, None), (-90, None), (None, 4.0), (0, 4.0), (None, None)]
    df = spark.createDataFrame(rows, "delay bigint, dim double")
    got = [r[0] for r in df.select(departure_delay_minutes("delay", "dim")).collect()]
    assert got == [1.0, 0.0, 4.0, 0.0, 0.0]


def test_floor_minutes_rounds_down(spark):
    df = spark.createDataFrame([(-90,), (119,), (None,)], "s bigint")
    assert [r[0] for r in df.select(floor_minutes("s")).collect()] == [-2, 1, None]


def test_hour_as_written(spark):
    rows = [("2026-03-10T17:05:00+01:00",), (None,), ("",), ("junk",), ("2026-02-02T00:12:02Z",), ("--:--",)]
    df = spark.createDataFrame(rows, "w string")
    assert [r[0] for r in df.select(hour_as_written("w")).collect()] == [17, 0, 0, 12, 0, 12]


def test_peak_flag(spark):
    df = spark.createDataFrame([(h,) for h in (7, 9, 16, 18, 6, 10, 15, 19)], "h int")
    assert [r[0] for r in df.select(peak_flag("h")).collect()] == [1, 1, 1, 1, 0, 0, 0, 0]


def test_bottleneck_flag(spark):
    df = spark.createDataFrame([("KÖLN Messe/Deutz",), ("Koeln",), (None,), ("to Cologne",), ("Köln",)], "d string")
    assert [r[0] for r in df.select(bottleneck_flag("d")).collect()] == [1, 0, 0, 1, 0]


def test_feature_example(spark):
    from railpulse.operators.datasets import engineer_features

    df = spark.createDataFrame([(70.0, 17, 2, 1, 1, 8.3, "test", None)], "distance_km double, time_of_day int, day_of_week int, is_peak_hour int, is_cologne_bottleneck int, delay_minutes double, source string, timestamp timestamp_ntz")
    r = engineer_features(df).first()
    assert (r.cologne_effect, r.peak_effect, r.cologne_peak_interaction, r.cologne_kernel) == (2.0, 1.5, 3.0, 2.0)
    assert math.isclose(r.distance_decay, 0.375311, rel_tol=1e-5)
    assert F is not None

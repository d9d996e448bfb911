"""Exact percentiles through the sketch-bracket path, against NumPy's linear interpolation."""

import numpy as np
from pyspark.sql import functions as F

from railpulse.operators.stats import _bracketed_values, exact_percentiles


def test_bracketed_percentiles_match_numpy(spark):
    # Group 0 is hot (most rows), group 1 has heavy ties, group 2 is tiny, null group kept.
    df = spark.range(0, 60_000).select(
        F.when(F.col("id") < 50_000, 0).when(F.col("id") < 59_000, 1).when(F.col("id") < 59_990, 2).otherwise(None).alias("g"),
        F.when(F.col("id") % 97 == 0, None)
        .when(F.col("id").between(50_000, 58_999), (F.col("id") % 7).cast("double"))
        .otherwise(F.sin(F.col("id")) * 1000)
        .alias("x"),
    )
    qs = [0.0, 0.25, 0.5, 0.9, 0.99, 1.0]
    got = {r["g"]: [r[f"p{i}"] for i in range(len(qs))] for r in exact_percentiles(df, "x", qs, ["g"], accuracy=200).collect()}
    pdf = df.toPandas()
    for g, part in pdf.groupby(pdf["g"].fillna(-1)):
        vals = part["x"].dropna().to_numpy()
        want = np.quantile(vals, qs, method="linear")
        key = None if g == -1 else int(g)
        assert np.allclose(got[key], want, rtol=0, atol=1e-9), (g, got[key], want)
    whole = exact_percentiles(df, "x", [0.5], accuracy=300).first()["p0"]
    assert abs(whole - np.quantile(pdf["x"].dropna().to_numpy(), 0.5)) < 1e-9


def test_the_values_of_a_large_group_stay_spread(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        values = spark.range(40_000).select(F.when(F.col("id") < 39_000, "busy").otherwise("quiet").alias("g"), F.col("id").cast("double").alias("_v"))
        held = _bracketed_values(values, [0.5], ["g"], 1_000).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(r["count"] for r in held) == 40_000 and max(r["count"] for r in held) < 10_000

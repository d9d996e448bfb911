"""Weekly backtests: each week is forecast by an ensemble that knows only the weeks before it."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.ensemble.condensed import CONDENSE_ABOVE
from railpulse.ensemble.evaluation import r2_from_parts
from railpulse.ensemble.members import MEMBER_NAMES
from railpulse.ensemble.training import ROWS_PER_TRAINING_PARTITION, draw_column, fit_delay_ensemble
from railpulse.operators.datasets import KERNEL_FEATURE_COLUMNS, engineer_features

BACKTEST_SCHEMA = (
    "test_week date, model string, train_rows bigint, test_rows bigint, val_r2 double, test_r2 double, test_mae double, weight double"
)


def weekly_rows(observations: DataFrame) -> DataFrame:
    """Features, label and the Monday of the ``week`` of all rows that have a time, a label and every feature."""
    monday = F.date_sub(F.to_date("timestamp"), F.weekday("timestamp"))
    rows = engineer_features(observations.select("*", monday.alias("week"), draw_column()))
    return rows.select("week", *KERNEL_FEATURE_COLUMNS, "label", "draw").dropna()


def backtest_weeks(observations: DataFrame, seed: int = 42, names=MEMBER_NAMES, parallelism: int = 5) -> DataFrame:
    """Test the ensemble on every week from the third on.

    The week before the tested one sets the members' weights, and all earlier ones train them. A few
    weeks are fitted at a time from driver threads; what they share is stored once. ``mean`` always
    forecasts the mean delay of the training weeks, for comparison.
    """
    rows = weekly_rows(observations)
    spark = rows.sparkSession
    counts = {r["week"]: r for r in rows.groupBy("week").agg(F.count("*").alias("n"), F.sum("label").alias("total")).collect()}
    weeks = sorted(counts)

    def tested(i: int) -> list[tuple]:
        week, n = weeks[i], sum(counts[w]["n"] for w in weeks[: i - 1])
        split = F.when(F.col("week") == week, "test").when(F.col("week") == weeks[i - 1], "validation").otherwise("train")
        known = shared.filter(F.col("week") <= week).withColumn("split", split).drop("week")
        small = n <= CONDENSE_ABOVE
        if small:  # larger ones are read a few times only, straight from the shared rows
            known = known.drop("draw").repartition(max(1, n // ROWS_PER_TRAINING_PARTITION), *KERNEL_FEATURE_COLUMNS, "label").persist(StorageLevel.MEMORY_AND_DISK)
        found = fit_delay_ensemble(known, seed, names)
        mean = sum(counts[w]["total"] for w in weeks[: i - 1]) / n
        error = F.col("label") - F.lit(mean)
        parts = known.filter("split = 'test'").agg(F.sum(error * error).alias("sse"), (F.var_pop("label") * F.count("*")).alias("sst"), F.avg(F.abs(error)).alias("mae")).first()
        if small:
            known.unpersist()
        figures = [(r["model"], r["val_r2"], r["test_r2"], r["test_mae"], r["weight"]) for r in found.comparison.collect()]
        figures.append(("mean", None, r2_from_parts(parts["sse"], parts["sst"]), parts["mae"], None))
        return [(week, model, n, counts[week]["n"], val_r2, r2, mae, weight) for model, val_r2, r2, mae, weight in figures]

    shared = rows.persist(StorageLevel.MEMORY_AND_DISK)
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        table = [row for part in pool.map(tested, range(2, len(weeks))) for row in part]
    shared.unpersist()
    return spark.createDataFrame(table, BACKTEST_SCHEMA)

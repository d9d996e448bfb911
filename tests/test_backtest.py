"""Weekly backtests, alerts and input effects of a ridge ensemble against numpy, on rows made up for the tests."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from railpulse.ensemble.backtest import backtest_weeks, weekly_rows
from railpulse.operators.datasets import KERNEL_FEATURE_COLUMNS, engineer_features

SCHEMA = "distance_km double, time_of_day int, day_of_week int, is_peak_hour int, is_cologne_bottleneck int, delay_minutes double, source string, timestamp timestamp_ntz"


@pytest.fixture(scope="module")
def observations(spark):
    rng, rows = random.Random(3), []
    for i in range(600):
        hour, neck, km = rng.randrange(24), rng.random() < 0.3, rng.choice([10.0, 25.0, 50.0])
        when = dt.datetime(2026, 3, 2) + dt.timedelta(days=rng.choice([0, 1, 6, 7, 13, 14, 28, 34]), hours=hour)
        rows.append((km, hour, when.weekday(), int(7 <= hour <= 9), int(neck), 2 + 3 * neck + km / 20 + rng.expovariate(0.4), "real", when))
    rows += [(None, 1, 1, 0, 0, 1.0, "real", dt.datetime(2026, 3, 20)), (5.0, 1, 1, 0, 0, None, "real", dt.datetime(2026, 3, 20)), (5.0, 1, 1, 0, 0, 1.0, "real", None)]
    return spark.createDataFrame(rows, SCHEMA)


def ridge(x, y):
    centre, shift = x.mean(axis=0), y.mean()
    b = np.linalg.solve((x - centre).T @ (x - centre) + np.eye(x.shape[1]), (x - centre).T @ (y - shift))
    return lambda z: shift + (z - centre) @ b


def test_each_week_is_forecast_from_earlier_ones(observations):
    table = weekly_rows(observations).toPandas()
    features, weeks = list(KERNEL_FEATURE_COLUMNS), sorted(table["week"].unique())
    assert len(weeks) == 4 and all(week.weekday() == 0 for week in weeks)
    found = {(r.test_week, r.model): r for r in backtest_weeks(observations, names=("gaussian",)).collect()}
    assert sorted(found) == [(week, model) for week in weeks[2:] for model in ("ensemble", "gaussian", "mean")]
    for i, week in enumerate(weeks[2:], 2):
        train, test = table[table["week"] < weeks[i - 1]], table[table["week"] == week]
        forecasts = {"gaussian": ridge(train[features].to_numpy(float), train["label"].to_numpy())(test[features].to_numpy(float)), "mean": np.full(len(test), train["label"].mean())}
        for model, forecast in forecasts.items():
            error, row = test["label"].to_numpy() - forecast, found[week, model]
            assert (row.train_rows, row.test_rows) == (len(train), len(test))
            assert row.test_mae == pytest.approx(np.abs(error).mean(), abs=1e-6)
            assert row.test_r2 == pytest.approx(1 - (error**2).sum() / ((test["label"] - test["label"].mean()) ** 2).sum(), abs=1e-6)

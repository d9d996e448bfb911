"""Retraining jobs with a stand-in for the slow fits: versions, restarts and new data."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from railpulse.ensemble.training import TrainingResult
from railpulse.plans import forecasting

COMPARISON = "model string, val_r2 double, test_r2 double, test_mae double, weight double"


class StandIn:
    """An ensemble that is only its accuracy."""

    weights = {"xgb": 1.0, "rf": 0.0, "gaussian": 0.0}

    def __init__(self, spark, r2):
        self.spark, self.r2 = spark, r2

    def save(self, path):
        self.spark.createDataFrame([(self.r2,)], "r2 double").write.mode("overwrite").parquet(path)


@pytest.fixture
def fits(spark, monkeypatch):
    """Accuracies by seed, and the seeds that were fitted."""
    accuracy, seen = {}, []

    def fit(prepared, seed=42):
        seen.append(seed)
        if accuracy.get(seed) is None and seed in accuracy:
            raise ValueError("a fit that fails")
        r2 = accuracy.get(seed, 0.1)
        table = spark.createDataFrame([("ensemble", None, r2, 2.0, None)], COMPARISON)
        return TrainingResult(StandIn(spark, r2), {}, {"ensemble": r2}, {"ensemble": 2.0}, table, 1, 1)

    monkeypatch.setattr(forecasting, "fit_delay_ensemble", fit)
    monkeypatch.setattr(forecasting, "_TRAINED", {})
    return accuracy, seen


def test_restarted_series_keeps_the_best_model(spark, sf0001, tmp_path, fits):
    accuracy, seen = fits
    accuracy.update({42: 0.3, 43: None, 44: 0.2, 45: 0.25})
    series = (tmp_path / "series").as_uri()
    forecasting.run_experiment_series(spark, sf0001, runs=2, series_dir=series)
    rows = {r.run: r for r in forecasting.run_experiment_series(spark, sf0001, runs=4, series_dir=series).collect()}
    assert sorted(seen) == [42, 43, 44, 45]
    assert [rows[i].status for i in (1, 2, 3, 4)] == ["ok", "failed", "ok", "ok"]
    assert [i for i in rows if rows[i].is_best] == [1]
    assert spark.read.parquet(f"{series}/best_model").first().r2 == 0.3


def test_refresh_adds_a_version(spark, sf0001, tmp_path, fits):
    store = (tmp_path / "refresh").as_uri()
    for _ in range(2):
        result = forecasting.refresh_delay_ensemble(spark, sf0001, store_dir=store).first()
    assert result.train_rows == spark.read.parquet(f"{store}/training_set").count() > 0
    assert sorted(os.listdir(tmp_path / "refresh" / "models")) == ["v1", "v2"]


def test_changed_observations_are_learnt(spark, sf0001, tmp_path, fits):
    _, seen = fits
    source = os.path.join(sf0001, "observations.parquet")
    folder = tmp_path / "observations.parquet"
    folder.mkdir()
    shutil.copyfile(source, folder / "first.parquet")
    for _ in range(2):
        forecasting.trained(spark, str(tmp_path))
    assert len(seen) == 1
    shutil.copyfile(source, folder / "second.parquet")
    forecasting.trained(spark, str(tmp_path))
    assert len(seen) == 2

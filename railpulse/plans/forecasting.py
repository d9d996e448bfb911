"""Ensemble jobs: training, single-member fits, forecasting, persistence, refresh and run series.

A trained ensemble is remembered per session, input files and seed, so the jobs that score
with it (forecast, fallback scoring, round trip) fit it once until the files change.
"""

from __future__ import annotations

import os
import threading
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.ensemble.backtest import backtest_weeks
from railpulse.ensemble.explain import delay_alerts, input_effects
from railpulse.ensemble.members import member_features
from railpulse.ensemble.model import DelayEnsemble, load_ensemble, load_member
from railpulse.ensemble.training import TrainingResult, fit_delay_ensemble, fit_members, prepare_training_frame, training_rows
from railpulse.operators import datasets as ds
from railpulse.operators import feeds as feed_ops
from railpulse.operators import journeys
from railpulse.operators.store import read_delay_table
from railpulse.plans.experiments import REGIONAL_ROUTE_RULES
from railpulse.session import scratch_path
from railpulse.sources.paths import child_names, file_versions, has_rows
from railpulse.sources.tables import read_table, table_path

_TRAINED: dict = {}
_LOCK = threading.Lock()


def training_set(spark: SparkSession, base_dir: str) -> DataFrame:
    """The distinct training observations of the snapshot table."""
    return ds.merge_observations(read_table(spark, base_dir, "observations"))


def refreshed_training_set(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training observations plus the fused real observations of the feed, distinct."""
    fused = feed_ops.fused_observations(read_table(spark, base_dir, "departure_payloads")).select(
        *[c for c in ds.OBSERVATION_COLUMNS if c != "timestamp"], F.col("poll_time").alias("timestamp")
    )
    both = ds.observation_schema_frame(read_table(spark, base_dir, "observations")).unionByName(ds.observation_schema_frame(fused))
    return ds.merge_observations(both)


def _training_key(spark: SparkSession, base_dir: str, seed: int, refreshed: bool = False) -> tuple:
    """What a trained ensemble depends on: session, input files, seed and whether the feed is included."""
    tables = ["observations", "departure_payloads"] if refreshed else ["observations"]
    files = tuple(file for name in tables for file in file_versions(spark, table_path(base_dir, name)))
    return spark.sparkContext.applicationId, files, seed, refreshed


def trained(spark: SparkSession, base_dir: str, seed: int = 42, refreshed: bool = False) -> TrainingResult:
    """The ensemble of a table folder, fitted anew when the files it learns from have changed."""
    key = _training_key(spark, base_dir, seed, refreshed)
    files = key[1]
    with _LOCK:
        hit = _TRAINED.get(key)
    if hit is not None:
        return hit
    data = refreshed_training_set(spark, base_dir) if refreshed else training_set(spark, base_dir)
    prepared = prepare_training_frame(data, seed)
    result = fit_delay_ensemble(prepared, seed)
    prepared.unpersist()
    with _LOCK:
        for old in [k for k in _TRAINED if k[0] != key[0] or (k[1] != files and {f[0] for f in k[1]} == {f[0] for f in files})]:
            del _TRAINED[old]  # its files have changed, or its session has ended
        _TRAINED[key] = result
    return result


def train_delay_ensemble(spark: SparkSession, base_dir: str, model_dir: str | None = None, seed: int = 42) -> DataFrame:
    """Train, weight and evaluate the ensemble; save members, weights and the comparison table."""
    result = trained(spark, base_dir, seed)
    target = model_dir or scratch_path(spark, "models", "delay_ensemble")
    result.ensemble.save(target)
    result.comparison.coalesce(1).write.mode("overwrite").option("header", True).csv(os.path.join(target, "comparison"))
    return result.comparison


def held_out_rows(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """The test rows of the training set's split, with features and label."""
    return training_rows(training_set(spark, base_dir), seed).filter("split = 'test'").drop("split", "draw")


def evaluate_delay_alerts(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """How well the ensemble and its members tell delayed trains from others."""
    return delay_alerts(trained(spark, base_dir, seed).ensemble, held_out_rows(spark, base_dir, seed))


def explain_delay_ensemble(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """How the forecast changes with each input."""
    return input_effects(trained(spark, base_dir, seed).ensemble, held_out_rows(spark, base_dir, seed))


def backtest_delay_ensemble(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """How well an ensemble trained on the delays stored until a week forecasts that week."""
    return backtest_weeks(read_delay_table(read_table(spark, base_dir, "real_delays")), seed)


def fit_kernel_ridge(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """Coefficients and intercept of the ridge member fitted on the train split.

    The tree members aren't needed, so without a trained ensemble at hand only this one is fitted.
    """
    with _LOCK:
        hit = _TRAINED.get(_training_key(spark, base_dir, seed))
    if hit:
        member = hit.ensemble.members["gaussian"]
    else:
        prepared = prepare_training_frame(training_set(spark, base_dir), seed)
        member = fit_members(prepared.filter("split = 'train'"), ("gaussian",), seed)["gaussian"]
        prepared.unpersist()
    lr = member.stages[-1]
    rows = [(f, float(c)) for f, c in zip(member_features("gaussian"), lr.coefficients.toArray())]
    rows.append(("intercept", float(lr.intercept)))
    return spark.createDataFrame(rows, "feature string, coefficient double")


def _member_accuracy(spark: SparkSession, base_dir: str, name: str, seed: int = 42) -> DataFrame:
    """Test rows, train rows and test R² and MAE of one member of the session's trained ensemble.

    The member is the one fitted on this split's train rows, so no separate fit is needed.
    """
    result = trained(spark, base_dir, seed)
    rows = [(result.train_rows, result.test_rows, result.test_r2.get(name), result.test_mae.get(name))]
    return spark.createDataFrame(rows, "train_rows bigint, test_rows bigint, test_r2 double, test_mae double")


def fit_boosted_trees(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """Test accuracy of the boosted-tree member fitted on the train split."""
    return _member_accuracy(spark, base_dir, "xgb", seed)


def fit_random_forest(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """Test accuracy of the random-forest member fitted on the train split."""
    return _member_accuracy(spark, base_dir, "rf", seed)


def journey_features(spark: SparkSession, base_dir: str, rules=REGIONAL_ROUTE_RULES) -> DataFrame:
    """Forecast requests as model features; a missing distance comes from the route label."""
    req = read_table(spark, base_dir, "forecast_requests")
    km = journeys.route_rule_km(journeys.route_rule_index(F.col("route_label"), rules), rules)
    distance = F.coalesce(F.col("distance_km"), F.when(F.col("route_label").isNotNull(), km), F.lit(50.0))
    base = req.select(
        "request_id",
        "confidence_level",
        distance.cast("double").alias("distance_km"),
        F.col("time_of_day").cast("int").alias("time_of_day"),
        F.col("day_of_week").cast("int").alias("day_of_week"),
        F.col("is_peak_hour").cast("int").alias("is_peak_hour"),
        F.col("is_cologne_bottleneck").cast("int").alias("is_cologne_bottleneck"),
    )
    return ds.engineer_features(base)


def score_journeys(ensemble: DelayEnsemble, features: DataFrame) -> DataFrame:
    """Member predictions, forecast, interval, error band and action per journey."""
    scored = ensemble.transform(features, level_col="confidence_level")
    low, high = journeys.error_band(F.col("forecast"))
    return scored.select(
        "request_id",
        *[F.col(f"pred_{m}") for m in ("xgb", "rf", "gaussian")],
        "forecast",
        "lower",
        "upper",
        low.alias("band_low"),
        high.alias("band_high"),
        journeys.recommend_action(F.col("forecast")).alias("action"),
    )


def forecast_journeys(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """Forecast every requested journey with the trained ensemble."""
    return score_journeys(trained(spark, base_dir, seed).ensemble, journey_features(spark, base_dir))


def forecast_residuals(spark: SparkSession, base_dir: str, seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """Each journey forecast beside the delays later stored for its station and hour.

    The residuals and, in ``accuracy``, their mean and mean size over all requests with
    departures are written to ``out_dir`` or a fresh folder.
    """
    root = out_dir or scratch_path(spark, "residuals")
    requests, delays, stations = (read_table(spark, base_dir, name) for name in ("forecast_requests", "real_delays", "stations"))
    found = journeys.forecast_residuals(requests, forecast_journeys(spark, base_dir, seed), delays, stations)
    found.write.mode("overwrite").parquet(os.path.join(root, "requests"))
    stored = spark.read.parquet(os.path.join(root, "requests"))
    accuracy = stored.agg(F.count("residual").alias("requests"), F.avg("residual").alias("mean_residual"), F.avg(F.abs("residual")).alias("mean_absolute_residual"))
    accuracy.write.mode("overwrite").parquet(os.path.join(root, "accuracy"))
    return stored


def score_with_fallback(spark: SparkSession, base_dir: str, model_dir: str | None = None, seed: int = 42) -> DataFrame:
    """Score with the saved forest alone, or the saved ridge member when the forest cannot be loaded."""
    target = model_dir or scratch_path(spark, "models", "delay_ensemble")
    if model_dir is None or not child_names(spark, os.path.join(target, "weights")):
        trained(spark, base_dir, seed).ensemble.save(target)
    try:
        name, model = "rf", load_member(target, "rf")
    except Exception:
        name, model = "gaussian", load_member(target, "gaussian")
    scored = model.transform(journey_features(spark, base_dir))
    return scored.select("request_id", F.lit(name).alias("model"), F.col(f"pred_{name}").alias("forecast"))


def ensemble_round_trip(spark: SparkSession, base_dir: str, model_dir: str | None = None, seed: int = 42) -> DataFrame:
    """Forecasts of the in-memory ensemble and of the same ensemble loaded back in a fresh session."""
    ens = trained(spark, base_dir, seed).ensemble
    target = model_dir or scratch_path(spark, "models", "delay_ensemble")
    ens.save(target)
    loaded = load_ensemble(spark.newSession(), target)
    feats = journey_features(spark, base_dir).persist(StorageLevel.MEMORY_AND_DISK)
    before = ens.transform(feats).select("request_id", F.col("forecast").alias("before"))
    after = loaded.transform(feats).select("request_id", F.col("forecast").alias("after"))
    return before.join(after, "request_id").withColumn("members_loaded", F.lit(len(loaded.members)).cast("int"))


def refresh_delay_ensemble(spark: SparkSession, base_dir: str, store_dir: str | None = None, seed: int = 42) -> DataFrame:
    """Retrain from scratch on the training set merged with the fused real observations.

    The merged table is written whole (never only the fresh rows) and the new model version
    is saved beside earlier ones.
    """
    root = store_dir or scratch_path(spark, "refresh")
    merged_path = os.path.join(root, "training_set")
    refreshed_training_set(spark, base_dir).write.mode("overwrite").parquet(merged_path)
    merged = spark.read.parquet(merged_path)
    prepared = prepare_training_frame(merged, seed)
    result = fit_delay_ensemble(prepared, seed)
    prepared.unpersist()
    versions = os.path.join(root, "models")
    latest = max((int(name[1:]) for name in child_names(spark, versions) if name[1:].isdigit()), default=0)
    result.ensemble.save(os.path.join(versions, f"v{latest + 1}"))
    n = merged.count()
    return result.comparison.withColumn("train_rows", F.lit(n).cast("bigint"))


SERIES_COLUMNS = (
    "run int, status string, xgb_r2 double, rf_r2 double, gaussian_r2 double, ensemble_r2 double, ensemble_mae double, "
    "xgb_weight double, rf_weight double, gaussian_weight double, real_samples bigint"
)


def run_experiment_series(
    spark: SparkSession, base_dir: str, runs: int = 20, series_dir: str | None = None, parallelism: int = 5
) -> DataFrame:
    """Repeat ensemble training with split seeds 42, 43, ...; one metrics row per run.

    Each finished run appends its row to the metrics table; a restarted series skips the runs
    already recorded. A failing run is recorded as ``failed`` and the series continues. The
    best run's models are kept. Runs share one persisted training set and are fitted a few at
    a time from driver threads, as MLlib's tuning does.
    """
    root = series_dir or scratch_path(spark, "series")
    metrics_path = os.path.join(root, "metrics")
    data = training_set(spark, base_dir).persist(StorageLevel.MEMORY_AND_DISK)
    real_samples = data.filter(F.coalesce(F.col("source"), F.lit("")) != "synthetic").count()
    recorded = spark.read.parquet(metrics_path).select("run", "ensemble_r2").collect() if has_rows(spark, metrics_path) else []
    done = {r["run"] for r in recorded}
    best_so_far = max((r for r in recorded if r["ensemble_r2"] is not None), key=lambda r: (r["ensemble_r2"], -r["run"]), default=None)
    best = {"r2": best_so_far and best_so_far["ensemble_r2"], "run": best_so_far and best_so_far["run"]}
    lock = threading.Lock()

    def one(i: int):
        try:
            prepared = prepare_training_frame(data, 42 + i - 1)
            res = fit_delay_ensemble(prepared, 42 + i - 1)
            prepared.unpersist()
            row = (
                i,
                "ok",
                res.test_r2.get("xgb"),
                res.test_r2.get("rf"),
                res.test_r2.get("gaussian"),
                res.test_r2.get("ensemble"),
                res.test_mae.get("ensemble"),
                res.ensemble.weights.get("xgb"),
                res.ensemble.weights.get("rf"),
                res.ensemble.weights.get("gaussian"),
                real_samples,
            )
            with lock:
                r2 = res.test_r2.get("ensemble")
                if r2 is not None and (best["r2"] is None or r2 > best["r2"] or (r2 == best["r2"] and i < best["run"])):
                    best.update(r2=r2, run=i)
                    res.ensemble.save(os.path.join(root, "best_model"))
        except Exception:
            row = (i, "failed", None, None, None, None, None, None, None, None, real_samples)
        with lock:
            spark.createDataFrame([row], SERIES_COLUMNS).write.mode("append").parquet(metrics_path)
        return row

    todo = [i for i in range(1, runs + 1) if i not in done]
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        list(pool.map(one, todo))
    from pyspark.sql import Window

    table = spark.read.parquet(metrics_path).filter(F.col("run") <= runs).dropDuplicates(["run"])
    ok = F.col("status") == "ok"
    rank = F.row_number().over(Window.orderBy(F.when(ok, F.col("ensemble_r2")).desc_nulls_last(), F.col("run")))
    # The series has one row per run, so ranking it in one window is bounded by the run count.
    marked = table.withColumn("_r", rank).withColumn("is_best", ok & (F.col("_r") == 1) & F.col("ensemble_r2").isNotNull())
    return marked.drop("_r")

"""Fitting and evaluating the ensemble on a seeded split."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railpulse.ensemble.condensed import CONDENSE_ABOVE, condense
from railpulse.ensemble.evaluation import metrics_by_model, weights_from_r2
from railpulse.ensemble.members import MEMBER_NAMES, member_pipeline, ridge_reg_param
from railpulse.ensemble.model import DelayEnsemble
from railpulse.operators.datasets import KERNEL_FEATURE_COLUMNS, OBSERVATION_COLUMNS, engineer_features, split_dataset


@dataclass
class TrainingResult:
    ensemble: DelayEnsemble
    val_r2: dict
    test_r2: dict
    test_mae: dict
    comparison: DataFrame
    train_rows: int
    test_rows: int


def prepare_training_frame(training: DataFrame, seed: int = 42) -> DataFrame:
    """Features, label and split of the training set; rows with a null feature or label dropped.

    The result is persisted once; every fit and evaluation reads it.
    """
    rows = training_rows(training, seed).persist(StorageLevel.MEMORY_AND_DISK)
    n = rows.count()
    if n > CONDENSE_ABOVE:
        return rows
    # Tree learners run several small jobs per round: tiny partitions pay scheduling overhead
    # every round, while too few leave cores idle once split finding dominates. Measured on
    # 9k and 90k training rows, about ten thousand rows per partition balances the two.
    # Count and contents depend on the rows only, so a seed gives the same trees on any cluster.
    parts = max(1, n // ROWS_PER_TRAINING_PARTITION)
    out = rows.drop("draw").repartition(parts, *KERNEL_FEATURE_COLUMNS, "label").persist(StorageLevel.MEMORY_AND_DISK)
    out.count()
    rows.unpersist()
    return out


def draw_column() -> Column:
    """A number by which a training row is dealt into random parts, from all its values."""
    return F.pmod(F.xxhash64(*OBSERVATION_COLUMNS), F.lit(2**15)).cast("smallint").alias("draw")


def training_rows(training: DataFrame, seed: int = 42) -> DataFrame:
    """Features, label and split of the rows that have them all."""
    feats = engineer_features(split_dataset(training, seed).select("*", draw_column()))
    need = [*KERNEL_FEATURE_COLUMNS, "label"]
    return feats.filter(reduce(and_, [F.col(c).isNotNull() for c in need])).select(*need, "split", "draw")


ROWS_PER_TRAINING_PARTITION = 10_000


def fit_members(train: DataFrame, names=MEMBER_NAMES, seed: int = 42, parallel: bool = True) -> dict:
    """Fit the members on the train split; they are independent, so they fit concurrently.

    From a large split, the tree members get the condensed rows (see :func:`condense`), the ridge member all.
    """
    large = set(names) != {"gaussian"} and train.count() > CONDENSE_ABOVE
    condensed = condense(train) if large else None

    def fit(name):
        if name == "gaussian":
            return name, member_pipeline(name, seed, ridge_reg_param(train)).fit(train)
        return name, member_pipeline(name, seed, weight="weight").fit(condensed) if large else member_pipeline(name, seed).fit(train)

    with ThreadPoolExecutor(max_workers=len(names) if parallel else 1) as pool:
        fitted = dict(pool.map(fit, names))
    if large:
        condensed.unpersist()
    return {n: fitted[n] for n in names}


def fit_delay_ensemble(prepared: DataFrame, seed: int = 42, names=MEMBER_NAMES) -> TrainingResult:
    """Fit every member on the train split, weight by validation R², evaluate on test.

    Returns the ensemble and a comparison table ``(model, val_r2, test_r2, test_mae, weight)``
    with one row per member and one for the ensemble.
    """
    train = prepared.filter(F.col("split") == "train")
    counts = {r["split"]: r["n"] for r in prepared.groupBy("split").agg(F.count("*").alias("n")).collect()}
    small = counts.get("train", 0) <= CONDENSE_ABOVE
    if small:  # trees read it many times
        train = train.persist(StorageLevel.MEMORY_AND_DISK)
    held = prepared.filter(F.col("split").isin("validation", "test"))
    members = fit_members(train, names, seed)
    probe = DelayEnsemble(members, {m: 1.0 for m in members})
    scored = probe.predict_members(held).select("split", "label", *[f"pred_{m}" for m in members]).persist(StorageLevel.MEMORY_AND_DISK)
    rows = metrics_by_model(scored, list(members)).collect()
    val_r2 = {r["model"]: r["r2"] for r in rows if r["split"] == "validation"}
    for m in members:
        val_r2.setdefault(m, None)
    weights = weights_from_r2(val_r2)
    ens = DelayEnsemble(members, weights)
    test = scored.filter(F.col("split") == "test").withColumn("pred_ensemble", ens.forecast_column())
    test_rows = metrics_by_model(test, list(members) + ["ensemble"]).collect()
    test_r2 = {r["model"]: r["r2"] for r in test_rows}
    test_mae = {r["model"]: r["mae"] for r in test_rows}
    spark = prepared.sparkSession
    table = [(m, val_r2.get(m), test_r2.get(m), test_mae.get(m), weights[m]) for m in members]
    table.append(("ensemble", None, test_r2.get("ensemble"), test_mae.get("ensemble"), None))
    comparison = spark.createDataFrame(table, "model string, val_r2 double, test_r2 double, test_mae double, weight double")
    scored.unpersist()
    if small:
        train.unpersist()
    return TrainingResult(ens, val_r2, test_r2, test_mae, comparison, int(counts.get("train", 0)), int(counts.get("test", 0)))

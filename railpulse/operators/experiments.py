"""Experiment run logs: metric extraction, running best and health flags."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MODELS = ("xgb", "rf", "gaussian")
_NUM = r"[-+]?\d+(?:\.\d+)?(?:[eE][-+]?\d+)?"


def _metric_line(label: str):
    return rf"(?m)^{label} +R²=({_NUM}), MAE=({_NUM}) min"


def _num(text, pattern: str, group: int = 1):
    v = F.regexp_extract(text, pattern, group)
    return F.when(v == "", F.lit(None).cast("double")).otherwise(v.try_cast("double"))


def parse_run_logs(logs: DataFrame) -> DataFrame:
    """Each run's first per-model and ensemble R² and MAE and the weights, signs kept.

    A metric line must be complete (``R²=<signed>, MAE=<x> min``) and each weight must be
    followed by ``,`` or ``}``, so a truncated number is null rather than a prefix.
    """
    t = F.col("log_text")
    cols = []
    for m in MODELS:
        cols += [_num(t, _metric_line(m), 1).alias(f"{m}_r2"), _num(t, _metric_line(m), 2).alias(f"{m}_mae")]
    cols += [_num(t, _metric_line("Ensemble"), 1).alias("ensemble_r2"), _num(t, _metric_line("Ensemble"), 2).alias("ensemble_mae")]
    line = F.regexp_extract(t, r"(?m)^(.*weights: \{.*)$", 1)
    for m in MODELS:
        cols.append(_num(line, rf"'{m}': ({_NUM})\s*[,}}]", 1).alias(f"{m}_weight"))
    return logs.select("experiment", "run", "exit_code", *cols)


def best_run(parsed: DataFrame) -> DataFrame:
    """Running best ensemble R² per experiment, starting at 0; only strict improvements count."""
    order = Window.partitionBy("experiment").orderBy("run")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    r2 = F.col("ensemble_r2")
    prev_best = F.greatest(F.lit(0.0), F.coalesce(F.max(r2).over(before), F.lit(0.0)))
    step = parsed.select("experiment", "run", "ensemble_r2").withColumn("_prev", prev_best)
    step = step.withColumn("is_new_best", F.coalesce(r2 > F.col("_prev"), F.lit(False)))
    return step.select(
        "experiment",
        "run",
        "ensemble_r2",
        "is_new_best",
        F.greatest(F.lit(0.0), F.coalesce(F.max(r2).over(upto), F.lit(0.0))).alias("best_r2"),
        F.last(F.when(F.col("is_new_best"), F.col("run")), ignorenulls=True).over(upto).cast("int").alias("best_run"),
    )


def run_health(logs: DataFrame, warn_below: float = 0.2, warn_after: int = 5, report_every: int = 5) -> DataFrame:
    """Weak-run warnings and the periodic progress report per experiment."""
    parsed = parse_run_logs(logs)
    best = best_run(parsed).select("experiment", "run", "best_r2")
    samples = logs.select(
        "experiment",
        "run",
        F.regexp_extract("log_text", r"Collected (\d+) real samples", 1).alias("_n"),
    )
    j = parsed.join(best, ["experiment", "run"]).join(samples, ["experiment", "run"])
    report = (F.col("run") % report_every) == 0
    r2 = F.col("ensemble_r2")
    return j.select(
        "experiment",
        "run",
        ((F.col("run") > warn_after) & r2.isNotNull() & (r2 < warn_below)).alias("warning"),
        report.alias("report"),
        F.when(report, F.col("best_r2")).alias("best_r2"),
        F.when(report, r2).alias("last_r2"),
        F.when(report & (F.col("_n") != ""), F.col("_n").try_cast("int")).alias("real_samples"),
    )

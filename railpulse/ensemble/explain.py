"""What a trained ensemble has learnt: its alerts for delayed trains, and its response to each input."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railpulse.config import HOLD_ABOVE, MONITOR_ABOVE
from railpulse.ensemble.cells import thresholds, with_cells
from railpulse.ensemble.model import DelayEnsemble
from railpulse.operators.datasets import engineer_features
from railpulse.operators.ranking import running_sums

INPUT_VALUES = {
    "distance_km": range(10, 101, 10),
    "time_of_day": range(24),
    "day_of_week": range(7),
    "is_peak_hour": range(2),
    "is_cologne_bottleneck": range(2),
}


def _long_forecasts(ensemble: DelayEnsemble, features: DataFrame, keep: list[str]) -> DataFrame:
    """The forecast of each member and of the ensemble as rows of ``model`` and ``forecast``."""
    models = [*ensemble.members, "ensemble"]
    scored = ensemble.transform(features).withColumn("pred_ensemble", F.col("forecast"))
    return scored.select(*keep, *[F.col(f"pred_{m}").alias(m) for m in models]).unpivot(keep, models, "model", "forecast")


def delay_alerts(ensemble: DelayEnsemble, test: DataFrame, thresholds: tuple[float, ...] = (MONITOR_ABOVE, HOLD_ABOVE)) -> DataFrame:
    """How well forecasts above a threshold tell the trains that were delayed beyond it.

    ``balanced_accuracy`` is the mean of the shares of delayed trains with an alert and of others without one.
    ``auc`` is the chance that a delayed train has a higher forecast than another one, from running
    sums over the sorted different forecasts, so no pairs of trains are formed.
    """
    forecasts = _long_forecasts(ensemble, test, ["label"])
    per_value = forecasts.withColumn("threshold", F.explode(F.array(*(F.lit(int(t)) for t in thresholds)))).withColumn("late", F.col("label") > F.col("threshold"))
    alerted = F.bround("forecast", 1) > F.col("threshold")
    per_value = per_value.groupBy("model", "threshold", "forecast").agg(
        F.count("*").alias("rows"), F.count_if("late").alias("delayed"), F.count_if(~F.col("late")).alias("others"),
        F.count_if(F.col("late") & alerted).alias("hits"), F.count_if(~F.col("late") & alerted).alias("false_alarms"),
    )
    ranked = running_sums(per_value, ["model", "threshold"], "forecast", ["others"])
    below = F.col("others_so_far") - F.col("others") / 2
    totals = ranked.groupBy("model", "threshold").agg(*[F.sum(c).alias(c) for c in ("rows", "delayed", "hits", "false_alarms")], F.sum(F.col("delayed") * below).alias("wins"))
    others = F.col("rows") - F.col("delayed")
    both = (F.col("delayed") > 0) & (others > 0)
    return totals.select(
        "model", "threshold", "rows", "delayed", "hits", "false_alarms",
        F.when(both, (F.col("hits") / F.col("delayed") + 1 - F.col("false_alarms") / others) / 2).alias("balanced_accuracy"),
        F.when(both, F.col("wins") / F.col("delayed") / others).alias("auc"),
    )


def input_effects(ensemble: DelayEnsemble, test: DataFrame, values: dict = INPUT_VALUES) -> DataFrame:
    """The mean forecast over all test rows after one input is set to a value, and how far that is from the unchanged mean.

    Rows that the trees don't tell apart, whatever the changed input, become one with a count. Its distance and
    ``distance_decay`` are their means: the ridge member is linear, so it forecasts their mean forecast from them.
    """
    flags = [c for c in values if c != "distance_km"]
    cuts = thresholds(list(ensemble.tree_members().values()))
    by_distance = {c: cuts[c] for c in ("distance_km", "distance_decay") if c in cuts}
    alike = with_cells(test, by_distance).groupBy("_cell", *flags).agg(
        F.avg("distance_km").alias("distance_km"), F.avg("distance_decay").alias("decay"), F.count("*").alias("n")
    ).drop("_cell")
    changes = [F.struct(F.lit(name).alias("input"), F.lit(v).alias("value")) for name in values for v in values[name]]
    as_is = F.struct(F.lit(None).cast("string").alias("input"), F.lit(None).cast("int").alias("value"))
    sets = alike.withColumn("change", F.explode(F.array(as_is, *changes))).select("*", "change.*").drop("change")
    for name in values:
        sets = sets.withColumn(name, F.when(F.col("input") == name, F.col("value").cast(sets.schema[name].dataType)).otherwise(F.col(name)))
    kept = F.when(F.col("input") == "distance_km", F.col("distance_decay")).otherwise(F.col("decay"))
    features = engineer_features(sets).withColumn("distance_decay", kept).drop("decay")
    mean = (F.sum(F.col("forecast") * F.col("n")) / F.sum("n")).alias("mean_forecast")
    means = _long_forecasts(ensemble, features, ["input", "value", "n"]).groupBy("model", "input", "value").agg(mean)
    # One row for each model and value, 184 in all.
    usual = F.max(F.when(F.col("input").isNull(), F.col("mean_forecast"))).over(Window.partitionBy("model"))
    return means.withColumn("effect", F.col("mean_forecast") - usual).filter("input is not null").select("model", "input", "value", "mean_forecast", "effect")

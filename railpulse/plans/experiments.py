"""Experiment-log and journey jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railpulse.config import ROUTE_LABEL_RULES
from railpulse.operators import experiments as ops
from railpulse.operators import journeys
from railpulse.sources.tables import read_table

# Route-label rules for the regional network in these tables, then the default rules.
REGIONAL_ROUTE_RULES = (
    ("Cologne", "Düsseldorf", 40.0),
    ("Cologne", "Dortmund", 70.0),
    ("Essen", "Bochum", 15.0),
    ("Lindmarsch", "Varnholt", 57.0),
    ("Kesselbrück", "Ründorf", 22.0),
)


def parse_run_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-run metrics and weights extracted from experiment logs."""
    return ops.parse_run_logs(read_table(spark, base_dir, "run_logs"))


def best_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running best ensemble R² per experiment."""
    return ops.best_run(parse_run_logs(spark, base_dir))


def run_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weak-run warnings and periodic reports per experiment."""
    return ops.run_health(read_table(spark, base_dir, "run_logs"))


def route_label_distance(spark: SparkSession, base_dir: str, rules=ROUTE_LABEL_RULES) -> DataFrame:
    """Distance of each labelled forecast request from its route label."""
    return journeys.route_label_distance(read_table(spark, base_dir, "forecast_requests"), rules)


# Reference SQL (DuckDB) over the tables registered as views under their names.

_NUM_RE = r"[-+]?\d+(?:\.\d+)?(?:[eE][-+]?\d+)?"


def _metric_sql(label: str, group: int) -> str:
    return f"try_cast(nullif(regexp_extract(log_text, '(?m)^{label} +R²=({_NUM_RE}), MAE=({_NUM_RE}) min', {group}), '') AS DOUBLE)"


def _weight_sql(model: str) -> str:
    line = r"regexp_extract(log_text, '(?m)^(.*weights: \{.*)$', 1)"
    return f"try_cast(nullif(regexp_extract({line}, '''{model}'': ({_NUM_RE})\\s*[,}}]', 1), '') AS DOUBLE)"


PARSE_RUN_LOGS_SQL = (
    "SELECT experiment, run, exit_code, "
    + ", ".join(
        f"{_metric_sql(lab, 1)} AS {m}_r2, {_metric_sql(lab, 2)} AS {m}_mae"
        for m, lab in (("xgb", "xgb"), ("rf", "rf"), ("gaussian", "gaussian"), ("ensemble", "Ensemble"))
    )
    + ", "
    + ", ".join(f"{_weight_sql(m)} AS {m}_weight" for m in ("xgb", "rf", "gaussian"))
    + " FROM run_logs"
)

BEST_RUN_SQL = (
    "WITH p AS ("
    + PARSE_RUN_LOGS_SQL
    + """), b AS (
  SELECT experiment, run, ensemble_r2,
         greatest(0.0, coalesce(max(ensemble_r2) OVER (PARTITION BY experiment ORDER BY run ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0)) AS prev
  FROM p
), c AS (SELECT *, coalesce(ensemble_r2 > prev, false) AS is_new_best FROM b)
SELECT experiment, run, ensemble_r2, is_new_best,
       greatest(0.0, coalesce(max(ensemble_r2) OVER (PARTITION BY experiment ORDER BY run ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0.0)) AS best_r2,
       (last_value(CASE WHEN is_new_best THEN run END IGNORE NULLS) OVER (PARTITION BY experiment ORDER BY run ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::INT AS best_run
FROM c
"""
)

RUN_HEALTH_SQL = (
    "WITH b AS ("
    + BEST_RUN_SQL
    + r"""), n AS (SELECT experiment, run, regexp_extract(log_text, 'Collected (\d+) real samples', 1) AS n FROM run_logs)
SELECT b.experiment, b.run, (b.run > 5 AND b.ensemble_r2 IS NOT NULL AND b.ensemble_r2 < 0.2) AS warning,
       b.run % 5 = 0 AS report,
       CASE WHEN b.run % 5 = 0 THEN b.best_r2 END AS best_r2,
       CASE WHEN b.run % 5 = 0 THEN b.ensemble_r2 END AS last_r2,
       CASE WHEN b.run % 5 = 0 THEN try_cast(nullif(n.n, '') AS INT) END AS real_samples
FROM b JOIN n ON b.experiment = n.experiment AND b.run = n.run
"""
)

ROUTE_LABEL_DISTANCE_SQL = """
WITH r AS (
  SELECT request_id, route_label,
         CASE WHEN contains(route_label, 'Cologne') AND contains(route_label, 'Düsseldorf') THEN 0
              WHEN contains(route_label, 'Cologne') AND contains(route_label, 'Dortmund') THEN 1
              WHEN contains(route_label, 'Essen') AND contains(route_label, 'Bochum') THEN 2 END AS rule_index
  FROM forecast_requests WHERE route_label IS NOT NULL
)
SELECT request_id, route_label, CASE rule_index WHEN 0 THEN 40.0 WHEN 1 THEN 70.0 WHEN 2 THEN 15.0 ELSE 50.0 END::DOUBLE AS distance_km, rule_index::INT AS rule_index
FROM r
"""

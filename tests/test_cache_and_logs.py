import datetime as dt

from railpulse.operators.cache import fresh_value_lookup
from railpulse.operators.experiments import best_run, parse_run_logs

T0 = dt.datetime(2026, 3, 10, 8, 0, 0)
S = dt.timedelta(seconds=1)


def test_ttl_boundaries(spark):
    schema = "seq bigint, key string, op string, value string, ts timestamp_ntz"
    rows = [
        (1, "k", "set", "a", T0),
        (2, "k", "get", None, T0 + 299 * S),
        (3, "k", "get", None, T0 + 300 * S),
        (11, "j", "get", None, T0),
        (12, "j", "set", "b", T0),
        (13, "j", "get", None, T0),
        (7, "m", "set", "c", T0 + 290 * S),
        (8, "m", "get", None, T0 + 310 * S),
        (9, "m", "set", "d", T0 + 305 * S),
        (10, "n", "get", None, T0),
    ]
    got = {r.seq: (r.value, r.set_seq) for r in fresh_value_lookup(spark.createDataFrame(rows, schema)).collect()}
    assert got == {2: ("a", 1), 3: (None, None), 11: (None, None), 13: ("b", 12), 8: ("d", 9), 10: (None, None)}


LOG = """Collected 5 real samples, 998 synthetic
xgb        R²=-0.203, MAE=3.35 min
rf         R²=0.276, MAE=2.14 min
gaussian   R²=0.479, MAE=3.50 min

Ensemble   R²=-0.485, MAE=2.90 min
   • weights: {'xgb': 0.0, 'rf': 0.3658685021409356, 'gaussian': 0.6341314978590645}
xgb        R²=0.307, MAE=3.54 min
Ensemble   R²=0.364, MAE=2.77 min
"""


def test_parse_run_logs_keeps_signs_and_rejects_prefixes(spark):
    # Log texts are made up for the test; the second one is cut in the middle of a number.
    rows = [("e", 1, 0, LOG), ("e", 2, 0, LOG.split("'gaussian': 0.63")[0] + "'gaussian': 0.63"), ("e", 3, 1, "Traceback ...")]
    out = {r.run: r for r in parse_run_logs(spark.createDataFrame(rows, "experiment string, run int, exit_code int, log_text string")).collect()}
    r = out[1]
    assert (r.xgb_r2, r.rf_mae, r.ensemble_r2, r.ensemble_mae) == (-0.203, 2.14, -0.485, 2.90)
    assert (r.xgb_weight, r.rf_weight, r.gaussian_weight) == (0.0, 0.3658685021409356, 0.6341314978590645)
    assert out[2].rf_weight == 0.3658685021409356 and out[2].gaussian_weight is None
    assert out[3].ensemble_r2 is None


def test_best_run_ties_keep_earlier(spark):
    rows = [("e", 1, -0.1), ("e", 2, 0.3), ("e", 3, 0.3), ("e", 4, None), ("e", 5, 0.5)]
    df = spark.createDataFrame(rows, "experiment string, run int, ensemble_r2 double")
    got = [(r.run, r.is_new_best, r.best_r2, r.best_run) for r in best_run(df).orderBy("run").collect()]
    assert got == [(1, False, 0.0, None), (2, True, 0.3, 2), (3, False, 0.3, 2), (4, False, 0.3, 2), (5, True, 0.5, 5)]

"""Forecast columns follow exactly from the member predictions; fallback scoring equals the forest."""

import math

import numpy as np

from railpulse.plans import forecasting as fc


def test_forecast_columns_follow_from_predictions(spark, sf0001, tmp_path):
    result = fc.trained(spark, sf0001)
    w = result.ensemble.weights
    assert math.isclose(sum(w.values()), 1.0)
    pdf = fc.forecast_journeys(spark, sf0001).toPandas()
    req = spark.read.parquet(f"{sf0001}/forecast_requests.parquet").select("request_id", "confidence_level").toPandas()
    pdf = pdf.merge(req, on="request_id")
    preds = pdf[["pred_xgb", "pred_rf", "pred_gaussian"]].to_numpy()
    forecast = preds @ np.array([w["xgb"], w["rf"], w["gaussian"]]) / sum(w.values())
    assert np.allclose(pdf["forecast"], forecast, rtol=0, atol=1e-9)
    z = pdf["confidence_level"].map(lambda c: {0.68: 1.0, 0.95: 1.96, 0.99: 2.58}.get(c, 1.96) if c == c else 1.96)
    sd = preds.std(axis=1)
    assert np.allclose(pdf["lower"], forecast - z * sd, atol=1e-9) and np.allclose(pdf["upper"], forecast + z * sd, atol=1e-9)
    assert np.allclose(pdf["band_low"], np.maximum(0, forecast - 3.35), atol=1e-12)
    assert np.allclose(pdf["band_high"], forecast + 3.35, atol=1e-12)
    rounded = pdf["forecast"].round(1)
    want = np.where(rounded > 10, "hold_connections", np.where(rounded > 5, "monitor", "normal"))
    edge = (np.abs(pdf["forecast"] * 10 % 1 - 0.5) < 1e-9)
    assert (pdf["action"][~edge] == want[~edge]).all()
    fallback = fc.score_with_fallback(spark, sf0001, model_dir=str(tmp_path / "m")).toPandas().merge(pdf, on="request_id")
    assert (fallback["model"] == "rf").all()
    assert np.allclose(fallback["forecast_x"], fallback["pred_rf"], rtol=0, atol=1e-12)

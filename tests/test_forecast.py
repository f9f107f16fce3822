"""Forecast jobs against their DuckDB statements, and the predictor interface."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketbars.operators import series as ser
from marketbars.plans import forecast
from tests.conftest import assert_same_rows, duck

CASES = [
    (forecast.ohlcv_series, forecast.OHLCV_SERIES_SQL),
    (forecast.forecast_split, forecast.FORECAST_SPLIT_SQL),
    (forecast.forecast_last_value, forecast.FORECAST_LAST_VALUE_SQL),
    (forecast.forecast_head, forecast.FORECAST_HEAD_SQL),
    (forecast.forecast_holdout_error, forecast.FORECAST_HOLDOUT_ERROR_SQL),
    (forecast.forecast_eligible_symbols, forecast.FORECAST_ELIGIBLE_SYMBOLS_SQL),
    (forecast.forecast_next_hour, forecast.FORECAST_NEXT_HOUR_SQL),
    (forecast.forecast_rolling_backtest, forecast.FORECAST_ROLLING_BACKTEST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql(spark, small, job, sql):
    assert_same_rows(job(spark, small), duck(small, sql))


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), duck(odd, sql))


def test_forecast_results_are_not_empty(spark, small):
    assert forecast.forecast_last_value(spark, small).count() > 0


class NoHorizonValues(ser.LastValuePredictor):
    """Fails if it is given a bar at or after the times it must forecast, or a context with gaps."""

    def predict(self, context, horizon):
        assert context["timestamp"].max() < horizon.min()
        assert not context[["open", "close", "volume"]].isna().any().any()
        return super().predict(context, horizon)


def test_horizon_values_never_reach_the_predictor(spark, small):
    series = ser.ohlcv_series(spark.read.parquet(f"{small}/trade_agg_1min.parquet"))
    got = ser.forecast_bars(series, f"{__name__}:NoHorizonValues", lookback=5, pred_len=3)
    framed = ser.split_series(series, lookback=5, pred_len=3)
    last = framed.where("role = 'context'").groupBy("symbol").agg(F.max_by("close", "timestamp").alias("close"))
    assert got.count() == 3 * last.count()
    assert got.join(last, ["symbol", "close"], "left_anti").count() == 0


def test_a_context_longer_than_the_predictor_takes_is_an_error(spark, small):
    series = ser.ohlcv_series(spark.read.parquet(f"{small}/trade_agg_1min.parquet"))
    with pytest.raises(ValueError, match="lookback 600"):
        ser.forecast_bars(series, lookback=600)


def test_drift_predictor_shapes():
    # A made-up, steadily rising series.
    ctx = pd.DataFrame(
        {
            "timestamp": pd.date_range("2026-03-01", periods=10, freq="min"),
            "open": [10.0 + i for i in range(10)],
            "high": [11.0 + i for i in range(10)],
            "low": [9.0 + i for i in range(10)],
            "close": [10.5 + i for i in range(10)],
            "volume": [1.0] * 10,
        }
    )
    hz = pd.Series(pd.date_range("2026-03-01 00:10", periods=4, freq="min"))
    out = ser.DriftPredictor().predict(ctx, hz)
    assert list(out.columns) == ["open", "high", "low", "close", "volume"]
    assert len(out) == 4
    assert (out["high"] >= out[["open", "close"]].max(axis=1)).all()
    assert (out["close"].diff().dropna() > 0).all()

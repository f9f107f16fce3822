"""The trained forecasting model: held-out accuracy, no look ahead, and what it learns."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketbars.operators import series as ser
from marketbars.operators import trained
from marketbars.plans import forecast
from marketbars.session import new_run_dir
from tests.conftest import duck

ERRORS_SQL = """
WITH numbered AS (
    SELECT symbol, window_start AS timestamp, close_price AS close,
           row_number() OVER (PARTITION BY symbol ORDER BY window_start DESC) AS back_no, count(*) OVER (PARTITION BY symbol) AS n
    FROM trade_agg_1min
)
SELECT h.symbol, h.timestamp, h.close, o.close AS last_close
FROM numbered h JOIN numbered o ON h.symbol = o.symbol AND o.back_no = 61 WHERE h.n >= 460 AND h.back_no <= 60"""


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "odd"])
def test_forecasts_of_held_out_bars(spark, root, name):
    got = forecast.trained_bar_forecast(spark, f"{root}/{name}").toPandas()
    both = got.merge(duck(f"{root}/{name}", ERRORS_SQL), on=["symbol", "timestamp"], suffixes=("", "_actual"), how="outer")
    assert len(both) == len(got) > 0 and not both.isna().any(axis=None)
    error = (both["close"] - both["close_actual"]).abs() / both["last_close"]
    last_value_error = (both["last_close"] - both["close_actual"]).abs() / both["last_close"]
    assert error.mean() <= 1.1 * last_value_error.mean()
    values = got[["open", "high", "low", "close", "volume"]].to_numpy()
    assert np.isfinite(values).all() and (got["volume"] >= 0).all()
    assert (got["low"] <= got[["open", "close"]].min(axis=1)).all() and (got["high"] >= got[["open", "close"]].max(axis=1)).all()


def waves(spark, symbols=3, bars=700):
    """Made-up series that swing around a level of their own."""
    start, rows = dt.datetime(2026, 3, 1), []
    for s in range(symbols):
        close = 10.0 ** s * np.exp(0.05 * np.sin(np.arange(bars) / 9 + s))
        rows += [(f"S{s}", start + dt.timedelta(minutes=i), c, c * 1.01, c * 0.99, c, 5.0) for i, c in enumerate(close.tolist())]
    return spark.createDataFrame(rows, "symbol string, timestamp timestamp_ntz, open double, high double, low double, close double, volume double")


def run(spark, series):
    path = f"{new_run_dir(spark, 'waves')}/model"
    trained.train_and_save(ser.without_latest(series), path)
    return ser.forecast_latest(series, trained.load(spark, path)).toPandas().sort_values(["symbol", "timestamp"])


def test_it_learns_a_pattern_and_sees_no_held_out_bar(spark):
    series = waves(spark)
    got = run(spark, series)
    actual = ser.last_bars(series, 60).toPandas().sort_values(["symbol", "timestamp"])
    last = ser.last_bars(series, 61).where("back_no = 61").toPandas().set_index("symbol")["close"]
    error = np.abs(got["close"].to_numpy() / actual["close"].to_numpy() - 1)
    flat = np.abs(got["symbol"].map(last).to_numpy() / actual["close"].to_numpy() - 1)
    assert error.mean() < 0.5 * flat.mean()
    held_out = F.col("timestamp") >= F.lit(actual["timestamp"].min())
    changed = series.withColumns({c: F.when(held_out, F.col(c) * 7).otherwise(F.col(c)) for c in ("open", "high", "low", "close", "volume")})
    assert np.array_equal(run(spark, changed)["close"], got["close"])


def test_blocks_add_up_to_the_same_model(spark, monkeypatch):
    numbered = ser.number_series(waves(spark))
    whole = trained.train(numbered).toPandas()["weight"]
    monkeypatch.setattr(trained, "BLOCK_BARS", 100)
    assert np.allclose(trained.train(numbered).toPandas()["weight"], whole, rtol=1e-6, atol=1e-9)


def test_short_and_empty_series(spark):
    series = waves(spark, 1, 30)
    assert trained.train(ser.number_series(series)).where("weight != 0").count() == 0
    assert run(spark, series).empty and run(spark, series.limit(0)).empty

"""Forecast jobs over the stored trade bar table: series, split, forecasts and their scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketbars.operators import series as ser
from marketbars.operators import trained
from marketbars.session import new_run_dir
from marketbars.sources.tables import read_table

# Spark setting naming the predictor of ``bar_forecast``: ``trained``, ``last_value``, ``drift`` or
# ``package.module:factory`` for an installed model.
PREDICTOR_SETTING = "marketbars.forecast.predictor"


def _series(spark: SparkSession, folder: str) -> DataFrame:
    return ser.ohlcv_series(read_table(spark, folder, "trade_agg_1min"))


_SERIES_SQL = """
series AS (
    SELECT symbol, window_start AS timestamp, open_price AS open, high_price AS high, low_price AS low,
           close_price AS close, total_qty AS volume,
           row_number() OVER (PARTITION BY symbol ORDER BY window_start) AS bar_no,
           count(*) OVER (PARTITION BY symbol) AS n
    FROM trade_agg_1min
)"""


def ohlcv_series(spark: SparkSession, folder: str) -> DataFrame:
    """The stored trade bars as per-symbol OHLCV series for forecasting."""
    return _series(spark, folder)


OHLCV_SERIES_SQL = f"WITH {_SERIES_SQL}\nSELECT symbol, timestamp, open, high, low, close, volume FROM series"


def forecast_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each eligible symbol's first 400 bars as context and next 60 bar timestamps as horizon."""
    return ser.split_series(_series(spark, folder)).select("symbol", "bar_no", "timestamp", "role")


FORECAST_SPLIT_SQL = f"""WITH {_SERIES_SQL}
SELECT symbol, CAST(bar_no AS INTEGER) AS bar_no, timestamp,
       CASE WHEN bar_no <= 400 THEN 'context' ELSE 'horizon' END AS role
FROM series WHERE n >= 460 AND bar_no <= 460"""


def forecast_last_value(spark: SparkSession, folder: str) -> DataFrame:
    """Every eligible symbol forecast in parallel at its hold-out timestamps by the last-value predictor."""
    return ser.forecast_bars(_series(spark, folder), "last_value")


FORECAST_LAST_VALUE_SQL = f"""WITH {_SERIES_SQL}
SELECT h.symbol, h.timestamp, c.close AS open, c.close AS high, c.close AS low, c.close AS close, c.volume AS volume
FROM series h JOIN series c ON c.symbol = h.symbol AND c.bar_no = 400
WHERE h.n >= 460 AND h.bar_no BETWEEN 401 AND 460"""


def forecast_head(spark: SparkSession, folder: str) -> DataFrame:
    """The first five forecast rows by symbol and timestamp."""
    return ser.forecast_bars(_series(spark, folder), "last_value").orderBy("symbol", "timestamp").limit(5)


FORECAST_HEAD_SQL = f"SELECT * FROM ({FORECAST_LAST_VALUE_SQL}) ORDER BY symbol, timestamp LIMIT 5"


def forecast_holdout_error(spark: SparkSession, folder: str) -> DataFrame:
    """Mean absolute error of the last-value forecast against each symbol's held-out bars."""
    series = _series(spark, folder)
    return ser.holdout_error(series, ser.forecast_bars(series, "last_value"))


FORECAST_HOLDOUT_ERROR_SQL = f"""WITH {_SERIES_SQL}
SELECT h.symbol, CAST(count(*) AS INTEGER) AS horizon_bars, avg(abs(c.close - h.close)) AS mae_close,
       avg(abs(c.volume - h.volume)) AS mae_volume
FROM series h JOIN series c ON c.symbol = h.symbol AND c.bar_no = 400
WHERE h.n >= 460 AND h.bar_no BETWEEN 401 AND 460 GROUP BY h.symbol"""


def forecast_eligible_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Each symbol's bar count and time range, and whether it can feed a 400-in, 60-out forecast."""
    return ser.eligibility(read_table(spark, folder, "trade_agg_1min"))


FORECAST_ELIGIBLE_SYMBOLS_SQL = """
SELECT symbol, count(*) AS bars, min(window_start) AS first_ts, max(window_start) AS last_ts, count(*) >= 460 AS eligible
FROM trade_agg_1min GROUP BY symbol"""


def forecast_next_hour(spark: SparkSession, folder: str) -> DataFrame:
    """The 60 minutes after each symbol's latest bar, from its latest 400 bars, last-value predictor."""
    return ser.forecast_ahead(_series(spark, folder), "last_value")


FORECAST_NEXT_HOUR_SQL = """
WITH latest AS (
    SELECT symbol, window_start, close_price, total_qty, count(*) OVER (PARTITION BY symbol) AS n
    FROM trade_agg_1min QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY window_start DESC) = 1
)
SELECT symbol, window_start + to_minutes(k) AS timestamp, close_price AS open, close_price AS high,
       close_price AS low, close_price AS close, total_qty AS volume
FROM latest, range(1, 61) t(k) WHERE n >= 400"""


def forecast_rolling_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Last-value forecast scored from origins 400, 460, 520, ... through each symbol's series."""
    return ser.rolling_backtest(_series(spark, folder))


FORECAST_ROLLING_BACKTEST_SQL = f"""WITH {_SERIES_SQL},
targets AS (
    SELECT symbol, CAST(400 + 60 * ((bar_no - 401) // 60) AS INTEGER) AS origin, close, n FROM series WHERE bar_no > 400
)
SELECT t.symbol, t.origin, o.timestamp AS origin_ts, avg(abs(o.close - t.close)) AS mae_close
FROM targets t JOIN series o ON o.symbol = t.symbol AND o.bar_no = t.origin
WHERE t.origin + 60 <= t.n GROUP BY t.symbol, t.origin, o.timestamp"""


def bar_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Read back the bar table and forecast each symbol's next 60 bar timestamps from its first
    400 bars with the predictor named in ``marketbars.forecast.predictor``.

    By default that is one model for all symbols, trained beforehand on their first 400 bars only.
    """
    series, predictor = _series(spark, folder), spark.conf.get(PREDICTOR_SETTING, "trained")
    if predictor == "trained":
        path = f"{new_run_dir(spark, 'bar_forecast')}/model"
        trained.train_and_save(ser.first_bars(series, ser.LOOKBACK), path)
        predictor = trained.load(spark, path)
    return ser.forecast_bars(series, predictor)


def trained_bar_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Train one model on the bars of all symbols, save it, and forecast each symbol's latest 60 bars
    with the saved model. The forecast bars are held out from training."""
    series, path = _series(spark, folder), f"{new_run_dir(spark, 'trained_bar_forecast')}/model"
    trained.train_and_save(ser.without_latest(series), path)
    return ser.forecast_latest(series, trained.load(spark, path))

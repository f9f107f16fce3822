"""Per-symbol bar series and forecasts.

A symbol's series is its stored bars in time order, numbered from 1. Forecasting applies a
predictor to each symbol in parallel with ``groupBy("symbol").applyInPandas``; every group holds
at most ``lookback + pred_len`` rows because the numbering filter runs first (Spark plans a
per-partition top-k before the shuffle), so a long history never reaches one Python worker.
Horizon values are blanked in Spark before the groups are formed: the predictor only ever sees
context values and horizon timestamps.
"""

from __future__ import annotations

import sys
from typing import Protocol

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbars.functions import utc_to_millis
from marketbars.schemas import OHLCV, OHLCV_VALUES

# The per-symbol forecast function and the predictors travel to the Python workers by value, so
# executors need pandas and numpy but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LOOKBACK = 400
PRED_LEN = 60
MAX_CONTEXT = 512
MINUTES_PER_DAY = 1440
CONTEXT, HORIZON = "context", "horizon"


def ohlcv_series(bars: DataFrame) -> DataFrame:
    """symbol, timestamp, open, high, low, close, volume from stored trade bars, values as stored."""
    return bars.select(
        "symbol",
        F.col("window_start").alias("timestamp"),
        F.col("open_price").alias("open"),
        F.col("high_price").alias("high"),
        F.col("low_price").alias("low"),
        F.col("close_price").alias("close"),
        F.col("total_qty").alias("volume"),
    )


def first_bars(series: DataFrame, n: int) -> DataFrame:
    """The first ``n`` bars of each symbol with ``bar_no`` and ``bars_kept`` (how many it has, up to n)."""
    numbered = series.withColumn(
        "bar_no", F.row_number().over(Window.partitionBy("symbol").orderBy("timestamp")).cast("int")
    ).where(F.col("bar_no") <= n)
    return numbered.withColumn("bars_kept", F.count(F.lit(1)).over(Window.partitionBy("symbol")))


def last_bars(series: DataFrame, n: int) -> DataFrame:
    """The latest ``n`` bars of each symbol, ``back_no`` 1 being the latest, with ``bars_kept``."""
    numbered = series.withColumn(
        "back_no", F.row_number().over(Window.partitionBy("symbol").orderBy(F.col("timestamp").desc())).cast("int")
    ).where(F.col("back_no") <= n)
    return numbered.withColumn("bars_kept", F.count(F.lit(1)).over(Window.partitionBy("symbol")))


def number_series(series: DataFrame) -> DataFrame:
    """Every bar with ``bar_no`` (1-based, per symbol, in time order) and ``bars`` (symbol total).

    Numbering runs within (symbol, UTC day) buckets; each bucket's offset is the running count of
    the symbol's earlier days, taken from a per-day summary. No task holds a whole symbol.
    """
    day = F.floor(utc_to_millis("timestamp") / F.lit(60_000 * MINUTES_PER_DAY))
    rows = series.withColumn("_day", day)
    within = rows.withColumn(
        "_within", F.row_number().over(Window.partitionBy("symbol", "_day").orderBy("timestamp"))
    )
    per_day = rows.groupBy("symbol", "_day").agg(F.count(F.lit(1)).alias("_n"))
    by_day = Window.partitionBy("symbol").orderBy("_day")
    offsets = per_day.select(
        "symbol",
        "_day",
        (F.sum("_n").over(by_day.rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
        F.sum("_n").over(Window.partitionBy("symbol")).alias("bars"),
    )
    joined = within.join(offsets, on=["symbol", "_day"])
    return joined.withColumn(
        "bar_no", (F.coalesce("_offset", F.lit(0)) + F.col("_within")).cast("int")
    ).drop("_day", "_within", "_offset")


def split_series(series: DataFrame, lookback: int = LOOKBACK, pred_len: int = PRED_LEN) -> DataFrame:
    """Bars 1..lookback+pred_len of every symbol that has that many, with ``role`` context/horizon."""
    n = lookback + pred_len
    kept = first_bars(series, n).where(F.col("bars_kept") >= n)
    return kept.withColumn(
        "role", F.when(F.col("bar_no") <= lookback, F.lit(CONTEXT)).otherwise(F.lit(HORIZON))
    ).drop("bars_kept")


# -- predictors -------------------------------------------------------------------------------


class Predictor(Protocol):
    """Forecasts OHLCV values at given future timestamps from a context frame.

    ``context`` has columns timestamp, open, high, low, close, volume in time order;
    ``horizon`` is the timestamps to forecast. Returns a frame with one row per horizon
    timestamp and the five value columns.
    """

    def predict(self, context: pd.DataFrame, horizon: pd.Series) -> pd.DataFrame: ...


class LastValuePredictor:
    """Deterministic baseline: open, high, low and close equal the last context close; volume
    repeats the last context volume."""

    def predict(self, context: pd.DataFrame, horizon: pd.Series) -> pd.DataFrame:
        last = context.iloc[-1]
        k = len(horizon)
        return pd.DataFrame(
            {
                "open": np.full(k, last["close"], dtype="float64"),
                "high": np.full(k, last["close"], dtype="float64"),
                "low": np.full(k, last["close"], dtype="float64"),
                "close": np.full(k, last["close"], dtype="float64"),
                "volume": np.full(k, last["volume"], dtype="float64"),
            }
        )


class DriftPredictor:
    """Random walk with drift fitted on the context: close follows the mean log return per step;
    open is the previous forecast close; high and low widen by the context's mean relative range;
    volume is the context median. A statistical stand-in where no pretrained model is installed.
    """

    def predict(self, context: pd.DataFrame, horizon: pd.Series) -> pd.DataFrame:
        close = context["close"].astype("float64").to_numpy()
        k = len(horizon)
        good = close[np.isfinite(close) & (close > 0)]
        if len(good) < 2:
            return LastValuePredictor().predict(context, horizon)
        drift = float(np.mean(np.diff(np.log(good))))
        steps = np.arange(1, k + 1, dtype="float64")
        fc_close = good[-1] * np.exp(drift * steps)
        fc_open = np.concatenate([[good[-1]], fc_close[:-1]])
        hi = context["high"].astype("float64").to_numpy()
        lo = context["low"].astype("float64").to_numpy()
        rel = np.nanmean(np.where(close > 0, (hi - lo) / close, np.nan))
        half = 0.5 * (0.0 if not np.isfinite(rel) else rel)
        top = np.maximum(fc_open, fc_close) * (1 + half)
        bottom = np.minimum(fc_open, fc_close) * (1 - half)
        vol = float(np.nanmedian(context["volume"].astype("float64").to_numpy()))
        return pd.DataFrame(
            {"open": fc_open, "high": top, "low": bottom, "close": fc_close, "volume": np.full(k, vol)}
        )


PREDICTORS = {"last_value": LastValuePredictor, "drift": DriftPredictor}


def load_predictor(spec: str) -> Predictor:
    """``last_value``, ``drift``, or ``package.module:factory`` for a model of your own (the
    factory is called once per task; its package must be installed on the workers)."""
    if spec in PREDICTORS:
        return PREDICTORS[spec]()
    module, _, attr = spec.partition(":")
    import importlib

    return getattr(importlib.import_module(module), attr)()


def _check_context(lookback: int, max_context: int) -> None:
    if lookback > max_context:
        raise ValueError(f"lookback {lookback} is more than the predictor's context of {max_context} bars")


def _predict_groups(framed: DataFrame, predictor_spec: str | Predictor) -> DataFrame:
    """Apply the predictor per symbol to rows with ``role``; returns one OHLCV row per horizon row."""
    blanked = framed.select(
        "symbol",
        "timestamp",
        "role",
        *[F.when(F.col("role") == CONTEXT, F.col(c)).alias(c) for c in OHLCV_VALUES],
    )

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        predictor = _worker_predictor(predictor_spec)
        pdf = pdf.sort_values("timestamp")
        ctx = pdf[pdf["role"] == CONTEXT][["timestamp", *OHLCV_VALUES]].reset_index(drop=True)
        hz = pdf[pdf["role"] == HORIZON]["timestamp"].reset_index(drop=True)
        if len(ctx) == 0 or len(hz) == 0:
            return pd.DataFrame(columns=[f.name for f in OHLCV.fields])
        out = predictor.predict(ctx, hz).reset_index(drop=True)
        out.insert(0, "timestamp", hz)
        out.insert(0, "symbol", pdf["symbol"].iloc[0])
        return out[[f.name for f in OHLCV.fields]]

    return blanked.groupBy("symbol").applyInPandas(run, OHLCV)


_WORKER_PREDICTORS: dict[str, Predictor] = {}


def _worker_predictor(spec: str | Predictor) -> Predictor:
    """Load each predictor once per task, not once per group."""
    if not isinstance(spec, str):
        return spec
    if spec not in _WORKER_PREDICTORS:
        _WORKER_PREDICTORS[spec] = load_predictor(spec)
    return _WORKER_PREDICTORS[spec]


def forecast_bars(
    series: DataFrame,
    predictor: str | Predictor = "last_value",
    lookback: int = LOOKBACK,
    pred_len: int = PRED_LEN,
    max_context: int = MAX_CONTEXT,
) -> DataFrame:
    """Forecast each symbol at the timestamps of bars lookback+1..lookback+pred_len from bars
    1..lookback (the hold-out layout). Symbols with fewer than lookback+pred_len bars are skipped.
    A lookback above ``max_context``, the most that a predictor takes, is an error."""
    _check_context(lookback, max_context)
    return _predict_groups(split_series(series, lookback, pred_len), predictor)


def forecast_ahead(
    series: DataFrame,
    predictor: str | Predictor = "last_value",
    lookback: int = LOOKBACK,
    horizon: int = PRED_LEN,
    step_minutes: int = 1,
    max_context: int = MAX_CONTEXT,
) -> DataFrame:
    """Forecast ``horizon`` steps after each symbol's latest bar from its latest ``lookback`` bars.
    Symbols with fewer than ``lookback`` bars are skipped."""
    _check_context(lookback, max_context)
    ctx = last_bars(series, lookback).where(F.col("bars_kept") >= lookback)
    ctx_rows = ctx.select("symbol", "timestamp", F.lit(CONTEXT).alias("role"), *OHLCV_VALUES)
    future = (
        ctx.where(F.col("back_no") == 1)
        .select("symbol", "timestamp", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("k"))
        .select(
            "symbol",
            F.timestamp_add("MINUTE", F.col("k") * step_minutes, F.col("timestamp")).alias("timestamp"),
            F.lit(HORIZON).alias("role"),
            *[F.lit(None).cast("double").alias(c) for c in OHLCV_VALUES],
        )
    )
    return _predict_groups(ctx_rows.unionByName(future), predictor)


def forecast_latest(
    series: DataFrame, predictor: str | Predictor = "last_value", lookback: int = LOOKBACK, pred_len: int = PRED_LEN
) -> DataFrame:
    """Forecast each symbol's latest ``pred_len`` bars from the ``lookback`` bars before them.
    Symbols with fewer than ``lookback + pred_len`` bars are skipped."""
    n = lookback + pred_len
    latest = last_bars(series, n).where(F.col("bars_kept") >= n)
    role = F.when(F.col("back_no") > pred_len, F.lit(CONTEXT)).otherwise(F.lit(HORIZON))
    return _predict_groups(latest.withColumn("role", role), predictor)


def without_latest(series: DataFrame, lookback: int = LOOKBACK, pred_len: int = PRED_LEN) -> DataFrame:
    """The numbered series without the bars that ``forecast_latest`` forecasts."""
    numbered = number_series(series)
    return numbered.where((F.col("bars") < lookback + pred_len) | (F.col("bar_no") <= F.col("bars") - pred_len))


def holdout_error(series: DataFrame, forecast: DataFrame, pred_len: int = PRED_LEN) -> DataFrame:
    """symbol, horizon_bars, mae_close, mae_volume of a hold-out forecast against actual bars."""
    actual = series.select("symbol", "timestamp", F.col("close").alias("a_close"), F.col("volume").alias("a_volume"))
    joined = forecast.join(actual, on=["symbol", "timestamp"])
    return joined.groupBy("symbol").agg(
        F.count(F.lit(1)).cast("int").alias("horizon_bars"),
        F.avg(F.abs(F.col("close") - F.col("a_close"))).alias("mae_close"),
        F.avg(F.abs(F.col("volume") - F.col("a_volume"))).alias("mae_volume"),
    )


def rolling_backtest(series: DataFrame, lookback: int = LOOKBACK, step: int = PRED_LEN) -> DataFrame:
    """symbol, origin, origin_ts, mae_close for origins lookback, lookback+step, ... while
    origin+step fits in the series; the forecast from origin o is the close of bar o."""
    numbered = number_series(series)
    origin = F.lit(lookback) + F.lit(step) * F.floor((F.col("bar_no") - lookback - 1) / F.lit(step)).cast("int")
    targets = (
        numbered.where(F.col("bar_no") > lookback)
        .withColumn("origin", origin.cast("int"))
        .where(F.col("origin") + step <= F.col("bars"))
        .select("symbol", "origin", "close")
    )
    origins = numbered.select(
        "symbol", F.col("bar_no").alias("origin"), F.col("timestamp").alias("origin_ts"), F.col("close").alias("o_close")
    )
    joined = targets.join(origins, on=["symbol", "origin"])
    return joined.groupBy("symbol", "origin", "origin_ts").agg(
        F.avg(F.abs(F.col("o_close") - F.col("close"))).alias("mae_close")
    )


def eligibility(bars: DataFrame, needed: int = LOOKBACK + PRED_LEN) -> DataFrame:
    """symbol, bars, first_ts, last_ts, eligible (bars >= needed)."""
    agg = bars.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("bars"),
        F.min("window_start").alias("first_ts"),
        F.max("window_start").alias("last_ts"),
    )
    return agg.withColumn("eligible", F.col("bars") >= needed)

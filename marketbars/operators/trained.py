"""A forecasting model trained on the bars of all symbols.

One linear model says how the next bar follows from the latest ones: the change of the close, how far
high and low reach beyond open and close, and the volume, all on logarithmic scales, so symbols of any
price level share it. A forecast of many bars feeds every forecast bar back in.

Training solves one least-squares problem. Its sums are added up block by block over all bars, so no
task holds a whole series and the driver only receives a matrix of fixed size.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.operators.series import number_series
from marketbars.schemas import OHLCV_VALUES

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MEMORY = 60
BLOCK_BARS = 4096
# Price moves beyond this, about 65 %, are data errors rather than moves to learn from.
LARGEST_MOVE = 0.5
SMALLEST = 1e-12
RIDGE = 1e-3
TARGETS = ("close_change", "above", "below", "volume")
FEATURES = (
    "one", "change_1", "change_5", "change_15", "from_mean_60",
    "above_15", "above_60", "below_15", "below_60", "volume_1", "volume_15", "volume_60",
)


def bar_logs(bars: pd.DataFrame) -> np.ndarray:
    """Each bar's close, reach above and below open and close, and volume, on logarithmic scales."""
    values = bars[list(OHLCV_VALUES)].astype("float64").fillna(0.0).to_numpy()
    opened, high, low, close = np.log(np.clip(values[:, :4], SMALLEST, 1 / SMALLEST)).T
    above, below = high - np.maximum(opened, close), np.minimum(opened, close) - low
    volume = np.log1p(np.clip(values[:, 4], 0, 1 / SMALLEST))
    return np.stack([close, np.clip(above, 0, LARGEST_MOVE), np.clip(below, 0, LARGEST_MOVE), volume], axis=1)


def features(logs: np.ndarray) -> np.ndarray:
    """What the model sees at every bar that has ``MEMORY`` bars before it."""
    count = len(logs) - MEMORY
    close = logs[:, 0]
    sums = np.cumsum(np.vstack([np.zeros(4), logs]), axis=0)

    def mean(column: int, bars: int) -> np.ndarray:
        return (sums[MEMORY + 1 :, column] - sums[MEMORY + 1 - bars : len(sums) - bars, column]) / bars

    moves = [close[MEMORY:] - close[MEMORY - n : len(close) - n] for n in (1, 5, 15)] + [close[MEMORY:] - mean(0, 60)]
    rest = [mean(1, 15), mean(1, 60), mean(2, 15), mean(2, 60), logs[MEMORY:, 3], mean(3, 15), mean(3, 60)]
    return np.stack([np.ones(count), *np.clip(moves, -LARGEST_MOVE, LARGEST_MOVE), *rest], axis=1)


def _sums(bars: pd.DataFrame) -> pd.DataFrame:
    """The least-squares sums of one block of a series, flattened."""
    bars = bars.sort_values("bar_no")
    logs = bar_logs(bars)
    if len(logs) < MEMORY + 2:
        return pd.DataFrame({"sums": [[0.0] * (len(FEATURES) * (len(FEATURES) + len(TARGETS)))]})
    seen = features(logs[:-1])
    change = np.clip(np.diff(logs[MEMORY:, 0]), -LARGEST_MOVE, LARGEST_MOVE)
    wanted = np.column_stack([change, logs[MEMORY + 1 :, 1:]])
    return pd.DataFrame({"sums": [(seen.T @ np.hstack([seen, wanted])).ravel().tolist()]})


def train(series: DataFrame) -> DataFrame:
    """Fit the model to numbered OHLCV series (``number_series``).

    Returns its weights as rows of target, feature and weight; without data, all weights are 0. Bars
    are taken in order, and gaps are not filled.
    """
    # A block also needs the bars that its first ones follow, so the last bars of one start the next.
    last = F.floor((F.col("bar_no") - 1) / BLOCK_BARS)
    overlap = F.floor((F.col("bar_no") + MEMORY) / BLOCK_BARS)
    blocks = series.select("symbol", "bar_no", *OHLCV_VALUES, F.explode(F.array_distinct(F.array(last, overlap))).alias("block"))
    sums = blocks.groupBy("symbol", "block").applyInPandas(_sums, "sums array<double>")
    added = sums.select(F.posexplode("sums").alias("place", "value")).groupBy("place").agg(F.sum("value").alias("value"))
    matrix = np.zeros(len(FEATURES) * (len(FEATURES) + len(TARGETS)))
    for row in added.collect():
        matrix[row["place"]] = row["value"]
    matrix = matrix.reshape(len(FEATURES), -1)
    square, wanted = matrix[:, : len(FEATURES)], matrix[:, len(FEATURES) :]
    weights = np.linalg.solve(square + np.diag(RIDGE * np.diag(square) + SMALLEST), wanted)
    rows = [(t, f, float(weights[j, i])) for i, t in enumerate(TARGETS) for j, f in enumerate(FEATURES)]
    return series.sparkSession.createDataFrame(rows, "target string, feature string, weight double")


class TrainedPredictor:
    """Forecasts bar after bar with the weights of a trained model."""

    def __init__(self, weights: np.ndarray):
        self.weights = weights

    def predict(self, context: pd.DataFrame, horizon: pd.Series) -> pd.DataFrame:
        logs = bar_logs(context)[-MEMORY - 1 :]
        logs = np.vstack([np.repeat(logs[:1], MEMORY + 1 - len(logs), axis=0), logs])
        start = logs[-1, 0]
        for _ in range(len(horizon)):
            change, *rest = (features(logs[-MEMORY - 1 :]) @ self.weights)[0]
            close = logs[-1, 0] + np.clip(change, -LARGEST_MOVE, LARGEST_MOVE)
            close = np.clip(close, start - LARGEST_MOVE, start + LARGEST_MOVE)
            rest = np.clip(rest, 0, [LARGEST_MOVE, LARGEST_MOVE, -np.log(SMALLEST)])
            logs = np.vstack([logs, [close, *rest]])
        close, above, below, volume = logs[MEMORY + 1 :].T
        opened = np.concatenate([[start], close[:-1]])
        high, low = np.maximum(opened, close) + above, np.minimum(opened, close) - below
        prices = {name: np.exp(value) for name, value in zip(OHLCV_VALUES, (opened, high, low, close))}
        return pd.DataFrame(prices | {"volume": np.expm1(volume)})


def load(spark: SparkSession, path: str) -> TrainedPredictor:
    """The predictor whose weights (see ``train``) were saved as Parquet at ``path``."""
    rows = {(r["target"], r["feature"]): r["weight"] for r in spark.read.parquet(path).collect()}
    return TrainedPredictor(np.array([[rows[target, feature] for target in TARGETS] for feature in FEATURES]))


def train_and_save(series: DataFrame, path: str) -> None:
    """Train on all bars of these series and save the model at ``path``."""
    train(series if "bar_no" in series.columns else number_series(series)).write.parquet(path)

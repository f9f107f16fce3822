"""Whole-topic and per-minute figures: symbol summaries, top symbols, size and latency
quantiles, and distinct active symbols. All are single aggregations with map-side partial
aggregation (sketches for the approximate ones), so a hot symbol never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbars.functions import floor_millis, millis_to_utc
from marketbars.sources.topics import TRADE_ORDER

# percentile_approx keeps a sketch whose rank error is at most 1/accuracy of the count.
QUANTILE_ACCURACY = 10_000
# approx_count_distinct relative standard deviation (HyperLogLog++).
DISTINCT_RSD = 0.01


def summarize_symbols(trades: DataFrame) -> DataFrame:
    order = F.struct(*TRADE_ORDER)
    qty, price = F.col("qty"), F.col("price")
    agg = trades.groupBy("symbol").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.min_by(price, order).alias("open_price"),
        F.max(price).alias("high_price"),
        F.min(price).alias("low_price"),
        F.max_by(price, order).alias("close_price"),
        F.sum(qty).alias("total_qty"),
        F.sum(price * qty).alias("_notional"),
        F.sum(F.when(F.col("side") == "buy", qty).otherwise(F.lit(0.0))).alias("buy_qty"),
        F.sum(F.when(F.col("side") == "sell", qty).otherwise(F.lit(0.0))).alias("sell_qty"),
        F.count(F.lit(1)).alias("trades"),
    )
    return agg.select(
        "symbol", "first_ts", "last_ts", "open_price", "high_price", "low_price", "close_price",
        "total_qty", F.try_divide("_notional", "total_qty").alias("vwap"), "buy_qty", "sell_qty", "trades",
    )


def top_by_notional(trades: DataFrame, n: int = 10) -> DataFrame:
    """rank, symbol, notional, trades for the ``n`` largest notionals (ties by symbol).

    The limit runs as a per-partition top-n before one small final merge; the numbering then
    runs over at most ``n`` rows.
    """
    per_symbol = trades.groupBy("symbol").agg(
        F.sum(F.col("price") * F.col("qty")).alias("notional"),
        F.count(F.lit(1)).alias("trades"),
    )
    order = [F.col("notional").desc_nulls_last(), F.col("symbol").asc()]
    top = per_symbol.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "symbol", "notional", "trades"
    )


def size_quantiles(trades: DataFrame) -> DataFrame:
    """symbol, trades, q50, q90, q99 of trade quantity, over trades with a quantity."""
    sized = trades.where(F.col("qty").isNotNull())
    agg = sized.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("trades"),
        F.percentile_approx("qty", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("_q"),
    )
    return agg.select("symbol", "trades", *[F.col("_q")[i].alias(n) for i, n in enumerate(("q50", "q90", "q99"))])


def active_symbols(trades: DataFrame, window_ms: int = 60_000) -> DataFrame:
    """window_start, trades (exact) and symbols (approximate distinct count) per minute."""
    agg = trades.groupBy(floor_millis("ts", window_ms).alias("_ws")).agg(
        F.count(F.lit(1)).alias("trades"),
        F.approx_count_distinct("symbol", DISTINCT_RSD).alias("symbols"),
    )
    return agg.select(millis_to_utc("_ws").alias("window_start"), "trades", "symbols")


def capture_latency(trades_with_capture: DataFrame) -> DataFrame:
    """symbol, frames, p50_ms, p99_ms, max_ms of receive_ts - ts."""
    lat = (F.col("receive_ts") - F.col("ts")).alias("latency")
    agg = trades_with_capture.select("symbol", lat).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("frames"),
        F.percentile_approx("latency", [0.5, 0.99], QUANTILE_ACCURACY).alias("_q"),
        F.max("latency").alias("max_ms"),
    )
    return agg.select(
        "symbol", "frames", F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p99_ms"), "max_ms"
    )

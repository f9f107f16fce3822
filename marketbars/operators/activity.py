"""When symbols trade and at what prices: bursts of trades, stored price summaries, and a rolling day.

Bursts and price quantiles are built from small mergeable parts. Trades are reduced to parts before
anything is put in order, so a busy symbol's trades never meet in one task, and parts made at different
times, such as by a stream, can be merged later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbars.functions import floor_millis, instant_to_utc, utc_to_millis
from marketbars.sources.topics import TRADE_ORDER

QUIET_MS = 5000
DAY_MS = 86_400_000
# Size of a price summary. With this size a rank is off by about 0.25 % of the trades, and a summary holds
# a few thousand prices at most.
SUMMARY_SIZE = 2000
QUANTILES = {"q05": 0.05, "q50": 0.5, "q95": 0.95}


def burst_parts(trades: DataFrame, quiet_ms: int = QUIET_MS) -> DataFrame:
    """Trades reduced to one row per symbol and interval of ``quiet_ms``, which no burst can end within."""
    order = F.struct(*TRADE_ORDER)
    priced = F.struct(order.alias("order"), "price")
    return trades.groupBy("symbol", floor_millis("ts", quiet_ms).alias("slot")).agg(
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.count("*").alias("trades"),
        F.sum("qty").alias("total_qty"),
        F.min_by(priced, order).alias("first"),
        F.max_by(priced, order).alias("last"),
    )


def merge_bursts(parts: DataFrame, quiet_ms: int = QUIET_MS) -> DataFrame:
    """Bursts of trades from all their parts, made by one or several calls of ``burst_parts``.

    A burst goes on until its symbol does not trade for more than ``quiet_ms``: symbol, start_ts, end_ts,
    trades, total_qty, open_price and close_price.
    """
    in_time = Window.partitionBy("symbol").orderBy("start_ts")
    active_until = F.max("end_ts").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("start_ts") > active_until + quiet_ms, F.lit(True)).cast("long")
    numbered = parts.withColumn("begins", begins).withColumn(
        "burst", F.sum("begins").over(in_time.rowsBetween(Window.unboundedPreceding, 0))
    )
    bursts = numbered.groupBy("symbol", "burst").agg(
        F.min("start_ts").alias("start_ts"),
        F.max("end_ts").alias("end_ts"),
        F.sum("trades").alias("trades"),
        F.sum("total_qty").alias("total_qty"),
        F.min_by("first.price", "first.order").alias("open_price"),
        F.max_by("last.price", "last.order").alias("close_price"),
    )
    return bursts.drop("burst")


def price_summaries(trades: DataFrame) -> DataFrame:
    """One mergeable summary of prices per minute and symbol: window_start, symbol, trades, prices.

    ``prices`` is a quantile sketch of bounded size. Trades without a finite price are left out.
    """
    priced = trades.where(F.abs("price") < float("inf"))
    minutes = priced.groupBy(F.window("event_time", "1 minute").alias("window"), "symbol").agg(
        F.count("*").alias("trades"), F.kll_sketch_agg_double("price", SUMMARY_SIZE).alias("prices")
    )
    return minutes.select(instant_to_utc("window.start").alias("window_start"), "symbol", "trades", "prices")


def price_quantiles(summaries: DataFrame) -> DataFrame:
    """Hourly and daily price quantiles from the summaries of minutes.

    period ('hour' or 'day'), window_start, symbol, trades, q05, q50 and q95. Every quantile is a traded price.
    """
    periods = F.array(
        *[
            F.struct(F.lit(unit).alias("period"), F.date_trunc(unit, "window_start").cast("timestamp_ntz").alias("window_start"))
            for unit in ("hour", "day")
        ]
    )
    merged = (
        summaries.select(F.inline(periods), "symbol", "trades", "prices")
        .groupBy("period", "window_start", "symbol")
        .agg(F.sum("trades").alias("trades"), F.kll_merge_agg_double("prices", SUMMARY_SIZE).alias("prices"))
    )
    quantiles = [F.kll_sketch_get_quantile_double("prices", F.lit(rank)).alias(name) for name, rank in QUANTILES.items()]
    return merged.select("period", "window_start", "symbol", "trades", *quantiles)


def rolling_day(bars: DataFrame) -> DataFrame:
    """For every bar, its symbol's last price, change, range and volume over the 24 hours that end with it.

    Missing minutes are not filled; ``minutes`` counts the bars covered.
    """
    day = Window.partitionBy("symbol").orderBy(utc_to_millis("window_start")).rangeBetween(1 - DAY_MS, 0)
    weight = F.when(F.col("vwap").isNotNull(), F.col("total_qty"))
    return bars.select(
        "window_start",
        "symbol",
        F.count("*").over(day).alias("minutes"),
        F.col("close_price").alias("last_price"),
        F.first("open_price").over(day).alias("open_price"),
        F.max("high_price").over(day).alias("high_price"),
        F.min("low_price").over(day).alias("low_price"),
        F.sum("total_qty").over(day).alias("volume"),
        F.try_divide(F.sum(F.col("vwap") * weight).over(day), F.sum(weight).over(day)).alias("vwap"),
    ).select(
        "window_start",
        "symbol",
        "minutes",
        "last_price",
        "open_price",
        (100 * (F.try_divide("last_price", "open_price") - 1)).alias("change_pct"),
        "high_price",
        "low_price",
        "volume",
        "vwap",
    )

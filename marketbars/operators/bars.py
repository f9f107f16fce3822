"""One-minute (or any tumbling window) trade bars and book liquidity per symbol.

Both aggregates are a single ``groupBy(window, symbol).agg(...)``: Spark plans a partial
aggregate before the shuffle and a final one after, so a busy symbol is reduced on the map side
and the shuffle carries one row per (window, symbol, task). Open and close are ``min_by`` and
``max_by`` over a unique ordering key, which keeps constant state per bar and works in
Structured Streaming, where row-number windows are not allowed.

The same functions take batch or streaming input; a stream applies ``withWatermark`` on
``event_time`` first. Inputs carry ``event_time`` (an instant made from epoch-ms ``ts``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.functions import event_instant, instant_to_utc
from marketbars.schemas import LIQUIDITY_COLUMNS, TRADE_BAR_COLUMNS
from marketbars.sources.topics import TRADE_ORDER

ONE_MINUTE = "1 minute"


def _order_key(order_by: Sequence[str | Column]) -> Column:
    cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    return F.struct(*[c.alias(f"k{i}") for i, c in enumerate(cols)])


def _with_event_time(df: DataFrame) -> DataFrame:
    if "event_time" in df.columns:
        return df
    return df.withColumn("event_time", event_instant("ts"))


def bar_state(
    trades: DataFrame,
    window: str = ONE_MINUTE,
    order_by: Sequence[str | Column] = TRADE_ORDER,
    as_written: bool = False,
) -> DataFrame:
    """Mergeable per-bar state: key, first/last ordering key and price, high, low and sums.

    ``as_written`` reproduces the original job: trades ordered by whole-second time (then the
    remaining keys), and close taken from the same end as open.
    """
    trades = _with_event_time(trades)
    keys = list(order_by)
    if as_written:
        keys = [F.floor(F.col("ts") / F.lit(1000)).cast("bigint")] + keys[1:]
    ord_key = _order_key(keys)
    qty, price, side = F.col("qty"), F.col("price"), F.col("side")
    first = F.min_by(F.struct(ord_key.alias("ord"), price.alias("price")), ord_key)
    last = F.max_by(F.struct(ord_key.alias("ord"), price.alias("price")), ord_key)
    return trades.groupBy(F.window("event_time", window).alias("window"), "symbol").agg(
        first.alias("first"),
        (first if as_written else last).alias("last"),
        F.max(price).alias("high_price"),
        F.min(price).alias("low_price"),
        F.sum(qty).alias("total_qty"),
        F.sum(price * qty).alias("notional"),
        F.sum(F.when(side == "buy", qty).otherwise(F.lit(0.0))).alias("buy_qty"),
        F.sum(F.when(side == "sell", qty).otherwise(F.lit(0.0))).alias("sell_qty"),
        F.count(F.lit(1)).alias("trades"),
    )


def combine_bar_states(states: DataFrame, *more: Column) -> DataFrame:
    """Merge several states of the same bars (for example one per backfill slice) into one.

    ``more`` are further aggregates over the merged states.
    """
    return states.groupBy("window", "symbol").agg(
        F.min_by("first", F.col("first.ord")).alias("first"),
        F.max_by("last", F.col("last.ord")).alias("last"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.sum("total_qty").alias("total_qty"),
        F.sum("notional").alias("notional"),
        F.sum("buy_qty").alias("buy_qty"),
        F.sum("sell_qty").alias("sell_qty"),
        F.sum("trades").alias("trades"),
        *more,
    )


def finish_bars(state: DataFrame, *more: str) -> DataFrame:
    """Bars from their state, in the trade bar table's column order, then the state's columns ``more``."""
    return state.select(
        instant_to_utc("window.start").alias("window_start"),
        "symbol",
        F.col("first.price").alias("open_price"),
        "high_price",
        "low_price",
        F.col("last.price").alias("close_price"),
        "total_qty",
        F.try_divide("notional", "total_qty").alias("vwap"),
        "buy_qty",
        "sell_qty",
        *more,
    ).select(*TRADE_BAR_COLUMNS, *more)


def hourly_trade_bars(trades: DataFrame) -> DataFrame:
    """Hourly bars of trades, plus ``minutes`` (distinct minutes that have trades).

    Trades are reduced to one state per minute first, so a busy symbol's hour is spread over tasks.
    """
    minutes = bar_state(trades).withColumn("window", F.window("window.start", "1 hour"))
    return finish_bars(combine_bar_states(minutes, F.count(F.lit(1)).alias("minutes")), "minutes")


def trade_bars(
    trades: DataFrame,
    window: str = ONE_MINUTE,
    order_by: Sequence[str | Column] = TRADE_ORDER,
    as_written: bool = False,
) -> DataFrame:
    """OHLCV bars per tumbling window and symbol.

    open/close: price of the first/last trade in ``order_by`` order; high/low: max/min non-null
    price; total_qty: sum of qty; vwap: sum(price*qty) over trades having both / total_qty, null
    when total_qty is 0; buy_qty/sell_qty: qty where side is exactly 'buy'/'sell', else 0.
    A window without trades has no row.
    """
    return finish_bars(bar_state(trades, window, order_by, as_written))


def book_liquidity(levels: DataFrame, window: str = ONE_MINUTE, as_written: bool = False) -> DataFrame:
    """Liquidity per tumbling window and symbol, summed over every level of every snapshot.

    bid/ask: qty where order_type is exactly 'bid'/'ask' ('buy'/'sell' when ``as_written``);
    total: all qty; imbalance: (bid - ask) / total; vwap: sum(price*qty) / total; both null
    when total is 0. A resting order counts once per snapshot it appears in.
    """
    levels = _with_event_time(levels)
    bid_label, ask_label = ("buy", "sell") if as_written else ("bid", "ask")
    qty, price, side = F.col("qty"), F.col("price"), F.col("order_type")
    agg = levels.groupBy(F.window("event_time", window).alias("window"), "symbol").agg(
        F.sum(F.when(side == bid_label, qty).otherwise(F.lit(0.0))).alias("bid_liquidity"),
        F.sum(F.when(side == ask_label, qty).otherwise(F.lit(0.0))).alias("ask_liquidity"),
        F.sum(qty).alias("total_liquidity"),
        F.sum(price * qty).alias("notional"),
    )
    return agg.select(
        instant_to_utc("window.start").alias("window_start"),
        "symbol",
        "bid_liquidity",
        "ask_liquidity",
        "total_liquidity",
        F.try_divide(F.col("bid_liquidity") - F.col("ask_liquidity"), F.col("total_liquidity")).alias("imbalance"),
        F.try_divide("notional", "total_liquidity").alias("vwap"),
    ).select(*LIQUIDITY_COLUMNS)

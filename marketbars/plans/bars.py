"""Jobs that aggregate the trade and book topics into bars, liquidity and per-symbol figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketbars.operators.bars import book_liquidity as liquidity_of
from marketbars.operators.bars import trade_bars as bars_of
from marketbars.operators.ranks import rank_trades
from marketbars.operators.stats import (
    active_symbols,
    size_quantiles,
    summarize_symbols,
    top_by_notional,
)
from marketbars.operators.panel import join_bars_liquidity
from marketbars.plans.sql import (
    DECODED_LEVELS,
    DECODED_TRADES,
    TRADE_ORDER_SQL,
    bars_select,
    liquidity_select,
    minute_start,
)
from marketbars.sources.tables import read_table
from marketbars.sources.topics import book_events, trade_events


def trades_of(spark: SparkSession, folder: str) -> DataFrame:
    return trade_events(read_table(spark, folder, "trade_messages"))


def levels_of(spark: SparkSession, folder: str) -> DataFrame:
    return book_events(read_table(spark, folder, "book_messages"))


# -- trade bars -------------------------------------------------------------------------------


def trade_bars(spark: SparkSession, folder: str) -> DataFrame:
    """One-minute OHLCV bars per symbol over every counting trade message, however late."""
    return bars_of(trades_of(spark, folder))


TRADE_BARS_SQL = f"WITH {DECODED_TRADES}\n{bars_select('trades', TRADE_ORDER_SQL)}"


def trade_bars_as_written(spark: SparkSession, folder: str) -> DataFrame:
    """The original bar job as it was written: whole-second ordering and close equal to open."""
    return bars_of(trades_of(spark, folder), as_written=True)


TRADE_BARS_AS_WRITTEN_SQL = (
    f"WITH {DECODED_TRADES}\n"
    + bars_select("trades", "ts // 1000, msg_ts, partition_id, msg_offset", close_like_open=True)
)


def trade_bars_5min(spark: SparkSession, folder: str) -> DataFrame:
    """Five-minute bars aligned to UTC, the bar job with a wider window."""
    return bars_of(trades_of(spark, folder), window="5 minutes")


TRADE_BARS_5MIN_SQL = f"WITH {DECODED_TRADES}\n{bars_select('trades', TRADE_ORDER_SQL, width_ms=300000)}"


def trade_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Each trade's position within its one-minute bar, forwards and backwards."""
    return rank_trades(trades_of(spark, folder))


TRADE_RANKS_SQL = f"""WITH {DECODED_TRADES}
SELECT partition_id, msg_offset, {minute_start('ts')} AS window_start, symbol,
       CAST(row_number() OVER (PARTITION BY ts // 60000, symbol ORDER BY {TRADE_ORDER_SQL}) AS INTEGER) AS rn_asc,
       CAST(row_number() OVER (PARTITION BY ts // 60000, symbol ORDER BY ts DESC, msg_ts DESC, partition_id DESC, msg_offset DESC) AS INTEGER) AS rn_desc
FROM trades"""


# -- liquidity --------------------------------------------------------------------------------


def book_liquidity(spark: SparkSession, folder: str) -> DataFrame:
    """One-minute bid, ask and total liquidity, imbalance and VWAP per symbol over every level."""
    return liquidity_of(levels_of(spark, folder))


BOOK_LIQUIDITY_SQL = f"WITH {DECODED_LEVELS}\n{liquidity_select('levels')}"


def book_liquidity_as_written(spark: SparkSession, folder: str) -> DataFrame:
    """The original liquidity job, which tests order_type against 'buy' and 'sell'."""
    return liquidity_of(levels_of(spark, folder), as_written=True)


BOOK_LIQUIDITY_AS_WRITTEN_SQL = f"WITH {DECODED_LEVELS}\n{liquidity_select('levels', 'buy', 'sell')}"


def minute_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Trade bars and liquidity computed from both topics, side by side per minute and symbol."""
    return join_bars_liquidity(bars_of(trades_of(spark, folder)), liquidity_of(levels_of(spark, folder)))


MINUTE_PANEL_SQL = f"""WITH {DECODED_TRADES}, {DECODED_LEVELS},
bars AS ({bars_select('trades', TRADE_ORDER_SQL)}),
liq AS ({liquidity_select('levels')})
SELECT coalesce(b.window_start, l.window_start) AS window_start, coalesce(b.symbol, l.symbol) AS symbol,
       b.open_price, b.high_price, b.low_price, b.close_price, b.total_qty, b.vwap AS trade_vwap,
       b.buy_qty, b.sell_qty, l.bid_liquidity, l.ask_liquidity, l.total_liquidity, l.imbalance,
       l.vwap AS book_vwap
FROM bars b FULL OUTER JOIN liq l ON b.window_start = l.window_start AND b.symbol = l.symbol"""


# -- whole-topic figures ----------------------------------------------------------------------


def symbol_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol over the whole topic: first/last time and price, range, volume, VWAP, count."""
    return summarize_symbols(trades_of(spark, folder))


SYMBOL_SUMMARY_SQL = f"""WITH {DECODED_TRADES}
SELECT symbol, min(ts) AS first_ts, max(ts) AS last_ts,
       first(price ORDER BY {TRADE_ORDER_SQL}) AS open_price,
       max(price) AS high_price, min(price) AS low_price,
       last(price ORDER BY {TRADE_ORDER_SQL}) AS close_price,
       sum(qty) AS total_qty,
       CASE WHEN sum(qty) <> 0 THEN sum(price * qty) / sum(qty) END AS vwap,
       sum(CASE WHEN side = 'buy' THEN qty ELSE 0 END) AS buy_qty,
       sum(CASE WHEN side = 'sell' THEN qty ELSE 0 END) AS sell_qty,
       count(*) AS trades
FROM trades GROUP BY symbol"""


def top_symbols_by_notional(spark: SparkSession, folder: str) -> DataFrame:
    """The ten symbols with the largest traded notional, ranked 1 to 10."""
    return top_by_notional(trades_of(spark, folder), n=10)


TOP_SYMBOLS_BY_NOTIONAL_SQL = f"""WITH {DECODED_TRADES}
SELECT CAST(row_number() OVER (ORDER BY notional DESC NULLS LAST, symbol) AS INTEGER) AS rank, symbol, notional, trades
FROM (SELECT symbol, sum(price * qty) AS notional, count(*) AS trades FROM trades GROUP BY symbol)
ORDER BY notional DESC NULLS LAST, symbol LIMIT 10"""


def trade_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile trade size per symbol (rank error well under 1%)."""
    return size_quantiles(trades_of(spark, folder))


def active_symbols_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Trades and an approximate distinct count of traded symbols per minute."""
    return active_symbols(trades_of(spark, folder))

"""Jobs on trading activity: bursts, bars without re-sent messages, price quantiles, a rolling day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketbars.operators import activity
from marketbars.plans.sql import DECODED_TRADES, TRADE_ORDER_SQL, bars_select
from marketbars.plans.streams import bar_table
from marketbars.session import materialize, new_run_dir
from marketbars.sources.tables import read_table, stream_table
from marketbars.sources.topics import trade_events
from marketbars.streaming.backfill import state_table
from marketbars.streaming.pipelines import run_to_end
from marketbars.streaming.resends import start_distinct_bars


def trading_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Each symbol's trades grouped into bursts that more than five quiet seconds separate."""
    trades = trade_events(read_table(spark, folder, "trade_messages"))
    return activity.merge_bursts(activity.burst_parts(trades))


TRADING_BURSTS_SQL = f"""WITH {DECODED_TRADES},
flagged AS (
    SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY symbol ORDER BY {TRADE_ORDER_SQL}) <= 5000 THEN 0 ELSE 1 END AS begins
    FROM trades
),
numbered AS (
    SELECT *, sum(begins) OVER (PARTITION BY symbol ORDER BY {TRADE_ORDER_SQL} ROWS UNBOUNDED PRECEDING) AS burst FROM flagged
)
SELECT symbol, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS trades, sum(qty) AS total_qty,
       first(price ORDER BY {TRADE_ORDER_SQL}) AS open_price, last(price ORDER BY {TRADE_ORDER_SQL}) AS close_price
FROM numbered GROUP BY symbol, burst"""


def trade_bars_without_resends(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the trade topic into one-minute bars that count every re-sent message once."""
    run = new_run_dir(spark, "trade_bars_without_resends")
    bars, state = bar_table(spark, f"{run}/bars"), state_table(spark, f"{run}/state").create()
    messages = stream_table(spark, folder, "trade_messages")
    run_to_end(start_distinct_bars(messages, bars, state, f"{run}/checkpoint", available_now=True))
    return bars.read()


TRADE_BARS_WITHOUT_RESENDS_SQL = f"""WITH {DECODED_TRADES},
first_copies AS (
    SELECT partition_id, msg_offset FROM trade_messages
    QUALIFY row_number() OVER (PARTITION BY value ORDER BY msg_ts, partition_id, msg_offset) = 1
),
sent_once AS (SELECT t.* FROM trades t JOIN first_copies f ON f.partition_id = t.partition_id AND f.msg_offset = t.msg_offset)
{bars_select('sent_once', TRADE_ORDER_SQL)}"""


def price_quantile_store(spark: SparkSession, folder: str) -> DataFrame:
    """Store a small summary of prices per minute, and answer hourly and daily quantiles from these alone."""
    trades = trade_events(read_table(spark, folder, "trade_messages"))
    return activity.price_quantiles(materialize(activity.price_summaries(trades), "price_summaries"))


def rolling_day_ticker(spark: SparkSession, folder: str) -> DataFrame:
    """For every stored minute, each symbol's price change, range and volume over the last 24 hours."""
    return activity.rolling_day(read_table(spark, folder, "trade_agg_1min"))


ROLLING_DAY_TICKER_SQL = """
SELECT b.window_start, b.symbol, count(*) AS minutes, any_value(b.close_price) AS last_price,
       arg_min_null(d.open_price, d.window_start) AS open_price,
       CASE WHEN arg_min_null(d.open_price, d.window_start) <> 0
            THEN 100 * (any_value(b.close_price) / arg_min_null(d.open_price, d.window_start) - 1) END AS change_pct,
       max(d.high_price) AS high_price, min(d.low_price) AS low_price, sum(d.total_qty) AS volume,
       CASE WHEN sum(d.total_qty) FILTER (d.vwap IS NOT NULL) <> 0
            THEN sum(d.vwap * d.total_qty) / sum(d.total_qty) FILTER (d.vwap IS NOT NULL) END AS vwap
FROM trade_agg_1min b
JOIN trade_agg_1min d ON d.symbol = b.symbol AND d.window_start <= b.window_start
 AND d.window_start > b.window_start - INTERVAL 24 HOUR
GROUP BY b.window_start, b.symbol"""

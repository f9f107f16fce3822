"""Jobs that replay a 5-second event-time watermark over the topics: which records a live
stream would drop, and the bars and liquidity it would therefore produce."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.functions import floor_millis, millis_to_utc
from marketbars.operators.bars import book_liquidity, trade_bars
from marketbars.operators.watermark import book_watermarks, trade_watermarks
from marketbars.plans.sql import DECODED_LEVELS, DECODED_TRADES, TRADE_ORDER_SQL, bars_select, liquidity_select, minute_start
from marketbars.session import materialize, new_run_dir
from marketbars.sources.tables import read_table, stream_table
from marketbars.sources.topics import trade_events, with_levels
from marketbars.streaming.late import LateTrades, start_late_trades
from marketbars.streaming.pipelines import run_to_end

_ARRIVAL_SQL = "msg_ts, partition_id, msg_offset"


def _trade_marks(spark: SparkSession, folder: str) -> DataFrame:
    # The replay reads its input twice (records and bucket summaries): decode once, write it narrow.
    events = materialize(trade_events(read_table(spark, folder, "trade_messages")).drop("event_time"), "trade_events")
    return trade_watermarks(events)


def _book_marks(spark: SparkSession, folder: str) -> DataFrame:
    decoded = with_levels(read_table(spark, folder, "book_messages")).select("partition_id", "msg_offset", "msg_ts", "levels")
    return book_watermarks(materialize(decoded, "book_levels"))


def late_trade_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Trade records a 5-second watermark would drop because their minute had already closed."""
    late = _trade_marks(spark, folder).where("late")
    return late.select(
        "partition_id",
        "msg_offset",
        "msg_ts",
        "symbol",
        "ts",
        millis_to_utc(floor_millis("ts", 60_000)).alias("window_start"),
        "watermark_ms",
    )


_TRADE_MARKS_SQL = f"""
marked AS (
    SELECT *, max(ts) OVER (ORDER BY {_ARRIVAL_SQL} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000 AS watermark_ms
    FROM trades
),
late AS (SELECT * FROM marked WHERE ts - ((ts % 60000) + 60000) % 60000 + 60000 <= watermark_ms)"""

LATE_TRADE_MESSAGES_SQL = f"""WITH {DECODED_TRADES}, {_TRADE_MARKS_SQL}
SELECT partition_id, msg_offset, msg_ts, symbol, ts, {minute_start('ts')} AS window_start, watermark_ms FROM late"""


def trade_bars_watermarked(spark: SparkSession, folder: str) -> DataFrame:
    """One-minute bars as a live stream with a 5-second watermark would build them."""
    return trade_bars(_trade_marks(spark, folder).where(~F.col("late")))


TRADE_BARS_WATERMARKED_SQL = f"""WITH {DECODED_TRADES}, {_TRADE_MARKS_SQL},
on_time AS (SELECT * FROM marked WHERE watermark_ms IS NULL OR ts - ((ts % 60000) + 60000) % 60000 + 60000 > watermark_ms)
{bars_select('on_time', TRADE_ORDER_SQL)}"""


def late_book_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Book levels a 5-second watermark would drop because their minute had already closed."""
    late = _book_marks(spark, folder).where("late")
    return late.select(
        "partition_id",
        "msg_offset",
        "level_index",
        "symbol",
        "ts",
        millis_to_utc(floor_millis("ts", 60_000)).alias("window_start"),
        "watermark_ms",
    )


_BOOK_MARKS_SQL = f"""
msg_marks AS (
    SELECT partition_id, msg_offset,
           max(mx) OVER (ORDER BY {_ARRIVAL_SQL} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000 AS watermark_ms
    FROM (SELECT partition_id, msg_offset, msg_ts, max(ts) AS mx FROM levels GROUP BY ALL)
),
marked_levels AS (
    SELECT l.*, m.watermark_ms,
           coalesce(l.ts - ((l.ts % 60000) + 60000) % 60000 + 60000 <= m.watermark_ms, false) AS late
    FROM levels l JOIN msg_marks m USING (partition_id, msg_offset)
)"""

LATE_BOOK_MESSAGES_SQL = f"""WITH {DECODED_LEVELS}, {_BOOK_MARKS_SQL}
SELECT partition_id, msg_offset, level_index, symbol, ts, {minute_start('ts')} AS window_start, watermark_ms
FROM marked_levels WHERE late"""


def liquidity_watermarked(spark: SparkSession, folder: str) -> DataFrame:
    """One-minute liquidity as a live stream with a 5-second watermark would build it."""
    return book_liquidity(_book_marks(spark, folder).where(~F.col("late")))


LIQUIDITY_WATERMARKED_SQL = f"""WITH {DECODED_LEVELS}, {_BOOK_MARKS_SQL},
on_time AS (SELECT * FROM marked_levels WHERE NOT late)
{liquidity_select('on_time')}"""


def late_trade_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the trade topic into published bars, keep the trades that came too late for them, and
    return each bar that these correct."""
    run = new_run_dir(spark, "late_trade_corrections")
    tables = LateTrades(spark, f"{run}/tables").create()
    run_to_end(start_late_trades(stream_table(spark, folder, "trade_messages"), tables, f"{run}/checkpoint", available_now=True))
    return tables.corrections()


LATE_TRADE_CORRECTIONS_SQL = f"""WITH {DECODED_TRADES},
sliced AS (SELECT *, epoch_us(msg_ts) // 600000000 AS slice FROM trades),
newest AS (SELECT slice, max(ts) AS ts FROM sliced GROUP BY slice),
watermarks AS (
    SELECT slice, max(ts) OVER (ORDER BY slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000 AS watermark FROM newest
),
marked AS (
    SELECT s.*, coalesce(ts - ((ts % 60000) + 60000) % 60000 + 60000 <= watermark, false) AS late
    FROM sliced s JOIN watermarks w ON s.slice = w.slice
),
on_time AS (SELECT * FROM marked WHERE NOT late),
late AS (SELECT {minute_start('ts')} AS window_start, symbol, count(*) AS late_trades FROM marked WHERE late GROUP BY 1, 2),
published AS ({bars_select('on_time', TRADE_ORDER_SQL)}),
corrected AS ({bars_select('marked', TRADE_ORDER_SQL)})
SELECT c.window_start, c.symbol, late_trades, p.close_price AS published_close, p.total_qty AS published_qty,
       c.open_price, c.high_price, c.low_price, c.close_price, c.total_qty, c.vwap, c.buy_qty, c.sell_qty
FROM late l JOIN corrected c ON l.window_start = c.window_start AND l.symbol = c.symbol
LEFT JOIN published p ON l.window_start = p.window_start AND l.symbol = p.symbol"""

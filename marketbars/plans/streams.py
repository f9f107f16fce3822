"""Jobs that run the streaming pipelines, merges and backfill over a folder's tables and
return the resulting table.

Streams read the topic tables of the folder as file streams and run with ``availableNow``:
they consume everything landed, emit what their output mode allows, and stop. Working tables
and checkpoints go to a fresh run folder under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketbars.operators.bars import book_liquidity, trade_bars
from marketbars.plans.feeds import (
    FLATTEN_DEPTH_SQL,
    LIQUIDITY_FROM_DEPTH_FRAMES_SQL,
    NORMALIZE_TRADES_SQL,
    TRADE_BARS_FROM_FRAMES_SQL,
)
from marketbars.plans.sql import DECODED_LEVELS, DECODED_TRADES, TRADE_ORDER_SQL, bars_select, liquidity_select
from marketbars.schemas import KEY_COLUMNS, LIQUIDITY, LIQUIDITY_COLUMNS, TRADE_BAR, TRADE_BAR_COLUMNS
from marketbars.session import materialize, new_run_dir
from marketbars.sources.keyed_table import KeyedTable
from marketbars.sources.tables import read_table, stream_table
from marketbars.sources.topics import book_events, trade_events
from marketbars.streaming import pipelines as pl
from marketbars.streaming.backfill import backfill_trade_bars, state_table
from marketbars.streaming.ingest import read_published_trades, start_depth_ingest, start_trade_ingest


def bar_table(spark: SparkSession, path: str, initial: DataFrame | None = None) -> KeyedTable:
    """A keyed trade bar table at ``path``, created from ``initial`` (for example the stored table)."""
    return KeyedTable(spark, path, TRADE_BAR, KEY_COLUMNS).create(initial)


def liquidity_table(spark: SparkSession, path: str, initial: DataFrame | None = None) -> KeyedTable:
    """A keyed liquidity table at ``path``, created from ``initial``."""
    return KeyedTable(spark, path, LIQUIDITY, KEY_COLUMNS).create(initial)


# -- upserting streams ------------------------------------------------------------------------


def trade_bar_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the trade topic into one-minute bars with a 5-second watermark, upserting each
    revised bar into a copy of the stored bar table; returns that table after one pass."""
    run = new_run_dir(spark, "trade_bar_stream")
    table = bar_table(spark, f"{run}/table", read_table(spark, folder, "trade_agg_1min"))
    q = pl.start_trade_bars(stream_table(spark, folder, "trade_messages"), table, f"{run}/checkpoint", available_now=True)
    pl.run_to_end(q)
    return table.read()


def book_liquidity_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the book topic into one-minute liquidity with a 5-second watermark, upserting
    each revised row into a copy of the stored liquidity table."""
    run = new_run_dir(spark, "book_liquidity_stream")
    table = liquidity_table(spark, f"{run}/table", read_table(spark, folder, "ob_agg_1min"))
    q = pl.start_book_liquidity(stream_table(spark, folder, "book_messages"), table, f"{run}/checkpoint", available_now=True)
    pl.run_to_end(q)
    return table.read()


def stream_trade_bars_unbounded(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the trade topic into bars with no watermark: every minute stays revisable."""
    run = new_run_dir(spark, "stream_trade_bars_unbounded")
    table = bar_table(spark, f"{run}/table")
    q = pl.start_trade_bars(
        stream_table(spark, folder, "trade_messages"), table, f"{run}/checkpoint", delay=None, available_now=True
    )
    pl.run_to_end(q)
    return table.read()


def trade_bars_from_frames_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream captured trade frames straight into one-minute bars with a 5-second watermark,
    upserted into an empty keyed bar table; returns the table after one pass."""
    run = new_run_dir(spark, "trade_bars_from_frames_stream")
    table = bar_table(spark, f"{run}/table")
    q = pl.start_frame_bars(stream_table(spark, folder, "trade_frames"), table, f"{run}/checkpoint", available_now=True)
    pl.run_to_end(q)
    return table.read()


def liquidity_from_depth_frames_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream captured depth snapshots straight into one-minute liquidity with a 5-second
    watermark, upserted into an empty keyed liquidity table; returns the table after one pass."""
    run = new_run_dir(spark, "liquidity_from_depth_frames_stream")
    table = liquidity_table(spark, f"{run}/table")
    q = pl.start_depth_frame_liquidity(
        stream_table(spark, folder, "depth_frames"), table, f"{run}/checkpoint", available_now=True
    )
    pl.run_to_end(q)
    return table.read()


# -- final-only streams -----------------------------------------------------------------------


def stream_final_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the trade topic into bars emitted once, when final, to date-partitioned Parquet."""
    run = new_run_dir(spark, "stream_final_bars")
    q = pl.start_final_bars(stream_table(spark, folder, "trade_messages"), f"{run}/out", f"{run}/checkpoint", True)
    pl.run_to_end(q)
    return spark.read.parquet(f"{run}/out").select(*TRADE_BAR_COLUMNS)


def stream_final_liquidity(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the book topic into liquidity emitted once, when final, to date-partitioned Parquet."""
    run = new_run_dir(spark, "stream_final_liquidity")
    q = pl.start_final_liquidity(stream_table(spark, folder, "book_messages"), f"{run}/out", f"{run}/checkpoint", True)
    pl.run_to_end(q)
    return spark.read.parquet(f"{run}/out").select(*LIQUIDITY_COLUMNS)


# -- batch merges -----------------------------------------------------------------------------


def upsert_trade_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Merge bars computed from the trade topic into a copy of the stored bar table, then merge
    the same batch again; the second merge changes nothing."""
    run = new_run_dir(spark, "upsert_trade_bars")
    table = bar_table(spark, f"{run}/table", read_table(spark, folder, "trade_agg_1min"))
    fresh = materialize(trade_bars(trade_events(read_table(spark, folder, "trade_messages"))), "fresh_rows")
    table.merge(fresh)
    table.merge(fresh)
    return table.read()


def upsert_book_liquidity(spark: SparkSession, folder: str) -> DataFrame:
    """Merge liquidity computed from the book topic into a copy of the stored liquidity table,
    twice."""
    run = new_run_dir(spark, "upsert_book_liquidity")
    table = liquidity_table(spark, f"{run}/table", read_table(spark, folder, "ob_agg_1min"))
    fresh = materialize(book_liquidity(book_events(read_table(spark, folder, "book_messages"))), "fresh_rows")
    table.merge(fresh)
    table.merge(fresh)
    return table.read()


def trade_bar_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill a copy of the stored bar table from the trade topic one arrival hour at a time."""
    run = new_run_dir(spark, "trade_bar_backfill")
    table = bar_table(spark, f"{run}/table", read_table(spark, folder, "trade_agg_1min"))
    state = state_table(spark, f"{run}/state").create()
    backfill_trade_bars(read_table(spark, folder, "trade_messages"), table, state)
    return table.read()


# -- frame ingest -----------------------------------------------------------------------------


def trade_frame_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest captured trade frames: publish valid trades as JSON messages, quarantine the
    rest; returns the trades as published (parsed back from the messages)."""
    run = new_run_dir(spark, "trade_frame_ingest")
    q = start_trade_ingest(
        stream_table(spark, folder, "trade_frames"), f"{run}/topic", f"{run}/quarantine", f"{run}/checkpoint", True
    )
    pl.run_to_end(q)
    return read_published_trades(spark, f"{run}/topic")


def depth_frame_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest captured depth snapshots: publish one JSON array of valid levels per frame,
    quarantine bad frames and levels; returns the valid levels."""
    run = new_run_dir(spark, "depth_frame_ingest")
    q = start_depth_ingest(
        stream_table(spark, folder, "depth_frames"),
        f"{run}/topic",
        f"{run}/levels",
        f"{run}/quarantine",
        f"{run}/checkpoint",
        True,
    )
    pl.run_to_end(q)
    return spark.read.parquet(f"{run}/levels").select("symbol", "ts", "price", "qty", "order_type", "seq", "level")


# -- DuckDB SQL -------------------------------------------------------------------------------

def _upserted(table: str, fresh: str) -> str:
    return f"""
SELECT * FROM {fresh}
UNION ALL
SELECT * FROM {table} s
WHERE NOT EXISTS (SELECT 1 FROM {fresh} f WHERE f.window_start = s.window_start AND f.symbol = s.symbol)"""


# The stored bar table with every key recomputed from the topic replacing its stored row.
UPSERTED_TRADE_BARS_SQL = f"""WITH {DECODED_TRADES},
fresh AS ({bars_select('trades', TRADE_ORDER_SQL)})
{_upserted('trade_agg_1min', 'fresh')}"""

# The stored liquidity table with every key recomputed from the topic replacing its stored row.
UPSERTED_LIQUIDITY_SQL = f"""WITH {DECODED_LEVELS},
fresh AS ({liquidity_select('levels')})
{_upserted('ob_agg_1min', 'fresh')}"""

TRADE_BAR_STREAM_SQL = UPSERTED_TRADE_BARS_SQL
BOOK_LIQUIDITY_STREAM_SQL = UPSERTED_LIQUIDITY_SQL
UPSERT_TRADE_BARS_SQL = UPSERTED_TRADE_BARS_SQL
UPSERT_BOOK_LIQUIDITY_SQL = UPSERTED_LIQUIDITY_SQL
TRADE_BAR_BACKFILL_SQL = UPSERTED_TRADE_BARS_SQL
STREAM_TRADE_BARS_UNBOUNDED_SQL = f"WITH {DECODED_TRADES}\n{bars_select('trades', TRADE_ORDER_SQL)}"

STREAM_FINAL_BARS_SQL = f"""WITH {DECODED_TRADES},
fresh AS ({bars_select('trades', TRADE_ORDER_SQL)})
SELECT * FROM fresh WHERE epoch_ms(window_start) + 60000 <= (SELECT max(ts) FROM trades) - 5000"""

STREAM_FINAL_LIQUIDITY_SQL = f"""WITH {DECODED_LEVELS},
fresh AS ({liquidity_select('levels')})
SELECT * FROM fresh WHERE epoch_ms(window_start) + 60000 <= (SELECT max(ts) FROM levels) - 5000"""

TRADE_FRAME_INGEST_SQL = NORMALIZE_TRADES_SQL
DEPTH_FRAME_INGEST_SQL = FLATTEN_DEPTH_SQL
TRADE_BARS_FROM_FRAMES_STREAM_SQL = TRADE_BARS_FROM_FRAMES_SQL
LIQUIDITY_FROM_DEPTH_FRAMES_STREAM_SQL = LIQUIDITY_FROM_DEPTH_FRAMES_SQL

"""The whole system in one run: captured feeds, published topics, result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.operators.panel import join_bars_liquidity
from marketbars.plans.feeds import LIQUIDITY_FROM_DEPTH_FRAMES_SQL, TRADE_BARS_FROM_FRAMES_SQL
from marketbars.plans.streams import bar_table, liquidity_table
from marketbars.session import new_run_dir
from marketbars.sources.keyed_table import KeyedTable
from marketbars.sources.tables import read_table, stream_table
from marketbars.streaming import ingest
from marketbars.streaming import pipelines as pl


def published_book_records(messages: DataFrame) -> DataFrame:
    """Published book messages with the columns of topic records that decoding keeps."""
    record = {"partition_id": F.lit(0), "msg_offset": F.lit(0).cast("bigint"), "msg_ts": F.lit(None).cast("timestamp")}
    return messages.withColumns(record)


def run_links(spark: SparkSession, folder: str, run: str, bars: KeyedTable, liquidity: KeyedTable) -> None:
    """Let every stream take in what has landed, each from its checkpoint under ``run``, and stop.

    Captured trade and depth frames of ``folder`` are published to the topics under ``run``, and the
    published messages are built into bars and liquidity. Run again at any time to go on.
    """
    trades, books = f"{run}/raw_trade", f"{run}/raw_order_book"
    ingests = [
        ingest.start_trade_ingest(stream_table(spark, folder, "trade_frames"), trades, f"{run}/trade_rejects", f"{run}/ck/trades", True),
        ingest.start_depth_ingest(
            stream_table(spark, folder, "depth_frames"), books, f"{run}/levels", f"{run}/depth_rejects", f"{run}/ck/depth", True
        ),
    ]
    for query in ingests:
        pl.run_to_end(query)
    published = ingest.typed_published_trades(ingest.stream_published(spark, trades))
    levels = published_book_records(ingest.stream_published(spark, books))
    results = [
        pl.upsert_stream(pl.captured_bar_rows(published), bars, f"{run}/ck/bars", available_now=True),
        pl.start_book_liquidity(levels, liquidity, f"{run}/ck/liquidity", available_now=True),
    ]
    for query in results:
        pl.run_to_end(query)


def feeds_to_result_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Empty both result tables, publish both captured feeds, and rebuild the tables from the topics.

    All streams are then started once more from their checkpoints, which changes nothing. Returns the
    refilled tables side by side.
    """
    run = new_run_dir(spark, "feeds_to_result_tables")
    bars = bar_table(spark, f"{run}/bars", read_table(spark, folder, "trade_agg_1min")).reset()
    liquidity = liquidity_table(spark, f"{run}/liquidity", read_table(spark, folder, "ob_agg_1min")).reset()
    for _ in range(2):
        run_links(spark, folder, run, bars, liquidity)
    return join_bars_liquidity(bars.read(), liquidity.read())


# Bars and liquidity straight from the captured frames, side by side.
FEEDS_TO_RESULT_TABLES_SQL = f"""WITH bars AS ({TRADE_BARS_FROM_FRAMES_SQL}),
liq AS ({LIQUIDITY_FROM_DEPTH_FRAMES_SQL})
SELECT coalesce(b.window_start, l.window_start) AS window_start, coalesce(b.symbol, l.symbol) AS symbol,
       b.open_price, b.high_price, b.low_price, b.close_price, b.total_qty, b.vwap AS trade_vwap,
       b.buy_qty, b.sell_qty, l.bid_liquidity, l.ask_liquidity, l.total_liquidity, l.imbalance,
       l.vwap AS book_vwap
FROM bars b FULL OUTER JOIN liq l ON b.window_start = l.window_start AND b.symbol = l.symbol"""

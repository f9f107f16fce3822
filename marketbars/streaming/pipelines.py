"""Streaming bar and liquidity jobs.

Each job reads a topic as a stream with its declared schema, decodes it, sets a 5-second
event-time watermark, aggregates per one-minute window and symbol, and writes:

* ``update`` mode into a keyed table: every trigger's revised rows are merged on
  (window_start, symbol) under the stream's name and batch number, so a batch replayed after a
  failure changes nothing, and other writers may merge in between;
* ``append`` mode into Parquet partitioned by UTC date: each row is written once, when its
  minute is closed by the watermark; the file sink's commit log keeps restarts free of
  duplicate files or rows.

A stream keeps its progress in a checkpoint folder and resumes from it. Triggers default to a
10-second processing-time interval; ``available_now=True`` consumes what has landed and stops.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketbars.functions import event_instant
from marketbars.operators.bars import book_liquidity, trade_bars
from marketbars.session import read_text_file, write_text_file
from marketbars.sources.frames import flatten_depth, normalize_trades
from marketbars.sources.keyed_table import KeyedTable
from marketbars.sources.topics import book_events, trade_events

WATERMARK_DELAY = "5 seconds"
TRIGGER_INTERVAL = "10 seconds"
# Every this many micro-batches (hourly at 10 s) a stream has its keyed table take in past days' merges,
# which it does once a day.
COMPACT_EVERY = 360


def _trigger(writer, available_now: bool, interval: str = TRIGGER_INTERVAL):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def _writer_name(spark: SparkSession, checkpoint: str) -> str:
    """This stream's name as a writer, kept beside its checkpoint so that it survives a restart."""
    marker = f"{checkpoint.rstrip('/')}/_table_writer"
    name = read_text_file(spark, marker)
    if name is None:
        name = uuid.uuid4().hex
        write_text_file(spark, marker, name)
    return name.strip()


def upsert_stream(
    rows: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    available_now: bool = False,
    name: str | None = None,
    compact_every: int | None = COMPACT_EVERY,
) -> StreamingQuery:
    """Merge each trigger's updated rows of a streaming aggregate into ``table``; every
    ``compact_every`` micro-batches the table is compacted."""
    name_in_table = _writer_name(rows.sparkSession, checkpoint)

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, writer=name_in_table, batch_id=batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            table.compact()

    writer = rows.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(merge)
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, available_now).start()


def final_stream(rows: DataFrame, path: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Append each closed window's row once to Parquet at ``path``, partitioned by UTC ``date``."""
    dated = rows.withColumn("date", F.to_date("window_start"))
    writer = (
        dated.writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("date")
    )
    return _trigger(writer, available_now).start(path)


def trade_bar_rows(messages: DataFrame, delay: str | None = WATERMARK_DELAY) -> DataFrame:
    """Streaming one-minute bars from trade topic records (no watermark when ``delay`` is None)."""
    events = trade_events(messages)
    if delay:
        events = events.withWatermark("event_time", delay)
    return trade_bars(events)


def frame_bar_rows(frames: DataFrame, delay: str | None = WATERMARK_DELAY) -> DataFrame:
    """Streaming one-minute bars straight from captured trade frames: valid frames only, timed
    by trade time, open and close ordered by trade time then capture sequence."""
    return captured_bar_rows(normalize_trades(frames), delay)


def captured_bar_rows(trades: DataFrame, delay: str | None = WATERMARK_DELAY) -> DataFrame:
    """As ``frame_bar_rows``, from typed trades that carry their capture sequence."""
    trades = trades.withColumn("event_time", event_instant("ts"))
    if delay:
        trades = trades.withWatermark("event_time", delay)
    return trade_bars(trades, order_by=("ts", "seq"))


def start_frame_bars(
    frames: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    delay: str | None = WATERMARK_DELAY,
    available_now: bool = False,
    compact_every: int | None = COMPACT_EVERY,
) -> StreamingQuery:
    """Captured trade frames -> one-minute bars -> upsert into the keyed bar table."""
    return upsert_stream(frame_bar_rows(frames, delay), table, checkpoint, available_now, compact_every=compact_every)


def depth_frame_liquidity_rows(frames: DataFrame, delay: str | None = WATERMARK_DELAY) -> DataFrame:
    """Streaming one-minute liquidity straight from captured depth snapshots, every level timed
    by its snapshot's capture time."""
    levels = flatten_depth(frames).withColumn("event_time", event_instant("ts"))
    if delay:
        levels = levels.withWatermark("event_time", delay)
    return book_liquidity(levels)


def start_depth_frame_liquidity(
    frames: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    delay: str | None = WATERMARK_DELAY,
    available_now: bool = False,
    compact_every: int | None = COMPACT_EVERY,
) -> StreamingQuery:
    """Captured depth snapshots -> one-minute liquidity -> upsert into the keyed liquidity table."""
    return upsert_stream(
        depth_frame_liquidity_rows(frames, delay), table, checkpoint, available_now, compact_every=compact_every
    )


def liquidity_rows(messages: DataFrame, delay: str | None = WATERMARK_DELAY) -> DataFrame:
    """Streaming one-minute liquidity from book topic records."""
    levels = book_events(messages)
    if delay:
        levels = levels.withWatermark("event_time", delay)
    return book_liquidity(levels)


def start_trade_bars(
    messages: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    delay: str | None = WATERMARK_DELAY,
    available_now: bool = False,
    compact_every: int | None = COMPACT_EVERY,
) -> StreamingQuery:
    """Trade topic -> one-minute bars -> upsert into the keyed bar table."""
    return upsert_stream(trade_bar_rows(messages, delay), table, checkpoint, available_now, compact_every=compact_every)


def start_book_liquidity(
    messages: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    delay: str | None = WATERMARK_DELAY,
    available_now: bool = False,
    compact_every: int | None = COMPACT_EVERY,
) -> StreamingQuery:
    """Book topic -> one-minute liquidity -> upsert into the keyed liquidity table."""
    return upsert_stream(liquidity_rows(messages, delay), table, checkpoint, available_now, compact_every=compact_every)


def start_final_bars(messages: DataFrame, path: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Trade topic -> bars emitted once when final -> date-partitioned Parquet."""
    return final_stream(trade_bar_rows(messages), path, checkpoint, available_now)


def start_final_liquidity(messages: DataFrame, path: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Book topic -> liquidity emitted once when final -> date-partitioned Parquet."""
    return final_stream(liquidity_rows(messages), path, checkpoint, available_now)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``available_now`` query and surface its failure, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {err}")

"""Streams that cope with re-sent messages and keep mergeable parts of bursts.

A producer that delivers at least once may send a message again at any time. The bar stream here remembers
every message of the open minutes by a hash of its text and counts it when it is first seen. Once the
watermark has closed a minute, its messages are forgotten; a copy that arrives later is dropped as late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketbars.functions import event_instant, is_instant
from marketbars.operators.activity import burst_parts
from marketbars.sources.keyed_table import KeyedTable
from marketbars.sources.topics import ARRIVAL_ORDER, trade_events, typed_trades
from marketbars.streaming.backfill import merge_trades
from marketbars.streaming.ingest import _write_once
from marketbars.streaming.pipelines import WATERMARK_DELAY, _trigger

WRITER = "distinct_trades"


def distinct_trades(messages: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """The messages of a streamed trade topic that a micro-batch touched, each once, as its earliest copy.

    ``first_taken`` and ``last_taken`` are the times of the micro-batches that took its first and its latest
    copy. They are equal in the one batch in which the message is new.
    """
    trade = F.struct("ts", "price", "qty", "side", *ARRIVAL_ORDER)
    counting = typed_trades(messages).where(F.col("symbol").isNotNull() & is_instant("ts"))
    taken = counting.select(
        "symbol",
        event_instant("ts").alias("event_time"),
        F.sha2("value", 256).alias("message"),
        trade.alias("trade"),
        F.current_timestamp().alias("taken"),
    ).withWatermark("event_time", delay)
    return taken.groupBy(F.window("event_time", "1 minute"), "symbol", "message").agg(
        F.min_by("trade", F.struct(*[f"trade.{key}" for key in ARRIVAL_ORDER])).alias("trade"),
        F.min("taken").alias("first_taken"),
        F.max("taken").alias("last_taken"),
    )


def start_distinct_bars(
    messages: DataFrame, bars: KeyedTable, state: KeyedTable, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Trade topic -> one-minute bars that count every re-sent message once.

    ``state`` is a table made by ``backfill.state_table``; only this stream may write to it.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        new = batch.where("first_taken = last_taken").select("symbol", "trade.*")
        merge_trades(new, bars, state, WRITER, batch_id)

    writer = distinct_trades(messages).writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    return _trigger(writer.foreachBatch(merge), available_now).start()


def start_burst_parts(messages: DataFrame, path: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Trade topic -> parts of bursts in folder ``path``, which ``activity.merge_bursts`` puts together.

    However late a trade is, it joins its burst: parts wait for nothing.
    """

    def keep(batch: DataFrame, batch_id: int) -> None:
        _write_once(burst_parts(trade_events(batch)), path, batch_id)

    writer = messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(keep)
    return _trigger(writer, available_now).start()

"""Frame ingest: captured frames -> validated rows published as topic messages, rejects
quarantined with a reason.

Each micro-batch is parsed once, and the parsed frames are cached for its outputs. Every output is
written aside and then named by the batch id, so readers see whole batches only. A replayed batch
skips the outputs it already has and completes the rest: a restart after a failure neither
republishes nor loses frames, and streams that read the topic folder meanwhile count nothing twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketbars.session import path_exists, rename
from marketbars.sources.frames import (
    parse_depth_frames,
    parse_trade_frames,
    rejected_levels,
    rejected_trades,
    valid_levels,
    valid_trades,
)
from marketbars.sources.messages import encode_levels, encode_trades
from marketbars.streaming.pipelines import _trigger

PUBLISHED_TRADE = "symbol string, ts bigint, price double, qty double, side string, seq bigint"


def _write_once(rows: DataFrame, root: str, batch_id: int) -> None:
    """Write one batch's output unless an earlier attempt of the same batch completed it."""
    spark, root = rows.sparkSession, root.rstrip("/")
    path, aside = f"{root}/batch={batch_id}", f"{root}/_writing/{uuid.uuid4().hex}"
    if path_exists(spark, path):
        return
    rows.write.parquet(aside)
    rename(spark, aside, path)


def start_trade_ingest(
    frames: DataFrame, topic: str, quarantine: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Publish valid trade frames as JSON messages to ``topic``; quarantine the rest."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_trade_frames(batch).persist()
        try:
            _write_once(encode_trades(valid_trades(parsed)), topic, batch_id)
            _write_once(rejected_trades(parsed), quarantine, batch_id)
        finally:
            parsed.unpersist()

    writer = frames.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
    return _trigger(writer, available_now).start()


def start_depth_ingest(
    frames: DataFrame, topic: str, levels: str, quarantine: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Publish one JSON array of valid levels per depth frame to ``topic``, write the flat valid
    levels to ``levels`` and quarantine rejected frames and levels."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_depth_frames(batch).persist()
        try:
            _write_once(encode_levels(parsed), topic, batch_id)
            _write_once(valid_levels(parsed), levels, batch_id)
            _write_once(rejected_levels(parsed), quarantine, batch_id)
        finally:
            parsed.unpersist()

    writer = frames.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
    return _trigger(writer, available_now).start()


def stream_published(spark: SparkSession, topic: str) -> DataFrame:
    """The messages of a topic folder as a stream: msg_key and value."""
    return spark.readStream.schema("msg_key string, value string").option("pathGlobFilter", "*.parquet").parquet(topic)


def typed_published_trades(messages: DataFrame) -> DataFrame:
    """Typed trades from published messages."""
    return messages.select(F.from_json("value", PUBLISHED_TRADE).alias("t")).select("t.*")


def read_published_trades(spark, topic: str) -> DataFrame:
    """Typed trades parsed back from the published messages."""
    msgs = spark.read.schema("msg_key string, value string").parquet(topic)
    return typed_published_trades(msgs)

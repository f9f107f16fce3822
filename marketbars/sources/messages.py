"""Encode validated feed rows as topic messages, and write or read message folders.

A message is ``msg_key`` (the symbol, so one symbol's messages stay in order on one broker
partition) and ``value`` (UTF-8 JSON). Writers take a format and options so the same frame can
go to Kafka (``format="kafka"`` with ``key``/``value`` columns) where the connector is on the
classpath, or to Parquet folders that stand in for a topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.sources.frames import parse_depth_frames


def encode_trades(trades: DataFrame) -> DataFrame:
    """One message per trade: msg_key = symbol, value = {symbol, ts, price, qty, side, seq}.

    Doubles are written in Java's shortest round-trip form, so parsing the value gives back the
    typed trade exactly.
    """
    return trades.select(
        F.col("symbol").alias("msg_key"),
        F.to_json(F.struct("symbol", "ts", "price", "qty", "side", "seq")).alias("value"),
    )


def encode_depth_frames(frames: DataFrame) -> DataFrame:
    """One message per depth frame not rejected whole: msg_key, seq and a JSON array of its
    valid levels, bids first, as objects {symbol, ts, price, qty, order_type}; ``[]`` if none."""
    return encode_levels(parse_depth_frames(frames))


def encode_levels(parsed: DataFrame) -> DataFrame:
    """As ``encode_depth_frames``, from the result of ``parse_depth_frames``."""
    parsed = parsed.where(F.col("reason").isNull())
    levels = F.transform(
        F.filter("levels", lambda lv: lv["valid"]),
        lambda lv: F.struct(
            F.col("norm_symbol").alias("symbol"),
            F.col("receive_ts").alias("ts"),
            lv["price"].alias("price"),
            lv["qty"].alias("qty"),
            lv["order_type"].alias("order_type"),
        ),
    )
    return parsed.select(
        F.col("norm_symbol").alias("msg_key"),
        "seq",
        F.to_json(levels).alias("value"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Rename ``msg_key`` to the ``key`` column a Kafka sink expects."""
    return messages.withColumnRenamed("msg_key", "key")


def topic_records(kafka_rows: DataFrame) -> DataFrame:
    """Map rows of Spark's Kafka source (``topic``, ``partition``, ``offset``, ``timestamp``,
    binary ``value``) to the topic-record columns the decoders read."""
    return kafka_rows.select(
        F.col("topic").cast("string").alias("topic"),
        F.col("partition").cast("int").alias("partition_id"),
        F.col("offset").cast("bigint").alias("msg_offset"),
        F.col("timestamp").cast("timestamp").alias("msg_ts"),
        F.col("value").cast("string").alias("value"),
    )


def read_kafka_topic(spark, servers: str, topic: str, starting_offsets: str = "earliest", **options: str) -> DataFrame:
    """Stream a Kafka topic as topic records (needs Spark's Kafka connector on the classpath)."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    for key, value in options.items():
        reader = reader.option(key, value)
    return topic_records(reader.load())

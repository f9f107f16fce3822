"""Mapping between Kafka's record columns and the topic records the decoders read."""

import datetime as dt

from marketbars.operators.bars import trade_bars
from marketbars.sources.messages import encode_trades, to_kafka_records, topic_records
from marketbars.sources.topics import trade_events

KAFKA_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
)


def test_kafka_rows_decode_like_topic_records(spark):
    # Made-up Kafka rows carrying two trades of one minute.
    values = [
        b'{"symbol": "A", "ts": 1704067201000, "price": 10.0, "qty": 1.0, "side": "buy"}',
        b'{"symbol": "A", "ts": 1704067202000, "price": 12.0, "qty": 3.0, "side": "sell"}',
    ]
    rows = [(b"A", v, "raw_trade", 0, i, dt.datetime(2024, 1, 1, 0, 0, 5), 0) for i, v in enumerate(values)]
    records = topic_records(spark.createDataFrame(rows, KAFKA_SCHEMA))
    assert records.columns == ["topic", "partition_id", "msg_offset", "msg_ts", "value"]
    bar = trade_bars(trade_events(records)).collect()
    assert [(b["open_price"], b["close_price"], b["total_qty"], b["vwap"]) for b in bar] == [(10.0, 12.0, 4.0, 11.5)]


def test_published_messages_have_kafka_sink_columns(spark):
    trades = spark.createDataFrame([("A", 1, 1.5, 2.0, "buy", 7)], "symbol string, ts bigint, price double, qty double, side string, seq bigint")
    out = to_kafka_records(encode_trades(trades))
    assert out.columns == ["key", "value"]
    assert out.first()["key"] == "A"

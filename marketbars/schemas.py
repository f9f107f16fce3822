"""Declared schemas: every dataset is read and written with one of these, never inferred."""

from __future__ import annotations

from pyspark.sql import types as T

# Captured exchange frame: subscription symbol (lower case), capture time in epoch ms,
# capture sequence within the symbol, and the raw JSON text of the frame.
FRAME_ENVELOPE = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("receive_ts", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

# A broker record as read from a topic.
TOPIC_RECORD = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition_id", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_ts", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

# JSON payloads, read field by field as text so that numbers quoted or not, and values of the
# wrong JSON type, can be classified by the caller instead of nulling the whole record.
TRADE_FRAME_JSON = T.StructType(
    [*(T.StructField(k, T.StringType()) for k in ("T", "p", "q")), T.StructField("m", T.BooleanType())]
)
DEPTH_FRAME_JSON = T.StructType(
    [
        T.StructField("bids", T.ArrayType(T.ArrayType(T.StringType()))),
        T.StructField("asks", T.ArrayType(T.ArrayType(T.StringType()))),
    ]
)
DEPTH_FRAME_TEXTS = T.StructType([T.StructField(k, T.ArrayType(T.StringType())) for k in ("bids", "asks")])
TRADE_MESSAGE_JSON = T.StructType(
    [T.StructField(k, T.StringType()) for k in ("symbol", "ts", "price", "qty", "side")]
)
BOOK_LEVEL_JSON = T.StructType(
    [T.StructField(k, T.StringType()) for k in ("symbol", "ts", "price", "qty", "order_type")]
)
# A book message is an array of level objects; Spark's JSON reader also accepts one object here.
BOOK_MESSAGE_JSON = T.ArrayType(BOOK_LEVEL_JSON)

TRADE = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("ts", T.LongType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("qty", T.DoubleType()),
        T.StructField("side", T.StringType()),
        T.StructField("seq", T.LongType()),
    ]
)

BOOK_LEVEL = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("ts", T.LongType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("qty", T.DoubleType()),
        T.StructField("order_type", T.StringType()),
    ]
)

KEY_COLUMNS = ("window_start", "symbol")

# Keyed one-minute trade bar table, in its stored column order.
TRADE_BAR = T.StructType(
    [
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("open_price", T.DoubleType()),
        T.StructField("high_price", T.DoubleType()),
        T.StructField("low_price", T.DoubleType()),
        T.StructField("close_price", T.DoubleType()),
        T.StructField("total_qty", T.DoubleType()),
        T.StructField("vwap", T.DoubleType()),
        T.StructField("buy_qty", T.DoubleType()),
        T.StructField("sell_qty", T.DoubleType()),
    ]
)
TRADE_BAR_COLUMNS = tuple(f.name for f in TRADE_BAR.fields)
TRADE_BAR_VALUES = TRADE_BAR_COLUMNS[2:]

# Keyed one-minute liquidity table.
LIQUIDITY = T.StructType(
    [
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("bid_liquidity", T.DoubleType()),
        T.StructField("ask_liquidity", T.DoubleType()),
        T.StructField("total_liquidity", T.DoubleType()),
        T.StructField("imbalance", T.DoubleType()),
        T.StructField("vwap", T.DoubleType()),
    ]
)
LIQUIDITY_COLUMNS = tuple(f.name for f in LIQUIDITY.fields)

# Per-symbol OHLCV series handed to a forecaster.
OHLCV = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
    ]
)
OHLCV_VALUES = ("open", "high", "low", "close", "volume")

# Table name -> declared schema, for the readers in ``sources.tables``.
TABLES = {
    "trade_frames": FRAME_ENVELOPE,
    "depth_frames": FRAME_ENVELOPE,
    "trade_messages": TOPIC_RECORD,
    "book_messages": TOPIC_RECORD,
    "trade_agg_1min": TRADE_BAR,
    "ob_agg_1min": LIQUIDITY,
}

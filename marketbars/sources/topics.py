"""Decode broker topic records: ``raw_trade`` (one trade object per record) and
``raw_order_book`` (one array of level objects per record, or a single level object).

Decoding never drops or fails a record. A field is null when the value is not JSON of the
expected shape or the key is absent; ``counting`` marks the trades and levels the aggregation
jobs use (non-null symbol and an integer ``ts`` that a timestamp can hold).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketbars.functions import event_instant, is_instant, json_integer, json_number, json_object, json_value, with_parsed
from marketbars.schemas import BOOK_LEVEL_JSON, BOOK_MESSAGE_JSON, TRADE_MESSAGE_JSON

# Arrival order of topic records, and the order of trades within a bar.
ARRIVAL_ORDER = ("msg_ts", "partition_id", "msg_offset")
TRADE_ORDER = ("ts",) + ARRIVAL_ORDER


def parse_trade_value(value: Column | str = "value") -> Column:
    """The JSON object of a trade record as a struct of text fields (null when it is not one)."""
    return json_object(value, TRADE_MESSAGE_JSON)


def decode_trade_messages(messages: DataFrame) -> DataFrame:
    """One row per record: partition_id, msg_offset, msg_ts, symbol, ts, price, qty, side.

    ``price`` and ``qty`` accept JSON numbers and numeric strings, ``ts`` only integers; symbol
    and side are kept as written.
    """
    return typed_trades(messages).select(
        "partition_id", "msg_offset", "msg_ts", "symbol", "ts", "price", "qty", "side"
    )


def typed_trades(messages: DataFrame) -> DataFrame:
    """The records with ``is_object`` and the typed trade fields added."""
    parsed = with_parsed(messages, parse_trade_value("value"), "_j")
    obj = F.col("_j").isNotNull()
    return parsed.select(
        *[c for c in messages.columns],
        obj.alias("is_object"),
        F.when(obj, F.col("_j.symbol")).alias("symbol"),
        F.when(obj, json_integer("_j.ts")).alias("ts"),
        F.when(obj, json_number("_j.price")).alias("price"),
        F.when(obj, json_number("_j.qty")).alias("qty"),
        F.when(obj, F.col("_j.side")).alias("side"),
    )


def trade_events(messages: DataFrame) -> DataFrame:
    """The counting trades of a topic, with their arrival keys and an ``event_time`` instant.

    Re-sent copies stay separate trades. Works on batch and streaming input alike.
    """
    decoded = typed_trades(messages).where(F.col("symbol").isNotNull() & is_instant("ts"))
    return decoded.select(
        "partition_id",
        "msg_offset",
        "msg_ts",
        "symbol",
        "ts",
        "price",
        "qty",
        "side",
        event_instant("ts").alias("event_time"),
    )


def _mixed_levels(text: Column) -> Column:
    """The levels of an array in which some elements are no objects; those become null levels."""
    return F.transform(json_value(text, T.ArrayType(T.StringType())), lambda e: json_object(e, BOOK_LEVEL_JSON))


def typed_levels(value: Column | str = "value") -> Column:
    """The levels of a book record as ``array<struct<symbol, ts, price, qty, order_type, level_index, counting>>``.

    Null when the value does not parse as an array of objects or one object; ``[]`` stays empty.
    """
    text = F.col(value) if isinstance(value, str) else value
    single = F.array(json_object(text, BOOK_LEVEL_JSON))
    raw = F.when(F.ltrim(text).startswith("{"), F.when(single[0].isNotNull(), single)).otherwise(
        F.coalesce(json_value(text, BOOK_MESSAGE_JSON), _mixed_levels(text))
    )
    return F.transform(
        raw,
        lambda lv, i: F.struct(
            lv["symbol"].alias("symbol"),
            json_integer(lv["ts"]).alias("ts"),
            json_number(lv["price"]).alias("price"),
            json_number(lv["qty"]).alias("qty"),
            lv["order_type"].alias("order_type"),
            (i + 1).cast("int").alias("level_index"),
            (lv["symbol"].isNotNull() & F.coalesce(is_instant(json_integer(lv["ts"])), F.lit(False))).alias("counting"),
        ),
    )


def with_levels(messages: DataFrame) -> DataFrame:
    """Add ``levels`` (see ``typed_levels``) to each book record, parsed once per record."""
    return with_parsed(messages, typed_levels("value"), "levels")


def decode_book_messages(messages: DataFrame) -> DataFrame:
    """One row per level: partition_id, msg_offset, level_index, symbol, ts, price, qty, order_type."""
    return with_levels(messages).select(
        "partition_id", "msg_offset", F.inline("levels")
    ).select("partition_id", "msg_offset", "level_index", "symbol", "ts", "price", "qty", "order_type")


def book_events(messages: DataFrame) -> DataFrame:
    """The counting levels of a topic, with arrival keys and an ``event_time`` instant."""
    levels = with_levels(messages).select(
        "partition_id", "msg_offset", "msg_ts", F.inline("levels")
    )
    return levels.where("counting").select(
        "partition_id",
        "msg_offset",
        "msg_ts",
        "level_index",
        "symbol",
        "ts",
        "price",
        "qty",
        "order_type",
        event_instant("ts").alias("event_time"),
    )

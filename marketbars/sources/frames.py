"""Normalise and validate captured exchange frames.

Trade frames carry ``T`` (trade time, ms), ``p`` (price), ``q`` (quantity) and ``m`` (buyer is
maker). Keys match case-sensitively, so ``t``, ``M`` and the rest are ignored. A frame that fails
validation is not dropped: it gets one reason and goes to the rejects, so a bad frame can be
quarantined without stopping the feed.

Depth frames carry ``bids`` and ``asks``: arrays of ``[price, qty]`` pairs. A frame without both
arrays is rejected whole; a bad pair is rejected alone and the rest of the snapshot stays usable.
Every level of a snapshot is timed by the frame's single capture time ``receive_ts``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.functions import finite_number, is_instant, json_integer, json_object, with_parsed
from marketbars.schemas import DEPTH_FRAME_JSON, DEPTH_FRAME_TEXTS, TRADE_FRAME_JSON

# Reject reasons, in the order they are tested.
MALFORMED = "malformed"
MISSING_FIELD = "missing_field"
BAD_NUMBER = "bad_number"
BAD_LEVEL = "bad_level"

DEPTH_LEVELS = 20


def parse_trade_frames(frames: DataFrame) -> DataFrame:
    """Every frame with its normalised trade fields and a ``reason`` (null when valid).

    Output: the envelope columns (symbol as captured), ``norm_symbol`` (upper case), ``ts``,
    ``price``, ``qty``, ``side`` and ``reason``. Reasons are tested in order: ``malformed``
    (null or not a JSON object), ``missing_field`` (T, p, q or m absent or null, or m not a
    boolean), ``bad_number`` (p or q not a finite decimal number, or T not an integer
    that a timestamp can hold).
    Zero and negative quantities are valid.
    """
    parsed = with_parsed(frames, json_object("value", TRADE_FRAME_JSON), "_j")
    raw = {k: F.col(f"_j.{k}") for k in ("T", "p", "q", "m")}
    ts = json_integer(raw["T"])
    price = finite_number(raw["p"])
    qty = finite_number(raw["q"])
    reason = (
        F.when(F.col("_j").isNull(), F.lit(MALFORMED))
        .when(
            raw["T"].isNull() | raw["p"].isNull() | raw["q"].isNull() | raw["m"].isNull(),
            F.lit(MISSING_FIELD),
        )
        .when(price.isNull() | qty.isNull() | ts.isNull() | ~is_instant(ts), F.lit(BAD_NUMBER))
    )
    return parsed.select(
        *frames.columns,
        F.upper("symbol").alias("norm_symbol"),
        ts.alias("ts"),
        price.alias("price"),
        qty.alias("qty"),
        F.when(raw["m"], F.lit("sell")).otherwise(F.lit("buy")).alias("side"),
        reason.alias("reason"),
    )


def normalize_trades(frames: DataFrame) -> DataFrame:
    """Valid frames as typed trades: symbol, ts, price, qty, side, seq (replays repeat)."""
    return valid_trades(parse_trade_frames(frames))


def valid_trades(parsed: DataFrame) -> DataFrame:
    """As ``normalize_trades``, from the result of ``parse_trade_frames``."""
    return parsed.where(F.col("reason").isNull()).select(
        F.col("norm_symbol").alias("symbol"), "ts", "price", "qty", "side", "seq"
    )


def trade_rejects(frames: DataFrame) -> DataFrame:
    """Invalid frames, copied as captured, with their reason."""
    return rejected_trades(parse_trade_frames(frames))


def rejected_trades(parsed: DataFrame) -> DataFrame:
    """As ``trade_rejects``, from the result of ``parse_trade_frames``."""
    return parsed.where(F.col("reason").isNotNull()).select("symbol", "receive_ts", "seq", "value", "reason")


def _side_levels(arr: Column, order_type: str) -> Column:
    """Each element of one side as a level struct with its 1-based position and validity."""
    return F.transform(
        arr,
        lambda e, i: F.struct(
            F.lit(order_type).alias("order_type"),
            (i + 1).cast("int").alias("level"),
            finite_number(F.get(e, 0)).alias("price"),
            finite_number(F.get(e, 1)).alias("qty"),
        ),
    )


def _pairs(texts: Column) -> Column:
    """Levels given as JSON texts; null for those that are no arrays."""
    return F.transform(texts, lambda e: F.from_json(e, "array<string>"))


def parse_depth_frames(frames: DataFrame) -> DataFrame:
    """Every depth frame with a frame ``reason`` (null when usable) and all its ``levels``.

    ``levels`` is ``array<struct<order_type, level, price, qty, valid>>``, bids first; a level is
    valid when its first two entries are finite decimal numbers. Output keeps the envelope
    columns and adds ``norm_symbol``.
    """
    parsed = with_parsed(frames, json_object("value", DEPTH_FRAME_JSON), "_j")
    malformed = F.col("_j").isNull()
    # One level that is no array makes the reader give up the whole side; such frames are read again
    # with their levels as texts, so that only the bad level is lost.
    unread = ~malformed & (F.col("_j.bids").isNull() | F.col("_j.asks").isNull())
    parsed = with_parsed(parsed, F.when(unread, json_object("value", DEPTH_FRAME_TEXTS)), "_texts")
    bids, asks = (F.coalesce(f"_j.{side}", _pairs(F.col(f"_texts.{side}"))) for side in ("bids", "asks"))
    reason = F.when(malformed, F.lit(MALFORMED)).when(bids.isNull() | asks.isNull(), F.lit(MISSING_FIELD))
    levels = F.transform(
        F.concat(_side_levels(bids, "bid"), _side_levels(asks, "ask")),
        lambda lv: lv.withField("valid", lv["price"].isNotNull() & lv["qty"].isNotNull()),
    )
    return parsed.select(
        *frames.columns,
        F.upper("symbol").alias("norm_symbol"),
        reason.alias("reason"),
        F.when(reason.isNull(), levels).alias("levels"),
    )


def flatten_depth(frames: DataFrame) -> DataFrame:
    """One row per valid level: symbol, ts (the frame's receive_ts), price, qty, order_type, seq, level."""
    return valid_levels(parse_depth_frames(frames))


def valid_levels(parsed: DataFrame) -> DataFrame:
    """As ``flatten_depth``, from the result of ``parse_depth_frames``."""
    return (
        parsed.where(F.col("reason").isNull())
        .select(
            F.col("norm_symbol").alias("symbol"),
            F.col("receive_ts").alias("ts"),
            "seq",
            F.inline(F.filter("levels", lambda lv: lv["valid"])),
        )
        .select("symbol", "ts", "price", "qty", "order_type", "seq", "level")
    )


def depth_rejects(frames: DataFrame) -> DataFrame:
    """Rejected frames (order_type and level null) and rejected single levels (``bad_level``).

    One pass: each frame yields either its own reject or the rejects of its bad levels.
    """
    return rejected_levels(parse_depth_frames(frames))


def rejected_levels(parsed: DataFrame) -> DataFrame:
    """As ``depth_rejects``, from the result of ``parse_depth_frames``."""
    frame_reject = F.array(
        F.struct(
            F.lit(None).cast("string").alias("order_type"),
            F.lit(None).cast("int").alias("level"),
            F.col("reason").alias("reason"),
        )
    )
    level_rejects = F.transform(
        F.filter("levels", lambda lv: ~lv["valid"]),
        lambda lv: F.struct(
            lv["order_type"].alias("order_type"), lv["level"].alias("level"), F.lit(BAD_LEVEL).alias("reason")
        ),
    )
    rejects = F.when(F.col("reason").isNotNull(), frame_reject).otherwise(level_rejects)
    return parsed.select(
        F.col("norm_symbol").alias("symbol"), "receive_ts", "seq", F.inline(rejects)
    ).select("symbol", "receive_ts", "seq", "order_type", "level", "reason")

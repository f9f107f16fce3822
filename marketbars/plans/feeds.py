"""Jobs over the captured frames and the raw topic records: normalisation, validation and
rejects, decoding and encoding of messages, and feed-quality measures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.operators.bars import book_liquidity, trade_bars
from marketbars.operators.feed_quality import (
    decode_errors,
    depth_quality,
    reject_summary,
    resent_messages,
    snapshot_straddles,
)
from marketbars.operators.stats import capture_latency
from marketbars.plans.sql import (
    CHECKED_DEPTH_FRAMES,
    CHECKED_TRADE_FRAMES,
    DECODED_LEVELS,
    DECODED_TRADES,
    bars_select,
    liquidity_select,
)
from marketbars.sources import frames as fr
from marketbars.sources import topics
from marketbars.sources.messages import encode_depth_frames, encode_trades
from marketbars.sources.tables import read_table


def _trade_frames(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "trade_frames")


def _depth_frames(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "depth_frames")


# -- trade frames -----------------------------------------------------------------------------


def normalize_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Valid trade frames as typed trades: upper-case symbol, ms time, price, qty, side, seq."""
    return fr.normalize_trades(_trade_frames(spark, folder))


NORMALIZE_TRADES_SQL = f"WITH {CHECKED_TRADE_FRAMES}\nSELECT symbol, ts, price, qty, side, seq FROM frame_trades"


def trade_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every trade frame that fails validation, as captured, with one reason."""
    return fr.trade_rejects(_trade_frames(spark, folder))


TRADE_REJECTS_SQL = (
    f"WITH {CHECKED_TRADE_FRAMES}\nSELECT symbol, receive_ts, seq, value, reason FROM checked_frames WHERE reason IS NOT NULL"
)


def trade_reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected trade frames counted per upper-cased symbol and reason."""
    return reject_summary(_trade_frames(spark, folder))


TRADE_REJECT_SUMMARY_SQL = f"""WITH {CHECKED_TRADE_FRAMES}
SELECT norm_symbol AS symbol, reason, count(*) AS frames FROM checked_frames WHERE reason IS NOT NULL GROUP BY 1, 2"""


def trade_bars_from_frames(spark: SparkSession, folder: str) -> DataFrame:
    """One-minute bars straight from captured trade frames, ordered by trade time then seq."""
    return trade_bars(fr.normalize_trades(_trade_frames(spark, folder)), order_by=("ts", "seq"))


TRADE_BARS_FROM_FRAMES_SQL = f"WITH {CHECKED_TRADE_FRAMES}\n{bars_select('frame_trades', 'ts, seq')}"


def encode_trade_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Valid trade frames as JSON topic messages keyed by symbol, one per trade."""
    return encode_trades(fr.normalize_trades(_trade_frames(spark, folder)))


def trade_capture_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol: valid frames, approximate median and 99th percentile and exact maximum of
    capture time minus trade time, in ms."""
    parsed = fr.parse_trade_frames(_trade_frames(spark, folder)).where(F.col("reason").isNull())
    return capture_latency(parsed.select(F.col("norm_symbol").alias("symbol"), "ts", "receive_ts"))


# -- depth frames -----------------------------------------------------------------------------


def flatten_depth(spark: SparkSession, folder: str) -> DataFrame:
    """One validated row per price level, timed by the snapshot's capture time."""
    return fr.flatten_depth(_depth_frames(spark, folder))


FLATTEN_DEPTH_SQL = f"""WITH {CHECKED_DEPTH_FRAMES}
SELECT symbol, receive_ts AS ts, price, qty, order_type, seq, level FROM depth_levels
WHERE price IS NOT NULL AND qty IS NOT NULL"""


def depth_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected depth frames and rejected single levels, with a reason."""
    return fr.depth_rejects(_depth_frames(spark, folder))


DEPTH_REJECTS_SQL = f"""WITH {CHECKED_DEPTH_FRAMES}
SELECT norm_symbol AS symbol, receive_ts, seq, CAST(NULL AS VARCHAR) AS order_type, CAST(NULL AS INTEGER) AS level, reason
FROM checked_depth WHERE reason IS NOT NULL
UNION ALL
SELECT symbol, receive_ts, seq, order_type, level, 'bad_level' AS reason FROM depth_levels
WHERE price IS NULL OR qty IS NULL"""


def encode_depth_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Each usable depth snapshot's valid levels as one JSON array message keyed by symbol."""
    return encode_depth_frames(_depth_frames(spark, folder))


def liquidity_from_depth_frames(spark: SparkSession, folder: str) -> DataFrame:
    """One-minute liquidity straight from depth snapshots, each timed once by its capture time."""
    return book_liquidity(fr.flatten_depth(_depth_frames(spark, folder)))


LIQUIDITY_FROM_DEPTH_FRAMES_SQL = f"""WITH {CHECKED_DEPTH_FRAMES},
valid_levels AS (
    SELECT symbol, receive_ts AS ts, price, qty, order_type FROM depth_levels WHERE price IS NOT NULL AND qty IS NOT NULL
)
{liquidity_select('valid_levels')}"""


def depth_frame_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol: frames, rejected frames, full 20-level books, bad levels and empty books."""
    return depth_quality(_depth_frames(spark, folder))


DEPTH_FRAME_QUALITY_SQL = f"""WITH {CHECKED_DEPTH_FRAMES},
per_frame AS (
    SELECT c.norm_symbol AS symbol, c.reason IS NOT NULL AS rejected,
           c.reason IS NULL AND coalesce(l.valid_bids, 0) = 20 AND coalesce(l.valid_asks, 0) = 20 AS full_book,
           coalesce(l.bad, 0) AS bad,
           c.reason IS NULL AND json_array_length(c.j, '$.bids') = 0 AND json_array_length(c.j, '$.asks') = 0 AS empty_book
    FROM checked_depth c
    LEFT JOIN (
        SELECT frame_id,
               count(*) FILTER (WHERE order_type = 'bid' AND price IS NOT NULL AND qty IS NOT NULL) AS valid_bids,
               count(*) FILTER (WHERE order_type = 'ask' AND price IS NOT NULL AND qty IS NOT NULL) AS valid_asks,
               count(*) FILTER (WHERE price IS NULL OR qty IS NULL) AS bad
        FROM depth_levels GROUP BY ALL
    ) l ON l.frame_id = c.frame_id
)
SELECT symbol, count(*) AS frames, count(*) FILTER (WHERE rejected) AS rejected,
       count(*) FILTER (WHERE full_book) AS "full", sum(bad)::BIGINT AS bad_levels,
       count(*) FILTER (WHERE empty_book) AS empty
FROM per_frame GROUP BY symbol"""


# -- topic records ----------------------------------------------------------------------------


def decode_trade_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every trade record decoded into typed fields (null where the value does not say)."""
    return topics.decode_trade_messages(read_table(spark, folder, "trade_messages"))


DECODE_TRADE_MESSAGES_SQL = f"""WITH {DECODED_TRADES}
SELECT partition_id, msg_offset, msg_ts, symbol, ts, price, qty, side FROM decoded_trades"""


def decode_book_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every book record decoded into one typed row per level."""
    return topics.decode_book_messages(read_table(spark, folder, "book_messages"))


DECODE_BOOK_MESSAGES_SQL = f"""WITH {DECODED_LEVELS}
SELECT partition_id, msg_offset, level_index, symbol, ts, price, qty, order_type FROM decoded_levels"""


def message_decode_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: records, and records that add no trade or level."""
    return decode_errors(read_table(spark, folder, "trade_messages"), read_table(spark, folder, "book_messages"))


MESSAGE_DECODE_ERRORS_SQL = f"""WITH {DECODED_TRADES}, {DECODED_LEVELS},
book_counted AS (
    SELECT b.topic, b.partition_id, b.msg_offset,
           EXISTS (SELECT 1 FROM levels l WHERE l.partition_id = b.partition_id AND l.msg_offset = b.msg_offset) AS counted
    FROM book_json b
),
flags AS (
    SELECT topic, partition_id, symbol IS NOT NULL AND ts IS NOT NULL AS counted FROM decoded_trades
    UNION ALL
    SELECT topic, partition_id, counted FROM book_counted
)
SELECT topic, partition_id, count(*) AS messages, count(*) FILTER (WHERE NOT counted) AS uncounted
FROM flags GROUP BY topic, partition_id"""


def resent_trade_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Trade record values delivered more than once, with copy count and first/last arrival."""
    return resent_messages(read_table(spark, folder, "trade_messages"))


RESENT_TRADE_MESSAGES_SQL = f"""WITH {DECODED_TRADES}
SELECT t.value, d.symbol, d.ts, t.copies, t.first_msg_ts, t.last_msg_ts
FROM (SELECT value, count(*) AS copies, min(msg_ts) AS first_msg_ts, max(msg_ts) AS last_msg_ts,
             min(partition_id * 1000000000000 + msg_offset) AS any_key
      FROM trade_messages GROUP BY value HAVING count(*) >= 2) t
JOIN decoded_trades d ON d.partition_id * 1000000000000 + d.msg_offset = t.any_key"""


def book_snapshot_straddles(spark: SparkSession, folder: str) -> DataFrame:
    """Book records whose counting levels fall into two or more minutes."""
    return snapshot_straddles(read_table(spark, folder, "book_messages"))


BOOK_SNAPSHOT_STRADDLES_SQL = f"""WITH {DECODED_LEVELS}
SELECT partition_id, msg_offset, first(symbol ORDER BY level_index) AS symbol,
       min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS levels
FROM levels GROUP BY partition_id, msg_offset
HAVING min(ts) // 60000 <> max(ts) // 60000"""

"""Shared fragments of the DuckDB SQL that sits beside the jobs.

Each fragment is a CTE over a table registered under its own name. They state the decoding
rules directly in SQL: a JSON number or numeric string is a number, ``ts`` must be a JSON
integer, symbol and side are text as written.
"""

# A decimal number written as a JSON number or numeric string.
NUMBER_RE = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"


def _number(j: str, key: str) -> str:
    return (
        f"CASE WHEN json_type({j}, '$.{key}') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') "
        f"OR (json_type({j}, '$.{key}') = 'VARCHAR' AND regexp_full_match(json_extract_string({j}, '$.{key}'), '{NUMBER_RE}')) "
        f"THEN try_cast(json_extract_string({j}, '$.{key}') AS DOUBLE) END"
    )


def _integer(j: str, key: str) -> str:
    return (
        f"CASE WHEN json_type({j}, '$.{key}') IN ('UBIGINT', 'BIGINT') "
        f"THEN try_cast(json_extract_string({j}, '$.{key}') AS BIGINT) END"
    )


# Every trade record, decoded: partition_id, msg_offset, msg_ts, symbol, ts, price, qty, side.
DECODED_TRADES = f"""
trade_json AS (
    SELECT topic, partition_id, msg_offset, msg_ts, value,
           CASE WHEN json_type(try_cast(value AS JSON)) = 'OBJECT' THEN try_cast(value AS JSON) END AS j
    FROM trade_messages
),
decoded_trades AS (
    SELECT topic, partition_id, msg_offset, msg_ts,
           json_extract_string(j, '$.symbol') AS symbol,
           {_integer('j', 'ts')} AS ts,
           {_number('j', 'price')} AS price,
           {_number('j', 'qty')} AS qty,
           json_extract_string(j, '$.side') AS side
    FROM trade_json
),
trades AS (
    SELECT * FROM decoded_trades WHERE symbol IS NOT NULL AND ts IS NOT NULL
)"""

# Every book level, decoded, with its 1-based position in the message.
DECODED_LEVELS = f"""
book_json AS (
    SELECT topic, partition_id, msg_offset, msg_ts, value,
           CASE json_type(try_cast(value AS JSON))
                WHEN 'ARRAY' THEN try_cast(value AS JSON)
                WHEN 'OBJECT' THEN to_json([try_cast(value AS JSON)])
           END AS arr
    FROM book_messages
),
level_json AS (
    SELECT partition_id, msg_offset, msg_ts,
           unnest(range(1, CAST(json_array_length(arr) AS BIGINT) + 1)) AS level_index, arr
    FROM book_json WHERE arr IS NOT NULL
),
decoded_levels AS (
    SELECT partition_id, msg_offset, msg_ts, CAST(level_index AS INTEGER) AS level_index,
           json_extract_string(lj, '$.symbol') AS symbol,
           {_integer('lj', 'ts')} AS ts,
           {_number('lj', 'price')} AS price,
           {_number('lj', 'qty')} AS qty,
           json_extract_string(lj, '$.order_type') AS order_type
    FROM (SELECT *, json_extract(arr, '$[' || (level_index - 1) || ']') AS lj FROM level_json)
),
levels AS (
    SELECT * FROM decoded_levels WHERE symbol IS NOT NULL AND ts IS NOT NULL
)"""


def minute_start(ms: str, width_ms: int = 60000) -> str:
    """Naive UTC timestamp of ``ms`` floored to ``width_ms``."""
    return f"epoch_ms({ms} - ((({ms}) % {width_ms}) + {width_ms}) % {width_ms})"


def bars_select(source: str, order: str, width_ms: int = 60000, close_like_open: bool = False) -> str:
    """SELECT of one bar per window and symbol from ``source`` (columns of ``trades``)."""
    close = f"first(price ORDER BY {order})" if close_like_open else f"last(price ORDER BY {order})"
    return f"""
    SELECT {minute_start('ts', width_ms)} AS window_start, symbol,
           first(price ORDER BY {order}) AS open_price,
           max(price) AS high_price,
           min(price) AS low_price,
           {close} AS close_price,
           sum(qty) AS total_qty,
           CASE WHEN sum(qty) <> 0 THEN sum(price * qty) / sum(qty) END AS vwap,
           sum(CASE WHEN side = 'buy' THEN qty ELSE 0 END) AS buy_qty,
           sum(CASE WHEN side = 'sell' THEN qty ELSE 0 END) AS sell_qty
    FROM {source}
    GROUP BY 1, 2"""


def liquidity_select(source: str, bid: str = "bid", ask: str = "ask") -> str:
    """SELECT of one liquidity row per minute and symbol from ``source`` (columns of ``levels``)."""
    return f"""
    SELECT window_start, symbol, bid_liquidity, ask_liquidity, total_liquidity,
           CASE WHEN total_liquidity <> 0 THEN (bid_liquidity - ask_liquidity) / total_liquidity END AS imbalance,
           CASE WHEN total_liquidity <> 0 THEN notional / total_liquidity END AS vwap
    FROM (
        SELECT {minute_start('ts')} AS window_start, symbol,
               sum(CASE WHEN order_type = '{bid}' THEN qty ELSE 0 END) AS bid_liquidity,
               sum(CASE WHEN order_type = '{ask}' THEN qty ELSE 0 END) AS ask_liquidity,
               sum(qty) AS total_liquidity,
               sum(price * qty) AS notional
        FROM {source}
        GROUP BY 1, 2
    )"""


TRADE_ORDER_SQL = "ts, msg_ts, partition_id, msg_offset"


def _finite(j: str, path: str) -> str:
    """A finite decimal number, quoted or not, at JSON ``path`` of ``j``; else NULL."""
    return (
        f"CASE WHEN (json_type({j}, '{path}') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') "
        f"OR (json_type({j}, '{path}') = 'VARCHAR' AND regexp_full_match(json_extract_string({j}, '{path}'), '{NUMBER_RE}'))) "
        f"AND isfinite(try_cast(json_extract_string({j}, '{path}') AS DOUBLE)) "
        f"THEN try_cast(json_extract_string({j}, '{path}') AS DOUBLE) END"
    )


def _absent(j: str, key: str) -> str:
    return f"coalesce(json_type({j}, '$.{key}'), 'NULL') = 'NULL'"


# Every trade frame with its normalised fields and reject reason (NULL when valid).
CHECKED_TRADE_FRAMES = f"""
frame_json AS (
    SELECT symbol, receive_ts, seq, value,
           CASE WHEN json_type(try_cast(value AS JSON)) = 'OBJECT' THEN try_cast(value AS JSON) END AS j
    FROM trade_frames
),
frame_fields AS (
    SELECT symbol, receive_ts, seq, value, j, upper(symbol) AS norm_symbol,
           {_integer('j', 'T')} AS ts,
           {_finite('j', '$.p')} AS price,
           {_finite('j', '$.q')} AS qty,
           CASE WHEN json_type(j, '$.m') = 'BOOLEAN' THEN json_extract_string(j, '$.m') END AS m
    FROM frame_json
),
checked_frames AS (
    SELECT *,
           CASE WHEN j IS NULL THEN 'malformed'
                WHEN {_absent('j', 'T')} OR {_absent('j', 'p')} OR {_absent('j', 'q')} OR {_absent('j', 'm')} OR m IS NULL
                     THEN 'missing_field'
                WHEN price IS NULL OR qty IS NULL OR ts IS NULL THEN 'bad_number'
           END AS reason,
           CASE WHEN m = 'true' THEN 'sell' ELSE 'buy' END AS side
    FROM frame_fields
),
frame_trades AS (
    SELECT norm_symbol AS symbol, ts, price, qty, side, seq, receive_ts FROM checked_frames WHERE reason IS NULL
)"""

# Every depth frame with its reject reason, and every level of the usable ones with validity.
CHECKED_DEPTH_FRAMES = f"""
depth_json AS (
    SELECT row_number() OVER () AS frame_id, symbol, receive_ts, seq, value,
           CASE WHEN json_type(try_cast(value AS JSON)) = 'OBJECT' THEN try_cast(value AS JSON) END AS j
    FROM depth_frames
),
checked_depth AS (
    SELECT *, upper(symbol) AS norm_symbol,
           CASE WHEN j IS NULL THEN 'malformed'
                WHEN json_type(j, '$.bids') IS DISTINCT FROM 'ARRAY' OR json_type(j, '$.asks') IS DISTINCT FROM 'ARRAY'
                     THEN 'missing_field'
           END AS reason
    FROM depth_json
),
depth_elements AS (
    SELECT frame_id, norm_symbol, receive_ts, seq, 'bid' AS order_type,
           unnest(range(1, CAST(json_array_length(j, '$.bids') AS BIGINT) + 1)) AS level, j
    FROM checked_depth WHERE reason IS NULL
    UNION ALL
    SELECT frame_id, norm_symbol, receive_ts, seq, 'ask' AS order_type,
           unnest(range(1, CAST(json_array_length(j, '$.asks') AS BIGINT) + 1)) AS level, j
    FROM checked_depth WHERE reason IS NULL
),
depth_levels AS (
    SELECT frame_id, norm_symbol AS symbol, receive_ts, seq, order_type, CAST(level AS INTEGER) AS level,
           {_finite('e', '$[0]')} AS price,
           {_finite('e', '$[1]')} AS qty
    FROM (SELECT *, json_extract(j, '$.' || order_type || 's[' || (level - 1) || ']') AS e FROM depth_elements)
)"""

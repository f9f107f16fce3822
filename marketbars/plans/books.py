"""Jobs that follow order books over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketbars.operators import books
from marketbars.plans.sql import CHECKED_DEPTH_FRAMES
from marketbars.session import new_run_dir
from marketbars.sources.tables import read_table


def order_book_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Store what each depth snapshot changed in its book, and return that history.

    ``books.book_at`` rebuilds any book from it.
    """
    changes = books.book_changes(read_table(spark, folder, "depth_frames"))
    path = f"{new_run_dir(spark, 'order_book_changes')}/changes"
    books.write_changes(changes, path)
    return spark.read.parquet(path).select(*changes.columns)


_SNAPSHOTS_SQL = f"""{CHECKED_DEPTH_FRAMES},
snapshots AS (
    SELECT any_value(frame_id) AS frame_id, norm_symbol AS symbol, receive_ts AS ts, seq
    FROM checked_depth WHERE reason IS NULL GROUP BY norm_symbol, receive_ts, seq
),
ordered AS (
    SELECT *, lag(frame_id) OVER (PARTITION BY symbol ORDER BY ts, seq) AS previous_id,
           lead(ts) OVER (PARTITION BY symbol ORDER BY ts, seq) AS end_ts
    FROM snapshots
)"""

ORDER_BOOK_CHANGES_SQL = f"""WITH {_SNAPSHOTS_SQL},
standing AS (
    SELECT frame_id, order_type, price, last(qty ORDER BY level) AS qty
    FROM depth_levels WHERE price IS NOT NULL AND qty <> 0 GROUP BY frame_id, order_type, price
),
compared AS (
    SELECT o.frame_id, order_type, price, qty AS new, NULL AS old FROM ordered o JOIN standing s ON s.frame_id = o.frame_id
    UNION ALL
    SELECT o.frame_id, order_type, price, NULL, qty FROM ordered o JOIN standing s ON s.frame_id = o.previous_id
),
levels AS (SELECT frame_id, order_type, price, max(new) AS new, max(old) AS old FROM compared GROUP BY ALL)
SELECT symbol, seq, ts, order_type, price,
       CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change,
       coalesce(new, 0) AS qty
FROM levels JOIN ordered USING (frame_id) WHERE new IS DISTINCT FROM old"""


def time_weighted_liquidity(spark: SparkSession, folder: str) -> DataFrame:
    """Average bid and ask quantity per minute, weighted by how long each snapshot stood."""
    return books.time_weighted_liquidity(read_table(spark, folder, "depth_frames"))


TIME_WEIGHTED_LIQUIDITY_SQL = f"""WITH {_SNAPSHOTS_SQL},
quantities AS (
    SELECT o.symbol, o.ts AS start_ts, o.end_ts,
           coalesce(sum(l.qty) FILTER (l.order_type = 'bid'), 0) AS bid,
           coalesce(sum(l.qty) FILTER (l.order_type = 'ask'), 0) AS ask
    FROM ordered o LEFT JOIN depth_levels l ON l.frame_id = o.frame_id AND l.price IS NOT NULL
    WHERE o.end_ts > o.ts GROUP BY o.frame_id, o.symbol, o.ts, o.end_ts
),
minutes AS (SELECT *, unnest(range(start_ts // 60000, (end_ts - 1) // 60000 + 1)) AS minute FROM quantities),
parts AS (SELECT *, least(end_ts, minute * 60000 + 60000) - greatest(start_ts, minute * 60000) AS ms FROM minutes),
averages AS (
    SELECT epoch_ms(minute * 60000) AS window_start, symbol, sum(ms)::BIGINT AS covered_ms,
           sum(bid * ms) / sum(ms) AS bid_liquidity, sum(ask * ms) / sum(ms) AS ask_liquidity
    FROM parts GROUP BY minute, symbol
)
SELECT *, bid_liquidity + ask_liquidity AS total_liquidity,
       CASE WHEN bid_liquidity + ask_liquidity <> 0
            THEN (bid_liquidity - ask_liquidity) / (bid_liquidity + ask_liquidity) END AS imbalance
FROM averages"""

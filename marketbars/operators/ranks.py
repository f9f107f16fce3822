"""Number the trades within each bar (batch only: streams do not allow row-number windows)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbars.functions import floor_millis, millis_to_utc
from marketbars.sources.topics import TRADE_ORDER

SUB_BUCKET_MS = 100


def rank_trades(
    trades: DataFrame,
    window_ms: int = 60_000,
    order_by: Sequence[str] = TRADE_ORDER,
    sub_bucket_ms: int = SUB_BUCKET_MS,
) -> DataFrame:
    """partition_id, msg_offset, window_start, symbol, rn_asc, rn_desc.

    rn_asc is the 1-based position in ``order_by`` order (which starts with ``ts``) within
    (window, symbol); rn_desc is the position from the end.

    A busy symbol's minute can hold a large share of all trades, so the numbering does not run
    over a whole bar in one task: rows are numbered within ``sub_bucket_ms`` slices of trade
    time, and each slice adds the count of the bar's earlier slices, taken from a summary with
    one row per slice.
    """
    df = trades.withColumn("_ws", floor_millis("ts", window_ms)).withColumn("_sub", floor_millis("ts", sub_bucket_ms))
    # Stated here so both branches below carry the same filters and share one exchange.
    df = df.where(F.col("_ws").isNotNull() & F.col("symbol").isNotNull() & F.col("_sub").isNotNull())
    in_slice = Window.partitionBy("_ws", "symbol", "_sub")
    local = df.select(
        "*",
        F.row_number().over(in_slice.orderBy(*order_by)).alias("_local"),
        F.count(F.lit(1)).over(in_slice).alias("_n"),
    )
    # One row per slice, taken from the numbered rows so the input is read and shuffled once.
    bar = Window.partitionBy("_ws", "symbol")
    offsets = local.where(F.col("_local") == 1).select(
        "_ws",
        "symbol",
        "_sub",
        F.coalesce(F.sum("_n").over(bar.orderBy("_sub").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(
            "_offset"
        ),
        F.sum("_n").over(bar).alias("_total"),
    )
    ranked = local.join(offsets, on=["_ws", "symbol", "_sub"])
    rn_asc = F.col("_offset") + F.col("_local")
    return ranked.select(
        "partition_id",
        "msg_offset",
        millis_to_utc("_ws").alias("window_start"),
        "symbol",
        rn_asc.cast("int").alias("rn_asc"),
        (F.col("_total") - rn_asc + 1).cast("int").alias("rn_desc"),
    )

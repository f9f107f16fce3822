"""Replay a streaming event-time watermark over a whole topic in batch.

A live stream with watermark delay ``d`` drops a record when its window has closed: the window's
end is at or before (largest event time seen among records that arrived earlier) - ``d``. Here
that watermark is computed exactly, per record, from the arrival order (msg_ts, partition_id,
msg_offset), so late records can be listed or left out of a batch aggregate.

The watermark is a running maximum over the global arrival order. One unpartitioned window
would pull the whole topic into one task, so it is computed level by level: a running maximum
within each arrival millisecond (a window partitioned by millisecond), then per-bucket maxima
summarised and prefixed within each second, each second within each hour, and finally the
hours (one row per hour: the only unpartitioned step, tiny however much data arrives). Each
record's watermark combines its own bucket's running maximum with the prefixes of its
enclosing buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbars.functions import event_instant, floor_millis
from marketbars.sources.topics import ARRIVAL_ORDER

WATERMARK_DELAY_MS = 5_000
MINUTE_MS = 60_000


# Arrival bucket widths in microseconds, finest first: millisecond, second, hour.
ARRIVAL_LEVELS = (1_000, 1_000_000, 3_600_000_000)


def arrival_watermarks(
    records: DataFrame,
    event_ms: str = "event_ms",
    arrival: Sequence[str] = ARRIVAL_ORDER,
    delay_ms: int = WATERMARK_DELAY_MS,
    levels: Sequence[int] = ARRIVAL_LEVELS,
) -> DataFrame:
    """Add ``watermark_ms``: the largest ``event_ms`` of records strictly earlier in arrival
    order, minus ``delay_ms`` (null for records with nothing earlier). Null event times are
    ignored, as a stream ignores records it cannot time."""
    before = Window.unboundedPreceding, -1
    rows = records.withColumn("_b0", F.floor(F.unix_micros("msg_ts") / F.lit(levels[0])).cast("bigint"))
    maxima = rows = rows.where(F.col("_b0").isNotNull())
    in_bucket = Window.partitionBy("_b0").orderBy(*arrival)
    rows = rows.select(
        "*",
        F.max(event_ms).over(in_bucket.rowsBetween(*before)).alias("_run"),
    )
    # Summaries: one row per bucket with its maximum, combined before the shuffle, and its exclusive
    # prefix within its parent.
    current = maxima.groupBy(F.col("_b0").alias("_b")).agg(F.max(event_ms).alias("_m"))
    prefixes = []
    for child, parent in zip(levels, levels[1:]):
        current = current.withColumn("_p", F.floor(F.col("_b") / F.lit(parent // child)).cast("bigint"))
        current = current.withColumn(
            "_pre", F.max("_m").over(Window.partitionBy("_p").orderBy("_b").rowsBetween(*before))
        )
        prefixes.append(current.select("_b", "_p", "_pre"))
        current = current.groupBy(F.col("_p").alias("_b")).agg(F.max("_m").alias("_m"))
    earlier = current.select("_b", F.max("_m").over(Window.orderBy("_b").rowsBetween(*before)).alias("_before"))
    # Walk back down: everything before a bucket = before its parent, plus earlier siblings.
    for level in reversed(prefixes):
        earlier = level.join(earlier.withColumnRenamed("_b", "_p"), on="_p", how="left").select(
            "_b", F.greatest("_pre", "_before").alias("_before")
        )
    out = rows.join(earlier.withColumnRenamed("_b", "_b0"), on="_b0", how="left")
    return out.withColumn("watermark_ms", F.greatest("_before", "_run") - F.lit(delay_ms)).drop(
        "_b0", "_run", "_before"
    )


def is_late(ts: str = "ts", watermark: str = "watermark_ms", window_ms: int = MINUTE_MS):
    """True when the record's window has ended at or before its watermark."""
    end = floor_millis(ts, window_ms) + F.lit(window_ms)
    return F.coalesce(end <= F.col(watermark), F.lit(False))


def trade_watermarks(trades: DataFrame, delay_ms: int = WATERMARK_DELAY_MS) -> DataFrame:
    """Counting trades with ``watermark_ms`` and ``late``."""
    wm = arrival_watermarks(trades.withColumn("event_ms", F.col("ts")), delay_ms=delay_ms).drop("event_ms")
    return wm.withColumn("late", is_late())


def book_watermarks(messages_with_levels: DataFrame, delay_ms: int = WATERMARK_DELAY_MS) -> DataFrame:
    """One row per counting level with its message's ``watermark_ms`` and ``late``.

    A message advances the watermark by its latest counting level; all levels of a message share
    the watermark of the messages that arrived before it.
    """
    counting = F.filter("levels", lambda lv: lv["counting"])
    per_msg = messages_with_levels.select(
        "partition_id", "msg_offset", "msg_ts", counting.alias("c")
    ).withColumn("event_ms", F.array_max(F.transform("c", lambda lv: lv["ts"])))
    wm = arrival_watermarks(per_msg, delay_ms=delay_ms)
    levels = wm.select("partition_id", "msg_offset", "msg_ts", "watermark_ms", F.inline("c"))
    return levels.withColumn("event_time", event_instant("ts")).withColumn("late", is_late())

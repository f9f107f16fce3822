"""Backfill a keyed bar table from a topic one arrival hour at a time.

Late messages of a later hour may belong to bars already written by an earlier hour. Open and
close cannot be revised from stored prices alone, so each slice keeps, beside the bar table, a
keyed table of mergeable bar state (first and last ordering key with their prices, extremes and
sums). A slice aggregates its own messages, merges them with the stored state of only the bars
it touches, and writes the merged state and the finished bars under the slice's number. A slice
reads state only from slices before its own, so rerunning any slice writes the same rows again
and changes nothing. The state table must not be compacted while slices may be rerun.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.operators.bars import bar_state, combine_bar_states, finish_bars
from marketbars.session import materialize
from marketbars.sources.keyed_table import KeyedTable
from marketbars.sources.topics import trade_events

HOUR_MICROS = 3_600_000_000
STATE_KEYS = ("window", "symbol")


def arrival_hour(col: str = "msg_ts"):
    return F.floor(F.unix_micros(col) / F.lit(HOUR_MICROS)).cast("bigint")


def state_table(spark: SparkSession, path: str) -> KeyedTable:
    """A keyed table for bar state at ``path`` (schema taken from the state operator)."""
    schema = bar_state(spark.createDataFrame([], "symbol string, ts bigint, price double, qty double, side string, "
                                                  "msg_ts timestamp, partition_id int, msg_offset bigint")).schema
    return KeyedTable(spark, path, schema, STATE_KEYS)


WRITER = "backfill"


def backfill_slice(messages: DataFrame, bars: KeyedTable, state: KeyedTable, hour: int, number: int) -> None:
    """Merge the trades that arrived in UTC ``hour`` (hours since the epoch) as slice ``number``."""
    # A range on msg_ts itself, so the scan skips row groups and files outside the hour.
    start = F.timestamp_micros(F.lit(hour * HOUR_MICROS))
    end = F.timestamp_micros(F.lit((hour + 1) * HOUR_MICROS))
    in_hour = (F.col("msg_ts") >= start) & (F.col("msg_ts") < end)
    merge_trades(trade_events(messages.where(in_hour)), bars, state, WRITER, number)


def merge_trades(trades: DataFrame, bars: KeyedTable, state: KeyedTable, writer: str, number: int) -> None:
    """Revise ``bars`` by trades that were not counted before, as slice ``number`` of ``writer``."""
    slice_state = materialize(bar_state(trades), "slice_state")
    touched = slice_state.select(*STATE_KEYS)
    # Only stored bars in the time range this slice touches can merge with it; the range keeps
    # the state scan proportional to the slice (state is written sorted by window start).
    span = touched.agg(F.min("window.start").alias("lo"), F.max("window.start").alias("hi")).first()
    if span["lo"] is None:
        return
    prior = (
        state.read(F.col("batch") < number)
        .where(F.col("window.start").between(F.lit(span["lo"]), F.lit(span["hi"])))
        .join(touched, on=list(STATE_KEYS), how="left_semi")
    )
    merged = materialize(combine_bar_states(prior.unionByName(slice_state)).sortWithinPartitions("window"), "merged_state")
    state.merge(merged, writer, number)
    bars.merge(finish_bars(merged), writer, number)


def backfill_trade_bars(messages: DataFrame, bars: KeyedTable, state: KeyedTable, first_number: int = 1) -> list[int]:
    """Backfill ``bars`` from ``messages`` one arrival hour at a time, oldest first.

    The list of hours is the only thing brought to the driver (one row per hour with data).
    Returns the hours processed; hour i (0-based) is slice ``first_number + i``.
    """
    hours = [r[0] for r in messages.select(arrival_hour().alias("h")).distinct().orderBy("h").collect()]
    for i, hour in enumerate(hours):
        backfill_slice(messages, bars, state, hour, first_number + i)
    return hours

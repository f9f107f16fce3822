"""Late trades kept instead of dropped.

A stream with a watermark silently drops a trade whose minute has closed. Here such trades go to a table
of their own, beside the on-time ones, and two bar tables are kept: the published bars, which count
on-time trades only, and the corrected bars, which count all.

Messages arrive in slices, fixed intervals of their arrival time. The watermark of a slice follows from
the newest trade of all earlier slices. One row per slice is stored for that, so lateness depends neither
on how slices fall into micro-batches nor on restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketbars.functions import floor_millis, instant_to_utc
from marketbars.schemas import KEY_COLUMNS, TRADE_BAR
from marketbars.sources.keyed_table import KeyedTable
from marketbars.sources.topics import trade_events
from marketbars.streaming.backfill import merge_trades, state_table
from marketbars.streaming.ingest import _write_once
from marketbars.streaming.pipelines import _trigger

SLICE_MINUTES = 10
DELAY_MS = 5000
WRITER = "late_trades"


def arrival_slice(minutes: int = SLICE_MINUTES):
    """The number of the interval, counted from the epoch, in which a message arrived."""
    return F.floor(F.unix_micros("msg_ts") / F.lit(minutes * 60_000_000)).cast("bigint")


def mark_late(trades: DataFrame, newest: DataFrame, delay_ms: int = DELAY_MS) -> DataFrame:
    """Trades (with ``slice``) and whether they are ``late``.

    ``newest`` has the largest trade time, ``ts``, of every slice so far, perhaps in several rows. It
    has one row per interval of arrival, so ordering it in one task is cheap.
    """
    earlier = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    watermark = newest.groupBy("slice").agg(F.max("ts").alias("ts")).select("slice", (F.max("ts").over(earlier) - delay_ms).alias("_watermark"))
    closed = floor_millis("ts", 60_000) + 60_000 <= F.col("_watermark")
    return trades.join(watermark, "slice").withColumn("late", F.coalesce(closed, F.lit(False))).drop("_watermark")


class LateTrades:
    """The tables of one such stream, in a folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self.published, self.corrected = (
            KeyedTable(self.spark, f"{self.path}/{name}", TRADE_BAR, KEY_COLUMNS) for name in ("published", "corrected")
        )
        self._states = [state_table(self.spark, f"{self.path}/{name}_state") for name in ("published", "corrected")]

    def create(self) -> LateTrades:
        """Create the empty tables; existing ones are an error."""
        for table in (self.published, self.corrected, *self._states):
            table.create()
        return self

    def trades(self, late: bool) -> DataFrame:
        """All trades so far that were late, or on time."""
        return self.spark.read.parquet(f"{self.path}/{'late' if late else 'on_time'}").drop("batch")

    def take(self, batch: DataFrame, batch_id: int) -> None:
        """Count one micro-batch of trade topic records; taking the same one again changes nothing."""
        trades = trade_events(batch).withColumn("slice", arrival_slice()).persist()
        try:
            _write_once(trades.groupBy("slice").agg(F.max("ts").alias("ts")), f"{self.path}/slices", batch_id)
            newest = self.spark.read.schema("slice long, ts long, batch long").parquet(f"{self.path}/slices")
            marked = mark_late(trades, newest.where(F.col("batch") <= batch_id)).persist()
            try:
                for name, late in (("on_time", False), ("late", True)):
                    _write_once(marked.where(F.col("late") == late).drop("late", "slice"), f"{self.path}/{name}", batch_id)
                for rows, bars, state in zip((marked.where("NOT late"), marked), (self.published, self.corrected), self._states):
                    merge_trades(rows, bars, state, WRITER, batch_id)
            finally:
                marked.unpersist()
        finally:
            trades.unpersist()

    def corrections(self) -> DataFrame:
        """Every bar that late trades changed: how many, what was published, and the corrected bar."""
        late = self.trades(late=True).groupBy(F.window("event_time", "1 minute").alias("window"), "symbol").agg(F.count("*").alias("late_trades"))
        late = late.select(instant_to_utc("window.start").alias("window_start"), "symbol", "late_trades")
        keys = list(KEY_COLUMNS)
        published = self.published.read().select(*keys, F.col("close_price").alias("published_close"), F.col("total_qty").alias("published_qty"))
        return late.join(published, keys, "left").join(self.corrected.read(), keys)


def start_late_trades(messages: DataFrame, tables: LateTrades, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Trade topic -> on-time and late trades, published and corrected bars."""
    writer = messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(tables.take)
    return _trigger(writer, available_now).start()

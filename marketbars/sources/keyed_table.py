"""A keyed result table on plain Parquet.

Spark's Parquet writer has no MERGE. So every merge appends its rows, with the time of writing, and the
current table is, per key, the row written last. A merge costs a write of the batch, not of the table.

    <path>/base=<time>/                        the whole table as of that time
    <path>/merges/writer=<name>/day=<date>/    rows merged since, by the day of writing

``compact`` starts a new base from the merges of past days. Merges of the present day are never part of
it, so none is lost, whoever writes meanwhile; readers take the latest base and what was written since.

A stream repeats its last batch after a failure. It names itself and its batches, and a repeated batch
takes the time of its first attempt, so it does not win over what others merged in between.

For a database target, write each batch to a staging table over JDBC and run one ``MERGE`` statement.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketbars.session import list_names, path_exists

DAY_MICROS = 86_400_000_000
BASE = "base="
# ``written`` ranks the rows of a key; ``stored`` says which base holds a row.
LOG = [T.StructField(name, T.LongType()) for name in ("written", "stored", "batch")]
FOLDERS = [T.StructField("writer", T.StringType()), T.StructField("day", T.DateType())]


def now_micros() -> int:
    return time.time_ns() // 1000


class KeyedTable:
    """A table at ``path`` whose rows are unique on ``keys``; columns follow ``schema``."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.keys = tuple(keys)
        self.columns = tuple(f.name for f in schema.fields)
        self._last: dict[str, int] = {}

    # -- writing ---------------------------------------------------------------------------
    def create(self, initial: DataFrame | None = None) -> KeyedTable:
        """Create the table with ``initial`` (or no rows). An existing table is an error."""
        return self._start(0, initial, "errorifexists")

    def reset(self, initial: DataFrame | None = None) -> KeyedTable:
        """Replace all rows of the existing table by ``initial`` (or no rows)."""
        return self._start(now_micros(), initial, "errorifexists")

    def _start(self, since: int, rows: DataFrame | None, mode: str) -> KeyedTable:
        rows = self.spark.createDataFrame([], self.schema) if rows is None else rows
        if "written" not in rows.columns:
            rows = rows.select(*self.columns, *[F.lit(0).cast("long").alias(f.name) for f in LOG])
        rows.write.mode(mode).parquet(f"{self.path}/{BASE}{since}")
        return self

    def merge(self, rows: DataFrame, writer: str | None = None, batch_id: int = 0) -> None:
        """Upsert ``rows`` on the key: each key's row replaces any earlier one.

        ``writer`` and ``batch_id`` name a write that may be repeated. ``rows`` must hold at most one
        row per key.
        """
        now = now_micros()
        written = now
        if writer is None:
            writer = uuid.uuid4().hex
        else:
            # A batch after the last one written here cannot be a repeated one.
            if batch_id <= self._last.get(writer, batch_id):
                written = self._first_attempt(writer, batch_id) or now
            self._last[writer] = batch_id
        log = {"written": written, "stored": now, "batch": batch_id}
        day = F.lit(now // DAY_MICROS).cast("int")
        rows.select(
            *self.columns, *[F.lit(value).cast("long").alias(name) for name, value in log.items()], F.date_from_unix_date(day).alias("day")
        ).write.mode("append").partitionBy("day").parquet(f"{self.path}/merges/writer={writer}")

    def _first_attempt(self, writer: str, batch_id: int) -> int | None:
        if not path_exists(self.spark, f"{self.path}/merges/writer={writer}"):
            return None
        same = (F.col("writer") == writer) & (F.col("batch") == batch_id)
        return self._merges().where(same).agg(F.min("written")).first()[0]

    def compact(self, before: int | None = None) -> bool:
        """Start a new base from all merges of past days; False if there is nothing new to put in it.

        A merge that takes longer than a day must not run meanwhile, so by default yesterday's merges
        stay apart too. ``before`` is the time, in microseconds since the epoch, up to which merges
        are taken. Earlier bases and their merges stay in place, and a retention job may delete them.
        """
        before = (now_micros() // DAY_MICROS - 1) * DAY_MICROS if before is None else before
        if before <= self._since():
            return False
        self._start(before, self._latest(self._log(before), *[f.name for f in LOG]), "overwrite")
        return True

    # -- reading ---------------------------------------------------------------------------
    def _since(self) -> int:
        """When the latest complete base was started."""
        started = [n for n in list_names(self.spark, self.path) if n.startswith(BASE)]
        return max([int(n.removeprefix(BASE)) for n in started if path_exists(self.spark, f"{self.path}/{n}/_SUCCESS")])

    def _merges(self) -> DataFrame:
        schema = T.StructType([*self.schema.fields, *LOG, *FOLDERS])
        return self.spark.read.schema(schema).parquet(f"{self.path}/merges")

    def _log(self, before: int | None = None) -> DataFrame:
        """The rows of the latest base and all merged since, up to ``before``."""
        since = self._since()
        base = self.spark.read.schema(T.StructType([*self.schema.fields, *LOG])).parquet(f"{self.path}/{BASE}{since}")
        if not path_exists(self.spark, f"{self.path}/merges"):
            return base
        day = F.date_from_unix_date(F.lit(since // DAY_MICROS).cast("int"))
        merged = self._merges().where((F.col("day") >= day) & (F.col("stored") >= since))
        return base.unionByName((merged if before is None else merged.where(F.col("stored") < before)).drop("writer", "day"))

    def _latest(self, log: DataFrame, *more: str) -> DataFrame:
        values = [*(c for c in self.columns if c not in self.keys), *more]
        rows = log.groupBy(*self.keys).agg(F.max_by(F.struct(*values), F.col("written")).alias("_row"))
        return rows.select(*self.keys, *[F.col(f"_row.{c}").alias(c) for c in values]).select(*self.columns, *more)

    def read(self, only: Column | None = None) -> DataFrame:
        """The current table: per key, the row written last. One aggregation on the key; partial
        aggregation keeps a key that was merged many times cheap.

        ``only`` is a condition on the log, for example on ``batch``, that leaves out some merges.
        """
        return self._latest(self._log() if only is None else self._log().where(only))

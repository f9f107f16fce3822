"""Order books as they change over time: what each snapshot changed, and how long each book stood.

Snapshots are compared within a symbol's minute, so a busy symbol is spread over tasks. The first snapshot
of a minute follows the last one of an earlier minute, which comes from a summary with one row per symbol
and minute. Replayed snapshots are neighbours that stand for no time and change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketbars.functions import millis_to_utc
from marketbars.sources.frames import parse_depth_frames

MINUTE_MS = 60_000
DAY_MS = 86_400_000
ADDED, CHANGED, REMOVED = "added", "changed", "removed"
SIDES = ("bid", "ask")


def _snapshots(frames: DataFrame, *book: Column) -> DataFrame:
    """symbol, ts and seq of every usable depth frame, with columns made from its ``levels``."""
    usable = parse_depth_frames(frames).where(F.col("reason").isNull())
    return usable.select(F.col("norm_symbol").alias("symbol"), F.col("receive_ts").alias("ts"), "seq", *book)


def _side(order_type: str) -> Column:
    return F.filter("levels", lambda level: level["valid"] & (level["order_type"] == order_type))


def with_previous(snapshots: DataFrame) -> DataFrame:
    """Snapshots (symbol, ts, seq, ``book``) with the time and book of the symbol's snapshot before each.

    ``before`` is a struct of ``ts`` and ``book``, null for a symbol's first snapshot.
    """
    in_minute = Window.partitionBy("symbol", "minute").orderBy("ts", "seq")
    stood = F.struct("ts", "book")
    rows = snapshots.withColumn("minute", F.expr(f"ts div {MINUTE_MS}")).withColumns(
        {"in_minute": F.lag(stood).over(in_minute), "is_last": F.lead("ts").over(in_minute).isNull()}
    )
    earlier = F.lag(stood).over(Window.partitionBy("symbol").orderBy("minute")).alias("earlier")
    minutes = rows.where("is_last").select("symbol", "minute", earlier)
    joined = rows.join(minutes, ["symbol", "minute"])
    return joined.select("symbol", "ts", "seq", "book", F.coalesce("in_minute", "earlier").alias("before"))


def _by_price(levels: Column) -> Column:
    """Levels as a map from price to quantity. Of levels with one price the last stands; empty ones are left out."""

    def build(standing: Column) -> Column:
        prices = F.transform(standing, lambda level: level["price"])
        # The inner lambda gives the prices a name, so that they are not listed again for every level.
        unique = F.transform(
            F.array(prices),
            lambda known: F.filter(standing, lambda level, i: F.array_position(known, level["price"]) == i + 1),
        )[0]
        return F.map_from_entries(F.transform(unique, lambda level: F.struct(level["price"], level["qty"])))

    return F.transform(F.array(F.reverse(F.filter(levels, lambda level: level["qty"] != 0))), build)[0]


def _side_changes(order_type: str) -> Column:
    """The prices of one side whose quantity differs between ``before.book`` and ``book``."""
    nothing = F.map_from_arrays(F.array().cast("array<double>"), F.array().cast("array<double>"))
    before = F.coalesce(F.col(f"before.book.{order_type}"), nothing)
    both = F.map_zip_with(before, f"book.{order_type}", lambda _, old, new: F.struct(old.alias("old"), new.alias("new")))
    differing = F.filter(F.map_entries(both), lambda e: ~e["value"]["old"].eqNullSafe(e["value"]["new"]))

    def change(entry: Column) -> Column:
        old, new = entry["value"]["old"], entry["value"]["new"]
        kind = F.when(old.isNull(), ADDED).when(new.isNull(), REMOVED).otherwise(CHANGED)
        return F.struct(
            F.lit(order_type).alias("order_type"),
            entry["key"].alias("price"),
            kind.alias("change"),
            F.coalesce(new, F.lit(0.0)).alias("qty"),
        )

    return F.transform(differing, change)


def book_changes(frames: DataFrame) -> DataFrame:
    """The price levels that each depth snapshot added, changed or removed against the one before.

    symbol, seq, ts, order_type, price, change ('added', 'changed' or 'removed') and qty, the new quantity
    (0 when removed). A symbol's first snapshot adds all its levels. Levels without quantity do not stand.
    """
    book = F.struct(*[_by_price(_side(side)).alias(side) for side in SIDES]).alias("book")
    changes = F.concat(*[_side_changes(side) for side in SIDES])
    return with_previous(_snapshots(frames, book)).select("symbol", "seq", "ts", F.inline(changes))


def write_changes(changes: DataFrame, path: str) -> None:
    """Write book changes to a new table in folder ``path``, by UTC date and in order of symbol and time."""
    dated = changes.withColumn("date", F.to_date(millis_to_utc("ts")))
    dated.sortWithinPartitions("date", "symbol", "ts").write.partitionBy("date").parquet(path)


def book_at(changes: DataFrame, ts: int) -> DataFrame:
    """Every symbol's book at epoch millisecond ``ts``: symbol, order_type, price, qty.

    Filter ``changes`` by symbol first to rebuild a single book.
    """
    latest = F.max_by(F.struct("change", "qty"), F.struct("ts", "seq")).alias("latest")
    levels = changes.where(F.col("ts") <= ts).groupBy("symbol", "order_type", "price").agg(latest)
    return levels.where(F.col("latest.change") != REMOVED).select("symbol", "order_type", "price", "latest.qty")


def time_weighted_liquidity(frames: DataFrame) -> DataFrame:
    """Average quantity in each symbol's book per minute, weighted by how long every snapshot stood.

    A snapshot stands until the symbol's next one, also across minutes; the last one stands for no time.
    ``covered_ms`` is the time of the minute in which a book stood. A minute without any has no row.
    """

    def quantity(side: str) -> Column:
        return F.aggregate(_side(side), F.lit(0.0), lambda total, level: total + level["qty"]).alias(side)

    ended = with_previous(_snapshots(frames, F.struct(*[quantity(side) for side in SIDES]).alias("book")))
    stood = ended.where("before.ts < ts").select("symbol", F.col("before.ts").alias("start"), F.col("ts").alias("end"), "before.book.*")

    def split(rows: DataFrame, width: int) -> DataFrame:
        """Cut every interval where a multiple of ``width`` milliseconds passes."""
        first, last = (F.floor(at / F.lit(width)) for at in (F.col("start"), F.col("end") - 1))
        parts = rows.select("*", F.explode(F.sequence(first, last)).alias("part"))
        edges = {"start": F.greatest("start", F.col("part") * width), "end": F.least("end", (F.col("part") + 1) * width)}
        return parts.withColumns(edges)

    # Days first, so that a long silence never makes one long list of minutes.
    minutes = split(split(stood, DAY_MS).drop("part"), MINUTE_MS).withColumn("ms", F.col("end") - F.col("start"))
    averages = [(F.sum(F.col(side) * F.col("ms")) / F.sum("ms")).alias(f"{side}_liquidity") for side in SIDES]
    total = F.col("bid_liquidity") + F.col("ask_liquidity")
    return minutes.groupBy("part", "symbol").agg(F.sum("ms").alias("covered_ms"), *averages).select(
        millis_to_utc(F.col("part") * MINUTE_MS).alias("window_start"),
        "symbol",
        "covered_ms",
        "bid_liquidity",
        "ask_liquidity",
        total.alias("total_liquidity"),
        F.try_divide(F.col("bid_liquidity") - F.col("ask_liquidity"), total).alias("imbalance"),
    )

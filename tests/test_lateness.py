"""Watermark replay jobs against a single ordered window in DuckDB."""

import pytest
from pyspark.sql import functions as F

from marketbars.plans import lateness
from marketbars.session import new_run_dir
from marketbars.sources.tables import read_table, stream_folder
from marketbars.sources.topics import trade_events
from marketbars.streaming.late import LateTrades, arrival_slice, start_late_trades
from marketbars.streaming.pipelines import run_to_end
from tests.conftest import assert_same_rows, duck

CASES = [
    (lateness.late_trade_messages, lateness.LATE_TRADE_MESSAGES_SQL),
    (lateness.trade_bars_watermarked, lateness.TRADE_BARS_WATERMARKED_SQL),
    (lateness.late_book_messages, lateness.LATE_BOOK_MESSAGES_SQL),
    (lateness.liquidity_watermarked, lateness.LIQUIDITY_WATERMARKED_SQL),
    (lateness.late_trade_corrections, lateness.LATE_TRADE_CORRECTIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql(spark, folder, job, sql):
    assert_same_rows(job(spark, folder), duck(folder, sql))


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), duck(odd, sql))


def test_some_trades_are_late(spark, root):
    import os

    assert lateness.late_trade_messages(spark, os.path.join(root, "sf0.01")).count() > 0


def test_late_and_on_time_trades_are_all_trades_across_batches_and_restarts(spark, small):
    messages = read_table(spark, small, "trade_messages").withColumn("slice", arrival_slice())
    run = new_run_dir(spark, "late_restart")
    tables = LateTrades(spark, f"{run}/tables").create()
    first = messages.agg(F.min("slice")).first()[0]
    for part in range(3):
        rows = messages.where(F.col("slice").between(first + 4 * part, first + 4 * part + 3) | (F.lit(part == 2) & (F.col("slice") > first + 11)))
        rows.drop("slice").write.mode("append").parquet(f"{run}/topic")
        run_to_end(start_late_trades(stream_folder(spark, f"{run}/topic", "trade_messages"), tables, f"{run}/checkpoint", True))
    # A batch that is taken again, as after a crash, changes nothing.
    tables.take(rows.drop("slice"), 2)
    assert_same_rows(tables.corrections(), duck(small, lateness.LATE_TRADE_CORRECTIONS_SQL))
    both = tables.trades(late=True).union(tables.trades(late=False))
    assert_same_rows(both, trade_events(messages).toPandas())

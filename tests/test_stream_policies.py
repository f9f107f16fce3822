"""Late rows under the three stream policies, one file per micro-batch.

Rows are made up for the test. Quantities are powers of two, so a sum shows which rows counted.
"""

import datetime as dt
import json
import os

import pytest

from marketbars.schemas import KEY_COLUMNS, TOPIC_RECORD, TRADE_BAR
from marketbars.session import new_run_dir
from marketbars.sources.keyed_table import KeyedTable
from marketbars.sources.tables import stream_folder
from marketbars.streaming import pipelines as pl

B = 1704067200000
T0 = dt.datetime(2024, 1, 1)
BATCHES = [(10000, 100, 1), (64000, 101, 2), (20000, 102, 4), (66000, 103, 8), (70000, 104, 16), (30000, 105, 32), (200000, 106, 64)]


def land(spark, folder):
    """Write one file per batch, with increasing modification times."""
    for i, (off, price, qty) in enumerate(BATCHES):
        value = json.dumps({"symbol": "A", "ts": B + off, "price": price, "qty": qty, "side": "buy"})
        part = f"{folder}/b{i}"
        spark.createDataFrame([("raw_trade", 0, i, T0, value)], TOPIC_RECORD).coalesce(1).write.parquet(part)
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                os.rename(f"{part}/{name}", f"{folder}/batch{i}.parquet")
                os.utime(f"{folder}/batch{i}.parquet", (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))


@pytest.fixture()
def landed(spark):
    run = new_run_dir(spark, "late_rows")
    os.makedirs(f"{run}/landing")
    land(spark, f"{run}/landing")
    return run


def totals(df):
    return {r["window_start"].minute: (r["total_qty"], r["close_price"]) for r in df.collect()}


def run_update(spark, run, delay, compact_every=None):
    table = KeyedTable(spark, f"{run}/table", TRADE_BAR, KEY_COLUMNS).create()
    src = stream_folder(spark, f"{run}/landing", "trade_messages", max_files_per_trigger=1)
    pl.run_to_end(
        pl.start_trade_bars(src, table, f"{run}/ck", delay=delay, available_now=True, compact_every=compact_every)
    )
    return totals(table.read())


def test_update_without_watermark_counts_everything(spark, landed):
    got = run_update(spark, landed, None)
    assert got == {0: (37.0, 105.0), 1: (26.0, 104.0), 3: (64.0, 106.0)}


def test_update_with_watermark_drops_closed_minute(spark, landed):
    got = run_update(spark, landed, "5 seconds")
    assert got == {0: (5.0, 102.0), 1: (26.0, 104.0), 3: (64.0, 106.0)}


def test_compacting_every_two_batches_changes_nothing(spark, landed):
    got = run_update(spark, landed, None, compact_every=2)
    assert got == {0: (37.0, 105.0), 1: (26.0, 104.0), 3: (64.0, 106.0)}


def test_append_emits_only_final_minutes(spark, landed):
    src = stream_folder(spark, f"{landed}/landing", "trade_messages", max_files_per_trigger=1)
    pl.run_to_end(pl.start_final_bars(src, f"{landed}/out", f"{landed}/ck_final", available_now=True))
    got = totals(spark.read.parquet(f"{landed}/out"))
    assert got == {0: (5.0, 102.0), 1: (26.0, 104.0)}
    # A second run from the same checkpoint finds nothing new and writes no duplicate rows.
    src = stream_folder(spark, f"{landed}/landing", "trade_messages", max_files_per_trigger=1)
    pl.run_to_end(pl.start_final_bars(src, f"{landed}/out", f"{landed}/ck_final", available_now=True))
    assert spark.read.parquet(f"{landed}/out").count() == 2

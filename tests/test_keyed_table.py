"""Keyed tables with several writers, repeated writes and crashes. All rows are made up."""

import datetime as dt
import os

import pytest

from marketbars.schemas import KEY_COLUMNS, TRADE_BAR
from marketbars.session import new_run_dir
from marketbars.sources import keyed_table
from marketbars.sources.keyed_table import KeyedTable
from marketbars.sources.tables import stream_folder
from marketbars.streaming import pipelines as pl
from tests.test_stream_policies import land, totals


def bar(spark, minute, symbol, value):
    row = (dt.datetime(2024, 1, 1, 5, minute), symbol, *[float(value)] * 8)
    return spark.createDataFrame([row], TRADE_BAR)


@pytest.fixture()
def table(spark):
    return KeyedTable(spark, f"{new_run_dir(spark, 'keyed')}/table", TRADE_BAR, KEY_COLUMNS).create()


def values(table):
    return {r["symbol"]: r["open_price"] for r in table.read().collect()}


def test_a_repeated_batch_does_not_win_over_later_merges(spark, table):
    table.merge(bar(spark, 0, "A", 1), writer="w", batch_id=0)
    table.merge(bar(spark, 0, "A", 2))
    for writing in (table, KeyedTable(spark, table.path, TRADE_BAR, KEY_COLUMNS)):
        writing.merge(bar(spark, 0, "A", 1), writer="w", batch_id=0)
        assert values(table) == {"A": 2.0}
    table.merge(bar(spark, 0, "B", 3), writer="other", batch_id=0)
    table.merge(bar(spark, 0, "A", 4), writer="w", batch_id=1)
    assert values(table) == {"A": 4.0, "B": 3.0}


def test_readers_scan_the_latest_base_and_what_came_after_it(spark, table, monkeypatch):
    real = keyed_table.now_micros
    monkeypatch.setattr(keyed_table, "now_micros", lambda: real() - 3 * keyed_table.DAY_MICROS)
    for i in range(5):
        table.merge(bar(spark, 0, "A", i))
    monkeypatch.undo()
    table.merge(bar(spark, 0, "B", 7))
    assert table.compact() and not table.compact()
    since = table._since()
    assert since > 0 and all(f"base={since}/" in f or "/merges/" in f for f in table.read().inputFiles())
    assert values(table) == {"A": 4.0, "B": 7.0}


def test_no_merge_is_lost_while_a_compaction_is_half_done(spark, table, monkeypatch):
    table.merge(bar(spark, 0, "A", 1))
    start = KeyedTable._start

    def slow_start(self, since, rows, mode):
        table.merge(bar(spark, 0, "B", 2))
        start(self, since, rows, mode)
        table.merge(bar(spark, 0, "A", 3))

    monkeypatch.setattr(KeyedTable, "_start", slow_start)
    assert table.compact(before=keyed_table.now_micros())
    assert values(table) == {"A": 3.0, "B": 2.0}


def test_reset_empties_a_table_that_create_refuses_to_overwrite(spark, table):
    table.merge(bar(spark, 0, "A", 1))
    with pytest.raises(Exception, match="(?i)exists"):
        table.create()
    table.reset()
    assert values(table) == {}
    table.merge(bar(spark, 0, "B", 2))
    assert values(table) == {"B": 2.0}


@pytest.mark.parametrize("compact_every", [None, 7])
def test_stream_resumes_after_a_crash_before_its_checkpoint_commit(spark, table, compact_every):
    run = os.path.dirname(table.path)
    os.makedirs(f"{run}/landing")
    land(spark, f"{run}/landing")

    def stream():
        source = stream_folder(spark, f"{run}/landing", "trade_messages", max_files_per_trigger=1)
        pl.run_to_end(pl.start_trade_bars(source, table, f"{run}/ck", None, True, compact_every))

    stream()
    commits = f"{run}/ck/commits"
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(f"{commits}/{name}"):
            os.remove(f"{commits}/{name}")
    table.merge(bar(spark, 9, "other", 1))
    table.compact()
    stream()
    got = totals(table.read().where("symbol = 'A'"))
    assert got == {0: (37.0, 105.0), 1: (26.0, 104.0), 3: (64.0, 106.0)}
    assert table.read().where("symbol = 'other'").count() == 1

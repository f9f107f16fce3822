"""Book changes and time-weighted liquidity: against SQL, and by rebuilding every snapshot."""

import pytest
from pyspark.sql import functions as F

from marketbars.functions import millis_to_utc
from marketbars.operators import books as ob
from marketbars.plans import books
from marketbars.schemas import FRAME_ENVELOPE
from marketbars.sources.tables import read_table
from tests.conftest import assert_same_rows, duck

CASES = [
    (books.order_book_changes, books.ORDER_BOOK_CHANGES_SQL),
    (books.time_weighted_liquidity, books.TIME_WEIGHTED_LIQUIDITY_SQL),
]
MINUTE = 60_000


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql(spark, folder, job, sql):
    assert_same_rows(job(spark, folder), duck(folder, sql))


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), duck(odd, sql))


# Made-up snapshots of one symbol: (ts, text). The third is replayed and the fourth is broken.
FRAMES = [
    (1_000, '{"bids":[["9","1"],["8","2"]],"asks":[["11","4"]]}'),
    (31_000, '{"bids":[["9","3"],["9","5"],["7","0"]],"asks":[["11.0",4]]}'),
    (2 * MINUTE + 1_000, '{"bids":[],"asks":[["11","4"],["12","1"]]}'),
    (2 * MINUTE + 2_000, '{"bids":[["9"'),
    (2 * MINUTE + 11_000, '{"bids":[["9","1"]],"asks":[]}'),
]


@pytest.fixture
def frames(spark):
    rows = [("abcusdt", ts, seq, text) for seq, (ts, text) in enumerate(FRAMES)]
    return spark.createDataFrame([*rows, rows[2]], FRAME_ENVELOPE)


def test_changes_name_what_differs_and_rebuild_every_book(frames):
    changes = ob.book_changes(frames).cache()
    got = sorted(tuple(r)[1:] for r in changes.where("seq > 0").collect())
    second, third, last = 31_000, 2 * MINUTE + 1_000, 2 * MINUTE + 11_000
    assert got == [
        (1, second, "bid", 8.0, "removed", 0.0),
        (1, second, "bid", 9.0, "changed", 5.0),
        (2, third, "ask", 12.0, "added", 1.0),
        (2, third, "bid", 9.0, "removed", 0.0),
        (4, last, "ask", 11.0, "removed", 0.0),
        (4, last, "ask", 12.0, "removed", 0.0),
        (4, last, "bid", 9.0, "added", 1.0),
    ]
    expected = {0: [], 1_000: [("ask", 11, 4), ("bid", 8, 2), ("bid", 9, 1)], third + 500: [("ask", 11, 4), ("ask", 12, 1)], last: [("bid", 9, 1)]}
    for ts, levels in expected.items():
        assert sorted(tuple(r)[1:] for r in ob.book_at(changes, ts).collect()) == levels


def test_stored_history_rebuilds_the_busiest_book(spark, small):
    changes = books.order_book_changes(spark, small).cache()
    frames = read_table(spark, small, "depth_frames").where("symbol = 'zorusdt'")
    levels = [r for r in ob._snapshots(frames, F.col("levels")).dropDuplicates(["seq"]).orderBy("ts", "seq").collect()]
    for snapshot in levels[:: max(1, len(levels) // 5)]:
        standing = {(v["order_type"], v["price"]): v["qty"] for v in snapshot["levels"] if v["valid"] and v["qty"]}
        rebuilt = ob.book_at(changes.where("symbol = 'ZORUSDT'"), snapshot["ts"]).collect()
        assert {(r["order_type"], r["price"]): r["qty"] for r in rebuilt} == standing


def test_a_book_counts_by_the_time_it_stood(spark, frames):
    rows = ob.time_weighted_liquidity(frames).orderBy("window_start").collect()
    got = [r[name] for r in rows for name in ("covered_ms", "bid_liquidity", "ask_liquidity")]
    # 30 s with 3 bid, 29 s with 8; a full minute with 8; then 1 s with 8 and 10 s with none.
    assert got == pytest.approx([59_000, (30 * 3 + 29 * 8) / 59, 4, 60_000, 8, 4, 11_000, 8 / 11, (4 + 10 * 5) / 11])
    start = spark.range(1).select(millis_to_utc(F.lit(0))).first()[0]
    assert rows[0]["window_start"] == start


def test_repeating_a_standing_book_changes_no_average(frames):
    again = frames.where("seq = 1").withColumns({"receive_ts": F.lit(MINUTE + 5_000).cast("long"), "seq": F.lit(1).cast("long")})
    before, after = (ob.time_weighted_liquidity(f).toPandas() for f in (frames, frames.unionByName(again)))
    assert_same_rows(ob.time_weighted_liquidity(frames.unionByName(again)), before)
    assert len(before) == len(after) == 3

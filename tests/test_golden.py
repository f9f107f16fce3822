"""Golden rows built by the tests: tie-breaks, window edges, zero volume, bad frames, upserts.

All rows here are made up for the tests; times are offsets in ms after 2024-01-01 00:00 UTC.
"""

import datetime as dt
import json

from marketbars.operators.bars import book_liquidity, trade_bars
from marketbars.schemas import FRAME_ENVELOPE, KEY_COLUMNS, TOPIC_RECORD, TRADE_BAR
from marketbars.session import new_run_dir
from marketbars.sources import frames as fr
from marketbars.sources.keyed_table import KeyedTable, now_micros
from marketbars.sources.topics import book_events, decode_book_messages, trade_events

B = 1704067200000
T0 = dt.datetime(2024, 1, 1)


def minute(k):
    return T0 + dt.timedelta(minutes=k)


def trade_messages(spark, trades):
    """(seq, symbol, offset, price, qty, side) -> topic records in seq order of arrival."""
    rows = []
    for seq, sym, off, price, qty, side in trades:
        value = json.dumps({"symbol": sym, "ts": B + off, "price": price, "qty": qty, "side": side})
        rows.append(("raw_trade", 0, seq, dt.datetime(2024, 1, 1, 1) + dt.timedelta(seconds=seq), value))
    return spark.createDataFrame(rows, TOPIC_RECORD)


F1 = [
    (1, "BTCUSDT", 1900, 101, 1, "buy"),
    (2, "BTCUSDT", 1100, 100, 2, "sell"),
    (3, "BTCUSDT", 30000, 105, 1, "buy"),
    (4, "BTCUSDT", 59999, 98, 1, "sell"),
    (5, "BTCUSDT", 59999, 102, 3, "buy"),
    (6, "BTCUSDT", 60000, 103, 4, "buy"),
    (7, "ETHUSDT", 10000, 10, 0, "sell"),
    (8, "BTCUSDT", 185000, 110, 1, "sell"),
]


def as_tuples(df):
    return sorted(tuple(r) for r in df.collect())


def test_trade_bars_golden(spark):
    got = as_tuples(trade_bars(trade_events(trade_messages(spark, F1))))
    assert got == [
        (minute(0), "BTCUSDT", 100.0, 105.0, 98.0, 102.0, 8.0, 101.25, 5.0, 3.0),
        (minute(0), "ETHUSDT", 10.0, 10.0, 10.0, 10.0, 0.0, None, 0.0, 0.0),
        (minute(1), "BTCUSDT", 103.0, 103.0, 103.0, 103.0, 4.0, 103.0, 4.0, 0.0),
        (minute(3), "BTCUSDT", 110.0, 110.0, 110.0, 110.0, 1.0, 110.0, 0.0, 1.0),
    ]


def test_trade_bars_as_written_golden(spark):
    got = as_tuples(trade_bars(trade_events(trade_messages(spark, F1)), as_written=True))
    assert got[0] == (minute(0), "BTCUSDT", 101.0, 105.0, 98.0, 101.0, 8.0, 101.25, 5.0, 3.0)
    assert got[1:] == as_tuples(trade_bars(trade_events(trade_messages(spark, F1))))[1:]


def test_bars_do_not_depend_on_partitioning(spark):
    msgs = trade_messages(spark, F1)
    one = as_tuples(trade_bars(trade_events(msgs.coalesce(1))))
    many = as_tuples(trade_bars(trade_events(msgs.repartition(7))))
    assert one == many


def test_counting_rules_for_odd_messages(spark):
    # Made-up broken records: truncated JSON, missing ts, fractional ts, quoted numbers,
    # null price, unknown side and an array instead of an object.
    values = [
        '{"symbol": "A", "ts": 1704067201000, "price": "10.5", "qty": "2", "side": "buy"}',
        '{"symbol": "A", "ts": 1704067202000, "price": null, "qty": 1, "side": "BUY"}',
        '{"symbol": "A", "ts": 1704067203000.5, "price": 9, "qty": 1, "side": "buy"}',
        '{"symbol": "A", "price": 9, "qty": 1, "side": "buy"}',
        '{"symbol": "A", "ts": 17040',
        '[{"symbol": "A", "ts": 1704067204000}]',
        '{"symbol": "A", "ts": 1704067205000, "price": "abc", "qty": 3, "side": "hold"}',
    ]
    rows = [("raw_trade", 0, i, dt.datetime(2024, 1, 1), v) for i, v in enumerate(values)]
    bars = as_tuples(trade_bars(trade_events(spark.createDataFrame(rows, TOPIC_RECORD))))
    # Counting: the quoted one, the null-price one and the "abc" one.
    assert bars == [(minute(0), "A", 10.5, 10.5, 10.5, None, 6.0, 3.5, 2.0, 0.0)]


def depth_frames(spark, frames):
    rows = [("btcusdt" if s == "BTCUSDT" else "ethusdt", B + off, i, v) for i, (s, off, v) in enumerate(frames)]
    return spark.createDataFrame(rows, FRAME_ENVELOPE)


F2 = [
    ("BTCUSDT", 100, '{"bids":[["99","2"],["98","4"]],"asks":[["101","1"],["102","1"]]}'),
    ("BTCUSDT", 200, '{"bids":[["100","4"]],"asks":[["101","4"]]}'),
    ("ETHUSDT", 500, '{"bids":[["9","0"]],"asks":[["11","0"]]}'),
    ("BTCUSDT", 60000, '{"bids":[["100","2"]],"asks":[]}'),
]


def test_liquidity_from_depth_golden(spark):
    levels = fr.flatten_depth(depth_frames(spark, F2))
    assert levels.count() == 9
    assert as_tuples(book_liquidity(levels)) == [
        (minute(0), "BTCUSDT", 10.0, 6.0, 16.0, 0.25, 99.8125),
        (minute(0), "ETHUSDT", 0.0, 0.0, 0.0, None, None),
        (minute(1), "BTCUSDT", 2.0, 0.0, 2.0, 1.0, 100.0),
    ]


def test_book_liquidity_as_written_zeroes_sides(spark):
    levels = fr.flatten_depth(depth_frames(spark, F2))
    got = as_tuples(book_liquidity(levels, as_written=True))
    assert [(r[2], r[3], r[5]) for r in got] == [(0.0, 0.0, 0.0), (0.0, 0.0, None), (0.0, 0.0, 0.0)]


def test_trade_frame_validation(spark):
    # Made-up captured frames covering every reject reason.
    good = '{"T":1704067201000,"p":"100.5","q":"0.25","m":false}'
    cases = [
        (good, None, "buy"),
        ('{"T":1704067201000,"p":"100.5","q":"0.25","m":true}', None, "sell"),
        ('{"T":1704067201000,"t":7,"M":true,"p":"100.5","q":"0.25","m":false}', None, "buy"),
        ('{"T":1704067201000,"p":"100.5","q":"0","m":false}', None, "buy"),
        ('{"T":1704067201000,"p":"100.5","q":"-1","m":false}', None, "buy"),
        ('{"T":1704067201000,"p":100.5,"q":0.25,"m":false}', None, "buy"),
        ('{"T":1704067201000,"p":"abc","q":"0.25","m":false}', "bad_number", None),
        ('{"T":1704067201000,"p":"NaN","q":"0.25","m":false}', "bad_number", None),
        ('{"T":1704067201000,"p":"","q":"0.25","m":false}', "bad_number", None),
        ('{"T":1704067201000,"p":"1,5","q":"0.25","m":false}', "bad_number", None),
        ('{"T":1704067201000,"p":"100.5","q":"0.25"}', "missing_field", None),
        ('{"T":1704067201000,"p":"100.5","q":"0.25","m":null}', "missing_field", None),
        ('{"p":"100.5","q":"0.25","m":false}', "missing_field", None),
        ('{"t":1704067201000,"p":"100.5","q":"0.25","m":false}', "missing_field", None),
        ('{"result":null,"id":1}', "missing_field", None),
        ("{bad", "malformed", None),
        ("[1, 2]", "malformed", None),
        (None, "malformed", None),
    ]
    frames = spark.createDataFrame([("btcusdt", B, i, v) for i, (v, _, _) in enumerate(cases)], FRAME_ENVELOPE)
    parsed = {r["seq"]: r for r in fr.parse_trade_frames(frames).collect()}
    for i, (_, reason, side) in enumerate(cases):
        assert parsed[i]["reason"] == reason, (i, parsed[i])
        if reason is None:
            assert parsed[i]["side"] == side and parsed[i]["norm_symbol"] == "BTCUSDT"
    valid = fr.normalize_trades(frames).count()
    rejected = fr.trade_rejects(frames).count()
    assert valid + rejected == len(cases)


def test_depth_frame_validation(spark):
    # Made-up snapshots: a missing side, a short level, a bad price, empty sides, bad JSON.
    frames = depth_frames(
        spark,
        [
            ("BTCUSDT", 0, '{"bids":[["99","2"],["98"]],"asks":[["abc","1"],["101","1"]]}'),
            ("BTCUSDT", 0, '{"bids":[["99","2"]]}'),
            ("BTCUSDT", 0, '{"bids":[],"asks":[]}'),
            ("BTCUSDT", 0, '{"bids":[["99","2"]'),
        ],
    )
    rejects = sorted((r["seq"], r["order_type"], r["level"], r["reason"]) for r in fr.depth_rejects(frames).collect())
    assert rejects == [(0, "ask", 1, "bad_level"), (0, "bid", 2, "bad_level"), (1, None, None, "missing_field"), (3, None, None, "malformed")]
    kept = sorted((r["order_type"], r["level"]) for r in fr.flatten_depth(frames).collect())
    assert kept == [("ask", 2), ("bid", 1)]


def test_book_message_shapes(spark):
    # Made-up book records: an array, one object, an empty array and bad JSON.
    values = [
        '[{"symbol": "A", "ts": 1, "price": 1, "qty": 2, "order_type": "bid"}, {"symbol": "A", "ts": 2, "price": "3", "qty": 4, "order_type": "ask"}]',
        '{"symbol": "B", "ts": 5, "price": 1, "qty": 1, "order_type": "bid"}',
        "[]",
        "[{bad",
    ]
    msgs = spark.createDataFrame([("raw_order_book", 0, i, dt.datetime(2024, 1, 1), v) for i, v in enumerate(values)], TOPIC_RECORD)
    got = sorted((r["msg_offset"], r["level_index"], r["symbol"], r["price"]) for r in decode_book_messages(msgs).collect())
    assert got == [(0, 1, "A", 1.0), (0, 2, "A", 3.0), (1, 1, "B", 1.0)]
    assert book_events(msgs).count() == 3


def test_keyed_table_upsert_is_replay_safe(spark):
    path = new_run_dir(spark, "golden_upsert")
    schema = "window_start timestamp_ntz, symbol string, open_price double, high_price double, low_price double, close_price double, total_qty double, vwap double, buy_qty double, sell_qty double"

    def rows(*items):
        return spark.createDataFrame([(minute(0), s, v, v, v, v, v, v, v, 0.0) for s, v in items], schema)

    table = KeyedTable(spark, path, TRADE_BAR, KEY_COLUMNS).create(rows(("A", 1.0)))
    batch = rows(("A", 2.0), ("B", 3.0))
    table.merge(batch, "w", 1)
    table.merge(batch)
    table.merge(batch, "w", 1)
    got = sorted((r["symbol"], r["open_price"]) for r in table.read().collect())
    assert got == [("A", 2.0), ("B", 3.0)]
    assert sorted((r["symbol"], r["open_price"]) for r in table.read("batch < 1").collect()) == [("A", 2.0), ("B", 3.0)]


def test_keyed_table_rewrite_sets_a_base_that_reads_start_from(spark):
    path = new_run_dir(spark, "golden_compact")
    schema = "window_start timestamp_ntz, symbol string, open_price double, high_price double, low_price double, close_price double, total_qty double, vwap double, buy_qty double, sell_qty double"

    def rows(*items):
        return spark.createDataFrame([(minute(k), s, v, v, v, v, v, v, v, 0.0) for k, s, v in items], schema)

    table = KeyedTable(spark, path, TRADE_BAR, KEY_COLUMNS).create(rows((0, "A", 1.0), (1, "A", 1.0)))
    table.merge(rows((0, "A", 2.0)))
    table.merge(rows((2, "B", 3.0)))
    assert table.compact(before=now_micros()) and not table.compact()
    table.merge(rows((1, "A", 4.0)))
    got = sorted((r["window_start"].minute, r["symbol"], r["open_price"]) for r in table.read().collect())
    assert got == [(0, "A", 2.0), (1, "A", 4.0), (2, "B", 3.0)]
    assert table.compact(before=now_micros()) and table.read().count() == 3

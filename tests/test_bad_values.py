"""Values that are almost right: times no timestamp can hold, levels that are no arrays, text after
the JSON value. All frames and messages are made up and partly broken on purpose."""

import datetime as dt
import json

import pytest

from marketbars.operators.bars import trade_bars
from marketbars.schemas import FRAME_ENVELOPE, TOPIC_RECORD
from marketbars.sources.frames import depth_rejects, flatten_depth, parse_trade_frames
from marketbars.sources.topics import decode_book_messages, decode_trade_messages

MS = 1704067200000
GOOD = {"symbol": "A", "ts": MS, "price": 1, "qty": 2, "side": "buy"}


def topic(spark, *values):
    rows = [("raw_trade", 0, i, dt.datetime(2024, 1, 1), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TOPIC_RECORD)


def frames(spark, *values):
    return spark.createDataFrame([("a", MS, i, v) for i, v in enumerate(values)], FRAME_ENVELOPE)


@pytest.mark.parametrize("element", [5, "x", {"a": 1}, None])
def test_only_the_bad_level_is_rejected(spark, element):
    rows = frames(spark, json.dumps({"bids": [["99", "2"], element], "asks": [["100", "1"]]}))
    assert sorted(r["price"] for r in flatten_depth(rows).collect()) == [99.0, 100.0]
    assert [(r["order_type"], r["level"], r["reason"]) for r in depth_rejects(rows).collect()] == [("bid", 2, "bad_level")]


def test_only_one_whole_json_value_is_accepted(spark):
    trade = '{"T":1704067200000,"p":"1","q":"2","m":true}'
    bad = (trade + " junk", trade + trade, f"{trade},{trade}", trade.replace('"', "'"), f"[{trade}]")
    bad += (trade + "]", trade + "] junk", f"{trade}],[{trade}", trade + "}", f'{trade},"x":{trade}', f'{trade}}} {{"x":1')
    got = {r["seq"]: r["reason"] for r in parse_trade_frames(frames(spark, trade, *bad)).collect()}
    assert got == {0: None} | {i: "malformed" for i in range(1, 12)}
    good = json.dumps(GOOD)
    decoded = decode_trade_messages(topic(spark, good, good + " junk", good + good, good.replace('"', "'"), good + "] junk")).collect()
    assert [r["symbol"] for r in sorted(decoded, key=lambda r: r["msg_offset"])] == ["A", None, None, None, None]
    levels = decode_book_messages(topic(spark, f"[{good}]", good, f"[{good}] junk", f"[{good}][{good}]", f"[{good},5]")).collect()
    assert sorted((r["msg_offset"], r["level_index"], r["symbol"]) for r in levels if r["symbol"]) == [(0, 1, "A"), (1, 1, "A"), (4, 1, "A")]


@pytest.mark.parametrize("maker", ['"false"', "1", "null", '"x"'])
def test_the_maker_flag_must_be_a_json_boolean(spark, maker):
    trade = '{"T":1704067200000,"p":"1","q":"2","m":%s}'
    got = parse_trade_frames(frames(spark, trade % "false", trade % maker)).orderBy("seq").collect()
    assert [(r["reason"], r["price"]) for r in got] == [(None, 1.0), ("missing_field", 1.0)]

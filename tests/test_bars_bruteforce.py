"""Trade bars on generated topics against a brute-force Python computation of the definition.

Every record here is made up by the generator, including the broken ones.
"""

import datetime as dt
import json
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marketbars.operators.bars import trade_bars
from marketbars.schemas import TOPIC_RECORD
from marketbars.sources.topics import trade_events

B = 1704067200000
T0 = dt.datetime(2024, 1, 1, 1)

number = st.one_of(
    st.integers(1, 50).map(float),
    st.integers(1, 50).map(lambda x: f"{x}.5"),
    st.none(),
    st.just("abc"),
)
record = st.fixed_dictionaries(
    {
        "symbol": st.sampled_from(["A", "B", "a"]),
        "ts": st.integers(0, 200_000).map(lambda x: B + x - x % 997),
        "price": number,
        "qty": number,
        "side": st.sampled_from(["buy", "sell", "BUY", "hold", None]),
    }
)
message = st.one_of(
    record.map(json.dumps),
    record.map(lambda r: json.dumps({k: v for k, v in r.items() if k != "ts"})),
    st.just('{"symbol": "A", "ts": 17040'),
    st.just("[1, 2]"),
)
topic = st.lists(st.tuples(message, st.integers(0, 2), st.integers(0, 30)), min_size=1, max_size=40)


def as_number(v):
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        return float(v)
    if isinstance(v, str):
        try:
            return float(v) if v.replace(".", "", 1).isdigit() else None
        except ValueError:
            return None
    return None


def side_sum(trades, side):
    """Sum of qty where side matches, 0 for other trades; null only when every term is null."""
    terms = [t[2] if t[3] == side else 0.0 for t in trades]
    present = [x for x in terms if x is not None]
    return sum(present) if present else None


def brute_force(rows):
    bars = {}
    for value, partition, offset, msg_ts in rows:
        try:
            obj = json.loads(value)
        except ValueError:
            continue
        if not isinstance(obj, dict) or obj.get("symbol") is None or not isinstance(obj.get("ts"), int):
            continue
        ts = obj["ts"]
        price, qty = as_number(obj.get("price")), as_number(obj.get("qty"))
        key = (ts - ts % 60000, obj["symbol"])
        bars.setdefault(key, []).append(((ts, msg_ts, partition, offset), price, qty, obj.get("side")))
    out = {}
    for key, trades in bars.items():
        trades.sort(key=lambda t: t[0])
        prices = [t[1] for t in trades if t[1] is not None]
        qtys = [t[2] for t in trades if t[2] is not None]
        total = sum(qtys) if qtys else None
        pq = [t[1] * t[2] for t in trades if t[1] is not None and t[2] is not None]
        notional = sum(pq) if pq else None
        out[key] = (
            trades[0][1],
            max(prices) if prices else None,
            min(prices) if prices else None,
            trades[-1][1],
            total,
            notional / total if notional is not None and total else None,
            side_sum(trades, "buy"),
            side_sum(trades, "sell"),
        )
    return out


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(topic)
def test_bars_match_brute_force(spark, generated):
    rows = []
    seen = set()
    for i, (value, partition, offset) in enumerate(generated):
        offset = offset * 100 + i  # unique (partition, offset)
        if (partition, offset) in seen:
            continue
        seen.add((partition, offset))
        rows.append((value, partition, offset, T0 + dt.timedelta(seconds=i // 3)))
    df = spark.createDataFrame([("raw_trade", p, o, t, v) for v, p, o, t in rows], TOPIC_RECORD)
    got = {
        ((r["window_start"] - dt.datetime(1970, 1, 1)) // dt.timedelta(milliseconds=1), r["symbol"]): tuple(r)[2:]
        for r in trade_bars(trade_events(df)).collect()
    }
    want = brute_force([(v, p, o, t) for v, p, o, t in rows])
    assert set(got) == set(want)
    for key in want:
        assert all(close(a, b) for a, b in zip(got[key], want[key])), (key, got[key], want[key])

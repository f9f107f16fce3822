"""Book liquidity on generated topics against a brute-force Python computation.

Every record here is made up by the generator, including the broken ones.
"""

import datetime as dt
import json
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marketbars.operators.bars import book_liquidity
from marketbars.schemas import TOPIC_RECORD
from marketbars.sources.topics import book_events

B = 1704067200000
T0 = dt.datetime(2024, 1, 1, 1)

number = st.one_of(st.integers(0, 20).map(float), st.integers(1, 20).map(lambda x: f"{x}.25"), st.none())
level = st.fixed_dictionaries(
    {
        "symbol": st.one_of(st.sampled_from(["A", "B"]), st.none()),
        "ts": st.one_of(st.integers(0, 130_000).map(lambda x: B + x), st.none()),
        "price": number,
        "qty": number,
        "order_type": st.sampled_from(["bid", "ask", "buy", "sell"]),
    }
)
message = st.one_of(
    st.lists(level, max_size=5).map(json.dumps),
    level.map(json.dumps),
    st.just("[{bad"),
)


def as_number(v):
    if isinstance(v, float):
        return v
    if isinstance(v, str):
        return float(v)
    return None


def brute_force(values, bid="bid", ask="ask"):
    groups = {}
    for value in values:
        try:
            parsed = json.loads(value)
        except ValueError:
            continue
        for lv in parsed if isinstance(parsed, list) else [parsed]:
            if lv.get("symbol") is None or lv.get("ts") is None:
                continue
            key = (lv["ts"] - lv["ts"] % 60000, lv["symbol"])
            groups.setdefault(key, []).append((as_number(lv["price"]), as_number(lv["qty"]), lv["order_type"]))
    out = {}
    for key, levels in groups.items():
        def side(name):
            terms = [q if t == name else 0.0 for _, q, t in levels]
            present = [x for x in terms if x is not None]
            return sum(present) if present else None

        qtys = [q for _, q, _ in levels if q is not None]
        total = sum(qtys) if qtys else None
        pq = [p * q for p, q, _ in levels if p is not None and q is not None]
        notional = sum(pq) if pq else None
        b, a = side(bid), side(ask)
        imbalance = (b - a) / total if total and b is not None and a is not None else None
        vwap = notional / total if total and notional is not None else None
        out[key] = (b, a, total, imbalance, vwap)
    return out


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(message, min_size=1, max_size=20), st.booleans())
def test_liquidity_matches_brute_force(spark, values, as_written):
    rows = [("raw_order_book", i % 3, i, T0 + dt.timedelta(seconds=i), v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, TOPIC_RECORD)
    got = {
        ((r["window_start"] - dt.datetime(1970, 1, 1)) // dt.timedelta(milliseconds=1), r["symbol"]): tuple(r)[2:]
        for r in book_liquidity(book_events(df), as_written=as_written).collect()
    }
    want = brute_force(values, *(("buy", "sell") if as_written else ("bid", "ask")))
    assert set(got) == set(want)
    for key in want:
        assert all(close(a, b) for a, b in zip(got[key], want[key])), (key, got[key], want[key])

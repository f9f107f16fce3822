"""Queries whose output is approximate or free-form text, checked against brute force: rank
error of the quantile sketches, distinct-count error, and exact round trips of the encoders."""

import json
import math

import numpy as np
import pandas as pd
import pytest

from marketbars.plans import bars, feeds, forecast
from tests.conftest import duck
from marketbars.plans.sql import CHECKED_TRADE_FRAMES, DECODED_TRADES


def _rank_ok(values: np.ndarray, got: float, q: float, tol: float = 0.01) -> bool:
    """``got`` is a member of ``values`` whose rank lies within tol*n of q*n."""
    v = np.sort(values)
    n = len(v)
    lo = np.searchsorted(v, got, side="left") + 1
    hi = np.searchsorted(v, got, side="right")
    if hi < lo:
        return False
    target = q * n
    return (lo - tol * n - 1) <= target <= (hi + tol * n + 1)


def test_trade_size_quantiles_within_rank_error(spark, folder):
    got = bars.trade_size_quantiles(spark, folder).toPandas()
    raw = duck(folder, f"WITH {DECODED_TRADES} SELECT symbol, qty FROM trades WHERE qty IS NOT NULL")
    assert set(got.symbol) == set(raw.symbol)
    for row in got.itertuples():
        qty = raw[raw.symbol == row.symbol].qty.to_numpy()
        assert row.trades == len(qty)
        for q, value in ((0.5, row.q50), (0.9, row.q90), (0.99, row.q99)):
            assert _rank_ok(qty, value, q), (row.symbol, q, value)


def test_capture_latency_within_rank_error(spark, folder):
    got = feeds.trade_capture_latency(spark, folder).toPandas()
    raw = duck(folder, f"WITH {CHECKED_TRADE_FRAMES} SELECT symbol, receive_ts - ts AS lat FROM frame_trades")
    assert set(got.symbol) == set(raw.symbol)
    for row in got.itertuples():
        lat = raw[raw.symbol == row.symbol].lat.to_numpy()
        assert row.frames == len(lat) and row.max_ms == lat.max()
        assert _rank_ok(lat, row.p50_ms, 0.5) and _rank_ok(lat, row.p99_ms, 0.99)


def test_active_symbols_within_error(spark, folder):
    got = bars.active_symbols_per_minute(spark, folder).toPandas()
    exact = duck(
        folder,
        f"WITH {DECODED_TRADES} SELECT epoch_ms(ts - ts % 60000) AS window_start, count(*) AS trades, "
        "count(DISTINCT symbol) AS symbols FROM trades GROUP BY 1",
    )
    merged = got.merge(exact, on="window_start", suffixes=("", "_exact"))
    assert len(merged) == len(got) == len(exact)
    assert (merged.trades == merged.trades_exact).all()
    for row in merged.itertuples():
        allowed = 1 if row.symbols_exact < 20 else math.ceil(0.05 * row.symbols_exact)
        assert abs(row.symbols - row.symbols_exact) <= allowed


def test_encoded_trades_parse_back_exactly(spark, folder):
    enc = feeds.encode_trade_messages(spark, folder).toPandas()
    typed = feeds.normalize_trades(spark, folder).toPandas()
    parsed = pd.DataFrame([json.loads(v) for v in enc.value])
    assert set(parsed.columns) == {"symbol", "ts", "price", "qty", "side", "seq"}
    assert (enc.msg_key == parsed.symbol).all()
    key = ["symbol", "seq", "ts", "price", "qty", "side"]
    a = parsed[key].sort_values(key).reset_index(drop=True)
    b = typed[key].sort_values(key).reset_index(drop=True)
    assert a.equals(b.astype(a.dtypes.to_dict()))


def test_encoded_depth_matches_flattened_levels(spark, folder):
    enc = feeds.encode_depth_messages(spark, folder).toPandas()
    flat = feeds.flatten_depth(spark, folder).toPandas()
    rows = []
    for msg in enc.itertuples():
        levels = json.loads(msg.value)
        sides = [lv["order_type"] for lv in levels]
        assert sides == sorted(sides, key=lambda s: s != "bid"), "bids come first"
        for lv in levels:
            assert set(lv) == {"symbol", "ts", "price", "qty", "order_type"}
            rows.append((lv["symbol"], lv["ts"], lv["price"], lv["qty"], lv["order_type"], msg.seq))
    got = sorted(rows)
    want = sorted(flat[["symbol", "ts", "price", "qty", "order_type", "seq"]].itertuples(index=False, name=None))
    assert got == [tuple(x) for x in want]


def test_bar_forecast_with_drift_model(spark, small):
    spark.conf.set(forecast.PREDICTOR_SETTING, "drift")
    try:
        out = forecast.bar_forecast(spark, small).toPandas()
    finally:
        spark.conf.unset(forecast.PREDICTOR_SETTING)
    eligible = forecast.forecast_eligible_symbols(spark, small).where("eligible").count()
    assert len(out) == 60 * eligible
    assert out[["open", "high", "low", "close", "volume"]].notna().all().all()
    assert (out.high >= out.low).all()


@pytest.mark.parametrize("spec", ["last_value", "drift"])
def test_predictor_loading(spec):
    from marketbars.operators.series import load_predictor

    assert hasattr(load_predictor(spec), "predict")


def test_encoders_round_trip_on_odd_rows(spark, odd):
    test_encoded_trades_parse_back_exactly(spark, odd)
    test_encoded_depth_matches_flattened_levels(spark, odd)


def test_approximate_figures_on_odd_rows(spark, odd):
    test_trade_size_quantiles_within_rank_error(spark, odd)
    test_capture_latency_within_rank_error(spark, odd)
    test_active_symbols_within_error(spark, odd)

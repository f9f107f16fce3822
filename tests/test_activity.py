"""Bursts, bars without re-sent messages, price quantiles and the rolling day."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from marketbars.operators import activity as ops
from marketbars.plans import activity
from marketbars.plans.sql import DECODED_TRADES
from marketbars.plans.streams import bar_table
from marketbars.schemas import TOPIC_RECORD
from marketbars.session import new_run_dir
from marketbars.sources.tables import read_table, stream_folder
from marketbars.streaming import resends
from marketbars.streaming.backfill import state_table
from marketbars.streaming.pipelines import run_to_end
from tests.conftest import assert_same_rows, duck

CASES = [
    (activity.trading_bursts, activity.TRADING_BURSTS_SQL),
    (activity.trade_bars_without_resends, activity.TRADE_BARS_WITHOUT_RESENDS_SQL),
    (activity.rolling_day_ticker, activity.ROLLING_DAY_TICKER_SQL),
]


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql(spark, root, data, job, sql):
    assert_same_rows(job(spark, f"{root}/{data}"), duck(f"{root}/{data}", sql))


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_quantiles_are_traded_prices_of_the_right_rank(spark, root, data):
    trades = duck(f"{root}/{data}", f"WITH {DECODED_TRADES} SELECT symbol, epoch_ms(ts) AS at, price FROM trades WHERE isfinite(price)")
    rows = activity.price_quantile_store(spark, f"{root}/{data}").collect()
    for period, unit in (("hour", "h"), ("day", "D")):
        groups = {key: group["price"].sort_values() for key, group in trades.groupby([trades["at"].dt.floor(unit), "symbol"])}
        found = [r for r in rows if r["period"] == period]
        assert sorted((r["window_start"], r["symbol"]) for r in found) == sorted(groups)
        for r in found:
            prices = groups[r["window_start"], r["symbol"]]
            assert r["trades"] == len(prices)
            for name, rank in ops.QUANTILES.items():
                low, high = prices.searchsorted(r[name], "left") + 1, prices.searchsorted(r[name], "right")
                wanted, slack = rank * len(prices), 0.01 * len(prices) + 1
                assert low <= high and low - slack <= wanted <= high + slack


def test_bursts_streamed_in_parts_equal_one_pass(spark, small):
    run = new_run_dir(spark, "burst_parts")
    messages = read_table(spark, small, "trade_messages")
    for part in range(3):
        messages.where(F.col("msg_offset") % 3 == part).write.mode("append").parquet(f"{run}/topic")
        topic = stream_folder(spark, f"{run}/topic", "trade_messages")
        run_to_end(resends.start_burst_parts(topic, f"{run}/parts", f"{run}/checkpoint", available_now=True))
    parts = spark.read.parquet(f"{run}/parts").drop("batch")
    assert_same_rows(ops.merge_bursts(parts), duck(small, activity.TRADING_BURSTS_SQL))


def test_copies_count_once_across_restarts_until_their_minute_closes(spark):
    # Made-up trades: (ms, price); equal pairs are re-sent messages.
    runs = [[(1000, 5), (1000, 7), (1000, 5)], [(1000, 7), (2000, 9), (1000, 5)], [(90_000, 4)], [(1000, 5), (3000, 8), (90_000, 4)]]
    run = new_run_dir(spark, "resends")
    bars, state = bar_table(spark, f"{run}/bars"), state_table(spark, f"{run}/state").create()
    offset = 0
    for sent in runs:
        rows = []
        for ts, price in sent:
            value = json.dumps({"symbol": "A", "ts": ts, "price": price, "qty": 1, "side": "buy"})
            rows.append(("raw_trade", 0, offset, dt.datetime(2024, 1, 1) + dt.timedelta(seconds=offset), value))
            offset += 1
        spark.createDataFrame(rows, TOPIC_RECORD).write.mode("append").parquet(f"{run}/topic")
        topic = stream_folder(spark, f"{run}/topic", "trade_messages")
        run_to_end(resends.start_distinct_bars(topic, bars, state, f"{run}/checkpoint", available_now=True))
    got = [(r["open_price"], r["close_price"], r["total_qty"]) for r in bars.read().orderBy("window_start").collect()]
    # The last run's trades of the first minute come after it closed.
    assert got == [(5.0, 9.0, 3.0), (4.0, 4.0, 1.0)]

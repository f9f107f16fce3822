"""Laws the results must obey whatever the data: price ranges, side sums, imbalance bounds,
rank symmetry, and independence from row order and partitioning."""

from pyspark.sql import functions as F

from marketbars.operators.bars import book_liquidity, trade_bars
from marketbars.operators.ranks import rank_trades
from marketbars.plans import bars
from marketbars.sources.tables import read_table
from marketbars.sources.topics import book_events, trade_events


def test_open_and_close_lie_within_the_range(spark, folder):
    out = bars.trade_bars(spark, folder)
    bad = out.where(
        (F.col("open_price") < F.col("low_price"))
        | (F.col("open_price") > F.col("high_price"))
        | (F.col("close_price") < F.col("low_price"))
        | (F.col("close_price") > F.col("high_price"))
    )
    assert bad.count() == 0


def test_sides_sum_to_total_when_every_side_is_valid(spark, folder):
    trades = trade_events(read_table(spark, folder, "trade_messages"))
    clean = trades.where(F.col("side").isin("buy", "sell") & F.col("qty").isNotNull())
    out = trade_bars(clean)
    bad = out.where(F.abs(F.col("buy_qty") + F.col("sell_qty") - F.col("total_qty")) > 1e-9 * F.greatest(F.lit(1.0), F.col("total_qty")))
    assert bad.count() == 0


def test_imbalance_is_bounded_for_non_negative_quantities(spark, folder):
    levels = book_events(read_table(spark, folder, "book_messages")).where(F.col("qty") >= 0)
    out = book_liquidity(levels)
    assert out.where((F.col("imbalance") < -1 - 1e-12) | (F.col("imbalance") > 1 + 1e-12)).count() == 0


def test_rank_numbers_are_symmetric(spark, folder):
    trades = trade_events(read_table(spark, folder, "trade_messages"))
    ranks = rank_trades(trades)
    counts = ranks.groupBy("window_start", "symbol").agg(F.count(F.lit(1)).alias("n"))
    bad = ranks.join(counts, ["window_start", "symbol"]).where(F.col("rn_asc") + F.col("rn_desc") != F.col("n") + 1)
    assert bad.count() == 0
    dup = ranks.groupBy("window_start", "symbol", "rn_asc").count().where("count > 1")
    assert dup.count() == 0


def test_results_do_not_depend_on_order_or_partitioning(spark, folder):
    messages = read_table(spark, folder, "trade_messages")
    shuffled = messages.orderBy(F.rand(7)).repartition(13)
    a = sorted(map(tuple, trade_bars(trade_events(messages)).collect()), key=str)
    b = sorted(map(tuple, trade_bars(trade_events(shuffled)).collect()), key=str)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x[:2] == y[:2]
        for p, q in zip(x[2:], y[2:]):
            assert (p is None and q is None) or abs(p - q) <= 1e-9 * max(1.0, abs(p))

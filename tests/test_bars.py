"""Trade bars and liquidity from the topics, against the DuckDB statement of the same result."""

import pytest

from marketbars.plans import bars
from tests.conftest import assert_same_rows, duck

CASES = [
    (bars.trade_bars, bars.TRADE_BARS_SQL),
    (bars.trade_bars_as_written, bars.TRADE_BARS_AS_WRITTEN_SQL),
    (bars.trade_bars_5min, bars.TRADE_BARS_5MIN_SQL),
    (bars.trade_ranks, bars.TRADE_RANKS_SQL),
    (bars.book_liquidity, bars.BOOK_LIQUIDITY_SQL),
    (bars.book_liquidity_as_written, bars.BOOK_LIQUIDITY_AS_WRITTEN_SQL),
    (bars.minute_panel, bars.MINUTE_PANEL_SQL),
    (bars.symbol_summary, bars.SYMBOL_SUMMARY_SQL),
    (bars.top_symbols_by_notional, bars.TOP_SYMBOLS_BY_NOTIONAL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql(spark, folder, job, sql):
    assert_same_rows(job(spark, folder), duck(folder, sql))


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), duck(odd, sql))

"""Frame validation, topic decoding and feed-quality jobs against their DuckDB statements."""

import pytest

from marketbars.plans import feeds
from tests.conftest import assert_same_rows, duck

CASES = [
    (feeds.normalize_trades, feeds.NORMALIZE_TRADES_SQL),
    (feeds.trade_rejects, feeds.TRADE_REJECTS_SQL),
    (feeds.trade_reject_summary, feeds.TRADE_REJECT_SUMMARY_SQL),
    (feeds.trade_bars_from_frames, feeds.TRADE_BARS_FROM_FRAMES_SQL),
    (feeds.flatten_depth, feeds.FLATTEN_DEPTH_SQL),
    (feeds.depth_rejects, feeds.DEPTH_REJECTS_SQL),
    (feeds.liquidity_from_depth_frames, feeds.LIQUIDITY_FROM_DEPTH_FRAMES_SQL),
    (feeds.depth_frame_quality, feeds.DEPTH_FRAME_QUALITY_SQL),
    (feeds.decode_trade_messages, feeds.DECODE_TRADE_MESSAGES_SQL),
    (feeds.decode_book_messages, feeds.DECODE_BOOK_MESSAGES_SQL),
    (feeds.message_decode_errors, feeds.MESSAGE_DECODE_ERRORS_SQL),
    (feeds.resent_trade_messages, feeds.RESENT_TRADE_MESSAGES_SQL),
    (feeds.book_snapshot_straddles, feeds.BOOK_SNAPSHOT_STRADDLES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql(spark, folder, job, sql):
    assert_same_rows(job(spark, folder), duck(folder, sql))


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), duck(odd, sql))

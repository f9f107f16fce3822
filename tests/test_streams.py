"""Streaming jobs, merges, backfill and ingest against the batch statement of their result."""

import pytest

from marketbars.plans import streams
from tests.conftest import assert_same_rows, duck

CASES = [
    (streams.trade_bar_stream, streams.TRADE_BAR_STREAM_SQL),
    (streams.book_liquidity_stream, streams.BOOK_LIQUIDITY_STREAM_SQL),
    (streams.stream_trade_bars_unbounded, streams.STREAM_TRADE_BARS_UNBOUNDED_SQL),
    (streams.stream_final_bars, streams.STREAM_FINAL_BARS_SQL),
    (streams.stream_final_liquidity, streams.STREAM_FINAL_LIQUIDITY_SQL),
    (streams.upsert_trade_bars, streams.UPSERT_TRADE_BARS_SQL),
    (streams.upsert_book_liquidity, streams.UPSERT_BOOK_LIQUIDITY_SQL),
    (streams.trade_bar_backfill, streams.TRADE_BAR_BACKFILL_SQL),
    (streams.trade_frame_ingest, streams.TRADE_FRAME_INGEST_SQL),
    (streams.depth_frame_ingest, streams.DEPTH_FRAME_INGEST_SQL),
    (streams.trade_bars_from_frames_stream, streams.TRADE_BARS_FROM_FRAMES_STREAM_SQL),
    (streams.liquidity_from_depth_frames_stream, streams.LIQUIDITY_FROM_DEPTH_FRAMES_STREAM_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql(spark, small, job, sql):
    assert_same_rows(job(spark, small), duck(small, sql))


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), duck(odd, sql))

"""The chained streams, from captured frames to result tables."""

import pytest
from pyspark.sql import functions as F

from marketbars.plans import system
from marketbars.plans.streams import bar_table, liquidity_table
from marketbars.session import new_run_dir
from marketbars.sources.tables import read_table
from tests.conftest import assert_same_rows, duck


@pytest.mark.parametrize("name", ["small", "odd"])
def test_refilled_tables_match_sql(spark, request, name):
    folder = request.getfixturevalue(name)
    assert_same_rows(system.feeds_to_result_tables(spark, folder), duck(folder, system.FEEDS_TO_RESULT_TABLES_SQL))


def test_frames_that_land_between_two_runs_are_taken_up(spark, small):
    run = new_run_dir(spark, "links")
    bars, liquidity = bar_table(spark, f"{run}/bars"), liquidity_table(spark, f"{run}/liquidity")
    frames = {name: read_table(spark, small, name) for name in ("trade_frames", "depth_frames")}
    middle = {name: rows.agg(F.percentile_approx("receive_ts", 0.5)).first()[0] for name, rows in frames.items()}
    for later in (False, True):
        for name, rows in frames.items():
            # Trades delivered late would be dropped at the watermark; here only whole messages count.
            rows.where((F.col("receive_ts") > middle[name]) == later).write.mode("append").parquet(f"{run}/feed/{name}.parquet")
        system.run_links(spark, f"{run}/feed", run, bars, liquidity)
    expected = duck(small, system.LIQUIDITY_FROM_DEPTH_FRAMES_SQL)
    assert_same_rows(liquidity.read(), expected)
    published = system.ingest.read_published_trades(spark, f"{run}/raw_trade")
    assert published.count() == system.ingest.valid_trades(system.ingest.parse_trade_frames(frames["trade_frames"])).count()

"""Frame ingest stopped after part of the frames and resumed: nothing republished or lost."""

from collections import Counter

from pyspark.sql import functions as F

from marketbars.session import new_run_dir
from marketbars.sources import frames as fr
from marketbars.sources.tables import read_table, stream_folder
from marketbars.streaming import pipelines as pl
from marketbars.streaming.ingest import read_published_trades, start_depth_ingest, start_trade_ingest


def _land_in_two(spark, frames, landing):
    half = frames.where(F.col("seq") % 2 == 0)
    rest = frames.where(F.col("seq") % 2 == 1)
    half.write.mode("append").parquet(landing)
    return rest


def test_trade_ingest_resumes_without_repeats(spark, small):
    frames = read_table(spark, small, "trade_frames")
    run = new_run_dir(spark, "ingest_restart")
    landing = f"{run}/landing"
    rest = _land_in_two(spark, frames, landing)
    for _ in range(2):
        src = stream_folder(spark, landing, "trade_frames")
        pl.run_to_end(start_trade_ingest(src, f"{run}/topic", f"{run}/quarantine", f"{run}/ck", True))
        rest.write.mode("append").parquet(landing)
        rest = rest.limit(0)
    published = Counter(tuple(r) for r in read_published_trades(spark, f"{run}/topic").collect())
    expected = Counter(tuple(r) for r in fr.normalize_trades(frames).collect())
    assert published == expected
    quarantined = spark.read.parquet(f"{run}/quarantine").count()
    assert quarantined == fr.trade_rejects(frames).count()
    assert sum(published.values()) + quarantined == frames.count()


def test_depth_ingest_publishes_each_frame_once(spark, small):
    frames = read_table(spark, small, "depth_frames")
    run = new_run_dir(spark, "depth_ingest_restart")
    landing = f"{run}/landing"
    rest = _land_in_two(spark, frames, landing)
    for _ in range(2):
        src = stream_folder(spark, landing, "depth_frames")
        pl.run_to_end(start_depth_ingest(src, f"{run}/topic", f"{run}/levels", f"{run}/quarantine", f"{run}/ck", True))
        rest.write.mode("append").parquet(landing)
        rest = rest.limit(0)
    topic = spark.read.parquet(f"{run}/topic")
    usable = fr.parse_depth_frames(frames).where(F.col("reason").isNull()).count()
    assert topic.count() == usable
    assert spark.read.parquet(f"{run}/levels").count() == fr.flatten_depth(frames).count()
    assert spark.read.parquet(f"{run}/quarantine").count() == fr.depth_rejects(frames).count()

"""Structured Streaming jobs: upserting bar and liquidity streams, final-only streams to
date-partitioned Parquet, an unbounded revising stream, frame ingest and hourly backfill."""

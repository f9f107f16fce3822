"""marketbars: market-data feeds to one-minute bars, liquidity and forecasts on Apache Spark.

The package turns captured exchange frames and broker topic records into validated trades and
book levels, aggregates them by symbol and event-time window, keeps keyed result tables current
with replay-safe merges, and forecasts each symbol's bar series in parallel. Every transformation
is a function from DataFrame to DataFrame, so the same code runs on batch tables and on
Structured Streaming micro-batches.

Layout:
    functions  column expressions: JSON number parsing, epoch and UTC time conversion
    sources    declared schemas, table readers, topic decoders, frame parsers, keyed tables
    operators  bars, liquidity, ranks, rollups, watermark replay, series and forecasts, checks
    streaming  Structured Streaming jobs: upserting streams, final-only streams, ingest, backfill
    plans      named jobs of (spark, folder) that read the tables and return a DataFrame
"""

__version__ = "0.1.0"

"""DataFrame operators: bars, liquidity, ranks, rollups, watermark replay, series and checks."""

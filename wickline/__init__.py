"""wickline: batch and streaming analytics of exchange candles (OHLCV) on Spark.

Load and validate one-minute candles, compute per-candle, rolling and lag
metrics, fit per-symbol thresholds, and flag and rank "pumps" -- candles
with unusual volume, a price jump and aggressive buying at once -- in batch
over history and continuously over arriving files.
"""

__version__ = "0.1.0"

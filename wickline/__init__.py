"""Market-trade analytics on Spark: from venue feeds to candles, anomalies and reports."""

__version__ = "0.1.0"

"""Market analytics on historical data."""

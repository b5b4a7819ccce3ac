"""Models trained on historical data."""

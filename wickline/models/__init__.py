"""Models trained on historical data. Each is fitted by aggregation and applied as an expression."""

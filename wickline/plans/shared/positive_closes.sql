SELECT symbol, window_start, close FROM candles WHERE isfinite(close) AND close > 0

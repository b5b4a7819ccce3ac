SELECT symbol, window_start, close FROM candles QUALIFY window_start = max(window_start) OVER ()

SELECT symbol, window_start, open, high, low, close, volume, vwap, trade_count,
    if(open = 0 OR isnan(open), 0, (close - open) / open * 100) AS change_pct,
    if(change_pct >= 0 AND NOT isnan(change_pct), 'up', 'down') AS direction
FROM candles
QUALIFY window_start = max(window_start) OVER (PARTITION BY symbol)

SELECT symbol, window_start,
    row_number() OVER (PARTITION BY symbol ORDER BY window_start) AS row_no,
    open, high, low, close, vwap, buy_volume, sell_volume
FROM candles
WHERE window_start BETWEEN '2025-03-07 23:45:00+00' AND '2025-03-08 00:00:00+00'

WITH trades AS {{live_trades}},
newest AS (
    SELECT * FROM {{minute_candles}}
    QUALIFY window_start = max(window_start) OVER (PARTITION BY symbol)
)
SELECT row_number() OVER (ORDER BY symbol) AS row_no,
    symbol, window_start, open, high, low, close, volume, vwap, trade_count
FROM newest

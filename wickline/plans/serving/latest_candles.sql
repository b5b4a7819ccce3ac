SELECT row_number() OVER (ORDER BY window_start DESC, symbol) AS row_no,
    symbol, window_start, close, vwap, trade_count
FROM candles
QUALIFY row_no <= 5

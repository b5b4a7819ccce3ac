SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY window_start) AS row_no,
    epoch(time_bucket(INTERVAL 1 SECOND, window_start))::BIGINT AS time_seconds,
    open, high, low, close, vwap, volume,
    if(close >= open AND NOT isnan(close) AND NOT isnan(open), 'up', 'down') AS direction
FROM (
    SELECT * FROM candles
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY window_start DESC) <= 300
)

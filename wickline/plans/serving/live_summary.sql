SELECT row_number() OVER (ORDER BY symbol) AS row_no,
    symbol, window_start, open, high, low, close, volume, vwap, trade_count
FROM (
    SELECT *
    FROM (FROM candles UNION ALL BY NAME FROM {{usable_frames}} WHERE kind = 'candle')
    QUALIFY row_number() OVER (
        PARTITION BY symbol ORDER BY received_at DESC NULLS LAST, frame_id DESC, window_start DESC
    ) = 1
)

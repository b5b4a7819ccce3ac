WITH days AS (
    SELECT symbol, arg_min(open, window_start) AS open, max(high) AS high, min(low) AS low,
        arg_max(close, window_start) AS close, sum(volume) AS volume,
        sum(trade_count)::BIGINT AS trade_count
    FROM {{sound_candles}}
    WHERE window_start >= '2025-03-07 00:00:00+00' AND window_start < '2025-03-08 00:00:00+00'
    GROUP BY symbol
)
SELECT row_number() OVER (ORDER BY change_pct DESC, symbol) AS row_no, *
FROM (SELECT *, (close - open) / open * 100 AS change_pct FROM days)

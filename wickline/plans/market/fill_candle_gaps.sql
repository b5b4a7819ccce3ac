WITH priced AS (
    SELECT *, lead(window_start) OVER (PARTITION BY symbol ORDER BY window_start) AS next_start
    FROM candles WHERE isfinite(close)
)
SELECT symbol, window_start, close, volume, trade_count, false AS filled FROM priced
UNION ALL
SELECT symbol, window_start + to_minutes(ahead), close, 0, 0, true
FROM priced, range(1, 60) AS steps(ahead)
WHERE next_start <= window_start + INTERVAL 60 MINUTE
    AND window_start + to_minutes(ahead) < next_start

-- The sliding windows of a relation called trades whose notionals are not all equal.
SELECT symbol, window_start, window_start + INTERVAL 5 MINUTE AS window_end,
    'max_trade_notional' AS metric,
    max(notional) AS value,
    avg(notional) AS mean,
    stddev_samp(notional) AS stddev,
    (value - mean) / stddev AS zscore,
    count(*) AS trade_count
FROM {{windowed_trades}}
GROUP BY symbol, window_start
HAVING min(notional) < max(notional) AND stddev > 0

WITH trades AS {{live_trades}}
SELECT trade_id, t.symbol, event_time, notional, trade_count AS baseline_count, mean, stddev,
    (notional - mean) / stddev AS zscore
FROM trades AS t JOIN {{scored_windows}} AS w ON w.symbol = t.symbol AND window_end = minute
WHERE trade_count >= 20 AND (notional - mean) / stddev >= 3
    AND window_end + INTERVAL 15 SECOND <= (SELECT max(event_time) FROM trades)

WITH trades AS {{past_trades}},
prefixes AS (
    SELECT symbol, window_start, count(*) OVER so_far AS seen,
        (max(notional) OVER so_far - avg(notional) OVER so_far)
            / stddev_samp(notional) OVER so_far AS zscore
    FROM {{windowed_trades}}
    WINDOW so_far AS (PARTITION BY symbol, window_start ORDER BY event_time, trade_id)
    QUALIFY seen >= 20 AND min(notional) OVER so_far < max(notional) OVER so_far
)
SELECT symbol, window_start, min(seen) FILTER (zscore >= 3) AS flagged_after,
    max(seen) AS trade_count, max(zscore) AS peak_zscore, arg_max(zscore, seen) AS final_zscore
FROM prefixes
GROUP BY symbol, window_start
HAVING peak_zscore >= 3 AND final_zscore < 3

WITH closes AS {{positive_closes}}
SELECT *, (close_after - close_before) / close_before * 100 AS move_pct
FROM (
    SELECT a.symbol, a.window_start, metric, zscore,
        if(b.window_start + INTERVAL 15 MINUTE >= a.window_start, b.close, NULL) AS close_before,
        if(c.window_start - INTERVAL 15 MINUTE <= a.window_end, c.close, NULL) AS close_after
    FROM anomalies AS a
        ASOF LEFT JOIN closes AS b ON a.symbol = b.symbol AND a.window_start > b.window_start
        ASOF LEFT JOIN closes AS c ON a.symbol = c.symbol AND a.window_end <= c.window_start
)

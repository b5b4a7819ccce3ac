WITH trades AS (FROM {{past_trades}})
SELECT 'candle' AS kind, symbol, window_start, rebuilt.window_end,
    if(stored.updated_at IS NULL, 'insert', 'update') AS change_type,
    rebuilt.close, rebuilt.volume, rebuilt.trade_count, NULL::DOUBLE AS zscore
FROM {{minute_candles}} AS rebuilt LEFT JOIN candles AS stored USING (symbol, window_start)
UNION ALL
SELECT 'anomaly', symbol, window_start, rebuilt.window_end,
    if(stored.updated_at IS NULL, 'insert', 'update'), NULL, NULL, NULL, rebuilt.zscore
FROM {{flagged_windows}} AS rebuilt
LEFT JOIN anomalies AS stored USING (symbol, window_start, metric)

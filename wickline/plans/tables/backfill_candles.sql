WITH trades AS {{past_trades}}, rebuilt AS {{minute_candles}}
SELECT rebuilt.*, if(updated_at IS NULL, 'inserted', 'replaced') AS origin
FROM rebuilt LEFT JOIN candles USING (symbol, window_start)
UNION ALL
SELECT * EXCLUDE (updated_at), 'kept' FROM candles ANTI JOIN rebuilt USING (symbol, window_start)

SELECT 'raw_trades' AS output_name, count(*) AS row_count FROM {{stream_raw_trades}}
UNION ALL SELECT 'dead_letters', count(*) FROM {{stream_dead_letters}}
UNION ALL SELECT 'candles', count(*) FROM {{stream_candles}}
UNION ALL SELECT 'anomalies', count(*) FROM {{stream_anomalies}}

SELECT * EXCLUDE (batch_id, batch_time) FROM candles_staging
QUALIFY row_number() OVER (PARTITION BY symbol, window_start ORDER BY batch_id DESC) = 1

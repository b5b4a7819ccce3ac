WITH spread AS (WITH trades AS {{past_trades}} FROM {{windowed_trades}}),
trades AS (SELECT * EXCLUDE (window_start) REPLACE (window_start AS minute) FROM spread)
SELECT * REPLACE (window_start + INTERVAL 5 MINUTE AS window_end) FROM {{minute_candles}}

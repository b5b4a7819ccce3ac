WITH trades AS {{live_trades}}
SELECT * FROM {{minute_candles}}
WHERE window_end + INTERVAL 15 SECOND <= (SELECT max(event_time) FROM trades)

WITH trades AS {{live_trades}}
SELECT * FROM {{flagged_windows}}
WHERE window_end + INTERVAL 15 SECOND <= (SELECT max(event_time) FROM trades)

WITH trades AS {{live_trades}}
SELECT * FROM {{flagged_windows}}

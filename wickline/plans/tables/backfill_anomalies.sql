WITH trades AS {{past_trades}}
SELECT * FROM {{flagged_windows}}

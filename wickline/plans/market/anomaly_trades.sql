WITH trades AS {{past_trades}},
culprits AS (
    SELECT * FROM {{windowed_trades}} JOIN {{flagged_windows}} USING (symbol, window_start)
    QUALIFY row_number() OVER (
        PARTITION BY symbol, window_start ORDER BY notional DESC, event_time, trade_id
    ) = 1
)
SELECT trade_id, exchange, symbol, side, event_time, notional,
    count(*) AS windows_flagged, max(zscore) AS peak_zscore
FROM culprits
GROUP BY ALL

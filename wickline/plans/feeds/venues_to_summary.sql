WITH trades AS (
    SELECT *, make_timestamp(trade_ts * 1000) AT TIME ZONE 'UTC' AS event_time,
        time_bucket(INTERVAL 1 MINUTE, event_time) AS minute
    FROM {{venue_trades}}
    QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY ingest_ts, message_id, entry_no) = 1
)
SELECT symbol, window_start, open, high, low, close, volume, vwap, trade_count,
    count(*) OVER (PARTITION BY symbol) AS candle_count
FROM {{minute_candles}}
QUALIFY window_start = max(window_start) OVER (PARTITION BY symbol)

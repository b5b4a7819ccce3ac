SELECT *, make_timestamp(trade_ts * 1000) AT TIME ZONE 'UTC' AS event_time
FROM {{decoded_messages}}
WHERE trade_id IS NOT NULL AND symbol IS NOT NULL
    AND isfinite(price) AND price > 0 AND isfinite(quantity) AND quantity >= 0

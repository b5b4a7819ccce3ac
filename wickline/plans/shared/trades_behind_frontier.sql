SELECT *, max(trade_ts) OVER (
    ORDER BY epoch_us(kafka_timestamp) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
) - trade_ts AS behind_ms
FROM {{accepted_messages}}
WHERE trade_ts IS NOT NULL

-- The topic's trades, each id once.
SELECT *, price * quantity AS notional, time_bucket(INTERVAL 1 MINUTE, event_time) AS minute
FROM {{accepted_messages}}
WHERE trade_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY kafka_timestamp, kafka_offset) = 1

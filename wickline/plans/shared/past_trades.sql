-- The raw table's trades, each id once.
SELECT *, price * quantity AS notional, time_bucket(INTERVAL 1 MINUTE, event_time) AS minute
FROM raw_trades
WHERE event_time IS NOT NULL
    AND isfinite(price) AND price > 0 AND isfinite(quantity) AND quantity >= 0
QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY kafka_partition, kafka_offset) = 1

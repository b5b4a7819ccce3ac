SELECT trade_id, exchange, symbol, price, quantity, side,
    make_timestamp(trade_ts * 1000) AT TIME ZONE 'UTC' AS trade_ts,
    make_timestamp(ingest_ts * 1000) AT TIME ZONE 'UTC' AS ingest_ts
FROM (
    SELECT 1 AS source, * FROM raw_trades
    UNION ALL BY NAME
    SELECT 2 AS source, * FROM {{accepted_messages}}
)
WHERE exchange IS NOT NULL AND side IS NOT NULL AND trade_ts IS NOT NULL AND ingest_ts IS NOT NULL
    AND isfinite(price) AND price > 0 AND isfinite(quantity) AND quantity >= 0
QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY source, kafka_partition, kafka_offset) = 1

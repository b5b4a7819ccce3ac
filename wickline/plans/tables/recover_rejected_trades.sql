SELECT * FROM (
    SELECT kafka_partition, kafka_offset, trade_id, exchange, symbol,
        try((decode(msg_value) ->> 'price')::DOUBLE) AS price,
        try((decode(msg_value) ->> 'quantity')::DOUBLE) AS quantity,
        side, trade_ts, ingest_ts
    FROM {{decoded_messages}} AS m
    WHERE trade_id IS NOT NULL AND symbol IS NOT NULL AND (m.price IS NULL OR m.quantity IS NULL)
)
WHERE isfinite(price) AND price > 0 AND isfinite(quantity) AND quantity >= 0

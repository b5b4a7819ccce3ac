SELECT trade_id, exchange, symbol, price, quantity, side, trade_ts, ingest_ts,
    kafka_partition, kafka_offset, event_time
FROM {{accepted_messages}}

SELECT kafka_partition, kafka_offset, trade_id, symbol, trade_ts, behind_ms
FROM {{trades_behind_frontier}}
WHERE behind_ms >= 15000

SELECT trade_id, count(*) AS row_count,
    count(DISTINCT (kafka_partition, kafka_offset)) AS messages,
    count(DISTINCT (exchange, symbol, price, quantity, side, trade_ts)) AS variants,
    CASE WHEN variants > 1 THEN 'conflict' WHEN messages > 1 THEN 'resent' ELSE 'replayed' END
        AS cause,
    max(ingest_ts) - min(ingest_ts) AS ingest_span_ms
FROM raw_trades
GROUP BY trade_id
HAVING row_count > 1

SELECT coalesce(strftime(event_time AT TIME ZONE 'UTC', '%Y-%m-%d'), 'unknown') AS trade_day,
    symbol, count(*) AS rows_before, count(DISTINCT (kafka_partition, kafka_offset)) AS rows_after
FROM raw_trades
GROUP BY ALL

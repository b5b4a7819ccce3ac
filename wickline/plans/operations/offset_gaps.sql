SELECT kafka_partition,
    lag(kafka_offset) OVER offsets + 1 AS first_missing,
    kafka_offset - 1 AS last_missing,
    last_missing - first_missing + 1 AS missing_count,
    lag(kafka_timestamp) OVER offsets AS before_time,
    kafka_timestamp AS after_time
FROM trade_topic
WINDOW offsets AS (PARTITION BY kafka_partition ORDER BY kafka_offset)
QUALIFY missing_count > 0

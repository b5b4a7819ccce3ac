SELECT time_bucket(INTERVAL 1 MINUTE, kafka_timestamp) AS window_start, count(*) AS messages,
    count(*) FILTER (accepted) AS valid_count,
    count(*) FILTER (verdict = 'malformed') AS malformed_count,
    messages - valid_count - malformed_count AS rejected_count
FROM trade_topic JOIN {{classify_messages}} USING (kafka_partition, kafka_offset)
GROUP BY window_start

SELECT *, messages / avg(messages) OVER () AS load_ratio
FROM (
    SELECT kafka_partition, count(*) AS messages,
        coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
        count(DISTINCT msg_key) AS key_count,
        count(*) - count(msg_key) AS keyless,
        first(msg_key ORDER BY with_key DESC, msg_key) AS top_key,
        max(with_key) AS top_key_messages
    FROM (
        SELECT *, count(msg_key) OVER (PARTITION BY kafka_partition, msg_key) AS with_key
        FROM trade_topic
    )
    GROUP BY kafka_partition
)

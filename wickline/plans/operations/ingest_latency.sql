WITH messages AS (
    SELECT DISTINCT kafka_partition, kafka_offset, exchange, ingest_ts - trade_ts AS latency
    FROM raw_trades WHERE exchange IS NOT NULL AND latency IS NOT NULL
),
measured AS (
    SELECT exchange, count(*) AS samples, count(*) FILTER (latency < 0) AS negative_count,
        list_sort(list(latency)) AS latencies
    FROM messages GROUP BY exchange
)
SELECT * FROM {{nearest_rank_percentiles}}

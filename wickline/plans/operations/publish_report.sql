WITH measured AS (
    SELECT run_id, run_mode, count(*) AS messages,
        epoch_us(greatest(max(sent_at), max(acked_at))) - epoch_us(min(sent_at)) AS elapsed_us,
        list_sort(list((epoch_us(acked_at) - epoch_us(sent_at)) / 1000)
            FILTER (run_mode = 'latency' AND acked_at IS NOT NULL)) AS latencies
    FROM publish_log
    GROUP BY run_id, run_mode
)
SELECT run_id, run_mode, messages, elapsed_us / 1e6 AS elapsed_seconds,
    round_even(messages * 10000000 / nullif(elapsed_us, 0), 0) / 10 AS messages_per_sec,
    p50_ms, p95_ms, p99_ms, max_ms
FROM {{nearest_rank_percentiles}}

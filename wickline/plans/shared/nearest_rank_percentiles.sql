-- A relation called measured, with the percentiles of its sorted list latencies.
SELECT * EXCLUDE (latencies),
    latencies[1 + round_even(50 * (len(latencies) - 1) / 100, 0)::BIGINT] AS p50_ms,
    latencies[1 + round_even(95 * (len(latencies) - 1) / 100, 0)::BIGINT] AS p95_ms,
    latencies[1 + round_even(99 * (len(latencies) - 1) / 100, 0)::BIGINT] AS p99_ms,
    latencies[-1] AS max_ms
FROM measured

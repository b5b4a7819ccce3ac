SELECT *, (last_ms - first_ms) / 1000 AS span_seconds,
    round_even(total_records * 10000 / nullif(last_ms - first_ms, 0), 0) / 10 AS records_per_sec,
    round_even(add_actions * 1000000 / nullif(last_ms - first_ms, 0), 0) / 1000 AS commits_per_sec
FROM (
    SELECT table_path, sum(records)::BIGINT AS total_records,
        count(nullif(added_ms, 0)) AS add_actions,
        min(nullif(added_ms, 0)) AS first_ms,
        max(nullif(added_ms, 0)) AS last_ms
    FROM {{parsed_log_lines}}
    GROUP BY table_path
)

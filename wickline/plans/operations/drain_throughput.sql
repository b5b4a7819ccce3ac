WITH runs AS (
    SELECT run_id, table_path, count(*) AS produced_records, epoch_us(min(sent_at)) AS start_us
    FROM publish_log WHERE run_mode = 'throughput' GROUP BY ALL
),
progress AS (
    SELECT runs.*, added_ms * 1000 - start_us AS elapsed_us,
        coalesce(sum(records) OVER (PARTITION BY run_id, runs.table_path ORDER BY added_ms), 0)
            AS total
    FROM runs LEFT JOIN {{parsed_log_lines}} AS adds
        ON adds.table_path = runs.table_path AND added_ms * 1000 > start_us
)
SELECT run_id, table_path, produced_records, total::BIGINT AS processed_records,
    total >= produced_records AS drained,
    elapsed_us / 1e6 AS elapsed_seconds,
    round_even(total * 10000000 / elapsed_us, 0) / 10 AS records_per_sec
FROM progress
QUALIFY row_number() OVER (
    PARTITION BY run_id, table_path ORDER BY drained DESC, if(drained, elapsed_us, -elapsed_us)
) = 1

WITH lines AS (
    SELECT *, last_value(if(added IS NULL, NULL, records) IGNORE NULLS) OVER (
        PARTITION BY table_path, coalesce(added, removed) ORDER BY version, line_no
    ) AS held
    FROM {{parsed_log_lines}}
    WHERE version IS NOT NULL
),
commits AS (
    SELECT table_path, version, count(added) AS files_added, count(removed) AS files_removed,
        coalesce(sum(held) FILTER (added IS NOT NULL), 0)::BIGINT AS records_added,
        coalesce(sum(held) FILTER (removed IS NOT NULL), 0)::BIGINT AS records_removed
    FROM lines
    GROUP BY ALL
)
SELECT *, sum(records_added - records_removed) OVER (
    PARTITION BY table_path ORDER BY version
)::BIGINT AS net_records
FROM commits

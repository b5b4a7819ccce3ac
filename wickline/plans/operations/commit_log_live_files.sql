SELECT table_path, max(version) AS latest_version,
    count(added) AS live_files,
    count(removed) AS dead_files,
    sum(if(added IS NULL, 0, records))::BIGINT AS live_records,
    sum(if(added IS NULL, 0, bytes))::BIGINT AS live_bytes
FROM (
    SELECT * FROM {{parsed_log_lines}}
    WHERE version IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY table_path, coalesce(added, removed) ORDER BY version DESC, line_no DESC
    ) = 1
)
GROUP BY table_path

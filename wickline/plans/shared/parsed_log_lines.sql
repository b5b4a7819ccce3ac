SELECT table_path, line_no,
    if(regexp_full_match(file_name, '\d{20}\.json'), file_name[:20]::BIGINT, NULL) AS version,
    j ->> '$.add.path' AS added,
    j ->> '$.remove.path' AS removed,
    TRY_CAST(j ->> '$.add.modificationTime' AS BIGINT) AS added_ms,
    coalesce(TRY_CAST(j ->> '$.add.size' AS BIGINT), 0) AS bytes,
    coalesce(try(((j ->> '$.add.stats') ->> 'numRecords')::BIGINT), 0) AS records
FROM (SELECT *, if(file_name LIKE '%.json', TRY_CAST(line AS JSON), NULL) AS j FROM commit_log)

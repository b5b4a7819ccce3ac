SELECT * FROM anomalies ANTI JOIN anomalies_staging USING (symbol, window_start, metric)
UNION ALL
SELECT staged.* EXCLUDE (batch_id, batch_time),
    coalesce(detected_at, arg_min(batch_time, batch_id) OVER writes), batch_time
FROM (SELECT DISTINCT * FROM anomalies_staging) AS staged
    LEFT JOIN anomalies USING (symbol, window_start, metric)
WINDOW writes AS (PARTITION BY symbol, window_start, metric)
QUALIFY batch_id = max(batch_id) OVER writes

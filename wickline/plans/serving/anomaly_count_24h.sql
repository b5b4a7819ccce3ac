SELECT count(*) AS anomaly_count,
    CASE WHEN count(*) = 0 THEN 'green' WHEN count(*) < 5 THEN 'orange' ELSE 'red' END AS colour
FROM anomalies
WHERE window_start > TIMESTAMPTZ '2025-03-07 00:00:00+00'

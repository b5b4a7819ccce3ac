SELECT row_number() OVER (ORDER BY window_start DESC, symbol, metric) AS row_no,
    window_start, symbol, metric, value, mean, stddev, zscore
FROM anomalies
WHERE window_start BETWEEN '2025-03-07 23:45:00+00' AND '2025-03-08 00:00:00+00'
QUALIFY row_no <= 100

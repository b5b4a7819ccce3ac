SELECT row_number() OVER (ORDER BY window_start DESC, symbol, metric) AS row_no,
    * EXCLUDE (updated_at)
FROM anomalies
QUALIFY row_no <= 100

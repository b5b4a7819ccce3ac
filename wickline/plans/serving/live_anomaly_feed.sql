SELECT row_number() OVER (
        ORDER BY received_at DESC NULLS LAST, frame_id DESC, window_start DESC, symbol, metric
    ) AS row_no,
    symbol, window_start, window_end, metric, value, mean, stddev, zscore
FROM (FROM anomalies UNION ALL BY NAME FROM {{usable_frames}} WHERE kind = 'anomaly')
QUALIFY row_no <= 50

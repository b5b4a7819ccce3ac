WITH minutes AS (
    SELECT DISTINCT time_bucket(INTERVAL 1 MINUTE, window_start) AS minute FROM candles
)
SELECT lag(minute) OVER (ORDER BY minute) + INTERVAL 1 MINUTE AS stopped_at,
    minute AS resumed_at,
    date_diff('minute', stopped_at, resumed_at) AS missing_minutes
FROM minutes
QUALIFY missing_minutes > 2

WITH windows AS (
    SELECT *, max(window_end) OVER (
        PARTITION BY symbol, metric ORDER BY window_start
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) <= window_start AS follows_a_break
    FROM anomalies WHERE isfinite(value) AND isfinite(zscore) AND window_end > window_start
),
numbered AS (
    SELECT *, count(*) FILTER (follows_a_break) OVER (
        PARTITION BY symbol, metric ORDER BY window_start
    ) AS episode
    FROM windows
)
SELECT symbol, metric, min(window_start) AS episode_start, max(window_end) AS episode_end,
    count(*) AS window_count, max(zscore) AS peak_zscore, max(value) AS peak_value
FROM numbered
GROUP BY symbol, metric, episode

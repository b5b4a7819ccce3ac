SELECT symbol, window_start, count(*) AS writes,
    count(*) FILTER (batch_time > window_end) AS writes_after_end,
    count(*) FILTER (close <> close_before) AS close_changes,
    first(close ORDER BY batch_id) AS first_close,
    last(close ORDER BY batch_id) AS final_close,
    last(epoch_us(batch_time) - epoch_us(window_end) ORDER BY batch_id) / 1e6 AS settle_seconds
FROM (
    SELECT *, lag(close) OVER (PARTITION BY symbol, window_start ORDER BY batch_id) AS close_before
    FROM (SELECT DISTINCT * FROM candles_staging)
)
GROUP BY ALL

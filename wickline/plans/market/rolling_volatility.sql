WITH closes AS {{positive_closes}}
SELECT own.symbol, own.window_start, ln(own.close / earlier.close) AS log_return,
    avg(own.close) OVER last_hour AS mean_close,
    count(earlier.close) OVER last_hour AS return_count,
    sqrt(sum(ln(own.close / earlier.close) ** 2) OVER last_hour) AS volatility
FROM closes AS own LEFT JOIN closes AS earlier
    ON earlier.symbol = own.symbol AND earlier.window_start + INTERVAL 1 MINUTE = own.window_start
WINDOW last_hour AS (
    PARTITION BY own.symbol ORDER BY epoch_us(own.window_start) RANGE 3599999999 PRECEDING
)

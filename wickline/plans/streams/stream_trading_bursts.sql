WITH trades AS (
    SELECT *, trade_ts - lag(trade_ts) OVER (PARTITION BY symbol ORDER BY trade_ts) AS pause_ms
    FROM {{live_trades}}
),
numbered AS (
    SELECT *,
        count(*) FILTER (pause_ms > 30000) OVER (PARTITION BY symbol ORDER BY trade_ts) AS burst
    FROM trades
)
SELECT symbol, min(event_time) AS first_time, max(event_time) AS last_time,
    count(*) AS trade_count, sum(quantity) AS volume, max(price) AS high, min(price) AS low
FROM numbered
GROUP BY symbol, burst
HAVING max(trade_ts) + 45000 <= (SELECT max(trade_ts) FROM trades)

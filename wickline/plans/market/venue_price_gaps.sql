WITH closes AS (
    SELECT symbol, minute, exchange, last(price ORDER BY event_time, trade_id) AS close
    FROM {{past_trades}} WHERE exchange IS NOT NULL GROUP BY ALL
)
SELECT symbol, minute AS window_start, count(*) AS venue_count,
    first(exchange ORDER BY close, exchange) AS low_venue,
    first(exchange ORDER BY close DESC, exchange) AS high_venue,
    min(close) AS low_close,
    max(close) AS high_close,
    (high_close - low_close) / low_close * 10000 AS gap_bps
FROM closes
GROUP BY symbol, minute
HAVING venue_count > 1

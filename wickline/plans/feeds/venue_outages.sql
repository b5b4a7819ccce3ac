SELECT *, (epoch_us(silent_until) - epoch_us(silent_from)) / 1e6 AS silent_seconds
FROM (
    SELECT venue, lag(received_at) OVER (PARTITION BY venue ORDER BY received_at) AS silent_from,
        received_at AS silent_until
    FROM venue_messages WHERE venue IN ('coinbase', 'binance', 'kraken')
)
WHERE silent_seconds > 20

WITH listed AS (
    WITH spelled AS (
        SELECT venue, symbol AS spelling FROM subscriptions
        WHERE venue IN ('coinbase', 'binance', 'kraken')
    )
    SELECT DISTINCT venue, normalized AS symbol FROM {{normal_spellings}}
)
SELECT listed.venue, listed.symbol, count(trade_id) AS raw_rows,
    count(DISTINCT trade_id) AS trade_count, coalesce(sum(quantity), 0) AS raw_volume,
    make_timestamp(max(trade_ts) * 1000) AT TIME ZONE 'UTC' AS last_event_time
FROM listed LEFT JOIN {{produce_trades}} AS trades
    ON trades.exchange = listed.venue AND trades.symbol = listed.symbol
GROUP BY listed.venue, listed.symbol

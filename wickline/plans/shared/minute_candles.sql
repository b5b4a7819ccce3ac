-- The one-minute candles of a relation called trades.
SELECT symbol, minute AS window_start, minute + INTERVAL 1 MINUTE AS window_end,
    first(price ORDER BY event_time, trade_id) AS open,
    max(price) AS high,
    min(price) AS low,
    last(price ORDER BY event_time, trade_id) AS close,
    sum(quantity) AS volume,
    sum(if(side = 'BUY', quantity, 0)) AS buy_volume,
    sum(if(side = 'SELL', quantity, 0)) AS sell_volume,
    if(volume > 0, sum(price * quantity) / volume, close) AS vwap,
    count(*) AS trade_count
FROM trades
GROUP BY symbol, minute

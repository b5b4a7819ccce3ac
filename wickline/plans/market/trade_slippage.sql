WITH trades AS {{past_trades}},
vwaps AS (
    SELECT symbol, minute, sum(notional) / sum(quantity) AS vwap
    FROM trades GROUP BY ALL HAVING sum(quantity) > 0
)
SELECT t.symbol, exchange, side, count(*) AS trade_count, sum(notional) AS traded_value,
    sum(vwap * quantity) AS benchmark_value,
    traded_value / nullif(benchmark_value, 0) AS price_ratio
FROM trades AS t ASOF JOIN vwaps AS v ON t.symbol = v.symbol AND t.minute > v.minute
WHERE t.minute <= v.minute + INTERVAL 5 MINUTE AND exchange IS NOT NULL AND side IN ('BUY', 'SELL')
GROUP BY t.symbol, exchange, side

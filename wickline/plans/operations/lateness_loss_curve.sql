SELECT allowance_seconds, count(trade_id) AS messages,
    count(*) FILTER (behind_ms >= allowance_seconds * 1000) AS late_messages,
    count(DISTINCT (symbol, trade_ts // 60000)) FILTER (behind_ms >= allowance_seconds * 1000)
        AS candles_hit
FROM unnest([1, 5, 15, 60, 300, 1800]) AS settings(allowance_seconds)
    LEFT JOIN {{trades_behind_frontier}} ON true
GROUP BY allowance_seconds

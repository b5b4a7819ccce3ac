WITH spelled AS (SELECT venue, symbol AS spelling FROM subscriptions WHERE venue <> 'synthetic'),
listed AS (SELECT DISTINCT venue, normalized AS symbol, true AS listed FROM {{normal_spellings}}),
traded AS (
    SELECT exchange AS venue, symbol, count(DISTINCT trade_id) AS trades,
        max(event_time) AS last_event_time
    FROM raw_trades WHERE exchange IS NOT NULL GROUP BY ALL
)
SELECT venue, symbol,
    CASE WHEN trades IS NULL THEN 'silent' WHEN listed THEN 'active' ELSE 'unlisted' END AS status,
    coalesce(trades, 0) AS trade_count,
    last_event_time
FROM listed FULL JOIN traded USING (venue, symbol)
